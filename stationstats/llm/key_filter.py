"""A filter of fixed size that tells which rows can't have any of some keys.

It spares a join the shuffle of most rows when few of them have a partner. With
very many keys it lets more rows through, and the join that follows still
decides. The filter takes 4 MB, whatever the number of keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25


def key_bits(keys: DataFrame, hashed: Column) -> np.ndarray:
    """A bit for each value of the low bits of ``hashed``, set where a row of ``keys`` has it."""
    low = hashed.bitwiseAND(F.lit((1 << BITS) - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(low).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits")
    )
    bits = np.zeros(1 << BITS - 3, np.uint8)
    for part, found in parts.toLocalIterator():
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, np.uint8)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for each of the unsigned hashes that no key has."""
    low = hashes & np.uint64((1 << BITS) - 1)
    return (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def may_match(keys: DataFrame, key: str) -> Column:
    """A condition on a table with a column ``key``: false only where no row of ``keys`` has the same; null keys match none."""
    bits = keys.sparkSession.sparkContext.broadcast(key_bits(keys.where(F.col(key).isNotNull()), F.xxhash64(key)))

    @F.arrow_udf("boolean")
    def known(hashes: pa.Array) -> pa.Array:
        return pa.array(may_hold(bits.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return F.col(key).isNotNull() & known(F.xxhash64(key))


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not among ``keys``; rows without key stay. Only rows that may have one are shuffled."""
    listed = may_match(keys, key)
    return rows.where(~listed).union(rows.where(listed).join(keys.select(key), key, "left_anti").select(rows.columns))

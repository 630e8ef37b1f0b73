"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1000  # a key with over one in so many rows is split
LEAST = 100  # keys with no more rows than this stay whole


def looked_up(rows: DataFrame, values: DataFrame, key: str, spread: str, total: int) -> DataFrame:
    """``rows`` joined with ``values``, which has one row for each ``key`` and in ``n`` how many rows have that key.

    ``total`` is the number of ``rows`` or more. Rows of a busy key are dealt by
    a hash of ``spread`` into parts of about a thousandth of all rows, and the
    key's value is repeated for each part. Fewer than ``PARTS`` keys can be that
    busy, so the list of them that goes to every executor is short.
    """
    many = max(total // PARTS, LEAST)
    parts = F.ceil(F.col("n") / many).cast("int")
    busy = values.where(F.col("n") > many).select(key, parts.alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64(spread), F.col("parts")).cast("int"), F.lit(0))
    dealt = rows.join(F.broadcast(busy), key, "left").withColumn("part", part).drop("parts")
    repeated = values.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("n")
    return dealt.join(repeated, [key, "part"]).drop("part")

"""Running totals within groups of any size.

A window over a group brings all its rows into one task. Here the rows are first
laid out in ranges, so a large group is cut into pieces that follow each other.
Windows run within the pieces, and each piece adds what the earlier ones hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstats.llm.components import stored


def in_pieces(rows: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """``rows``, stored, with the number of the ``piece`` of its group that each lies in; pieces follow ``order``."""
    return stored(rows.repartitionByRange(key, *order).withColumn("piece", F.spark_partition_id()))


def running(placed: DataFrame, key: str, order: Sequence[str | Column], totals: dict[str, Column], xor: bool = False) -> DataFrame:
    """Rows of :func:`in_pieces` with the sum, or exclusive or, of each of ``totals`` over the group's rows up to each row.

    ``order`` is the order that the pieces were made in; rows that are equal in
    it must be equal in ``totals`` too. ``key`` must not be null.
    """
    total = F.bit_xor if xor else F.sum
    inside = Window.partitionBy(key, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy(key, "piece").agg(*(total(value).alias(name) for name, value in totals.items()))
    before = [total(name).over(earlier).alias(f"_{name}") for name in totals]
    offsets = pieces.select(key, "piece", F.count("*").over(earlier).alias("_pieces"), *before).where("_pieces > 0")
    # Only a range's first group can have begun before it, so there is at most one offset for each partition.
    found = placed.select("*", *(total(value).over(inside).alias(name) for name, value in totals.items()))
    found = found.join(F.broadcast(offsets), [key, "piece"], "left")
    for name in totals:
        held = F.coalesce(f"_{name}", F.lit(0))
        found = found.withColumn(name, F.col(name).bitwiseXOR(held) if xor else F.col(name) + held)
    return found.drop("_pieces", *(f"_{name}" for name in totals))

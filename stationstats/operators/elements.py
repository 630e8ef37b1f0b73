"""Choosing temperature readings and turning them into summary rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The two element codes that carry temperatures; matching is exact and case-sensitive.
TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")

# Columns of a mergeable summary, in the order they are stored.
SUMMARY_MEASURES = ("tmin_sum", "tmin_count", "tmax_sum", "tmax_count")


def select_elements(obs: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Keep rows whose ``element`` is exactly one of ``elements``.

    A station with none of them never reaches any later aggregate.
    """
    return obs.where(F.col("element").isin(*elements))


def spread_elements(obs: DataFrame, keys: Sequence[str] = ("station_id", "year")) -> DataFrame:
    """Turn each TMIN or TMAX reading into a one-reading summary row.

    The reading's own element gets ``(value, 1)`` and the other ``(0, 0)``, so
    the rows can be merged with stored summaries by plain addition. Columns
    other than ``keys`` (such as ``obs_id``) are kept in front.
    """
    element = F.col("element")
    value = F.col("value")
    keep = [c for c in obs.columns if c not in ("element", "value")]
    is_tmin = element == "TMIN"
    is_tmax = element == "TMAX"
    return obs.where(is_tmin | is_tmax).select(
        *keep,
        F.when(is_tmin, value).otherwise(F.lit(0)).cast("long").alias("tmin_sum"),
        is_tmin.cast("long").alias("tmin_count"),
        F.when(is_tmax, value).otherwise(F.lit(0)).cast("long").alias("tmax_sum"),
        is_tmax.cast("long").alias("tmax_count"),
    )


def union_observations(*obs: DataFrame) -> DataFrame:
    """Bag union of reading tables by column name; nothing is de-duplicated.

    A reading present in two inputs, or twice in one, counts each time. No
    shuffle is involved: the inputs' partitions are simply concatenated.
    """
    if not obs:
        raise ValueError("nothing to combine")
    return reduce(lambda left, right: left.unionByName(right), obs)

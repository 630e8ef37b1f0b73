"""Quantiles from stored summaries.

A mean needs a sum and a count; a median needs to know how readings are spread.
Each summary holds a KLL sketch of its readings, which stays small whatever
their number and merges with others without losing accuracy. So quantiles over
all years come from stored yearly summaries, and a new year adds only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Accuracy of the sketches: ranks are off by under 0.3 % of the readings in 99 of 100 cases, and by 1 % practically never.
ACCURACY = 1024


def summarize_quantiles(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., sketch`` of the readings' values; a sketch takes at most about 25 KB."""
    return readings.groupBy(*keys).agg(F.kll_sketch_agg_bigint("value", ACCURACY).alias("sketch"))


def merge_quantiles(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One summary per key for all readings behind the given ones, in whatever order they are merged."""
    return summaries.groupBy(*keys).agg(F.kll_merge_agg_bigint("sketch", ACCURACY).alias("sketch"))


def finalize_quantiles(summaries: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """The number of ``readings`` and the named quantiles, each one of the group's own values."""
    keys = [c for c in summaries.columns if c != "sketch"]
    found = (F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(q))).alias(name) for name, q in quantiles.items())
    return summaries.select(*keys, F.kll_sketch_get_n_bigint("sketch").alias("readings"), *found)

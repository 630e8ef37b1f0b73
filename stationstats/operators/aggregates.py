"""Sums, counts and means of TMIN and TMAX.

Every mean is computed from an exact mergeable summary: the 64-bit sum and the
count of each element. Spark aggregates these partially in every task before
the shuffle (the combiner of a MapReduce job), so a busy station costs one
partial row per task, not one shuffled row per reading. Summaries add up, so
any split of the input, summarised separately and merged, gives the same
means as one pass over everything.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.functions.numbers import exact_mean, truncated_mean
from stationstats.operators.elements import SUMMARY_MEASURES

STATION = ("station_id",)
STATION_YEAR = ("station_id", "year")
WIDE = "decimal(38,0)"


def summarize(obs: DataFrame, keys: Sequence[str] = STATION, total_type: str = "bigint") -> DataFrame:
    """Reduce readings to ``tmin_sum, tmin_count, tmax_sum, tmax_count`` per key.

    A count of 0 has a sum of 0, so no column is ever null. Rows of other
    elements and rows without a value are ignored, and so is a key that has
    no TMIN or TMAX reading.

    The element test sits inside the aggregate rather than in a row filter in
    front of it, so the parsed columns are computed once per row and the
    keys without readings are dropped after the (much smaller) aggregate.

    Sums are 64-bit as they are stored; ``total_type="decimal(38,0)"`` gives
    sums that hold any number of 64-bit values.
    """
    total = _total if total_type == "bigint" else _wide_total
    tmin, tmax = (F.when(F.col("element") == name, F.col("value")) for name in ("TMIN", "TMAX"))
    totals = obs.groupBy(*keys).agg(
        total(tmin).cast(total_type).alias("tmin_sum"),
        F.count(tmin).alias("tmin_count"),
        total(tmax).cast(total_type).alias("tmax_sum"),
        F.count(tmax).alias("tmax_count"),
    )
    return totals.where((F.col("tmin_count") + F.col("tmax_count")) > 0)


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _wide_total(value: Column) -> Column:
    """The sum of up to four trillion 64-bit values, as a decimal.

    A sum of decimals makes an object for every row. Three sums of 64-bit
    numbers, one for each third of the values' bits, stay in the row buffer and
    are put together once for each group.
    """
    third = (1 << 21) - 1
    low, middle, high = value.bitwiseAND(third), F.shiftright(value, 21).bitwiseAND(third), F.shiftright(value, 42)
    parts = ((high, 1 << 42), (middle, 1 << 21), (low, 1))
    return sum(_total(part).cast("decimal(20,0)") * F.lit(size).cast("decimal(15,0)") for part, size in parts)


def merge_summaries(*summaries: DataFrame, keys: Sequence[str] = STATION_YEAR) -> DataFrame:
    """Add summaries field by field, one row per key.

    Merging is associative and commutative, so it also rolls station-year
    summaries up to stations (``keys=("station_id",)``).
    """
    if not summaries:
        raise ValueError("nothing to merge")
    columns = [*keys, *SUMMARY_MEASURES]
    union = reduce(
        lambda left, right: left.unionByName(right), (s.select(*columns) for s in summaries)
    )
    return union.groupBy(*keys).agg(
        *(F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in SUMMARY_MEASURES)
    )


def finalize_means(
    summary: DataFrame, keys: Sequence[str] | None = None, truncate: bool = False
) -> DataFrame:
    """Divide each sum by its count: ``keys..., mean_tmin, mean_tmax``.

    A count of 0 gives a null mean. With ``truncate=True`` the division is
    done in integers and truncated toward zero before widening to double, as
    the yearly series are defined.
    """
    if keys is None:
        keys = [c for c in summary.columns if c not in SUMMARY_MEASURES]
    mean = truncated_mean if truncate else exact_mean
    return summary.select(
        *keys,
        mean(F.col("tmin_sum"), F.col("tmin_count")).alias("mean_tmin"),
        mean(F.col("tmax_sum"), F.col("tmax_count")).alias("mean_tmax"),
    )


def station_means(obs: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Mean TMIN and mean TMAX per station, in double precision.

    Each reading weighs one; a station with no reading of an element gets a
    null mean for it. The result does not depend on row order or partitioning.
    """
    return finalize_means(summarize(obs, keys, WIDE), keys)


def station_year_means(obs: DataFrame, truncate: bool = True, keys: Sequence[str] = STATION_YEAR) -> DataFrame:
    """Mean TMIN and TMAX per station and year; truncated toward zero by default.

    Years without readings are absent, not filled in.
    """
    return finalize_means(summarize(obs, keys, WIDE), keys, truncate=truncate)

"""Stored mergeable summaries written by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUMMARIES_SCHEMA = (
    "summary_id bigint, run_id bigint, station_id string, year int, tmin_sum bigint, tmin_count bigint, "
    "tmax_sum bigint, tmax_count bigint, written_at timestamp"
)


def read_station_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored summaries with an explicit schema."""
    return spark.read.schema(SUMMARIES_SCHEMA).parquet(path)


def distinct_summaries(stored: DataFrame) -> DataFrame:
    """Count each summary once.

    A restarted run may have written a summary twice; such rows repeat the
    whole row, ``summary_id`` included. Dropping exact repeats of the columns
    the merge needs is then the same as keeping one row per ``summary_id``, and
    it runs as a hash aggregate keyed on those columns (a sort-based ``first``
    per id would sort every stored row). The shuffle hashes the whole key,
    ``summary_id`` with it, so a busy station spreads over all tasks; the later
    per-station aggregation pre-aggregates before its own shuffle.

    Output: ``summary_id, station_id, year, tmin_sum, tmin_count, tmax_sum,
    tmax_count`` (``year`` only when present). Tables without ``summary_id``
    are already merged and pass through.
    """
    if "summary_id" not in stored.columns:
        return stored
    keys = [c for c in ("summary_id", "station_id", "year") if c in stored.columns]
    return stored.select(*keys, "tmin_sum", "tmin_count", "tmax_sum", "tmax_count").dropDuplicates()

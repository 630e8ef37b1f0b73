"""Queries over stored mergeable summaries (``station_summaries``).

Runs write one summary per station, year and shard of input; a restarted run
may have written a summary twice. Every query counts each ``summary_id`` once
and then adds sums and counts, which is exact whatever the grouping of runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import (
    STATION,
    STATION_YEAR,
    finalize_means as finalize,
    format_means,
    format_series,
    merge_summaries as merge,
    spread_elements,
    station_series,
)
from stationstats.plans import sql
from stationstats.plans.feed_queries import feed_readings
from stationstats.plans.jobs import replace_years_job, station_year_summaries, summary_upsert_job, temperature_readings
from stationstats.operators.elements import SUMMARY_MEASURES
from stationstats.plans.line_queries import obs_lines
from stationstats.sources.storage import run_folder
from stationstats.sources.summaries import distinct_summaries, read_station_summaries


def stored_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``{tables_dir}/station_summaries.parquet`` with each summary counted once."""
    return distinct_summaries(read_station_summaries(spark, f"{tables_dir}/station_summaries.parquet"))


def _station_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge(stored_summaries(spark, tables_dir), keys=STATION_YEAR)


def merge_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per station and year: the totals over all runs."""
    return _station_years(spark, tables_dir)


_STATION_YEARS_CTE = f"""{sql.DISTINCT_SUMMARIES_CTE},
merged AS (SELECT station_id, year, {sql.summed_columns()} FROM stored GROUP BY station_id, year)"""

MERGE_SUMMARIES_SQL = f"""WITH {_STATION_YEARS_CTE}
SELECT * FROM merged"""


def rollup_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per station across all years and runs."""
    return merge(stored_summaries(spark, tables_dir), keys=STATION)


_STATIONS_CTE = f"""{sql.DISTINCT_SUMMARIES_CTE},
rolled AS (SELECT station_id, {sql.summed_columns()} FROM stored GROUP BY station_id)"""

ROLLUP_SUMMARIES_SQL = f"""WITH {_STATIONS_CTE}
SELECT * FROM rolled"""


def finalize_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean TMIN and TMAX per station and year from the merged summaries."""
    return finalize(_station_years(spark, tables_dir), STATION_YEAR)


FINALIZE_MEANS_SQL = f"""WITH {_STATION_YEARS_CTE}
SELECT station_id, year, {sql.exact_means()} FROM merged"""


def finalize_means_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means truncated toward zero from the merged summaries."""
    return finalize(_station_years(spark, tables_dir), STATION_YEAR, truncate=True)


FINALIZE_MEANS_TRUNCATED_SQL = f"""WITH {_STATION_YEARS_CTE}
SELECT station_id, year, {sql.truncated_means()} FROM merged"""


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_series(finalize(_station_years(spark, tables_dir), STATION_YEAR, truncate=True))


def series_from_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's year-ordered truncated yearly means from the stored summaries."""
    return _series(spark, tables_dir)


_YEARLY_CTE = f"""{_STATION_YEARS_CTE},
yearly AS (SELECT station_id, year, {sql.truncated_means()} FROM merged)"""

SERIES_FROM_SUMMARIES_SQL = f"""WITH {_YEARLY_CTE}
{sql.series_list_select('yearly')}"""


def means_report_from_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station means report from stored summaries alone."""
    return format_means(finalize(merge(stored_summaries(spark, tables_dir), keys=STATION), STATION))


MEANS_REPORT_FROM_SUMMARIES_SQL = f"""WITH {_STATIONS_CTE},
means AS (SELECT station_id, {sql.exact_means()} FROM rolled)
SELECT station_id, {sql.means_line()} AS line FROM means"""


def series_report_from_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station series report from stored summaries."""
    return format_series(_series(spark, tables_dir))


SERIES_REPORT_FROM_SUMMARIES_SQL = f"""WITH {_YEARLY_CTE}
{sql.series_line_select('yearly', '0.0')}"""


def means_from_summaries_and_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station means over stored summaries plus new feed readings.

    Each reading becomes a one-reading summary, so one aggregation adds up both
    sides and its shuffle holds one partial row per station and task.
    """
    stored = stored_summaries(spark, tables_dir)
    fresh = spread_elements(feed_readings(spark, tables_dir))
    return finalize(merge(stored, fresh, keys=STATION), STATION)


MEANS_FROM_SUMMARIES_AND_FEED_SQL = f"""WITH {sql.DISTINCT_SUMMARIES_CTE}, {sql.FEED_READINGS_CTE},
fresh AS (SELECT station_id, {sql.summary_columns()} FROM readings GROUP BY station_id),
both_sides AS (
    SELECT station_id, tmin_sum, tmin_count, tmax_sum, tmax_count FROM stored
    UNION ALL SELECT station_id, tmin_sum, tmin_count, tmax_sum, tmax_count FROM fresh),
rolled AS (SELECT station_id, {sql.summed_columns()} FROM both_sides GROUP BY station_id)
SELECT station_id, {sql.exact_means()} FROM rolled"""


def summary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the feed's readings to the stored station-year summaries and store the result.

    The merged table is written as a new summary table under the session's
    work folder and read back.
    """
    table = run_folder(spark, "station-year-summaries")
    summary_upsert_job(
        read_station_summaries(spark, f"{tables_dir}/station_summaries.parquet"),
        feed_readings(spark, tables_dir),
        table,
    )
    return spark.read.parquet(table)


SUMMARY_UPSERT_SQL = f"""WITH {sql.DISTINCT_SUMMARIES_CTE}, {sql.FEED_READINGS_CTE},
fresh AS (SELECT station_id, year, {sql.summary_columns()} FROM readings GROUP BY station_id, year),
both_sides AS (
    SELECT station_id, year, tmin_sum, tmin_count, tmax_sum, tmax_count FROM stored
    UNION ALL SELECT station_id, year, tmin_sum, tmin_count, tmax_sum, tmax_count FROM fresh)
SELECT station_id, year, {sql.summed_columns()} FROM both_sides GROUP BY station_id, year"""


def summary_table_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station means over the stored summaries plus a new run's summaries of the raw lines.

    The readings of the lines (malformed ones skipped) are added to the stored
    summaries as summaries of one reading each, which gives the same means as
    one pass over every underlying reading.
    """
    fresh = spread_elements(temperature_readings(obs_lines(spark, tables_dir).select("path", "line"), "drop"))
    merged = merge(stored_summaries(spark, tables_dir), fresh, keys=STATION)
    return finalize(merged, STATION)


SUMMARY_TABLE_MERGE_SQL = f"""WITH {sql.DISTINCT_SUMMARIES_CTE}, {sql.PARSED_LINES_CTE},
temps AS (SELECT * FROM parsed WHERE NOT malformed AND element IN ('TMIN', 'TMAX')),
fresh AS (SELECT station_id, year, {sql.summary_columns()} FROM temps GROUP BY station_id, year),
both_sides AS (
    SELECT station_id, tmin_sum, tmin_count, tmax_sum, tmax_count FROM stored
    UNION ALL SELECT station_id, tmin_sum, tmin_count, tmax_sum, tmax_count FROM fresh),
rolled AS (SELECT station_id, {sql.summed_columns()} FROM both_sides GROUP BY station_id)
SELECT station_id, {sql.exact_means()} FROM rolled"""


def summary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station and year whose stored totals differ from those of the yearly files.

    The totals of both sides are added up under one key, each in columns of its
    own, so one exchange brings them together and a missing side is zero.
    """
    files = station_year_summaries(obs_lines(spark, tables_dir).select("path", "line"), "drop")
    sides = {"stored": stored_summaries(spark, tables_dir), "file": files}
    rows = [
        rows.select(
            *STATION_YEAR,
            *[(F.col(m) if side == own else F.lit(0).cast("long")).alias(f"{side}_{m}") for side in sides for m in SUMMARY_MEASURES],
        )
        for own, rows in sides.items()
    ]
    names = [f"{side}_{m}" for side in sides for m in SUMMARY_MEASURES]
    totals = rows[0].union(rows[1]).groupBy(*STATION_YEAR).agg(*[F.sum(n).alias(n) for n in names])
    same = [F.col(f"stored_{m}") == F.col(f"file_{m}") for m in SUMMARY_MEASURES]
    return totals.where(~(same[0] & same[1] & same[2] & same[3]))


SUMMARY_AUDIT_SQL = f"""WITH {_STATION_YEARS_CTE}, {sql.PARSED_LINES_CTE},
files AS (
    SELECT station_id, year, {sql.summary_columns()} FROM parsed
    WHERE NOT malformed AND element IN ('TMIN', 'TMAX') GROUP BY station_id, year)
SELECT coalesce(m.station_id, f.station_id) AS station_id, coalesce(m.year, f.year) AS year,
       {", ".join(f"coalesce({a}.{m}, 0) AS {side}_{m}" for a, side in (("m", "stored"), ("f", "file")) for m in SUMMARY_MEASURES)}
FROM merged m FULL JOIN files f ON m.station_id = f.station_id AND m.year = f.year
WHERE {" OR ".join(f"coalesce(m.{m}, 0) <> coalesce(f.{m}, 0)" for m in SUMMARY_MEASURES)}"""

REPUBLISHED_YEARS = (2021, 2024)


def summary_replace_years(spark: SparkSession, tables_dir: str, years: Iterable[int] = REPUBLISHED_YEARS) -> DataFrame:
    """The stored summaries with republished years replaced by those of their files, as a new table."""
    table = run_folder(spark, "station-year-summaries")
    stored = read_station_summaries(spark, f"{tables_dir}/station_summaries.parquet")
    replace_years_job(stored, obs_lines(spark, tables_dir), years, table)
    return spark.read.parquet(table)


SUMMARY_REPLACE_YEARS_SQL = f"""WITH {_STATION_YEARS_CTE}, {sql.PARSED_LINES_CTE}
SELECT * FROM merged WHERE year NOT IN {REPUBLISHED_YEARS}
UNION ALL
SELECT station_id, year, {sql.summary_columns()} FROM parsed
WHERE NOT malformed AND element IN ('TMIN', 'TMAX') AND year IN {REPUBLISHED_YEARS} GROUP BY station_id, year"""

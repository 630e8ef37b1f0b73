"""Queries and jobs over raw observation lines (``obs_lines``).

The table holds one row per physical line of the yearly files, with the
file's path. Lines are parsed by the rules in
:mod:`stationstats.operators.parse`; the year of a line is the first four
characters of its file's base name. Strict queries fail on the first
malformed line; lenient ones skip such lines.

Report jobs write their text folder under the session's work folder
(``spark.checkpoint.dir``) and return the lines read back from it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import (
    STATION_YEAR,
    parse_observations as parse,
    station_means,
    station_year_means,
    union_observations as union_of,
    with_file_year as add_file_year,
)
from stationstats.operators.inventory import station_inventory as inventory_of
from stationstats.plans import sql
from stationstats.plans.feed_queries import feed_readings
from stationstats.plans.jobs import (
    means_report_from_lines,
    observations_to_aggregate,
    quarantine_malformed,
    series_report_from_lines,
    stage_observations as stage_observations_job,
    summary_table_job as summary_table_job_run,
    temperature_readings,
)
from stationstats.sources.lines import lines_of_years, read_lines_table
from stationstats.sources.storage import run_folder
from stationstats.sources.text_report import read_report

# Years of the named-range report jobs and of the year-range means.
REPORT_YEARS = range(2017, 2021)
MEANS_YEARS = range(2018, 2021)


def obs_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``{tables_dir}/obs_lines.parquet``."""
    return read_lines_table(spark, f"{tables_dir}/obs_lines.parquet")


def _report_rows(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_report(spark, folder)
    return lines.select(F.substring_index("line", ",", 1).alias("station_id"), "line")


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``line_id, station_id, element, value`` rows; fails on a malformed line."""
    return parse(obs_lines(spark, tables_dir), on_malformed="fail", keep=["line_id"])


def parse_observations_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every line that is not malformed."""
    return parse(obs_lines(spark, tables_dir), on_malformed="drop", keep=["line_id"])


PARSE_OBSERVATIONS_LENIENT_SQL = f"""WITH {sql.PARSED_LINES_CTE}
SELECT line_id, station_id, element, value FROM parsed WHERE NOT malformed"""


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines strict parsing rejects to a quarantine table and read it back."""
    table = run_folder(spark, "malformed-lines")
    quarantine_malformed(obs_lines(spark, tables_dir).select("line_id", "path", "line_no", "line"), table)
    return spark.read.parquet(table)


MALFORMED_LINES_SQL = f"""WITH {sql.PARSED_LINES_CTE}
SELECT line_id, path, line_no, line FROM parsed WHERE malformed"""


def with_file_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, year`` for every line, the year taken from the file name."""
    return add_file_year(obs_lines(spark, tables_dir)).select("line_id", "year")


WITH_FILE_YEAR_SQL = f"""WITH {sql.PARSED_LINES_CTE}
SELECT line_id, year FROM parsed"""


def read_years(spark: SparkSession, tables_dir: str, years: Iterable[int] = REPORT_YEARS) -> DataFrame:
    """Strictly parsed rows of the named years' main files, with the file year."""
    lines = lines_of_years(obs_lines(spark, tables_dir), years)
    return parse(lines, on_malformed="fail", keep=["line_id"])


def _years_filter(years: Iterable[int]) -> str:
    listed = ", ".join(str(y) for y in years)
    return f"regexp_full_match(base_name, '[0-9]{{4}}\\.csv(\\.gz)?') AND year IN ({listed})"


READ_YEARS_SQL = f"""WITH {sql.PARSED_LINES_CTE}
SELECT line_id, station_id, year,
       CASE WHEN malformed THEN error('malformed observation line') ELSE element END AS element, value
FROM parsed WHERE {_years_filter(REPORT_YEARS)}"""


def stage_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed temperature readings table (malformed lines skipped) and read it back."""
    table = run_folder(spark, "typed-readings")
    stage_observations_job(obs_lines(spark, tables_dir).select("line_id", "path", "line"), table)
    return spark.read.parquet(table).select("line_id", "station_id", "year", "element", "value")


_TEMPERATURE_LINES_CTE = f"""{sql.PARSED_LINES_CTE},
temps AS (SELECT * FROM parsed WHERE NOT malformed AND element IN ('TMIN', 'TMAX'))"""

STAGE_OBSERVATIONS_SQL = f"""WITH {_TEMPERATURE_LINES_CTE}
SELECT line_id, station_id, year, element, value FROM temps"""


def station_means_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station means straight from the lines, malformed lines skipped."""
    return station_means(observations_to_aggregate(obs_lines(spark, tables_dir).select("line"), "drop"))


_LINE_STATION_MEANS_CTE = f"""{_TEMPERATURE_LINES_CTE},
summary AS (SELECT station_id, {sql.summary_columns()} FROM temps GROUP BY station_id),
means AS (SELECT station_id, {sql.exact_means()} FROM summary)"""

STATION_MEANS_FROM_LINES_SQL = f"""WITH {_LINE_STATION_MEANS_CTE}
SELECT * FROM means"""


def station_year_means_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated yearly means per station from the lines, year from the file name."""
    readings = observations_to_aggregate(obs_lines(spark, tables_dir).select("path", "line"), "drop", file_years=True)
    return station_year_means(readings, truncate=True, keys=STATION_YEAR)


_LINE_YEARLY_CTE = f"""{_TEMPERATURE_LINES_CTE},
summary AS (SELECT station_id, year, {sql.summary_columns()} FROM temps GROUP BY station_id, year),
yearly AS (SELECT station_id, year, {sql.truncated_means()} FROM summary)"""

STATION_YEAR_MEANS_FROM_LINES_SQL = f"""WITH {_LINE_YEARLY_CTE}
SELECT * FROM yearly"""


def station_means_year_range(spark: SparkSession, tables_dir: str, years: Iterable[int] = MEANS_YEARS) -> DataFrame:
    """Station means over the files of a range of years, late files included."""
    lines = lines_of_years(
        obs_lines(spark, tables_dir).select("path", "line"), years, include_late=True, require_all=False
    )
    return station_means(observations_to_aggregate(lines, "drop"))


STATION_MEANS_YEAR_RANGE_SQL = f"""WITH {sql.PARSED_LINES_CTE},
temps AS (SELECT * FROM parsed WHERE NOT malformed AND element IN ('TMIN', 'TMAX')
          AND year IN ({', '.join(str(y) for y in MEANS_YEARS)})),
summary AS (SELECT station_id, {sql.summary_columns()} FROM temps GROUP BY station_id)
SELECT station_id, {sql.exact_means()} FROM summary"""


def summary_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the station-year summary table of the lines and read it back."""
    table = run_folder(spark, "station-year-summaries")
    summary_table_job_run(obs_lines(spark, tables_dir).select("path", "line"), table)
    return spark.read.parquet(table)


SUMMARY_TABLE_JOB_SQL = f"""WITH {_TEMPERATURE_LINES_CTE}
SELECT station_id, year, {sql.summary_columns()} FROM temps GROUP BY station_id, year"""


def _means_report(spark: SparkSession, lines: DataFrame, on_malformed: str, partitions: int = 1) -> DataFrame:
    folder = run_folder(spark, "means-report")
    means_report_from_lines(lines, folder, on_malformed=on_malformed, partitions=partitions)
    return _report_rows(spark, folder)


def _series_report(spark: SparkSession, lines: DataFrame, on_malformed: str, last_missing: str = "0.0") -> DataFrame:
    folder = run_folder(spark, "series-report")
    series_report_from_lines(lines, folder, on_malformed=on_malformed, last_missing=last_missing)
    return _report_rows(spark, folder)


def means_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station means job with strict parsing; fails, writing nothing, on a malformed line."""
    return _means_report(spark, obs_lines(spark, tables_dir).select("path", "line_no", "line"), "fail")


def means_report_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station means job, skipping malformed lines."""
    return _means_report(spark, obs_lines(spark, tables_dir).select("path", "line"), "drop")


MEANS_REPORT_LENIENT_SQL = f"""WITH {_LINE_STATION_MEANS_CTE}
SELECT station_id, {sql.means_line()} AS line FROM means"""


def means_report_partitioned(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """The lenient station means job written as ``partitions`` sorted part files.

    Each part file holds a contiguous range of station ids in byte order and
    the ranges ascend with the part number, so reading the files in name order
    gives the whole report sorted; several tasks write it instead of one.
    """
    return _means_report(spark, obs_lines(spark, tables_dir).select("path", "line"), "drop", partitions)


MEANS_REPORT_PARTITIONED_SQL = MEANS_REPORT_LENIENT_SQL


def means_report_years(spark: SparkSession, tables_dir: str, years: Iterable[int] = REPORT_YEARS) -> DataFrame:
    """The strict station means job over the named years' main files."""
    lines = lines_of_years(obs_lines(spark, tables_dir).select("path", "line_no", "line"), years)
    return _means_report(spark, lines, "fail")


MEANS_REPORT_YEARS_SQL = f"""WITH {sql.PARSED_LINES_CTE},
chosen AS (SELECT *, CASE WHEN malformed THEN error('malformed observation line') ELSE element END AS checked
           FROM parsed WHERE {_years_filter(REPORT_YEARS)}),
temps AS (SELECT * FROM chosen WHERE checked IN ('TMIN', 'TMAX')),
summary AS (SELECT station_id, {sql.summary_columns()} FROM temps GROUP BY station_id),
means AS (SELECT station_id, {sql.exact_means()} FROM summary)
SELECT station_id, {sql.means_line()} AS line FROM means"""


def series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station series job with strict parsing; fails, writing nothing, on a malformed line."""
    return _series_report(spark, obs_lines(spark, tables_dir).select("path", "line_no", "line"), "fail")


def series_report_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station series job, skipping malformed lines."""
    return _series_report(spark, obs_lines(spark, tables_dir).select("path", "line"), "drop")


SERIES_REPORT_LENIENT_SQL = f"""WITH {_LINE_YEARLY_CTE}
{sql.series_line_select('yearly', '0.0')}"""


def series_report_consistent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient station series job where a missing yearly mean prints NULL in every year.

    The classic series line prints a missing mean in a station's last year as
    ``0.0``, which reads like a real zero; this report keeps ``NULL`` there too.
    """
    return _series_report(spark, obs_lines(spark, tables_dir).select("path", "line"), "drop", last_missing="NULL")


SERIES_REPORT_CONSISTENT_SQL = f"""WITH {_LINE_YEARLY_CTE}
{sql.series_line_select('yearly', 'NULL')}"""


def series_report_years(spark: SparkSession, tables_dir: str, years: Iterable[int] = REPORT_YEARS) -> DataFrame:
    """The strict station series job over the named years' main files."""
    lines = lines_of_years(obs_lines(spark, tables_dir).select("path", "line_no", "line"), years)
    return _series_report(spark, lines, "fail")


SERIES_REPORT_YEARS_SQL = f"""WITH {sql.PARSED_LINES_CTE},
chosen AS (SELECT *, CASE WHEN malformed THEN error('malformed observation line') ELSE element END AS checked
           FROM parsed WHERE {_years_filter(REPORT_YEARS)}),
temps AS (SELECT * FROM chosen WHERE checked IN ('TMIN', 'TMAX')),
summary AS (SELECT station_id, year, {sql.summary_columns()} FROM temps GROUP BY station_id, year),
yearly AS (SELECT station_id, year, {sql.truncated_means()} FROM summary)
{sql.series_line_select('yearly', '0.0')}"""


def union_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings of the lines and of the feed as one bag, nothing de-duplicated."""
    from_lines = temperature_readings(obs_lines(spark, tables_dir).select("path", "line"), "drop", file_years=True)
    from_feed = feed_readings(spark, tables_dir)
    columns = ["station_id", "year", "element", "value"]
    return union_of(from_lines.select(*columns), from_feed.select(*columns))


UNION_OBSERVATIONS_SQL = f"""WITH {_TEMPERATURE_LINES_CTE}, {sql.FEED_READINGS_CTE}
SELECT station_id, year, element, value FROM temps
UNION ALL
SELECT station_id, year, element, value FROM readings"""


def station_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each station's truncated yearly means over the years; null under two years."""
    yearly = station_year_means_from_lines(spark, tables_dir)
    return yearly.groupBy("station_id").agg(
        F.regr_slope("mean_tmin", F.col("year").cast("double")).alias("tmin_trend"),
        F.regr_slope("mean_tmax", F.col("year").cast("double")).alias("tmax_trend"),
    )


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each station measured and how completely: period, days covered and longest gap per element."""
    return inventory_of(obs_lines(spark, tables_dir).select("line"))


STATION_INVENTORY_SQL = f"""WITH {sql.PARSED_LINES_CTE}, texts AS (
    SELECT station_id, element, {sql.trimmed("string_split(line, ',')[2]")} AS day FROM parsed WHERE NOT malformed
), days AS (
    SELECT DISTINCT station_id, element, TRY_CAST(substr(day, 1, 4) || '-' || substr(day, 5, 2) || '-' || substr(day, 7, 2) AS DATE) AS date
    FROM texts WHERE regexp_full_match(day, '[0-9]{{8}}')
), gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY station_id, element ORDER BY date) - 1 AS gap FROM days WHERE date IS NOT NULL
)
SELECT station_id, element, min(date) AS first_date, max(date) AS last_date, count(*) AS days, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM gaps GROUP BY station_id, element"""

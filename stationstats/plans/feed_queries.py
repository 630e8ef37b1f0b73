"""Queries over the typed observation feed (``daily_obs``).

Every query starts from the same readings: rows whose element, trimmed of
U+0000..U+0020, is exactly TMIN or TMAX, with station id and value present.
Station ids are trimmed likewise with case kept; repeated deliveries,
corrections and ``-9999`` all count; the year is the file year.

Each function takes the session and the folder holding the tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import (
    STATION,
    STATION_YEAR,
    cluster_sorted as cluster_sorted_layout,
    format_means as format_means_lines,
    format_series as format_series_lines,
    order_report as order_report_layout,
    spread_elements as spread_reading_rows,
    station_means as station_means_of,
    station_series as station_series_of,
    station_year_means as station_year_means_of,
    summarize,
)
from stationstats.plans import sql
from stationstats.sources.feed import read_daily_obs, readings_from_feed
from stationstats.sources.storage import run_folder
from stationstats.sources.text_report import read_report, write_report as write_report_folder


def feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature readings of ``{tables_dir}/daily_obs.parquet``."""
    return readings_from_feed(read_daily_obs(spark, f"{tables_dir}/daily_obs.parquet"))


def select_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's TMIN and TMAX readings with normalised station and element, repeats kept."""
    return feed_readings(spark, tables_dir)


SELECT_ELEMENTS_SQL = f"""WITH {sql.FEED_READINGS_CTE}
SELECT obs_id, station_id, year, element, value FROM readings"""


def spread_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per reading, ready to merge with stored summaries."""
    return spread_reading_rows(feed_readings(spark, tables_dir))


SPREAD_ELEMENTS_SQL = f"""WITH {sql.FEED_READINGS_CTE}
SELECT obs_id, station_id, year,
       CASE WHEN element = 'TMIN' THEN value ELSE 0 END AS tmin_sum,
       CASE WHEN element = 'TMIN' THEN 1 ELSE 0 END::BIGINT AS tmin_count,
       CASE WHEN element = 'TMAX' THEN value ELSE 0 END AS tmax_sum,
       CASE WHEN element = 'TMAX' THEN 1 ELSE 0 END::BIGINT AS tmax_count
FROM readings"""


def station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station over all readings, in double precision."""
    return station_means_of(feed_readings(spark, tables_dir))


STATION_MEANS_SQL = f"""WITH {sql.FEED_READINGS_CTE},
summary AS (SELECT station_id, {sql.summary_columns()} FROM readings GROUP BY station_id)
SELECT station_id, {sql.exact_means()} FROM summary"""


def summarize_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storable sum and count of TMIN and TMAX per station."""
    return summarize(feed_readings(spark, tables_dir), STATION)


SUMMARIZE_STATIONS_SQL = f"""WITH {sql.FEED_READINGS_CTE}
SELECT station_id, {sql.summary_columns()} FROM readings GROUP BY station_id"""


def summarize_station_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storable sum and count of TMIN and TMAX per station and year."""
    return summarize(feed_readings(spark, tables_dir), STATION_YEAR)


SUMMARIZE_STATION_YEARS_SQL = f"""WITH {sql.FEED_READINGS_CTE}
SELECT station_id, year, {sql.summary_columns()} FROM readings GROUP BY station_id, year"""


def station_year_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and year, truncated toward zero."""
    return station_year_means_of(feed_readings(spark, tables_dir), truncate=True)


_YEAR_SUMMARY_CTE = f"""{sql.FEED_READINGS_CTE},
summary AS (SELECT station_id, year, {sql.summary_columns()} FROM readings GROUP BY station_id, year)"""

STATION_YEAR_MEANS_SQL = f"""WITH {_YEAR_SUMMARY_CTE}
SELECT station_id, year, {sql.truncated_means()} FROM summary"""


def station_year_means_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean TMIN and TMAX per station and year."""
    return station_year_means_of(feed_readings(spark, tables_dir), truncate=False)


STATION_YEAR_MEANS_EXACT_SQL = f"""WITH {_YEAR_SUMMARY_CTE}
SELECT station_id, year, {sql.exact_means()} FROM summary"""


def _truncated_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_series_of(station_year_means_of(feed_readings(spark, tables_dir), truncate=True))


def station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's truncated yearly means as one year-ordered list."""
    return _truncated_series(spark, tables_dir)


_YEARLY_CTE = f"""{_YEAR_SUMMARY_CTE},
yearly AS (SELECT station_id, year, {sql.truncated_means()} FROM summary)"""

STATION_SERIES_SQL = f"""WITH {_YEARLY_CTE}
{sql.series_list_select('yearly')}"""


def format_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station means as ``STATION,meanTMIN,meanTMAX`` report lines."""
    return format_means_lines(station_means_of(feed_readings(spark, tables_dir)))


_MEANS_CTE = f"""{sql.FEED_READINGS_CTE},
summary AS (SELECT station_id, {sql.summary_columns()} FROM readings GROUP BY station_id),
means AS (SELECT station_id, {sql.exact_means()} FROM summary)"""

FORMAT_MEANS_SQL = f"""WITH {_MEANS_CTE}
SELECT station_id, {sql.means_line()} AS line FROM means"""


def format_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series report lines; a missing mean in a station's last year prints ``0.0``."""
    return format_series_lines(_truncated_series(spark, tables_dir))


FORMAT_SERIES_SQL = f"""WITH {_YEARLY_CTE}
{sql.series_line_select('yearly', '0.0')}"""


def format_series_consistent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series report lines where a missing mean always prints ``NULL``."""
    return format_series_lines(_truncated_series(spark, tables_dir), last_missing="NULL")


FORMAT_SERIES_CONSISTENT_SQL = f"""WITH {_YEARLY_CTE}
{sql.series_line_select('yearly', 'NULL')}"""


def order_report(spark: SparkSession, tables_dir: str, partitions: int = 1) -> DataFrame:
    """Means report lines in station byte order, in ``partitions`` contiguous ranges."""
    return order_report_layout(format_means_lines(station_means_of(feed_readings(spark, tables_dir))), partitions=partitions)


ORDER_REPORT_SQL = FORMAT_MEANS_SQL


def cluster_sorted(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Readings laid out so each station's rows are together in one partition, by year."""
    return cluster_sorted_layout(feed_readings(spark, tables_dir), partitions=partitions)


CLUSTER_SORTED_SQL = SELECT_ELEMENTS_SQL


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the means report as text to a new folder and read its lines back."""
    folder = run_folder(spark, "means-report")
    report = format_means_lines(station_means_of(feed_readings(spark, tables_dir)))
    write_report_folder(order_report_layout(report), folder)
    return read_report(spark, folder)


WRITE_REPORT_SQL = f"""WITH {_MEANS_CTE}
SELECT {sql.means_line()} AS line FROM means"""


def cluster_ranges(spark: SparkSession, tables_dir: str, partitions: int = 16) -> DataFrame:
    """Readings in station and year order over partitions of even size, with the partition's number as ``part``."""
    readings = feed_readings(spark, tables_dir).select("obs_id", "station_id", "year", "element", "value")
    return cluster_sorted_layout(readings, partitions=partitions, whole_keys=False).withColumn("part", F.spark_partition_id())

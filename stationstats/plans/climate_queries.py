"""Climate questions over the typed observation feed (``daily_obs``).

Every query starts from the feed's TMIN and TMAX readings: rows whose element,
trimmed of U+0000..U+0020, is exactly one of the two, with station id and value
present. ``-9999`` is a value like any other.

Each function takes the session and the folder holding the tables and returns a
DataFrame. Where SQL can state a result, the ``*_SQL`` constant does so for
DuckDB, over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators.breaks import series_breaks as breaks_of
from stationstats.operators.days import frost_spells as spells_of, rolling_means as rolling_means_of
from stationstats.operators.history import reading_history
from stationstats.operators.quantiles import finalize_quantiles, merge_quantiles, summarize_quantiles
from stationstats.plans import sql
from stationstats.sources.feed import read_deliveries, readings_from_feed
from stationstats.sources.storage import replace_table, run_folder

_READINGS_CTE = f"""readings AS (
    SELECT obs_id, {sql.trimmed('station_id')} AS station_id, obs_date, {sql.trimmed('element')} AS element, value, received_at
    FROM daily_obs
    WHERE station_id IS NOT NULL AND value IS NOT NULL AND {sql.trimmed('element')} IN ('TMIN', 'TMAX')
)"""


def _readings(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return readings_from_feed(read_deliveries(spark, f"{tables_dir}/daily_obs.parquet"), extra=extra)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of this run and read back."""
    table = run_folder(df.sparkSession, name)
    replace_table(df, table)
    return df.sparkSession.read.parquet(table)


def feed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every reading's values with the periods in which they were in force, so past reports can be repeated."""
    return _stored(reading_history(_readings(spark, tables_dir, "obs_date", "received_at")), "feed-history")


FEED_HISTORY_SQL = f"""WITH {_READINGS_CTE}, counted AS (
    SELECT station_id, obs_date, element, received_at, arg_max(value, obs_id) AS value
    FROM readings GROUP BY ALL
), changes AS (
    SELECT * FROM counted
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY station_id, obs_date, element ORDER BY received_at)
)
SELECT station_id, obs_date, element, value, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY station_id, obs_date, element ORDER BY received_at) AS valid_to
FROM changes"""


def frost_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's frost days and its longest unbroken run of them, with its dates."""
    return spells_of(_readings(spark, tables_dir, "obs_date"))


FROST_SPELLS_SQL = f"""WITH {_READINGS_CTE}, days AS (
    SELECT station_id, obs_date, min(value) < 0 AS frost FROM readings WHERE element = 'TMIN' GROUP BY ALL
), numbered AS (
    SELECT station_id, obs_date, obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS spell
    FROM days WHERE frost
), spells AS (
    SELECT station_id, count(*) AS days, min(obs_date) AS first, max(obs_date) AS last FROM numbered GROUP BY station_id, spell
), longest AS (
    SELECT station_id, sum(days) OVER (PARTITION BY station_id) AS frost_days, days, first, last FROM spells
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY days DESC, first) = 1
)
SELECT station_id, CAST(coalesce(frost_days, 0) AS BIGINT) AS frost_days, coalesce(days, 0) AS longest_spell, first AS spell_start, last AS spell_end
FROM (SELECT DISTINCT station_id FROM days) LEFT JOIN longest USING (station_id)"""


def monthly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of each station's TMIN and TMAX by calendar month, from stored yearly summaries."""
    readings = _readings(spark, tables_dir, "obs_date").withColumn("month", F.month("obs_date"))
    summaries = _stored(summarize_quantiles(readings, ["station_id", "year", "month", "element"]), "quantile-summaries")
    return finalize_quantiles(merge_quantiles(summaries, ["station_id", "month", "element"]), {"median": 0.5, "p90": 0.9})


def series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of years in which a station's yearly means stay on one level."""
    return breaks_of(_readings(spark, tables_dir))


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMIN and TMAX of each station over the last 30 days, for every day with a reading."""
    return rolling_means_of(_readings(spark, tables_dir, "obs_date"))


ROLLING_MEANS_SQL = f"""WITH {_READINGS_CTE}, daily AS (
    SELECT station_id, obs_date, {sql.summary_columns()} FROM readings GROUP BY station_id, obs_date
), summed AS (
    SELECT station_id, obs_date, {", ".join(f"sum({x}) OVER last_days AS {x}" for x in ("tmin_sum", "tmin_count", "tmax_sum", "tmax_count"))}
    FROM daily WINDOW last_days AS (PARTITION BY station_id ORDER BY obs_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
)
SELECT station_id, obs_date, {sql.exact_means()} FROM summed"""

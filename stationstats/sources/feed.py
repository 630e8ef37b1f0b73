"""The typed observation feed: one row per delivered reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.functions.fields import trim_text
from stationstats.operators.elements import TEMPERATURE_ELEMENTS

FEED_SCHEMA = (
    "obs_id bigint, station_id string, obs_date date, element string, value bigint, "
    "m_flag string, q_flag string, s_flag string, obs_time string, file_year int, received_at timestamp"
)

# The feed as a record of deliveries: arrival times are wall-clock times of the receiving system.
DELIVERIES_SCHEMA = "obs_id bigint, station_id string, obs_date date, element string, value bigint, file_year int, received_at timestamp_ntz"

READINGS_COLUMNS = ("obs_id", "station_id", "year", "element", "value")


def read_daily_obs(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed feed with an explicit schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed feed with arrival times that no session time zone shifts."""
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(path)


def readings_from_feed(
    feed: DataFrame, elements: tuple[str, ...] = TEMPERATURE_ELEMENTS, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Temperature readings of the feed, with station and element normalised.

    Station id and element are trimmed of U+0000..U+0020 with case kept; only
    rows whose element is then exactly one of ``elements`` and whose station id
    and value are present are kept. Repeated deliveries, corrections and the
    ``-9999`` sentinel are ordinary readings. The year is the file year.
    Output: ``obs_id, station_id, year, element, value`` and the columns of ``extra``.
    """
    element = trim_text("element")
    return feed.where(
        F.col("station_id").isNotNull() & F.col("value").isNotNull() & element.isin(*elements)
    ).select(
        "obs_id",
        trim_text("station_id").alias("station_id"),
        F.col("file_year").alias("year"),
        element.alias("element"),
        "value",
        *extra,
    )

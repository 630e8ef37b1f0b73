"""Readings as they were known at any past moment.

The feed corrects itself: a reading may be delivered again with another value.
A history keeps one row for each period in which a value was in force, so a
report can be repeated as it looked on the day it was made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

READING = ("station_id", "obs_date", "element")
HISTORY = (*READING, "value", "valid_from", "valid_to")


def reading_history(deliveries: DataFrame) -> DataFrame:
    """One row per period in which a value was in force: ``station_id, obs_date, element, value, valid_from, valid_to``.

    ``deliveries`` holds those columns with ``received_at`` and ``obs_id``. Each
    delivery replaces the value before it. Of several at the same instant the
    one with the highest ``obs_id`` counts, and one that repeats the value in
    force changes nothing. ``valid_to`` is null while a value is in force.

    All steps look along the same order within a reading, so rows are shuffled
    and sorted once. A reading's own deliveries are few, also at a busy station.
    """
    along = Window.partitionBy(*READING).orderBy("received_at", "obs_id")
    counted = deliveries.withColumn("next", F.lead("received_at").over(along)).where("next is null or next > received_at")
    changes = counted.withColumn("last", F.lag("value").over(along)).where("last is null or last <> value")
    return changes.withColumn("valid_to", F.lead("received_at").over(along)).select(
        *READING, "value", F.col("received_at").alias("valid_from"), "valid_to"
    )


def extend_history(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``history`` with deliveries that all arrived after those it was made from.

    Only the values in force are compared with the new deliveries; periods that
    have ended are carried over as they are, without a shuffle.
    """
    in_force = history.where("valid_to is null").select(*READING, "value", F.col("valid_from").alias("received_at"), F.lit(None).cast("bigint").alias("obs_id"))
    ended = history.where("valid_to is not null").select(*HISTORY)
    return ended.unionByName(reading_history(in_force.unionByName(deliveries.select(*in_force.columns))))


def readings_as_of(history: DataFrame, moment: Column | dt.datetime) -> DataFrame:
    """The readings as they were known at ``moment``: one value per station, date and element."""
    at = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp_ntz")
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(known).select(*READING, "value")

"""Statistics that follow a station from day to day.

Readings are first reduced to one row per station and day, partly before any
shuffle. After that a station has at most as many rows as the calendar has days,
however often it reports, so the windows here never hold more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstats.functions.numbers import exact_mean
from stationstats.operators.aggregates import WIDE, summarize


def frost_spells(readings: DataFrame, below: int = 0) -> DataFrame:
    """Each station's number of frost days and its longest unbroken run of them.

    A frost day is one whose lowest TMIN reading is under ``below``. A day
    without a reading ends a spell; the end of a month or year does not. Of
    equally long spells the earliest counts. Output: ``station_id, frost_days,
    longest_spell, spell_start, spell_end``; a station without frost days has
    zeros and null dates, one without TMIN readings has no row.
    """
    days = readings.where("element = 'TMIN'").groupBy("station_id", "obs_date").agg((F.min("value") < below).alias("frost"))
    along = Window.partitionBy("station_id").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The date less the number of frost days so far stays the same within a spell and grows between spells.
    spell = F.date_sub("obs_date", F.count_if("frost").over(along).cast("int"))
    frost_day = F.when(F.col("frost"), F.col("obs_date"))
    spells = days.withColumn("spell", spell).groupBy("station_id", "spell").agg(
        F.count(frost_day).alias("days"), F.min(frost_day).alias("first"), F.max(frost_day).alias("last")
    )
    longest = F.max_by(F.struct("first", "last"), F.struct("days", -F.unix_date("first")))
    found = spells.groupBy("station_id").agg(F.sum("days").alias("frost_days"), F.max("days").alias("longest_spell"), longest.alias("spell"))
    return found.select(
        "station_id", "frost_days", "longest_spell", F.col("spell.first").alias("spell_start"), F.col("spell.last").alias("spell_end")
    )


def rolling_means(readings: DataFrame, days: int = 30) -> DataFrame:
    """Mean TMIN and TMAX of each station over the last ``days`` calendar days, for every day with a reading.

    Each reading weighs one. Days without readings add nothing and get no row,
    but use up the window. A mean is null when the window has no reading of its
    element. Output: ``station_id, obs_date, mean_tmin, mean_tmax``.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    daily = summarize(readings, ("station_id", "obs_date"), WIDE)
    window = Window.partitionBy("station_id").orderBy(F.unix_date("obs_date")).rangeBetween(1 - days, 0)
    means = (exact_mean(F.sum(f"{x}_sum").over(window), F.sum(f"{x}_count").over(window)).alias(f"mean_{x}") for x in ("tmin", "tmax"))
    return daily.select("station_id", "obs_date", *means)

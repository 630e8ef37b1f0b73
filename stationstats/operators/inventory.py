"""What each station measured, over which period and how completely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstats.functions.fields import field, line_fields, signed_long
from stationstats.operators.elements import TEMPERATURE_ELEMENTS


def _line_date(text: Column) -> Column:
    """``yyyyMMdd`` as a date, or null when it is not one."""
    dashed = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(r"\A[0-9]{8}\z"), dashed.try_cast("date"))


def station_inventory(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per station and element: ``station_id, element, first_date, last_date, days, longest_gap``.

    ``days`` counts different dates, and ``longest_gap`` is the largest number of
    consecutive days without a line between the first date and the last. Dates
    come from the lines, never from file names. Lines with under three fields or
    without a valid date are skipped, and so are TMIN and TMAX lines whose value
    is not a 64-bit integer; other elements count whatever their value.

    Lines are first reduced to one row per station, element and day, so the
    window over a station's dates is never longer than the calendar.
    """
    # As in the parser, the one-element explode makes the filters read fields that are already split.
    split = lines.select(F.explode(F.array(line_fields(line_col, 5))).alias("fields"))
    fields, element = F.col("fields"), field(F.col("fields"), 2)
    read = (F.size(fields) >= 3) & (~element.isin(*TEMPERATURE_ELEMENTS) | signed_long(field(fields, 3)).isNotNull())
    texts = split.where(read).select(field(fields, 0).alias("station_id"), element.alias("element"), field(fields, 1).alias("day"))
    # A date has one spelling, so repeated days can go before the text becomes a date.
    days = texts.distinct().select("station_id", "element", _line_date(F.col("day")).alias("date")).where("date is not null")
    before = F.lag("date").over(Window.partitionBy("station_id", "element").orderBy("date"))
    return days.withColumn("gap", F.datediff("date", before) - 1).groupBy("station_id", "element").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )

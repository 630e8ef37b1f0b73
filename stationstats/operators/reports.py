"""Report lines in the text form of the classic station jobs.

Both formatters return ``station_id, line`` so the report can still be ordered
on the real key before it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.functions.numbers import java_double_text


def format_means(means: DataFrame, key: str = "station_id") -> DataFrame:
    """``STATION,meanTMIN,meanTMAX`` with Java's double text; a missing mean is ``NaN``."""
    line = F.concat(
        F.col(key),
        F.lit(","),
        java_double_text(F.col("mean_tmin"), "NaN"),
        F.lit(","),
        java_double_text(F.col("mean_tmax"), "NaN"),
    )
    return means.select(key, line.alias("line"))


def format_series(series: DataFrame, key: str = "station_id", last_missing: str = "0.0") -> DataFrame:
    """``STATION,[(year,TMIN,TMAX),(year,TMIN,TMAX)]`` without spaces.

    A missing yearly mean prints ``NULL``, except in the station's last year,
    where the classic series job prints ``0.0``; pass ``last_missing="NULL"``
    for the consistent form.
    """
    last = F.size(F.col("series")) - 1

    def entry(item: Column, position: Column) -> Column:
        missing = F.when(position == last, F.lit(last_missing)).otherwise(F.lit("NULL"))
        return F.concat(
            F.lit("("),
            item["year"].cast("string"),
            F.lit(","),
            F.coalesce(item["mean_tmin"].cast("string"), missing),
            F.lit(","),
            F.coalesce(item["mean_tmax"].cast("string"), missing),
            F.lit(")"),
        )

    line = F.concat(F.col(key), F.lit(",["), F.array_join(F.transform("series", entry), ","), F.lit("]"))
    return series.select(key, line.alias("line"))

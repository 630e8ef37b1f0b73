"""Years in which a station's yearly means jump to a new level.

A station that moves or gets a new instrument goes on at another level. A series
of yearly means is split into stretches so that the squared differences from each
stretch's own level, plus a fixed price per stretch, are as small as possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.operators.aggregates import station_year_means

PRICE = 2000  # squared tenths of a degree, summed over the years of a stretch


def split_levels(values: list[int], price: float = PRICE) -> list[tuple[int, int]]:
    """The cheapest split of ``values`` into stretches, as ``(first, end)`` positions.

    Of equally cheap splits the one with the fewest stretches wins, then the one
    whose first differing stretch ends earlier. Costs are exact fractions, so
    equal ones are seen as equal. The work grows with the square of the length.
    """
    price = Fraction(price)
    best: list[tuple[Fraction, int, int]] = [(Fraction(0), 0, 0)] * (len(values) + 1)  # cost, stretches, end of the first one
    for first in range(len(values) - 1, -1, -1):
        total = squares = 0
        options = []
        for end in range(first + 1, len(values) + 1):
            total += values[end - 1]
            squares += values[end - 1] ** 2
            cost, stretches, _ = best[end]
            options.append((cost + price + squares - Fraction(total * total, end - first), stretches + 1, end))
        best[first] = min(options)
    out, at = [], 0
    while at < len(values):
        out.append((at, best[at][2]))
        at = best[at][2]
    return out


def series_breaks(readings: DataFrame, price: float = PRICE) -> DataFrame:
    """One row per stretch: ``station_id, element, from_year, to_year, years, level``.

    The series are each station's yearly mean TMIN and TMAX, truncated toward
    zero. Missing years are not filled and end no stretch. ``level`` is the mean
    of the stretch's yearly means. A series has one value a year, so each is
    short, and the split of different series runs in parallel.
    """
    means = station_year_means(readings)
    both = F.array(*(F.struct(F.lit(x.upper()).alias("element"), F.col(f"mean_{x}").alias("mean")) for x in ("tmin", "tmax")))
    yearly = means.select("station_id", "year", F.inline(both)).where("mean is not null")
    series = yearly.groupBy("station_id", "element").agg(F.sort_array(F.collect_list(F.struct("year", F.col("mean").cast("bigint").alias("mean")))).alias("series"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for station, element, points in zip(*(column.to_pylist() for column in batch.columns)):
                values = [p["mean"] for p in points]
                for first, end in split_levels(values, price):
                    level = sum(values[first:end]) / (end - first)
                    rows.append((station, element, points[first]["year"], points[end - 1]["year"], end - first, level))
            columns = list(zip(*rows)) or [()] * len(_STRETCH)
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, _STRETCH)], schema=_STRETCH)

    return series.mapInArrow(stretches, "station_id string, element string, from_year int, to_year int, years bigint, level double")


_STRETCH = pa.schema([
    ("station_id", pa.string()), ("element", pa.string()), ("from_year", pa.int32()),
    ("to_year", pa.int32()), ("years", pa.int64()), ("level", pa.float64()),
])

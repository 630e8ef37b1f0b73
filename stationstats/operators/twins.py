"""Stations that report under two ids, found by the readings they share.

A station's prints are its different combinations of date, element and value.
Two stations that have most prints in common also share many of their rarest
ones. So only stations that meet often in rare prints are compared, and prints
that half the world shares on a mild day bring nobody together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstats.sources.storage import run_folder

PRINT = ("obs_date", "element", "value")
_SHARES = 16  # steps into which prints of about the same rarity are dealt
_SLACK = 1e-6  # for rounding in products with the least similarity


def placed_prints(readings: DataFrame) -> DataFrame:
    """``station_id, print, stations, step``: each station's prints by number, how many stations have them, and their place.

    Steps start with the rarest prints. The table is stored, because a search reads it several times.
    """
    spark = readings.sparkSession
    # All readings of a print go to one task, which drops repeated ones, counts the stations and numbers the print.
    whole = readings.where(" and ".join(f"{x} is not null" for x in PRINT))
    prints = whole.select("station_id", *PRINT).repartition(*PRINT).distinct()
    same = Window.partitionBy(*PRINT)
    numbered = prints.withColumn("row", F.monotonically_increasing_id()).select(
        "station_id", F.min("row").over(same).alias("print"), F.count("*").over(same).alias("stations")
    )
    step = F.floor(F.log2("stations")) * _SHARES + F.pmod(F.xxhash64("print"), F.lit(_SHARES))
    # As a file of columns the table takes a fraction of a checkpoint's room.
    folder = run_folder(spark, "station-prints")
    numbered.withColumn("step", step.cast("int")).write.parquet(folder)
    return spark.read.parquet(folder)


def close_pairs(placed: DataFrame, min_shared: int, min_similarity: float) -> DataFrame:
    """Pairs of stations that may be similar enough: ``station_a, station_b, size_a, size_b, met, last``.

    ``met`` is the number of prints that the two share up to the step ``last``.
    No pair is lost. Each station is searched up to a step of its own, behind
    which it has fewer prints than a partner must share. What two stations
    share up to the earlier of their steps, and what one of them has behind
    it, bound what they can share at all.
    """
    # A station has a few hundred steps at most, however many prints it has.
    station = Window.partitionBy("station_id")
    need = F.greatest(F.lit(min_shared), F.ceil(F.col("size") * min_similarity - _SLACK))
    sought = F.ceil(need / 8)  # the more prints a pair must share up to the last step, the fewer strangers do
    steps = placed.groupBy("station_id", "step").agg(F.count("*").alias("n")).select(
        "station_id", "step", F.sum("n").over(station).alias("size"), F.sum("n").over(station.orderBy("step")).alias("upto"), "n"
    )
    searched = steps.where((F.col("size") >= min_shared) & (F.col("upto") - F.col("n") < F.col("size") - need + sought))
    searched = searched.groupBy("station_id", "size").agg(
        F.max("step").alias("last"), (F.col("size") - F.max("upto")).alias("behind")
    ).checkpoint()  # one row per station

    rare = placed.where("stations > 1").join(F.broadcast(searched), "station_id").where("step <= last")
    rare = rare.select("print", "station_id", "size")
    left, right = (rare.withColumnsRenamed({"station_id": f"station_{x}", "size": f"size_{x}"}) for x in "ab")
    alike = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * min_similarity - _SLACK
    met = left.join(right, "print").where((F.col("station_a") < F.col("station_b")) & alike)
    pairs = met.groupBy("station_a", "station_b", "size_a", "size_b").agg(F.count("*").alias("met"))
    for x in "ab":
        end = searched.select(F.col("station_id").alias(f"station_{x}"), F.struct("last", "behind").alias(f"end_{x}"))
        pairs = pairs.join(F.broadcast(end), f"station_{x}")
    enough = F.greatest(F.lit(min_shared), (F.col("size_a") + F.col("size_b")) * (min_similarity / (1 + min_similarity)) - _SLACK)
    pairs = pairs.withColumn("end", F.least("end_a", "end_b")).where(F.col("met") + F.col("end.behind") >= enough)
    return pairs.select("station_a", "station_b", "size_a", "size_b", "met", F.col("end.last").alias("last"))


def duplicate_stations(readings: DataFrame, min_shared: int = 5, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of stations that share at least ``min_shared`` prints and ``min_similarity`` of all prints of the two.

    Output: ``station_a, station_b, shared, similarity``, one row per pair, with
    the smaller id first. Repeated readings add nothing, and readings without a
    date are left out.
    """
    if min_shared < 1 or not 0 < min_similarity <= 1:
        raise ValueError("min_shared must be at least 1, and min_similarity over 0 and at most 1")
    placed = placed_prints(readings)
    pairs = close_pairs(placed, min_shared, min_similarity).checkpoint()
    shared = placed.where("stations > 1")
    rest = pairs.select("station_a", "station_b", "last").join(shared.withColumnRenamed("station_id", "station_a"), "station_a")
    rest = rest.where("step > last").select("station_a", "station_b", "print").join(
        shared.select(F.col("station_id").alias("station_b"), "print"), ["station_b", "print"]
    )
    rest = rest.groupBy("station_a", "station_b").agg(F.count("*").alias("more"))
    found = pairs.join(rest, ["station_a", "station_b"], "left").withColumn("shared", F.col("met") + F.coalesce("more", F.lit(0)))
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return found.select("station_a", "station_b", "shared", similarity.alias("similarity")).where(
        (F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity)
    )

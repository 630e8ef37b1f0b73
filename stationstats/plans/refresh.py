"""Summaries that follow the yearly files as they are added, changed or withdrawn.

Yearly files are published again and again, most of them unchanged. The table
here keeps the share of each file apart and, beside it, a ledger of the files it
was made from, each with a fingerprint. A refresh compares fingerprints and parses
only files that differ. Ledger and shares are replaced together, so a run that
stops leaves both as they were.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import STATION, SUMMARY_MEASURES, merge_summaries, parse_observations, summarize, with_file_year
from stationstats.sources.lines import read_line_files
from stationstats.sources.storage import current_version, publish

SHARE = ("path", "year", "station_id")
_SHARES = f"path string, year int, station_id string, {', '.join(f'{x} bigint' for x in SUMMARY_MEASURES)}, run int"
_LEDGER = "path string, fingerprint string, run int"


def line_fingerprints(lines: DataFrame) -> DataFrame:
    """``path, fingerprint`` of each file in a table of ``path, line_no, line``, by content whatever the order of rows."""
    marks = F.xxhash64("line_no", "line"), F.xxhash64("line", "line_no")
    parts = F.count("*").cast("string"), *(F.hex(F.bit_xor(mark)) for mark in marks)
    return lines.groupBy("path").agg(F.concat_ws("-", *parts).alias("fingerprint"))


def file_fingerprints(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path, fingerprint`` of files on disk, by size and time of change; no file is opened."""
    listed = spark.read.format("binaryFile").load([paths] if isinstance(paths, str) else list(paths))
    mark = F.concat_ws("-", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    return listed.select(F.col("_metadata.file_path").alias("path"), mark.alias("fingerprint"))


def _part(spark: SparkSession, table: str, name: str, schema: str) -> DataFrame:
    version = current_version(spark, table)
    return spark.read.schema(schema).parquet(f"{version}/{name}") if version else spark.createDataFrame([], schema)


def file_summaries(spark: SparkSession, table: str) -> DataFrame:
    """One row per file and station: ``path, year, station_id``, sums and counts, and the ``run`` that parsed the file."""
    return _part(spark, table, "shares", _SHARES)


def file_ledger(spark: SparkSession, table: str) -> DataFrame:
    """``path, fingerprint, run`` of every file behind the table, also of those without readings."""
    return _part(spark, table, "files", _LEDGER)


def station_totals(spark: SparkSession, table: str, keys: Sequence[str] = STATION) -> DataFrame:
    """The shares of all files added up, as one pass over the files would give them."""
    return merge_summaries(file_summaries(spark, table), keys=keys)


def refresh_summaries(files: DataFrame, lines_of: Callable[[DataFrame], DataFrame], table: str, run: int) -> bool:
    """Bring the table in line with ``files``: ``path, fingerprint`` of every file there is now.

    ``lines_of`` gets the files to parse, as a table with ``path``, and returns
    their ``path, line`` rows. A changed file's old share goes as a whole, and so
    does that of a file that is no longer there. Malformed lines are skipped.
    Returns False, and leaves the table alone, when no file differs.
    """
    spark = files.sparkSession
    files = files.select("path", "fingerprint").persist()
    try:
        known = file_ledger(spark, table)
        same = known.join(files, ["path", "fingerprint"], "left_semi")
        changed = files.join(known, ["path", "fingerprint"], "left_anti")
        exists = current_version(spark, table) is not None
        any_changed = not changed.isEmpty()
        if exists and not any_changed and same.count() == known.count():
            return False
        shares = file_summaries(spark, table).join(same.select("path"), "path", "left_semi")
        if any_changed:
            readings = parse_observations(with_file_year(lines_of(changed.select("path"))), "skip_values", keep=["path"])
            shares = shares.unionByName(summarize(readings, SHARE).withColumn("run", F.lit(run)))

        def write(staging: str) -> None:
            same.select("path", "fingerprint", "run").union(changed.withColumn("run", F.lit(run))).write.parquet(f"{staging}/files")
            shares.write.parquet(f"{staging}/shares")

        publish(spark, table, write, mode="overwrite")
        return True
    finally:
        files.unpersist()


def refresh_from_table(lines: DataFrame, table: str, run: int) -> bool:
    """Refresh from a table of landed lines (``path, line_no, line``): every line is fingerprinted, only changed files are parsed."""
    return refresh_summaries(line_fingerprints(lines), lambda changed: lines.join(changed, "path", "left_semi").select("path", "line"), table, run)


def refresh_from_files(spark: SparkSession, paths: str | Sequence[str], table: str, run: int) -> bool:
    """Refresh from yearly files on disk; unchanged files are not even opened."""

    def lines_of(changed: DataFrame) -> DataFrame:
        return read_line_files(spark, [row.path for row in changed.collect()])

    return refresh_summaries(file_fingerprints(spark, paths), lines_of, table, run)

"""Raw observation lines, from yearly text files or from a table of lines.

Both forms give one row per physical line with at least ``path`` and ``line``.
The table form (``line_id, path, line_no, line, landed_at``) is what a file
scan yields once it has been landed as Parquet; the text form reads the files
themselves and takes ``path`` from the file metadata.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.functions.paths import base_name, file_year
from stationstats.operators.parse import parse_observations, with_file_year

LINES_TABLE_SCHEMA = "line_id bigint, path string, line_no bigint, line string, landed_at timestamp"

def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of landed lines with an explicit schema."""
    return spark.read.schema(LINES_TABLE_SCHEMA).parquet(path)


def read_line_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files into ``path, line`` rows.

    ``paths`` may name files, directories or globs, on any Hadoop file system;
    gzip files are decompressed. A path listed twice is read twice, as the
    input is a bag. A path that does not exist fails with ``PATH_NOT_FOUND``.
    The path is taken from the scan's file metadata before anything else can
    disturb it.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no input paths given")
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def year_file_paths(root: str, years: Iterable[int], pattern: str = "{year}.csv{{,.gz}}") -> list[str]:
    """One path (or glob) per requested year under ``root``.

    The default pattern accepts ``YEAR.csv`` or ``YEAR.csv.gz`` and never a
    ``-late`` file. ``root`` may itself be a glob such as ``by_year/*``.
    """
    root = root.rstrip("/")
    return [f"{root}/{pattern.format(year=year)}" for year in years]


def read_year_files(
    spark: SparkSession, root: str, years: Iterable[int], pattern: str = "{year}.csv{{,.gz}}"
) -> DataFrame:
    """Read only the named years' files, tagging each line with its file year.

    A requested year with no matching file fails with ``PATH_NOT_FOUND`` when
    the scan is planned, before any line is read.
    """
    lines = read_line_files(spark, year_file_paths(root, years, pattern))
    return lines.withColumn("year", file_year("path"))


def lines_of_years(
    lines: DataFrame,
    years: Iterable[int],
    path_col: str = "path",
    include_late: bool = False,
    require_all: bool = True,
) -> DataFrame:
    """Keep the lines of the yearly files of the given years, with ``year`` added.

    By default only main files count (``YEAR.csv`` and ``YEAR.csv.gz``) and a
    requested year without one fails with ``PATH_NOT_FOUND``, as
    :func:`read_year_files` does for files on disk. ``include_late=True``
    counts every file whose name starts with the year (``YEAR-late.csv`` too);
    ``require_all=False`` accepts years without files.

    Files are chosen by the end of their path (or, with late files, by the year
    after its last slash), a filter the Parquet reader applies to row groups.
    The check for missing years reads only the path column and brings one row
    per year to the driver.
    """
    wanted = sorted({int(year) for year in years})
    if not wanted:
        raise ValueError("no years requested")
    path = F.col(path_col)
    if include_late:
        chosen = _any(path.contains(f"/{year:04d}") | path.startswith(f"{year:04d}") for year in wanted)
        chosen &= file_year(path_col).isin(wanted)
    else:
        names = [f"{year:04d}{suffix}" for year in wanted for suffix in (".csv", ".csv.gz")]
        chosen = _any(path.endswith(f"/{name}") | (path == name) for name in names)
    selected = lines.where(chosen).withColumn("year", F.substring(base_name(path_col), 1, 4).cast("int"))
    if require_all:
        present = {row[0] for row in selected.select("year").distinct().collect()}
        missing = [year for year in wanted if year not in present]
        if missing:
            raise FileNotFoundError(f"[PATH_NOT_FOUND] no yearly file for year(s) {missing}")
    return selected


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions)


def read_observations(
    spark: SparkSession, paths: str | Sequence[str], file_year: bool = False, on_malformed: str = "fail"
) -> DataFrame:
    """Typed ``station_id, [year,] element, value`` rows of observation files.

    Reads the files like :func:`read_line_files` and parses them with
    :func:`~stationstats.operators.parse_observations`; with ``file_year`` the
    year of each row is taken from its file's name.
    """
    lines = read_line_files(spark, paths)
    if file_year:
        lines = with_file_year(lines)
    return parse_observations(lines, on_malformed)


def read_years(
    spark: SparkSession,
    root: str,
    years: Iterable[int],
    pattern: str = "{year}.csv{{,.gz}}",
    on_malformed: str = "fail",
) -> DataFrame:
    """Typed rows, with the file year, of the named years' files under ``root``.

    A requested year without a file fails with ``PATH_NOT_FOUND``.
    """
    return parse_observations(read_year_files(spark, root, years, pattern), on_malformed)

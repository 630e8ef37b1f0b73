"""End-to-end jobs: observation lines in, a sorted text report or a table out.

Each job is a single declarative Spark plan. For the means job it is::

    scan -> parse -> partial conditional sum/count -> exchange(station)
         -> final sum/count -> drop stations without readings -> divide -> format
         -> range exchange -> sort -> text

and the series job adds a second, much smaller aggregation from station-years
to stations. Partial aggregation happens inside every scan task, so the
exchanges carry summaries, never raw readings.

The file-based entry points take text paths (files, directories, globs, gzip)
and an output folder; the ``*_from_lines`` variants take any DataFrame of
lines, such as a landed table of lines.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.operators import (
    STATION_YEAR,
    format_means,
    format_series,
    malformed_lines,
    merge_summaries,
    order_report,
    parse_observations,
    parsed_for_aggregation,
    select_elements,
    spread_elements,
    station_means,
    station_series,
    station_year_means,
    summarize,
    with_file_year,
)
from stationstats.sources.lines import lines_of_years, read_line_files, read_year_files
from stationstats.sources.storage import applied_markers, current_version, replace_table
from stationstats.sources.summaries import distinct_summaries
from stationstats.sources.text_report import write_report


def temperature_readings(lines: DataFrame, on_malformed: str = "drop", file_years: bool = False) -> DataFrame:
    """Typed TMIN/TMAX readings of some lines, one row each, optionally with the file year."""
    if file_years and "year" not in lines.columns:
        lines = with_file_year(lines)
    return select_elements(parse_observations(lines, on_malformed))


def observations_to_aggregate(lines: DataFrame, on_malformed: str = "drop", file_years: bool = False) -> DataFrame:
    """Parsed lines ready for :func:`~stationstats.operators.summarize`, without a row filter.

    Lenient parsing leaves malformed lines in place with no temperature
    value, which the conditional sums and counts pass over; strict parsing
    fails on them as the aggregate reads each row.
    """
    if file_years and "year" not in lines.columns:
        lines = with_file_year(lines)
    return parsed_for_aggregation(lines, on_malformed)


def means_report_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Station means report rows (``station_id, line``) from raw lines."""
    return format_means(station_means(observations_to_aggregate(lines, on_malformed)))


def series_report_lines(lines: DataFrame, on_malformed: str = "fail", last_missing: str = "0.0") -> DataFrame:
    """Station series report rows (``station_id, line``) from raw lines; year from file names."""
    yearly = station_year_means(observations_to_aggregate(lines, on_malformed, file_years=True), truncate=True)
    return format_series(station_series(yearly), last_missing=last_missing)


def publish_report(report: DataFrame, output: str, partitions: int | None = None) -> None:
    """Write report rows ordered by station to a new folder, all or nothing.

    The part files, read in name order, are the sorted report. Their number
    follows the size of the report unless ``partitions`` sets it.
    """
    write_report(order_report(report, partitions=partitions), output)


def means_report_from_lines(
    lines: DataFrame, output: str, on_malformed: str = "fail", partitions: int | None = None
) -> None:
    """Station means job over a DataFrame of lines."""
    publish_report(means_report_lines(lines, on_malformed), output, partitions)


def series_report_from_lines(
    lines: DataFrame, output: str, on_malformed: str = "fail", partitions: int | None = None, last_missing: str = "0.0"
) -> None:
    """Station series job over a DataFrame of lines."""
    publish_report(series_report_lines(lines, on_malformed, last_missing), output, partitions)


def means_report(
    spark: SparkSession, inputs: Sequence[str], output: str, on_malformed: str = "fail", partitions: int | None = None
) -> None:
    """Station means job: observation files to a sorted report folder.

    With the default ``on_malformed="fail"`` a malformed line fails the job;
    ``"drop"`` skips such lines. An existing ``output`` is refused. A job that
    fails writes nothing.
    """
    means_report_from_lines(read_line_files(spark, inputs), output, on_malformed, partitions)


def series_report(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    on_malformed: str = "fail",
    partitions: int | None = None,
    last_missing: str = "0.0",
) -> None:
    """Station series job: yearly observation files to a sorted report folder."""
    series_report_from_lines(read_line_files(spark, inputs), output, on_malformed, partitions, last_missing)


def means_report_years(
    spark: SparkSession, root: str, years: Iterable[int], output: str, on_malformed: str = "fail", partitions: int | None = None
) -> None:
    """Station means job over the named years' files under ``root``; a missing year fails."""
    means_report_from_lines(read_year_files(spark, root, years), output, on_malformed, partitions)


def series_report_years(
    spark: SparkSession, root: str, years: Iterable[int], output: str, on_malformed: str = "fail", partitions: int | None = None
) -> None:
    """Station series job over the named years' files under ``root``; a missing year fails."""
    series_report_from_lines(read_year_files(spark, root, years), output, on_malformed, partitions)


def station_year_summaries(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Sum and count of TMIN and TMAX per station and file year, from raw lines."""
    return summarize(observations_to_aggregate(lines, on_malformed, file_years=True), STATION_YEAR)


def summary_table_job(lines: DataFrame, table: str, on_malformed: str = "drop") -> str | None:
    """Write the station-year summary table of some lines to ``table``.

    The table is replaced only when the whole run has completed; the previous
    version, if any, is kept beside it and its location returned.
    """
    return replace_table(station_year_summaries(lines, on_malformed), table)


def stage_observations(lines: DataFrame, table: str) -> str | None:
    """Write the typed temperature readings of some lines, with file year, to ``table``.

    Malformed lines are skipped. Columns: ``line_id, station_id, year, element,
    value`` (``line_id`` only when the lines carry one). The table is laid out
    in one folder per year, so a later read of some years lists and scans only
    theirs. There is no shuffle before the write: each scan task writes at most
    one file per year it saw, rather than one task writing a whole year.
    """
    readings = temperature_readings(lines, "drop", file_years=True)
    return replace_table(readings, table, partition_by=["year"])


def quarantine_malformed(lines: DataFrame, table: str) -> str | None:
    """Write the lines strict parsing rejects to a quarantine table."""
    return replace_table(malformed_lines(lines), table)


def upsert_summaries(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored station-year summaries plus a new batch of readings, merged by addition."""
    return merge_summaries(distinct_summaries(stored), spread_elements(readings), keys=STATION_YEAR)


def summary_upsert_job(
    stored: DataFrame, readings: DataFrame, table: str, batch_id: str | None = None
) -> str | None:
    """Replace the summary table at ``table`` with stored plus new totals.

    The new version replaces the table only once it is complete, so a run that
    stops early leaves the stored table as it was and a rerun adds the batch
    exactly once. ``table`` may be the stored table's own folder.

    With a ``batch_id``, the table also records the batches it holds (as
    markers that are replaced together with the data): running the same batch
    again after it was applied changes nothing and returns ``None``. A table
    that exists already needs one, since a rerun could not tell otherwise
    whether its readings are in it. Read ``stored`` with
    :func:`~stationstats.sources.storage.read_table`, which also finds the table
    after a stop in the middle of its replacement.
    """
    spark = stored.sparkSession
    if batch_id is None and current_version(spark, table) is not None:
        raise ValueError(f"adding to the existing table {table} needs a batch_id")
    applied = applied_markers(spark, table) if batch_id is not None else []
    if batch_id is not None and batch_id in applied:
        return None
    markers = [*applied, batch_id] if batch_id is not None else None
    return replace_table(upsert_summaries(stored, readings), table, markers=markers)


def replace_years_job(stored: DataFrame, lines: DataFrame, years: Iterable[int], table: str) -> str | None:
    """Replace the summary table at ``table`` by ``stored`` with the named years taken from their files in ``lines``.

    Late files count. Nothing stored for a named year remains, even for
    stations that its files lack; other years stay as they are. A named year
    without a file fails before anything is written, and running the job again
    on its own result changes nothing. ``table`` may be the stored table's own
    folder; its previous version is kept beside it and returned.
    """
    years = list(years)
    republished = lines_of_years(lines, years, include_late=True)
    fresh = station_year_summaries(republished.select("path", "line"), "drop")
    kept = distinct_summaries(stored).where(~F.col("year").isin(years))
    return replace_table(merge_summaries(kept, fresh, keys=STATION_YEAR), table)


def _parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="stationstats",
        description="Station means or series report from yearly observation files.",
    )
    parser.add_argument("job", choices=("means", "series"))
    parser.add_argument("--lenient", action="store_true", help="skip malformed lines instead of failing")
    parser.add_argument("--partitions", type=int, help="number of sorted output files (default: by the size of the report)")
    parser.add_argument(
        "--years",
        help="FIRST:LAST; read only YEAR.csv or YEAR.csv.gz for these years under the input folder, "
        "failing if a year has none",
    )
    parser.add_argument("paths", nargs="*", help="<in> [<in>...] <out>")
    args = parser.parse_intermixed_args(list(argv))
    if len(args.paths) < 2:
        parser.error("usage: stationstats {means,series} [--lenient] [--years FIRST:LAST] <in> [<in>...] <out>")
    if args.years:
        first, _, last = args.years.partition(":")
        if not (first.isdigit() and (last or first).isdigit()) or len(args.paths) != 2:
            parser.error("--years takes FIRST:LAST and exactly one input folder")
        args.years = range(int(first), int(last or first) + 1)
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command line: ``stationstats means|series [--lenient] [--years FIRST:LAST] <in> [<in>...] <out>``.

    Fewer than two paths is a usage error (exit status 2). With ``--years``
    the single input is a folder (or glob) holding the yearly files.
    """
    args = _parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"stationstats-{args.job}").getOrCreate()
    *inputs, output = args.paths
    on_malformed = "drop" if args.lenient else "fail"
    if args.years:
        job = means_report_years if args.job == "means" else series_report_years
        job(spark, inputs[0], args.years, output, on_malformed=on_malformed, partitions=args.partitions)
    else:
        job = means_report if args.job == "means" else series_report
        job(spark, inputs, output, on_malformed=on_malformed, partitions=args.partitions)
    return 0

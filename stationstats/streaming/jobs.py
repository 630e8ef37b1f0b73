"""Streaming jobs that keep station summaries, means and reports current.

Every job is a stateful streaming aggregation of sums and counts, keyed by
station or by station and year. The summary jobs run in update mode: each
micro-batch emits only the keys it changed, with their new running totals, and
those rows are upserted into an :class:`~stationstats.streaming.upsert.UpsertLog`.
The report jobs need every station each time, so they run in complete mode and
render the whole report from the totals the state store hands over. There is
no watermark, because a late reading still counts whenever it arrives; the
state holds one small row per key, never the readings themselves.

Progress, the set of files read and the aggregation state live in the
checkpoint folder, so a stopped job resumes where it stopped without losing or
double-counting rows. ``available_now=True`` processes what has landed and
stops; otherwise the job keeps running with ``processing_time`` triggers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationstats.operators import (
    STATION,
    STATION_YEAR,
    SUMMARY_MEASURES,
    finalize_means,
    format_means,
    format_series,
    order_report,
    station_series,
    summarize,
)
from stationstats.plans.jobs import observations_to_aggregate
from stationstats.sources.feed import readings_from_feed
from stationstats.sources.storage import is_finished, list_folder_names
from stationstats.streaming.sources import stream_daily_obs, stream_lines
from stationstats.streaming.upsert import UpsertLog

REPORT_BATCH = "batch"


def _summary_schema(keys: Sequence[str]) -> str:
    types = {"station_id": "string", "year": "int"}
    return ", ".join([*(f"{k} {types[k]}" for k in keys), *(f"{m} bigint" for m in SUMMARY_MEASURES)])


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_batches(
    totals: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    processing_time: str,
    output_mode: str = "update",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query; ``state_partitions`` sets its number of state partitions.

    Spark fixes a streaming query's shuffle partitions, and with them its state
    partitions, when the checkpoint is first used, from the session setting at
    start; restarts keep the checkpoint's number. The setting is applied only
    while the query starts, so other work in the session is not affected.
    """
    writer = totals.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    if not state_partitions:
        return writer.start()
    spark = totals.sparkSession
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def station_means_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-station TMIN/TMAX sums and counts of the typed feed in ``sink``.

    Read the current means with :func:`current_station_means`.
    """
    readings = readings_from_feed(stream_daily_obs(spark, source, max_files_per_trigger))
    log = UpsertLog(sink, STATION)
    totals = summarize(readings, STATION)
    return start_batches(totals, log.write_batch, checkpoint, available_now, processing_time, "update", state_partitions)


def current_station_means(spark: SparkSession, sink: str) -> DataFrame:
    """``station_id, mean_tmin, mean_tmax`` from the stream's current totals."""
    return finalize_means(UpsertLog(sink, STATION).current(spark, _summary_schema(STATION)), STATION)


def year_summaries_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the station-year sum-and-count table of the typed feed in ``sink``.

    Only changed station-years are written per micro-batch; a late reading
    updates its own station and year whenever it arrives.
    """
    readings = readings_from_feed(stream_daily_obs(spark, source, max_files_per_trigger))
    log = UpsertLog(sink, STATION_YEAR)
    totals = summarize(readings, STATION_YEAR)
    return start_batches(totals, log.write_batch, checkpoint, available_now, processing_time, "update", state_partitions)


def current_year_summaries(spark: SparkSession, sink: str) -> DataFrame:
    """The station-year summary table as the stream has left it."""
    return UpsertLog(sink, STATION_YEAR).current(spark, _summary_schema(STATION_YEAR))


def summary_table_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    source_format: str = "parquet",
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the station-year summary table of landing observation files in ``sink``.

    The streaming form of the summary table job: malformed lines are skipped,
    the year comes from the file name, and only the station-years a new file
    changed are upserted. Read the table with :func:`current_year_summaries`.
    """
    lines = stream_lines(spark, source, source_format, max_files_per_trigger)
    totals = summarize(observations_to_aggregate(lines, "drop", file_years=True), STATION_YEAR)
    log = UpsertLog(sink, STATION_YEAR)
    return start_batches(totals, log.write_batch, checkpoint, available_now, processing_time, "update", state_partitions)


def _report_writer(reports: str, render: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def on_batch(totals: DataFrame, batch_id: int) -> None:
        totals.persist()  # ranges are laid out from a sample, so the totals are read twice
        try:
            report = order_report(render(totals), partitions=None)
            report.select("line").write.mode("overwrite").text(f"{reports}/{REPORT_BATCH}={int(batch_id)}")
        finally:
            totals.unpersist()

    return on_batch


def _render_means(summary: DataFrame) -> DataFrame:
    return format_means(finalize_means(summary, STATION))


def _render_series(summary: DataFrame) -> DataFrame:
    return format_series(station_series(finalize_means(summary, STATION_YEAR, truncate=True)))


def means_report_stream(
    spark: SparkSession,
    source: str,
    reports: str,
    checkpoint: str,
    source_format: str = "parquet",
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Station means report kept current as observation files land.

    Malformed lines are skipped. The aggregation runs in complete mode: every
    micro-batch hands over the full per-station totals from the state store
    (one row per station), which are rendered, sorted by station, into
    ``reports/batch=<id>``; :func:`latest_report` reads the newest. A replayed
    batch overwrites its own folder.
    """
    lines = stream_lines(spark, source, source_format, max_files_per_trigger)
    totals = summarize(observations_to_aggregate(lines, "drop"), STATION)
    on_batch = _report_writer(reports, _render_means)
    return start_batches(totals, on_batch, checkpoint, available_now, processing_time, "complete", state_partitions)


def series_report_stream(
    spark: SparkSession,
    source: str,
    reports: str,
    checkpoint: str,
    source_format: str = "parquet",
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Station series report kept current as yearly files land; year from the file name.

    Complete mode as in :func:`means_report_stream`, with station-year totals.
    """
    lines = stream_lines(spark, source, source_format, max_files_per_trigger)
    totals = summarize(observations_to_aggregate(lines, "drop", file_years=True), STATION_YEAR)
    on_batch = _report_writer(reports, _render_series)
    return start_batches(totals, on_batch, checkpoint, available_now, processing_time, "complete", state_partitions)


def latest_report(spark: SparkSession, reports: str) -> DataFrame:
    """``station_id, line`` rows of the newest report a streaming job has written.

    The newest finished ``batch=<id>`` folder is found by name and only that folder
    is read, so a report that is being written is passed over, however many reports the stream has written before it.
    """
    batches = []
    for name in list_folder_names(spark, reports):
        prefix, _, number = name.partition("=")
        if prefix == REPORT_BATCH and number.isdigit():
            batches.append(int(number))
    folders = (f"{reports}/{REPORT_BATCH}={batch}" for batch in sorted(batches, reverse=True))
    finished = next((folder for folder in folders if is_finished(spark, folder)), None)
    if finished is None:
        return spark.createDataFrame([], "station_id string, line string")
    newest = spark.read.text(finished)
    return newest.select(F.substring_index("value", ",", 1).alias("station_id"), F.col("value").alias("line"))

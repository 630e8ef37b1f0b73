"""Structured Streaming jobs over landing observation files and the typed feed."""

from stationstats.streaming.jobs import (
    current_station_means,
    current_year_summaries,
    latest_report,
    means_report_stream,
    series_report_stream,
    station_means_stream,
    summary_table_stream,
    year_summaries_stream,
)
from stationstats.streaming.silence import current_silence_alerts, silence_alerts_stream
from stationstats.streaming.upsert import UpsertLog

__all__ = [
    "UpsertLog",
    "current_silence_alerts",
    "current_station_means",
    "current_year_summaries",
    "latest_report",
    "means_report_stream",
    "series_report_stream",
    "silence_alerts_stream",
    "station_means_stream",
    "summary_table_stream",
    "year_summaries_stream",
]

"""Readers and writers: observation files, the typed feed, stored summaries,
text reports and replaceable tables."""

from stationstats.sources.feed import FEED_SCHEMA, read_daily_obs, readings_from_feed
from stationstats.sources.lines import (
    LINES_TABLE_SCHEMA,
    lines_of_years,
    read_line_files,
    read_lines_table,
    read_observations,
    read_year_files,
    read_years,
    year_file_paths,
)
from stationstats.sources.storage import path_exists, replace_table, run_folder, work_dir
from stationstats.sources.summaries import SUMMARIES_SCHEMA, distinct_summaries, read_station_summaries

__all__ = [
    "FEED_SCHEMA",
    "LINES_TABLE_SCHEMA",
    "SUMMARIES_SCHEMA",
    "distinct_summaries",
    "lines_of_years",
    "path_exists",
    "read_daily_obs",
    "read_line_files",
    "read_lines_table",
    "read_observations",
    "read_station_summaries",
    "read_year_files",
    "read_years",
    "readings_from_feed",
    "replace_table",
    "run_folder",
    "work_dir",
    "year_file_paths",
]

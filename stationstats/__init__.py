"""Station temperature statistics on Spark.

Reads daily weather-station observations (raw yearly text files, a landed
table of their lines, a typed feed, or stored summaries), computes each
station's mean minimum and maximum temperature and year-ordered series of
yearly means, keeps mergeable sum-and-count summaries, and writes sorted text
reports. Every step is a native Spark DataFrame plan.
"""

from stationstats.operators import (
    cluster_sorted,
    finalize_means,
    format_means,
    format_series,
    malformed_lines,
    merge_summaries,
    order_report,
    parse_observations,
    select_elements,
    spread_elements,
    station_means,
    station_year_means,
    summarize,
    union_observations,
    with_file_year,
)
from stationstats.sources import (
    read_daily_obs,
    read_line_files,
    read_lines_table,
    read_observations,
    read_station_summaries,
    read_year_files,
    read_years,
    readings_from_feed,
)

__all__ = [
    "cluster_sorted",
    "finalize_means",
    "format_means",
    "format_series",
    "malformed_lines",
    "merge_summaries",
    "order_report",
    "parse_observations",
    "read_daily_obs",
    "read_line_files",
    "read_lines_table",
    "read_observations",
    "read_station_summaries",
    "read_year_files",
    "read_years",
    "readings_from_feed",
    "select_elements",
    "spread_elements",
    "station_means",
    "station_year_means",
    "summarize",
    "union_observations",
    "with_file_year",
]

"""DataFrame-to-DataFrame operators for observation data."""

from stationstats.operators.aggregates import (
    STATION,
    STATION_YEAR,
    finalize_means,
    merge_summaries,
    station_means,
    station_year_means,
    summarize,
)
from stationstats.operators.elements import (
    SUMMARY_MEASURES,
    TEMPERATURE_ELEMENTS,
    select_elements,
    spread_elements,
    union_observations,
)
from stationstats.operators.layout import cluster_sorted, order_report
from stationstats.operators.parse import (
    malformed_lines,
    parse_observations,
    parsed_for_aggregation,
    with_file_year,
)
from stationstats.operators.reports import format_means, format_series

__all__ = [
    "STATION",
    "STATION_YEAR",
    "SUMMARY_MEASURES",
    "TEMPERATURE_ELEMENTS",
    "cluster_sorted",
    "finalize_means",
    "format_means",
    "format_series",
    "malformed_lines",
    "merge_summaries",
    "order_report",
    "parse_observations",
    "parsed_for_aggregation",
    "select_elements",
    "spread_elements",
    "station_means",
    "station_year_means",
    "summarize",
    "union_observations",
    "with_file_year",
]

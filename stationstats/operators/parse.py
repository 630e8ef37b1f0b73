"""Turning raw lines into typed readings.

Rules, applied to every line:

* split on commas, trailing empty fields dropped; fields trimmed of
  U+0000..U+0020 (a leading U+FEFF stays part of the station id);
* fields 0, 2 and 3 are station id (empty is a valid key), element and value;
* a temperature line has element exactly ``TMIN`` or ``TMAX``;
* a line is malformed if it has under three fields, or if it is a temperature
  line whose value is absent or not a signed ASCII integer within 64 bits.
  ``-9999`` is an ordinary value and ``+007`` is 7.

Values of other elements are never required to parse; they become null when
they are not integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.functions.fields import field, line_fields, signed_long
from stationstats.functions.paths import file_year
from stationstats.operators.elements import TEMPERATURE_ELEMENTS

# "fail" stops on the first malformed line, "drop" skips malformed lines, and
# "skip_values" keeps their rows without a temperature value (see
# parse_observations).
ON_MALFORMED = ("fail", "drop", "skip_values")


_FIELDS = "_fields"

# Only fields 0, 2 and 3 are read and only "at least three fields" is tested, so
# the split stops after the fifth field; the rest of a line (such as a long
# free-text ninth field) stays in one piece.
_SPLIT_LIMIT = 5


class _Parts:
    """The parsed parts of a line, as expressions over its split fields."""

    def __init__(self, fields: Column):
        self.n_fields = F.size(fields)
        self.station_id = field(fields, 0)
        self.element = field(fields, 2)
        self.value = signed_long(field(fields, 3))
        is_temperature = F.coalesce(self.element.isin(*TEMPERATURE_ELEMENTS), F.lit(False))
        self.malformed = (self.n_fields < 3) | (is_temperature & self.value.isNull())


def _with_fields(lines: DataFrame, line_col: str) -> tuple[DataFrame, _Parts]:
    """Split each line once and keep the fields as a column.

    The split goes through a one-element ``explode``: Catalyst does not push a
    filter below a generator, so conditions on the parsed parts read the
    materialised fields instead of splitting the line again for every
    condition. Each line still gives exactly one row.
    """
    split = lines.select(*lines.columns, F.explode(F.array(line_fields(line_col, _SPLIT_LIMIT))).alias(_FIELDS))
    return split, _Parts(F.col(_FIELDS))


def _describe(lines: DataFrame, line_col: str) -> Column:
    """Text that locates a line in error messages."""
    where = []
    if "path" in lines.columns:
        where.append(F.coalesce(F.col("path"), F.lit("?")))
    if "line_no" in lines.columns:
        where.append(F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
    location = F.concat_ws(":", *where) if where else F.lit("line")
    return F.concat(F.lit("malformed observation line at "), location, F.lit(": "), F.col(line_col))


def with_file_year(lines: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``year``, the first four characters of the file's base name."""
    return lines.withColumn("year", file_year(path_col))


def parse_observations(
    lines: DataFrame,
    on_malformed: str = "fail",
    keep: Sequence[str] | None = None,
    line_col: str = "line",
) -> DataFrame:
    """Typed ``station_id, element, value`` rows, one per line that is not malformed.

    ``on_malformed="fail"`` stops the job with an error naming the first
    malformed line it meets; ``"drop"`` skips such lines. Header lines, blank
    elements and other non-temperature lines are kept; only
    :func:`~stationstats.operators.select_elements` removes them.

    ``"skip_values"`` keeps one row per line with no filter at all: a malformed
    line's row has a null value (or a null element when it is too short), so
    sums and counts pass over it (see :func:`parsed_for_aggregation`); it is
    not a reading table.

    ``keep`` lists input columns carried in front of the parsed ones; by
    default ``line_id`` when present. A ``year`` column is always carried.
    """
    return _parse(lines, on_malformed, keep, line_col, guard_rows=True)


def _parse(
    lines: DataFrame, on_malformed: str, keep: Sequence[str] | None, line_col: str, guard_rows: bool
) -> DataFrame:
    """Parse lines; with ``guard_rows`` strict parsing also fails when only some columns are read."""
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")
    if keep is None:
        keep = [c for c in ("line_id",) if c in lines.columns]
    keep = list(keep)
    source, parts = _with_fields(lines, line_col)
    element = parts.element
    value = parts.value
    if on_malformed == "fail":
        error = F.raise_error(_describe(lines, line_col))
        element = F.when(parts.malformed, error.cast("string")).otherwise(element)
        value = F.when(parts.malformed, error.cast("long")).otherwise(value)
        if guard_rows:
            source = source.where(F.when(parts.malformed, error.cast("boolean")).otherwise(F.lit(True)))
    elif on_malformed == "drop":
        source = source.where(~parts.malformed)
    year = [F.col("year")] if "year" in lines.columns and "year" not in keep else []
    return source.select(
        *keep, parts.station_id.alias("station_id"), *year, element.alias("element"), value.alias("value")
    )


def parsed_for_aggregation(lines: DataFrame, on_malformed: str = "drop", line_col: str = "line") -> DataFrame:
    """Parsed lines for conditional sums and counts, with no row filter in front.

    Lenient parsing (``"drop"``) keeps malformed lines as rows without a
    temperature value, which conditional aggregates pass over. Strict parsing
    fails on them as soon as the aggregate reads their element or value. Either
    way the line is parsed once, inside the aggregate's code-generated stage.
    """
    mode = "skip_values" if on_malformed == "drop" else on_malformed
    return _parse(lines, mode, None, line_col, guard_rows=False)


def malformed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines strict parsing rejects, with all their input columns unchanged.

    Together with the rows that ``parse_observations(..., on_malformed="drop")``
    returns, this accounts for every line exactly once.
    """
    split, parts = _with_fields(lines, line_col)
    return split.where(parts.malformed).select(*lines.columns)

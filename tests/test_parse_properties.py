"""The Spark line parser against a plain-Python statement of the same rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationstats.operators import malformed_lines, parse_observations

JAVA_TRIM = "".join(chr(c) for c in range(0x21))


def _split_dropping_trailing_empty(line: str) -> list[str]:
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def _signed_long(text: str | None):
    if text is None:
        return None
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def brute_parse(line: str):
    """(malformed, station, element, value) by the documented rules."""
    fields = _split_dropping_trailing_empty(line)
    station = fields[0].strip(JAVA_TRIM) if len(fields) > 0 else ""
    element = fields[2].strip(JAVA_TRIM) if len(fields) > 2 else None
    value = _signed_long(fields[3].strip(JAVA_TRIM)) if len(fields) > 3 else None
    malformed = len(fields) < 3 or (element in ("TMIN", "TMAX") and value is None)
    return malformed, station, element, value


pieces = st.sampled_from(
    ["S1", " S2 ", "\tS3", "﻿S4", "", " ", "\x00", "TMAX", "TMIN", " TMAX ", "tmin", '"TMAX"', "PRCP",
     "5", "-12", "+007", "12.5", "1e3", "NaN", "abc", "99999999999999999999", "-9223372036854775808",
     "9223372036854775808", "٣", "20160101", "E", "0830", "a, b"]
)
lines_strategy = st.lists(
    st.lists(pieces, min_size=0, max_size=9).map(",".join).flatmap(
        lambda line: st.sampled_from([line, line + ",", line + ",,,", " " + line])
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy)
def test_parser_matches_brute_force(spark, lines):
    # Made-up lines mixing valid fields with deliberately broken ones.
    frame = spark.createDataFrame(
        [(i, "by_year/2020.csv", i + 1, line) for i, line in enumerate(lines)],
        "line_id bigint, path string, line_no bigint, line string",
    )
    expected = {i: brute_parse(line) for i, line in enumerate(lines)}
    kept = {r.line_id: (False, r.station_id, r.element, r.value) for r in parse_observations(frame, "drop").collect()}
    rejected = {r.line_id for r in malformed_lines(frame).collect()}
    assert rejected == {i for i, parsed in expected.items() if parsed[0]}
    assert kept == {i: parsed for i, parsed in expected.items() if not parsed[0]}

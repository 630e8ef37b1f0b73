"""Malformed and unusual lines, one at a time, under both policies."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from stationstats.operators import malformed_lines, parse_observations, select_elements, with_file_year

# Made-up lines for the test, many deliberately malformed: (line, row expected
# from the temperature filter, or None when nothing is kept, or "error" when
# strict parsing must fail).
CASES = [
    ("", "error"),
    ("S,18800101", "error"),
    ("S,18800101,,,,", "error"),
    ("S,18800101,TMAX,,,,", "error"),
    ("S,18800101,TMAX,,,,E,", "error"),
    ("S,18800101,TMAX,12.5", "error"),
    ('S,18800101,TMAX,"5"', "error"),
    ("S,18800101,TMIN,1e3", "error"),
    ("S,18800101,TMIN,NaN", "error"),
    ("S,18800101,TMAX,99999999999999999999", "error"),
    ("S,18800101,TMAX,٣", "error"),
    ("S,18800101,PRCP", None),
    ("S,18800101,PRCP,abc", None),
    ("S,18800101,,5", None),
    ("ID,DATE,ELEMENT,VALUE", None),
    ('S,18800101,"TMAX",5', None),
    ("S,18800101,tmax,5", None),
    (",18800101,TMAX,5", ("", "TMAX", 5)),
    ("S,notadate,\tTMAX ,+007", ("S", "TMAX", 7)),
    ("S,18800101,TMIN,-9999", ("S", "TMIN", -9999)),
    ("S,18800101,TMAX,3000000000", ("S", "TMAX", 3000000000)),
    ("﻿S,18800101,TMAX,1", ("﻿S", "TMAX", 1)),
    ("\x00 S\x1f,1,TMIN,-0,,,,,a long free-text field, with commas", ("S", "TMIN", 0)),
]


def _lines(spark, line):
    return spark.createDataFrame([(1, "data/1880.csv", 1, line)], "line_id bigint, path string, line_no bigint, line string")


@pytest.mark.parametrize("line,expected", CASES)
def test_lenient_parse(spark, line, expected):
    rows = select_elements(parse_observations(_lines(spark, line), "drop")).collect()
    got = [(r.station_id, r.element, r.value) for r in rows]
    assert got == ([] if expected in (None, "error") else [expected])


@pytest.mark.parametrize("line,expected", CASES)
def test_strict_parse(spark, line, expected):
    parsed = parse_observations(_lines(spark, line), "fail")
    if expected == "error":
        with pytest.raises(PySparkException, match="malformed observation line"):
            parsed.collect()
        with pytest.raises(PySparkException, match="malformed observation line"):
            parsed.select("line_id").count()
    else:
        rows = select_elements(parsed).collect()
        assert [(r.station_id, r.element, r.value) for r in rows] == ([] if expected is None else [expected])


@pytest.mark.parametrize("line,expected", CASES)
def test_quarantine_is_exactly_the_rejected_lines(spark, line, expected):
    lines = _lines(spark, line)
    quarantined = malformed_lines(lines).collect()
    kept = parse_observations(lines, "drop").count()
    assert len(quarantined) == (1 if expected == "error" else 0)
    assert len(quarantined) + kept == 1
    if quarantined:
        assert quarantined[0].line == line


def test_non_temperature_values_become_null_when_not_integers(spark):
    rows = parse_observations(_lines(spark, "S,18800101,PRCP,T"), "fail").collect()
    assert [(r.station_id, r.element, r.value) for r in rows] == [("S", "PRCP", None)]


def test_file_year_requires_four_digits(spark):
    lines = spark.createDataFrame([("data/late.csv", "S,1,TMAX,1")], "path string, line string")
    with pytest.raises(PySparkException, match="four-digit year"):
        with_file_year(lines).collect()


def test_late_file_counts_for_its_name_year(spark):
    lines = spark.createDataFrame([("s3://b/by_year/s001/2016-late.csv.gz", "S,20170103,TMAX,1")], "path string, line string")
    assert with_file_year(lines).first().year == 2016

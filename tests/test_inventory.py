"""The station inventory on lines made up for the test, some of them deliberately malformed."""

from __future__ import annotations

import datetime as dt

from stationstats.operators.inventory import station_inventory

LINES = """\
A,20191230,TMIN,-5
A,20191231,TMIN,-9999,,,,0700
 A ,20200102, TMIN ,7
A,20200102,TMIN,8
A,20200301,TMIN,1
A,20200401,TMIN,12.5
A,20200230,TMIN,1
A,2020031,TMIN,1
A,20200501,TMIN
A,20200501
A,20200501,PRCP
A,20200503,PRCP,trace
,20200101,,x
,20200101,TMAX,3
a,20200101,TMAX,3""".split("\n")


def test_written_out_rows(spark):
    found = station_inventory(spark.createDataFrame([(x,) for x in [*LINES, "", None]], "line string"))
    d = dt.date
    assert sorted(map(tuple, found.collect())) == [
        ("", "", d(2020, 1, 1), d(2020, 1, 1), 1, 0),
        ("", "TMAX", d(2020, 1, 1), d(2020, 1, 1), 1, 0),
        ("A", "PRCP", d(2020, 5, 1), d(2020, 5, 3), 2, 1),
        ("A", "TMIN", d(2019, 12, 30), d(2020, 3, 1), 4, 58),
        ("a", "TMAX", d(2020, 1, 1), d(2020, 1, 1), 1, 0),
    ]


def test_no_lines(spark):
    assert station_inventory(spark.createDataFrame([], "line string")).collect() == []

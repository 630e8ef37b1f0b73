"""Summaries that follow added, changed and withdrawn files, on small files made up for the tests."""

from __future__ import annotations

import os

import pytest

from stationstats.plans import refresh
from stationstats.plans.refresh import file_ledger, file_summaries, refresh_from_files, refresh_from_table, station_totals
from tests.conftest import write_files


def shares(spark, table):
    rows = file_summaries(spark, table).collect()
    return {(r.path.rsplit("/", 1)[-1], r.station_id): (r.year, r.tmin_sum, r.tmin_count, r.tmax_sum, r.tmax_count, r.run) for r in rows}


def test_only_files_that_differ_are_parsed(spark, fresh_dir, monkeypatch):
    folder, table = fresh_dir / "in", str(fresh_dir / "table")
    parsed = []
    read = refresh.read_line_files
    monkeypatch.setattr(refresh, "read_line_files", lambda spark, paths: parsed.append(sorted(p.rsplit("/", 1)[-1] for p in paths)) or read(spark, paths))
    files = {"2019.csv": "A,20190101,TMIN,-5\nA,20190102,TMAX,x\n", "2020.csv.gz": "A,20200101,TMAX,7\nB,20200101,TMAX,1\n", "2021.csv": "junk\n"}
    write_files(folder, files)
    assert refresh_from_files(spark, str(folder), table, 1)
    first = {("2019.csv", "A"): (2019, -5, 1, 0, 0, 1), ("2020.csv.gz", "A"): (2020, 0, 0, 7, 1, 1), ("2020.csv.gz", "B"): (2020, 0, 0, 1, 1, 1)}
    assert shares(spark, table) == first and file_ledger(spark, table).count() == 3
    assert not refresh_from_files(spark, str(folder), table, 2)  # a rerun changes nothing

    write_files(folder, {"2020.csv.gz": "A,20200101,TMAX,9\n", "2022-late.csv": "B,20211231,TMIN,3\nB,20211231,TMIN,3\n"})
    os.utime(folder / "2020.csv.gz", (1, 1))
    (folder / "2021.csv").rename(fresh_dir / "2021.csv")
    assert refresh_from_files(spark, str(folder), table, 3)
    second = {("2019.csv", "A"): (2019, -5, 1, 0, 0, 1), ("2020.csv.gz", "A"): (2020, 0, 0, 9, 1, 3), ("2022-late.csv", "B"): (2022, 6, 2, 0, 0, 3)}
    assert shares(spark, table) == second
    assert parsed == [["2019.csv", "2020.csv.gz", "2021.csv"], ["2020.csv.gz", "2022-late.csv"]]

    (folder / "2019.csv").rename(fresh_dir / "2019.csv")
    assert refresh_from_files(spark, str(folder), table, 4) and len(parsed) == 2  # a withdrawn file needs no parsing
    assert sorted(map(tuple, station_totals(spark, table).collect())) == [("A", 0, 0, 9, 1), ("B", 6, 2, 0, 0)]


def test_a_refresh_that_fails_leaves_shares_and_ledger(spark, fresh_dir):
    table = str(fresh_dir / "table")
    schema = "path string, line_no bigint, line string"
    lines = [("d/2019.csv", 1, "A,20190101,TMIN,-5"), ("d/2020.csv", 1, "A,20200101,TMIN,1")]
    assert refresh_from_table(spark.createDataFrame(lines, schema), table, 1)
    before = shares(spark, table)
    changed = spark.createDataFrame([*lines, ("d/2020.csv", 2, "A,20200102,TMIN,1")], schema)
    with pytest.raises(Exception, match="stopped here"):
        refresh.refresh_summaries(
            refresh.line_fingerprints(changed), lambda files: files.selectExpr("path", "raise_error('stopped here') AS line"), table, 2
        )
    assert shares(spark, table) == before
    assert refresh_from_table(changed.orderBy("line"), table, 2)
    assert shares(spark, table)["2020.csv", "A"] == (2020, 2, 2, 0, 0, 2)
    assert not refresh_from_table(changed, table, 3)

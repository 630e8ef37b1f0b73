"""Queries and jobs over summaries and lines with results written out by hand, on tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from stationstats.plans.feed_queries import cluster_ranges
from stationstats.plans.jobs import replace_years_job
from stationstats.plans.line_queries import station_trends
from stationstats.plans.summary_queries import summary_audit
from stationstats.sources.feed import FEED_SCHEMA
from stationstats.sources.lines import LINES_TABLE_SCHEMA
from stationstats.sources.summaries import SUMMARIES_SCHEMA

NOW = dt.datetime(2024, 1, 1)
LINES = {
    "d/2019.csv": ["A,20190101,TMIN,10", "A,20190102,TMIN,13", "B,20190101,TMAX,5"],
    "d/2020.csv": ["A,20200101,TMIN,20", "A,20200101,TMAX,-4", "short,line"],
    "d/2022.csv.gz": ["A,20220101,TMIN,31", "C,20220101,TMIN,1"],
    "d/2022-late.csv": ["A,20211231,TMIN,51"],
}
SUMMARIES = [  # summary_id, station_id, year, tmin_sum, tmin_count, tmax_sum, tmax_count
    (1, "A", 2019, 23, 2, 0, 0), (1, "A", 2019, 23, 2, 0, 0), (2, "B", 2019, 0, 0, 5, 1), (3, "A", 2020, 20, 1, -5, 1),
    (4, "A", 2022, 40, 1, 0, 0), (5, "A", 2022, 42, 1, 0, 0), (6, "D", 2022, 9, 9, 9, 9),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    lines = [(path, number, line) for path, rows in LINES.items() for number, line in enumerate(rows, 1)]
    spark.createDataFrame([(k, *row, NOW) for k, row in enumerate(lines)], LINES_TABLE_SCHEMA).write.parquet(f"{folder}/obs_lines.parquet")
    order = [x.split()[0] for x in SUMMARIES_SCHEMA.split(", ")]
    names = ("summary_id", "station_id", "year", "tmin_sum", "tmin_count", "tmax_sum", "tmax_count")
    rows = [tuple({**dict(zip(names, row)), "run_id": 1, "written_at": NOW}[x] for x in order) for row in SUMMARIES]
    spark.createDataFrame(rows, SUMMARIES_SCHEMA).write.parquet(f"{folder}/station_summaries.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_trend_of_yearly_means(spark, tables):
    # A: truncated yearly minimum means 11, 20 and 41 in 2019, 2020 and 2022
    found = {r.station_id: (r.tmin_trend, r.tmax_trend) for r in station_trends(spark, tables).collect()}
    assert found["A"] == (pytest.approx(141 / 14), None) and found["B"] == found["C"] == (None, None)


def test_audit_lists_only_differences(spark, tables):
    assert rows_of(summary_audit(spark, tables)) == [
        ("A", 2020, 20, 1, -5, 1, 20, 1, -4, 1),
        ("C", 2022, 0, 0, 0, 0, 1, 1, 0, 0),
        ("D", 2022, 9, 9, 9, 9, 0, 0, 0, 0),
    ]


def test_republished_years_are_replaced_in_place(spark, tables, fresh_dir):
    table = str(fresh_dir / "summaries")
    spark.read.parquet(f"{tables}/station_summaries.parquet").write.parquet(table)
    lines = spark.read.parquet(f"{tables}/obs_lines.parquet")
    stored = rows_of(spark.read.parquet(table))
    with pytest.raises(FileNotFoundError, match="2021"):
        replace_years_job(spark.read.parquet(table), lines, [2021, 2022], table)
    assert rows_of(spark.read.parquet(table)) == stored
    expected = [("A", 2019, 23, 2, 0, 0), ("A", 2020, 20, 1, -5, 1), ("A", 2022, 82, 2, 0, 0), ("B", 2019, 0, 0, 5, 1), ("C", 2022, 1, 1, 0, 0)]
    for _ in range(2):
        replace_years_job(spark.read.parquet(table), lines, [2022], table)
        assert rows_of(spark.read.parquet(table)) == expected


def test_ranges_hold_a_busy_station_in_several_partitions(spark, fresh_dir):
    day = dt.date(2020, 1, 1)
    feed = [(k, "busy" if k % 10 else f"s{k}", day, "TMIN", k, None, None, "S", None, 1950 + k % 70, NOW) for k in range(4000)]
    spark.createDataFrame(feed, FEED_SCHEMA).write.parquet(str(fresh_dir / "daily_obs.parquet"))
    rows = cluster_ranges(spark, str(fresh_dir), partitions=8).collect()
    assert sorted(r.obs_id for r in rows) == list(range(4000))
    keys = [(r.part, r.station_id, r.year) for r in rows]
    assert [k[1:] for k in sorted(keys, key=lambda k: k[0])] == sorted(k[1:] for k in keys)
    sizes = [sum(k[0] == part for k in keys) for part in {k[0] for k in keys}]
    assert len({k[0] for k in keys if k[1] == "busy"}) > 3 and max(sizes) < 2 * 4000 / 8

"""Physical layouts checked per partition, and the shape of the plans."""

from __future__ import annotations

import pytest

from stationstats.operators import cluster_sorted, order_report, station_means
from stationstats.plans import feed_queries, line_queries, summary_queries
from stationstats.plans.jobs import means_report_lines, series_report_lines


def _partitions(df):
    return df.rdd.glom().collect()


def _readings(spark):
    rows = [(i, f"S{i % 7}", 2015 + (i * 13) % 5, "TMIN" if i % 2 else "TMAX", i - 50) for i in range(200)]
    rows += [(1000 + i, "HOT", 2015 + i % 3, "TMAX", i) for i in range(150)]
    return spark.createDataFrame(rows, "obs_id bigint, station_id string, year int, element string, value bigint")


@pytest.mark.parametrize("partitions", [1, 3, None])
def test_cluster_sorted_keeps_each_station_whole_and_by_year(spark, partitions):
    obs = _readings(spark)
    laid_out = cluster_sorted(obs, partitions=partitions)
    parts = _partitions(laid_out)
    if partitions:
        assert len(parts) == partitions
    home = {}
    for index, rows in enumerate(parts):
        seen = []
        for row in rows:
            assert home.setdefault(row.station_id, index) == index
            if not seen or seen[-1][0] != row.station_id:
                assert row.station_id not in [s for s, _ in seen]
                seen.append((row.station_id, row.year))
            else:
                assert row.year >= seen[-1][1]
                seen[-1] = (row.station_id, row.year)
    assert sorted(tuple(r) for r in laid_out.collect()) == sorted(tuple(r) for r in obs.collect())


@pytest.mark.parametrize("partitions", [1, 4])
def test_order_report_gives_ascending_contiguous_ranges(spark, partitions):
    means = station_means(_readings(spark))
    parts = _partitions(order_report(means, partitions=partitions))
    flat = [row.station_id for rows in parts for row in rows]
    assert flat == sorted(flat)
    assert len(flat) == 8


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


WRITING_QUERIES = {
    "write_report",
    "malformed_lines",
    "stage_observations",
    "summary_table_job",
    "summary_upsert",
    "means_report",
    "means_report_lenient",
    "means_report_years",
    "means_report_partitioned",
    "series_report",
    "series_report_lenient",
    "series_report_years",
    "series_report_consistent",
}
HELPERS = {"feed_readings", "obs_lines", "stored_summaries"}


def _lazy_queries():
    import inspect

    for module in (feed_queries, line_queries, summary_queries):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                if name not in WRITING_QUERIES and name not in HELPERS:
                    yield name, function


@pytest.mark.parametrize("name,query", list(_lazy_queries()), ids=[n for n, _ in _lazy_queries()])
def test_no_python_in_any_plan(spark, test_data_dir, name, query):
    plan = _plan(query(spark, str(test_data_dir / "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_line_jobs_read_only_the_columns_they_need(spark, test_data_dir):
    lines = line_queries.obs_lines(spark, str(test_data_dir / "sf0.001"))
    means_plan = _plan(means_report_lines(lines, "drop"))
    assert "ReadSchema: struct<line:string>" in means_plan
    series_plan = _plan(series_report_lines(lines, "drop"))
    assert "ReadSchema: struct<path:string,line:string>" in series_plan


def test_aggregating_jobs_pre_aggregate_before_the_shuffle(spark, test_data_dir):
    lines = line_queries.obs_lines(spark, str(test_data_dir / "sf0.001"))
    df = means_report_lines(lines, "drop")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan


def test_feed_filters_reach_the_scan(spark, test_data_dir):
    plan = _plan(feed_queries.station_means(spark, str(test_data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(station_id), IsNotNull(value)]" in plan
    assert "ReadSchema: struct<station_id:string,element:string,value:bigint>" in plan


def test_range_layout_splits_a_busy_station_but_keeps_global_order(spark):
    obs = _readings(spark)
    laid_out = cluster_sorted(obs, partitions=4, whole_keys=False)
    parts = _partitions(laid_out)
    keys = [(row.station_id, row.year) for rows in parts for row in rows]
    assert keys == sorted(keys)
    sizes = [len(rows) for rows in parts]
    assert max(sizes) < 150
    assert sorted(tuple(r) for r in laid_out.collect()) == sorted(tuple(r) for r in obs.collect())


def test_year_selection_reaches_the_scan_as_a_file_filter(spark, test_data_dir):
    from stationstats.sources.lines import lines_of_years

    lines = line_queries.obs_lines(spark, str(test_data_dir / "sf0.001"))
    plan = _plan(lines_of_years(lines, range(2017, 2021)))
    assert "StringEndsWith(path,/2017.csv)" in plan.split("PushedFilters:")[1].splitlines()[0]
    late = _plan(lines_of_years(lines, [2018], include_late=True, require_all=False))
    assert "StringContains(path,/2018)" in late.split("PushedFilters:")[1].splitlines()[0]


def test_reports_are_sorted_over_several_files_by_default(spark, fresh_dir):
    from stationstats.plans.jobs import publish_report

    report = spark.range(400).selectExpr("printf('S%04d', (id * 7) % 400) AS station_id", "printf('S%04d', (id * 7) % 400) AS line")
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish_report(report, str(fresh_dir / "report"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    parts = sorted((fresh_dir / "report").glob("part-*"))
    assert len(parts) > 1
    assert [line for part in parts for line in part.read_text().splitlines()] == [f"S{i:04d}" for i in range(400)]


def test_partitioned_means_report_files_hold_ascending_ranges(spark, test_data_dir, fresh_dir):
    from stationstats.plans.jobs import means_report_from_lines
    from tests.conftest import read_lines

    lines = line_queries.obs_lines(spark, str(test_data_dir / "sf0.01")).select("path", "line")
    out = fresh_dir / "report"
    means_report_from_lines(lines, str(out), on_malformed="drop", partitions=4)
    parts = sorted(out.glob("part-*"))
    assert len(parts) == 4
    per_file = [[line.split(",", 1)[0] for line in part.read_text().splitlines()] for part in parts]
    assert all(ids == sorted(ids) and ids for ids in per_file)
    flat = [station for ids in per_file for station in ids]
    assert flat == sorted(flat) and len(flat) == len(set(flat))
    assert read_lines(out) == sorted(read_lines(out), key=lambda line: line.split(",", 1)[0].encode())

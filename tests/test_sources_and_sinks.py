"""Input paths, yearly file selection, report folders and table replacement."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, PySparkException

from stationstats.plans.jobs import means_report, means_report_years, series_report_years, summary_table_job
from stationstats.sources.lines import lines_of_years, read_line_files, read_year_files
from stationstats.sources.storage import replace_table
from tests.conftest import read_lines, write_files
from tests.test_golden import GOLDEN


@pytest.fixture
def golden_dir(fresh_dir):
    write_files(fresh_dir / "in", GOLDEN)
    write_files(fresh_dir / "gz", {"1880.csv.gz": GOLDEN["1880.csv"]})
    return fresh_dir


def test_glob_reads_matching_files(spark, golden_dir):
    assert read_line_files(spark, str(golden_dir / "in" / "188[0-9].csv")).count() == 14


def test_file_listed_twice_counts_twice(spark, golden_dir):
    path = str(golden_dir / "in" / "1880.csv")
    assert read_line_files(spark, [path, path]).count() == 18


def test_directory_plus_file(spark, golden_dir):
    assert read_line_files(spark, [str(golden_dir / "in"), str(golden_dir / "in" / "1880.csv")]).count() == 23


def test_gzip_file_keeps_its_year(spark, golden_dir):
    years = read_year_files(spark, str(golden_dir / "gz"), [1880]).select("year").distinct().collect()
    assert read_line_files(spark, str(golden_dir / "gz" / "1880.csv.gz")).count() == 9
    assert [r.year for r in years] == [1880]


def test_missing_path_fails(spark, golden_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_line_files(spark, [str(golden_dir / "in" / "1880.csv"), str(golden_dir / "in" / "1882.csv")]).count()


def test_missing_year_file_fails(spark, golden_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_year_files(spark, str(golden_dir / "in"), [1880, 1881, 1882])


def test_year_range_jobs_read_only_named_years(spark, golden_dir):
    # A late file and a file of another year beside the requested ones are not read.
    write_files(golden_dir / "in", {"1881-late.csv": "STZ0,18810101,TMAX,5,,,E,\n", "1879.csv": "STY0,1,TMAX,5\n"})
    means_report_years(spark, str(golden_dir / "in"), [1880, 1881, 1883], str(golden_dir / "means"))
    assert read_lines(golden_dir / "means") == [
        "STA00000001,-27.666666666666668,19.0",
        "STB00000002,NaN,100.5",
        "STC00000003,-0.5,NaN",
    ]
    series_report_years(spark, str(golden_dir / "in"), [1880, 1881], str(golden_dir / "series"))
    assert read_lines(golden_dir / "series")[0] == "STA00000001,[(1880,-37.0,12.0),(1881,0.0,20.0)]"


def test_table_form_year_selection(spark):
    lines = spark.createDataFrame(
        [
            ("d/s0/2017.csv", "A,1,TMAX,1"),
            ("d/s1/2017.csv.gz", "A,1,TMAX,2"),
            ("d/s0/2017-late.csv", "A,1,TMAX,100"),
            ("d/s0/2018.csv", "A,1,TMAX,3"),
        ],
        "path string, line string",
    )
    chosen = lines_of_years(lines, [2017])
    assert sorted(r.line for r in chosen.collect()) == ["A,1,TMAX,1", "A,1,TMAX,2"]
    with pytest.raises(FileNotFoundError, match="PATH_NOT_FOUND"):
        lines_of_years(lines, [2017, 2019])


def test_report_refuses_existing_folder_and_leaves_it(spark, golden_dir):
    out = golden_dir / "out"
    out.mkdir()
    (out / "keep.txt").write_text("x")
    with pytest.raises(FileExistsError, match="PATH_ALREADY_EXISTS"):
        means_report(spark, [str(golden_dir / "in")], str(out), on_malformed="drop")
    assert [p.name for p in out.iterdir()] == ["keep.txt"]


def test_strict_job_writes_nothing_on_a_malformed_line(spark, fresh_dir):
    # Made-up file with one deliberately malformed temperature line.
    write_files(fresh_dir / "in", {"1990.csv": "S,19900101,TMAX,5\nS,19900102,TMAX,abc\n"})
    with pytest.raises(PySparkException, match="malformed observation line"):
        means_report(spark, [str(fresh_dir / "in")], str(fresh_dir / "out"))
    assert not (fresh_dir / "out").exists()
    assert [p.name for p in fresh_dir.iterdir()] == ["in"]
    means_report(spark, [str(fresh_dir / "in")], str(fresh_dir / "out"), on_malformed="drop")
    assert read_lines(fresh_dir / "out") == ["S,NaN,5.0"]


def test_replace_table_keeps_previous_version(spark, golden_dir):
    lines = read_line_files(spark, str(golden_dir / "in"))
    table = str(golden_dir / "summaries")
    assert summary_table_job(lines, table) is None
    first = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    previous = summary_table_job(lines, table)
    assert previous is not None and previous.startswith(table + ".replaced-")
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == first
    assert sorted(tuple(r) for r in spark.read.parquet(previous).collect()) == first


def test_replace_table_failure_leaves_table(spark, fresh_dir):
    table = str(fresh_dir / "t")
    replace_table(spark.createDataFrame([(1,)], "x int"), table)
    bad = spark.createDataFrame([(1,)], "x int").selectExpr("raise_error('stop') AS x")
    with pytest.raises(PySparkException):
        replace_table(bad, table)
    assert [r.x for r in spark.read.parquet(table).collect()] == [1]
    assert sorted(p.name for p in fresh_dir.iterdir()) == ["t"]


def test_summary_upsert_in_place_is_idempotent_per_batch(spark, fresh_dir):
    from stationstats.plans.jobs import summary_upsert_job
    from stationstats.sources.summaries import SUMMARIES_SCHEMA

    table = str(fresh_dir / "summaries")
    stored = spark.createDataFrame(
        [(1, 1, "A", 2020, -10, 1, 20, 1, None), (1, 1, "A", 2020, -10, 1, 20, 1, None), (2, 2, "B", 2021, 0, 0, 5, 1, None)],
        SUMMARIES_SCHEMA,
    )
    stored.write.parquet(table)
    readings = spark.createDataFrame(
        [(10, "A", 2020, "TMIN", -30), (11, "C", 2021, "TMAX", 7)],
        "obs_id bigint, station_id string, year int, element string, value bigint",
    )
    expected = [("A", 2020, -40, 2, 20, 1), ("B", 2021, 0, 0, 5, 1), ("C", 2021, 0, 0, 7, 1)]
    assert summary_upsert_job(spark.read.parquet(table), readings, table, batch_id="feed-0001") is not None
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == expected
    assert summary_upsert_job(spark.read.parquet(table), readings, table, batch_id="feed-0001") is None
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == expected


def test_summary_upsert_needs_a_batch_id_and_survives_a_stop_between_two_versions(spark, fresh_dir):
    from stationstats.plans.jobs import summary_upsert_job
    from stationstats.sources.storage import read_table
    from stationstats.sources.summaries import SUMMARIES_SCHEMA

    table = fresh_dir / "summaries"
    stored = spark.createDataFrame([(1, 1, "A", 2020, -10, 1, 20, 1, None)], SUMMARIES_SCHEMA)
    readings = spark.createDataFrame(
        [(10, "A", 2020, "TMIN", -30)], "obs_id bigint, station_id string, year int, element string, value bigint"
    )
    summary_upsert_job(stored, readings, str(table), batch_id="first")
    with pytest.raises(ValueError, match="batch_id"):
        summary_upsert_job(stored, readings, str(table))
    table.rename(f"{table}.replaced-20240101T000000000000Z")  # as a stop after the first of the two moves leaves it
    expected = [("A", 2020, -40, 2, 20, 1)]
    assert [tuple(r) for r in read_table(spark, str(table)).collect()] == expected
    assert summary_upsert_job(stored, readings, str(table), batch_id="first") is None
    with pytest.raises(ValueError, match="batch_id"):
        summary_upsert_job(stored, readings, str(table))


def test_stored_summaries_and_new_readings_give_written_out_means(spark, fresh_dir):
    from stationstats.plans import summary_queries as queries
    from stationstats.sources.summaries import SUMMARIES_SCHEMA

    rows = [
        (1, 1, "A", 2020, -10, 1, 25, 2, None), (1, 1, "A", 2020, -10, 1, 25, 2, None),
        (2, 2, "A", 2021, 0, 0, -7, 2, None), (3, 2, "B", 2021, 5, 2, 0, 0, None),
    ]
    spark.createDataFrame(rows, SUMMARIES_SCHEMA).write.parquet(str(fresh_dir / "station_summaries.parquet"))
    spark.createDataFrame(
        [(1, "d/2021.csv", 1, "A,20210101,TMIN,30", None), (2, "d/2021.csv", 2, "A,20210101", None), (3, "d/2021.csv", 3, "C,20210101,TMAX,8", None)],
        "line_id bigint, path string, line_no bigint, line string, landed_at timestamp",
    ).write.parquet(str(fresh_dir / "obs_lines.parquet"))

    def rows_of(query):
        return sorted(tuple(r) for r in query(spark, str(fresh_dir)).collect())

    assert rows_of(queries.summary_table_merge) == [("A", 10.0, 4.5), ("B", 2.5, None), ("C", None, 8.0)]
    assert rows_of(queries.means_report_from_summaries) == [("A", "A,-10.0,4.5"), ("B", "B,2.5,NaN")]
    series = [(r.station_id, [tuple(x) for x in r[1]]) for r in queries.series_from_summaries(spark, str(fresh_dir)).collect()]
    assert sorted(series) == [("A", [(2020, -10.0, 12.0), (2021, None, -3.0)]), ("B", [(2021, 2.0, None)])]


def test_command_line_needs_input_and_output(spark, fresh_dir):
    from stationstats.plans.jobs import main

    with pytest.raises(SystemExit) as stop:
        main(["means", str(fresh_dir / "only-one")], spark=spark)
    assert stop.value.code == 2
    inputs = write_files(fresh_dir / "in", GOLDEN)
    assert main(["series", *inputs, str(fresh_dir / "out")], spark=spark) == 0
    assert read_lines(fresh_dir / "out")[0] == "STA00000001,[(1880,-37.0,12.0),(1881,NULL,20.0),(1883,-8.0,31.0)]"
    assert main(["series", "--years", "1880:1881", str(fresh_dir / "in"), str(fresh_dir / "out3")], spark=spark) == 0
    assert read_lines(fresh_dir / "out3")[0] == "STA00000001,[(1880,-37.0,12.0),(1881,0.0,20.0)]"
    with pytest.raises(SystemExit):
        main(["series", "--years", "1880:1882", str(fresh_dir / "in"), str(fresh_dir / "a"), str(fresh_dir / "b")])
    assert main(["means", "--lenient", *inputs, "--partitions", "2", str(fresh_dir / "out2")], spark=spark) == 0
    assert read_lines(fresh_dir / "out2") == [
        "STA00000001,-27.666666666666668,19.0",
        "STB00000002,NaN,100.5",
        "STC00000003,-0.5,NaN",
    ]


def test_repeated_summaries_count_once_but_equal_summaries_both_count(spark):
    from stationstats.operators import merge_summaries
    from stationstats.sources.summaries import SUMMARIES_SCHEMA, distinct_summaries

    rows = [
        (1, 1, "A", 2020, 5, 1, 0, 0, None),
        (2, 2, "A", 2020, 5, 1, 0, 0, None),
        (2, 2, "A", 2020, 5, 1, 0, 0, None),
    ]
    merged = merge_summaries(distinct_summaries(spark.createDataFrame(rows, SUMMARIES_SCHEMA))).collect()
    assert [tuple(r) for r in merged] == [("A", 2020, 10, 2, 0, 0)]


def test_read_observations_and_read_years(spark, golden_dir):
    from stationstats.operators import select_elements, union_observations
    from stationstats.sources.lines import read_observations, read_years

    obs = read_observations(spark, str(golden_dir / "in"), file_year=True, on_malformed="fail")
    assert obs.columns == ["station_id", "year", "element", "value"]
    temps = select_elements(obs)
    assert temps.count() == 11
    typed = read_years(spark, str(golden_dir / "in"), [1881, 1883])
    assert sorted({r.year for r in typed.collect()}) == [1881, 1883]
    both = union_observations(temps, temps.where("year = 1880"))
    assert both.count() == 11 + 7


def test_arguments_are_checked_before_any_work(spark):
    from stationstats.operators import parse_observations

    with pytest.raises(ValueError):
        read_line_files(spark, [])
    lines = spark.createDataFrame([("d/2017.csv", "A,1,TMAX,1")], "path string, line string")
    with pytest.raises(ValueError):
        lines_of_years(lines, [])
    with pytest.raises(ValueError, match="on_malformed"):
        parse_observations(lines, "ignore")

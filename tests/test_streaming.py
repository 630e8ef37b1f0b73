"""Streaming jobs: files landing in waves, stops and restarts from the checkpoint."""

from __future__ import annotations

from stationstats.operators import STATION_YEAR, station_means, summarize
from stationstats.sources.feed import FEED_SCHEMA, readings_from_feed
from stationstats.streaming import (
    current_station_means,
    current_year_summaries,
    latest_report,
    means_report_stream,
    series_report_stream,
    station_means_stream,
    year_summaries_stream,
)
from tests.conftest import write_files
from tests.test_golden import GOLDEN, MEANS, SERIES


def _run(start):
    query = start()
    query.awaitTermination()
    return query


def _report_batches(folder):
    return sorted(p.name for p in folder.iterdir() if p.name.startswith("batch="))


def test_means_report_stream_over_landing_text_files(spark, fresh_dir):
    landing = fresh_dir / "landing"
    args = dict(
        source=str(landing),
        reports=str(fresh_dir / "reports"),
        checkpoint=str(fresh_dir / "checkpoint"),
        source_format="text",
    )
    write_files(landing, {"1880.csv": GOLDEN["1880.csv"]})
    _run(lambda: means_report_stream(spark, **args))
    first = sorted(r.line for r in latest_report(spark, args["reports"]).collect())
    assert first == ["STA00000001,-37.5,12.5", "STB00000002,NaN,100.0", "STC00000003,-0.5,NaN"]

    write_files(landing, {"1881.csv": GOLDEN["1881.csv"], "1883.csv": GOLDEN["1883.csv"]})
    _run(lambda: means_report_stream(spark, **args))
    assert sorted(r.line for r in latest_report(spark, args["reports"]).collect()) == MEANS
    batches = _report_batches(fresh_dir / "reports")

    # A restart with nothing new reads no file again and changes nothing.
    _run(lambda: means_report_stream(spark, **args))
    assert _report_batches(fresh_dir / "reports") == batches
    assert sorted(r.line for r in latest_report(spark, args["reports"]).collect()) == MEANS


def test_series_report_stream_takes_year_from_file_names(spark, fresh_dir):
    landing = fresh_dir / "landing"
    args = dict(
        source=str(landing),
        reports=str(fresh_dir / "reports"),
        checkpoint=str(fresh_dir / "checkpoint"),
        source_format="text",
    )
    write_files(landing, {"1881.csv": GOLDEN["1881.csv"]})
    _run(lambda: series_report_stream(spark, **args))
    write_files(landing, {"1880.csv": GOLDEN["1880.csv"], "1883.csv": GOLDEN["1883.csv"]})
    _run(lambda: series_report_stream(spark, **args))
    assert sorted(r.line for r in latest_report(spark, args["reports"]).collect()) == SERIES


def _feed_rows(rows):
    # Invented feed rows: obs_id, station, date, element, value, file year, arrival.
    import datetime as dt

    out = []
    for obs_id, station, element, value, year, arrival_day in rows:
        out.append(
            (
                obs_id,
                station,
                dt.date(year, 1, 1),
                element,
                value,
                None,
                None,
                "E",
                None,
                year,
                dt.datetime(2024, 1, 1) + dt.timedelta(days=arrival_day),
            )
        )
    return out


def test_feed_streams_count_late_rows_and_resume(spark, fresh_dir):
    first = _feed_rows(
        [
            (1, "A", "TMIN", -10, 2020, 0),
            (2, " A ", "TMAX", 30, 2020, 0),
            (2, " A ", "TMAX", 30, 2020, 0),
            (3, "B", "tmax", 99, 2020, 1),
            (4, "B", "TMAX", -9999, 2021, 1),
            (5, None, "TMAX", 1, 2021, 1),
        ]
    )
    second = _feed_rows([(6, "A", "TMIN", -21, 2019, 300), (7, "C", " TMIN", 5, 2021, 301), (8, "A", "TMAX", None, 2021, 302)])
    landing = fresh_dir / "landing"
    means_args = (str(landing / "*"), str(fresh_dir / "means_sink"), str(fresh_dir / "means_checkpoint"))
    years_args = (str(landing / "*"), str(fresh_dir / "years_sink"), str(fresh_dir / "years_checkpoint"))

    spark.createDataFrame(first, FEED_SCHEMA).write.parquet(str(landing / "wave-0"))
    _run(lambda: station_means_stream(spark, *means_args))
    _run(lambda: year_summaries_stream(spark, *years_args))
    spark.createDataFrame(second, FEED_SCHEMA).write.parquet(str(landing / "wave-1"))
    _run(lambda: station_means_stream(spark, *means_args))
    _run(lambda: year_summaries_stream(spark, *years_args))

    everything = readings_from_feed(spark.createDataFrame(first + second, FEED_SCHEMA))
    got = sorted(tuple(r) for r in current_station_means(spark, str(fresh_dir / "means_sink")).collect())
    assert got == sorted(tuple(r) for r in station_means(everything).collect())
    assert got == [("A", -15.5, 30.0), ("B", None, -9999.0), ("C", 5.0, None)]
    years = sorted(tuple(r) for r in current_year_summaries(spark, str(fresh_dir / "years_sink")).collect())
    assert years == sorted(tuple(r) for r in summarize(everything, STATION_YEAR).collect())


def test_upsert_log_snapshots_keep_latest_rows(spark, fresh_dir):
    from stationstats.streaming import UpsertLog

    log = UpsertLog(str(fresh_dir / "log"), ["k"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)], [("d", 6), ("c", 7)]]
    expected = {}
    for batch_id, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, "k string, v long"), batch_id)
        expected.update(dict(rows))
        assert dict(tuple(r) for r in log.current(spark).collect()) == expected
    # Replaying a batch rewrites the same folders and changes nothing.
    log.write_batch(spark.createDataFrame(batches[4], "k string, v long"), 4)
    assert dict(tuple(r) for r in log.current(spark).collect()) == expected
    assert sorted(p.name for p in (fresh_dir / "log" / "snapshots").iterdir()) == ["batch=2", "batch=4"]


def test_late_file_with_an_old_time_is_still_read(spark, fresh_dir):
    import os

    landing = fresh_dir / "landing"
    args = dict(
        source=str(landing),
        reports=str(fresh_dir / "reports"),
        checkpoint=str(fresh_dir / "checkpoint"),
        source_format="text",
    )
    write_files(landing, {"2020.csv": "S,20200101,TMAX,10\n"})
    _run(lambda: means_report_stream(spark, **args))
    # A late file that keeps a modification time a year older than the first one.
    late = write_files(landing, {"2019-late.csv": "S,20191231,TMAX,20\n"})[0]
    old = os.path.getmtime(str(landing / "2020.csv")) - 365 * 86400
    os.utime(late, (old, old))
    _run(lambda: means_report_stream(spark, **args))
    assert [r.line for r in latest_report(spark, args["reports"]).collect()] == ["S,NaN,15.0"]


def test_one_file_per_micro_batch_ends_equal_to_batch(spark, fresh_dir):
    landing = fresh_dir / "landing"
    write_files(landing, GOLDEN)
    query = _run(
        lambda: series_report_stream(
            spark,
            source=str(landing),
            reports=str(fresh_dir / "reports"),
            checkpoint=str(fresh_dir / "checkpoint"),
            source_format="text",
            max_files_per_trigger=1,
        )
    )
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
    assert _report_batches(fresh_dir / "reports") == ["batch=0", "batch=1", "batch=2"]
    assert sorted(r.line for r in latest_report(spark, str(fresh_dir / "reports")).collect()) == SERIES


def test_summary_table_stream_ends_equal_to_the_batch_table(spark, fresh_dir):
    from stationstats.plans.jobs import station_year_summaries
    from stationstats.sources.lines import read_line_files
    from stationstats.streaming import summary_table_stream

    landing = fresh_dir / "landing"
    args = (str(landing), str(fresh_dir / "sink"), str(fresh_dir / "checkpoint"))
    write_files(landing, {"1880.csv": GOLDEN["1880.csv"]})
    _run(lambda: summary_table_stream(spark, *args, source_format="text"))
    write_files(landing, {"1881.csv": GOLDEN["1881.csv"], "1883.csv": GOLDEN["1883.csv"] + "S,1,TMAX,bad\n"})
    _run(lambda: summary_table_stream(spark, *args, source_format="text"))
    got = sorted(tuple(r) for r in current_year_summaries(spark, str(fresh_dir / "sink")).collect())
    expected = sorted(tuple(r) for r in station_year_summaries(read_line_files(spark, str(landing))).collect())
    assert got == expected and len(got) == 6


def test_state_partitions_apply_to_the_query_only(spark, fresh_dir):
    landing = fresh_dir / "landing"
    write_files(landing, {"1880.csv": GOLDEN["1880.csv"]})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = _run(
        lambda: means_report_stream(
            spark,
            source=str(landing),
            reports=str(fresh_dir / "reports"),
            checkpoint=str(fresh_dir / "checkpoint"),
            source_format="text",
            state_partitions=2,
        )
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = sorted((fresh_dir / "checkpoint" / "offsets").glob("[0-9]*"))
    assert '"spark.sql.shuffle.partitions":"2"' in offsets[-1].read_text()
    assert query.lastProgress["numInputRows"] == 9


def test_one_alert_for_each_silence_also_after_restarts(spark, fresh_dir):
    from datetime import date, datetime, timedelta

    from stationstats.sources.feed import DELIVERIES_SCHEMA
    from stationstats.streaming import current_silence_alerts, silence_alerts_stream

    start = datetime(2024, 1, 1, 12, 0, 0, 5)
    landing, sink = fresh_dir / "landing", str(fresh_dir / "alerts")
    waves = [
        [("A", 0), (" A", 0), ("B", 0), ("B", 20), (None, 30)],  # exactly 30 days is not silence
        [("B", 35)],  # A has been silent since day 0
        [(None, 40), ("B", 64)],
        [("A", 70), ("B", 71), ("A", 101), ("B", 101), ("", 102)],  # A returns, and is silent for another 31 days
        [("B", 132)],  # A and B have been silent for 31 days, the station without a name for 30
    ]
    alerts = [[], [("A", 0)], [("A", 0)], [("A", 0), ("A", 70)], [("A", 0), ("A", 70), ("A", 101), ("B", 101)]]
    for number, rows in enumerate(waves):
        data = [(k, s, date(2023, 1, 1) + timedelta(d), "PRCP", None, 2023, start + timedelta(d)) for k, (s, d) in enumerate(rows)]
        spark.createDataFrame(data, DELIVERIES_SCHEMA).write.parquet(str(landing / f"wave-{number}"))
        for _ in range(2):  # the second start finds nothing new
            _run(lambda: silence_alerts_stream(spark, str(landing / "*"), sink, str(fresh_dir / "checkpoint")))
        found = sorted((r.station_id, (r.last_seen - start).days) for r in current_silence_alerts(spark, sink).collect())
        assert found == sorted(alerts[number]), number
    assert {r.last_obs_date - r.last_seen.date() for r in current_silence_alerts(spark, sink).collect()} == {timedelta(-365)}

"""Extreme values, stray characters and unfinished output; all rows are made up for the tests."""

from pyspark.sql import functions as F

from stationstats.functions.fields import field, line_fields, signed_long
from stationstats.operators import cluster_sorted, station_means, station_year_means
from stationstats.plans.jobs import means_report_lines
from stationstats.streaming import latest_report

LARGEST = 2**63 - 1


def test_means_of_the_largest_values(spark):
    rows = spark.createDataFrame([("A", 2020, "TMAX", LARGEST)] * 2, "station_id string, year int, element string, value bigint")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert station_means(rows).first().mean_tmax == float(LARGEST)
            assert station_year_means(rows).first().mean_tmax == float(LARGEST)
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_only_trimmed_characters_may_surround_a_value(spark):
    codes = [c for c in range(256) if chr(c) not in ",0123456789"]
    lines = [(c, f"A,20200101,TMAX,{text}") for c in codes for text in (f"{chr(c)}5", f"5{chr(c)}")]
    value = signed_long(field(line_fields("line"), 3))
    found = spark.createDataFrame(lines, "code int, line string").select("code", "line", value.alias("value")).where("value is not null")
    assert {(r.code, r.line[-1] == "5") for r in found.collect()} == {(c, side) for c in range(0x21) for side in (True, False)} | {
        (ord("+"), True), (ord("-"), True)
    }
    assert means_report_lines(spark.createDataFrame([("p", "A,1,TMAX,5\x7f")], "path string, line string"), "drop").count() == 0


def test_an_unfinished_report_is_passed_over(spark, fresh_dir):
    reports = str(fresh_dir / "reports")
    assert latest_report(spark, reports).count() == 0
    spark.createDataFrame([("A,1.0,2.0",)], "value string").write.text(f"{reports}/batch=3")
    (fresh_dir / "reports" / "batch=4").mkdir()
    assert [r.line for r in latest_report(spark, reports).collect()] == ["A,1.0,2.0"]


def test_busy_stations_span_partitions(spark):
    rows = spark.range(8000).select(F.when(F.col("id") % 2 == 0, "A").otherwise(F.col("id").cast("string")).alias("station_id"), (F.col("id") % 97).cast("int").alias("year"))
    laid = cluster_sorted(rows, partitions=8, whole_keys=False).withColumn("part", F.spark_partition_id())
    found = [(r.part, r.station_id, r.year) for r in laid.collect()]
    assert [x[1:] for x in found] == sorted(x[1:] for x in found)
    assert laid.groupBy("part").count().agg(F.max("count")).first()[0] <= 2 * 8000 / 8 + 42

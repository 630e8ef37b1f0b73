"""Column functions: mean arithmetic, Java double text, trimming and file years."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stationstats.functions import base_name, exact_mean, file_year, java_double_text, trim_text, truncated_mean


def test_truncated_mean_rounds_toward_zero(spark):
    rows = [(-75, 2), (-1, 2), (75, 2), (7, 0), (-9223372036854775807, 2), (10, 3)]
    df = spark.createDataFrame(rows, "total long, count long")
    got = [r[0] for r in df.select(truncated_mean(F.col("total"), F.col("count"))).collect()]
    assert got == [-37.0, 0.0, 37.0, None, float(-4611686018427387903), 3.0]


def test_exact_mean_is_null_without_readings(spark):
    df = spark.createDataFrame([(-83, 3), (5, 0)], "total long, count long")
    got = [r[0] for r in df.select(exact_mean(F.col("total"), F.col("count"))).collect()]
    assert got == [-27.666666666666668, None]


@pytest.mark.parametrize(
    "value,text",
    [
        (19.0, "19.0"),
        (-27.666666666666668, "-27.666666666666668"),
        (100.5, "100.5"),
        (1.0e7, "1.0E7"),
        (1.5e9, "1.5E9"),
        (9999999.5, "9999999.5"),
        (0.001, "0.001"),
        (1.0e-4, "1.0E-4"),
        (0.0, "0.0"),
        (None, "NaN"),
    ],
)
def test_java_double_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(java_double_text(F.col("x"))).first()[0] == text


def test_trim_keeps_unicode_spaces_and_case(spark):
    df = spark.createDataFrame([("\x00\t Ab c\x1f ",), ("﻿X ",), (" Y",)], "s string")
    assert [r[0] for r in df.select(trim_text("s")).collect()] == ["Ab c", "﻿X", " Y"]


def test_file_year_from_base_name(spark):
    df = spark.createDataFrame(
        [("s3://bucket/by_year/s001/2016-late.csv",), ("2020.csv.gz",), ("file:/a/b/1880.csv",)], "p string"
    )
    rows = df.select(base_name("p"), file_year("p")).collect()
    assert [tuple(r) for r in rows] == [("2016-late.csv", 2016), ("2020.csv.gz", 2020), ("1880.csv", 1880)]


@pytest.mark.parametrize("path", ["by_year/+201.csv", "by_year/201.csv", "by_year/２０２０.csv", "by_year/abcd.csv"])
def test_file_year_rejects_names_without_four_digits(spark, path):
    df = spark.createDataFrame([(path,)], "p string")
    with pytest.raises(PySparkException, match="four-digit year"):
        df.select(file_year("p")).collect()

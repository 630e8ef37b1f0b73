"""Golden reports over three small yearly files, byte for byte.

The inputs are invented station lines. They cover truncation of negative
yearly means, a station missing an element, a missing mean in and before a
station's last year, a gap year, a date that disagrees with the file year,
padding, lower-case elements and non-temperature rows.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from stationstats.operators import STATION_YEAR, summarize, with_file_year
from stationstats.plans.jobs import means_report, observations_to_aggregate, series_report
from tests.conftest import read_lines, write_files

GOLDEN = {
    "1880.csv": "\n".join(
        [
            "STA00000001,18800101,TMIN,-50,,,E,",
            "STA00000001,18800101,TMAX,10,,,E,",
            "STA00000001,18800102,TMAX,15,,,E,",
            "STA00000001,18800102,TMIN,-25,,,E,",
            "STA00000001,18800102,PRCP,7,,,E,",
            "STB00000002,18800101,TMAX,100,,,E,",
            "STC00000003,18800101,TMIN,-1,,,E,",
            "STC00000003,18800102,TMIN,0,,,E,",
            "STD00000004,18800101,SNOW,30,,,E,",
        ]
    )
    + "\n",
    "1881.csv": "STA00000001,18810101,TMAX,20,,,E,\n STB00000002 ,18810101, TMAX , 101 ,,,E,\nSTB00000002,18810101,tmin,5,,,E,\n",
    "1883.csv": "STA00000001,18840101,TMAX,31,,X,E,\nSTA00000001,18830101,TMIN,-8,,,E,\n",
}

MEANS = [
    "STA00000001,-27.666666666666668,19.0",
    "STB00000002,NaN,100.5",
    "STC00000003,-0.5,NaN",
]

SERIES = [
    "STA00000001,[(1880,-37.0,12.0),(1881,NULL,20.0),(1883,-8.0,31.0)]",
    "STB00000002,[(1880,NULL,100.0),(1881,0.0,101.0)]",
    "STC00000003,[(1880,0.0,0.0)]",
]


def test_means_report_matches_golden_lines(spark, fresh_dir):
    inputs = write_files(fresh_dir / "in", GOLDEN)
    means_report(spark, inputs, str(fresh_dir / "out"))
    assert read_lines(fresh_dir / "out") == MEANS


def test_series_report_matches_golden_lines(spark, fresh_dir):
    inputs = write_files(fresh_dir / "in", GOLDEN)
    series_report(spark, [str(fresh_dir / "in")], str(fresh_dir / "out"))
    assert read_lines(fresh_dir / "out") == SERIES


def test_consistent_series_prints_null_in_last_year(spark, fresh_dir):
    write_files(fresh_dir / "in", GOLDEN)
    series_report(spark, [str(fresh_dir / "in")], str(fresh_dir / "out"), last_missing="NULL")
    assert read_lines(fresh_dir / "out")[1] == "STB00000002,[(1880,NULL,100.0),(1881,NULL,101.0)]"


def test_station_year_summary_table(spark, fresh_dir):
    write_files(fresh_dir / "in", GOLDEN)
    from stationstats.sources.lines import read_line_files

    lines = read_line_files(spark, str(fresh_dir / "in"))
    summary = summarize(observations_to_aggregate(lines, "fail", file_years=True), STATION_YEAR)
    rows = sorted(tuple(r) for r in summary.collect())
    assert rows == [
        ("STA00000001", 1880, -75, 2, 25, 2),
        ("STA00000001", 1881, 0, 0, 20, 1),
        ("STA00000001", 1883, -8, 1, 31, 1),
        ("STB00000002", 1880, 0, 0, 100, 1),
        ("STB00000002", 1881, 0, 0, 101, 1),
        ("STC00000003", 1880, -1, 2, 0, 0),
    ]


def test_tmin_only_station_is_kept_and_every_tmin_counts(spark, fresh_dir):
    # Made-up lines: a TMIN reading seen before any TMAX of its station still counts.
    files = {"1990.csv": "S1,19900101,TMIN,-10,,,E,\nS1,19900101,TMAX,5,,,E,\nS1,19900102,TMIN,-23,,,E,\nS2,19900101,TMIN,4,,,E,\n"}
    inputs = write_files(fresh_dir / "in", files)
    means_report(spark, inputs, str(fresh_dir / "out"))
    assert read_lines(fresh_dir / "out") == ["S1,-16.5,5.0", "S2,4.0,NaN"]


def test_year_comes_from_file_name_not_date(spark, fresh_dir):
    write_files(fresh_dir / "in", {"1883.csv": GOLDEN["1883.csv"]})
    from stationstats.sources.lines import read_line_files

    years = with_file_year(read_line_files(spark, str(fresh_dir / "in"))).select(F.col("year")).distinct().collect()
    assert [r.year for r in years] == [1883]

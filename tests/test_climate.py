"""History, frost spells, quantiles, breaks and rolling means against brute force, on readings made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stationstats.operators.breaks import series_breaks, split_levels
from stationstats.operators.days import frost_spells, rolling_means
from stationstats.operators.history import HISTORY, extend_history, reading_history, readings_as_of
from stationstats.operators.quantiles import finalize_quantiles, merge_quantiles, summarize_quantiles

READINGS = "obs_id bigint, station_id string, obs_date date, year int, element string, value bigint, received_at timestamp_ntz"
DAY = dt.timedelta(1)
START = dt.date(2019, 12, 20)
rng = random.Random(17)


@pytest.fixture(scope="module")
def deliveries():
    """Deliveries of a few readings, many of them corrected, some several times at the same instant."""
    rows = []
    for obs_id in range(900):
        day = START + DAY * rng.randrange(25)
        arrived = dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(60))
        rows.append((obs_id, rng.choice("ab"), day, day.year, rng.choice(["TMIN", "TMAX"]), rng.randrange(-3, 3), arrived))
    return rows + rows[:40]


def known_at(deliveries, moment):
    latest = {}
    for obs_id, station, day, _, element, value, arrived in sorted(deliveries, key=lambda r: (r[6], r[0])):
        if arrived <= moment:
            latest[station, day, element] = value
    return sorted((*key, value) for key, value in latest.items())


def test_history_repeats_the_feed_at_any_moment(spark, deliveries):
    history = reading_history(spark.createDataFrame(deliveries, READINGS)).cache()
    for hour in (-1, 0, 7, 31, 59, 600):
        moment = dt.datetime(2020, 1, 1) + dt.timedelta(hours=hour)
        assert sorted(map(tuple, readings_as_of(history, moment).collect())) == known_at(deliveries, moment)
    rows = history.orderBy("station_id", "obs_date", "element", "valid_from").collect()
    for before, after in zip(rows, rows[1:]):
        if before[:3] == after[:3]:
            assert before.valid_to == after.valid_from and before.value != after.value
        else:
            assert before.valid_to is None


def test_history_grows_with_later_deliveries(spark, deliveries):
    split = dt.datetime(2020, 1, 2, 6)
    parts = [spark.createDataFrame([r for r in deliveries if (r[6] < split) is early], READINGS) for early in (True, False)]
    grown = extend_history(reading_history(parts[0]), parts[1]).select(*HISTORY)
    whole = reading_history(spark.createDataFrame(deliveries, READINGS)).select(*HISTORY)
    assert sorted(map(tuple, grown.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def readings_of(spark, values):
    """Readings from ``(station, days after the start, element, value)``."""
    rows = [(k, s, START + DAY * d, (START + DAY * d).year, e, v, None) for k, (s, d, e, v) in enumerate(values)]
    return spark.createDataFrame(rows, READINGS).repartition(3)


def test_frost_spells_cross_months_and_years(spark):
    cold = [("a", d, "TMIN", -1) for d in (0, 1, *range(10, 15), *range(20, 25))] + [("a", 12, "TMIN", 40), ("a", 2, "TMIN", 0), ("a", 3, "TMAX", -9)]
    rows = readings_of(spark, [*cold, ("warm", 5, "TMIN", 0), ("hot", 5, "TMAX", 300), ("", 3, "TMIN", -9999)])
    found = {r.station_id: tuple(r)[1:] for r in frost_spells(rows).collect()}
    assert found == {
        "a": (12, 5, START + 10 * DAY, START + 14 * DAY),
        "warm": (0, 0, None, None),
        "": (1, 1, START + 3 * DAY, START + 3 * DAY),
    }


def test_rolling_means_equal_brute_force(spark):
    values = [("busy", d, rng.choice(["TMIN", "TMAX"]), rng.randrange(-50, 50)) for d in range(0, 90) for _ in range(rng.choice([0, 0, 1, 6]))]
    values += [("sparse", d, "TMIN", d) for d in (0, 6, 7, 200)]
    got = {(r.station_id, (r.obs_date - START).days): (r.mean_tmin, r.mean_tmax) for r in rolling_means(readings_of(spark, values), 7).collect()}
    assert set(got) == {(s, d) for s, d, _, _ in values}
    for (station, day), means in got.items():
        for element, mean in zip(("TMIN", "TMAX"), means):
            window = [v for s, d, e, v in values if s == station and e == element and day - 7 < d <= day]
            assert mean == (sum(window) / len(window) if window else None)


@pytest.mark.parametrize("parts", [1, 60])
def test_quantiles_stay_within_a_hundredth_after_merging(spark, parts):
    n = 60_000
    values = spark.range(n).select(
        F.lit("busy").alias("station_id"), (F.col("id") % parts).alias("part"),
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id") % 10_000).cast("bigint").alias("value"),
    ).unionByName(spark.sql("select 'few' station_id, id % 2 part, id value from range(10)"))
    merged = merge_quantiles(summarize_quantiles(values, ["station_id", "part"]), ["station_id"])
    found = {r.station_id: r for r in finalize_quantiles(merged, {"median": 0.5, "p90": 0.9, "least": 0.0}).collect()}
    assert (found["few"].readings, found["few"].median, found["few"].p90, found["few"].least) == (10, 4, 8, 0)
    everything = [r.value for r in values.where("station_id = 'busy'").collect()]
    assert found["busy"].readings == n
    for q, value in ((0.5, found["busy"].median), (0.9, found["busy"].p90)):
        assert value in everything
        assert sum(v <= value for v in everything) >= (q - 0.01) * n and sum(v < value for v in everything) <= (q + 0.01) * n


def cheapest_split(values, price):
    """The best of all splits, tried one by one."""
    options = []
    for cuts in range(len(values)):
        for inner in combinations(range(1, len(values)), cuts):
            ends = (*inner, len(values))
            cost = Fraction(0)
            for first, end in zip((0, *inner), ends):
                level = Fraction(sum(values[first:end]), end - first)
                cost += price + sum((v - level) ** 2 for v in values[first:end])
            options.append((cost, len(ends), ends))
    return list(zip((0, *min(options)[2]), min(options)[2]))


def test_splits_equal_exhaustive_search():
    for _ in range(150):
        values = [rng.choice([0, 0, 1, 3, 60]) for _ in range(rng.randint(1, 9))]
        for price in (0, 2, 50, 2000):
            assert split_levels(values, price) == cheapest_split(values, price)


def test_breaks_of_a_station_that_moved(spark):
    values = [("s", 365 * k + 30, "TMIN", 10 if k < 4 else 150) for k in (0, 1, 3, 5, 6)] + [("s", 30, "TMAX", -7), ("s", 31, "TMAX", -8)]
    found = sorted(map(tuple, series_breaks(readings_of(spark, values)).collect()))
    assert found == [("s", "TMAX", 2020, 2020, 1, -7.0), ("s", "TMIN", 2020, 2023, 3, 10.0), ("s", "TMIN", 2025, 2026, 2, 150.0)]


def test_no_readings(spark):
    none = spark.createDataFrame([], READINGS)
    for job in (reading_history, frost_spells, rolling_means, series_breaks):
        assert job(none).collect() == []
    assert merge_quantiles(summarize_quantiles(none, ["station_id"]), ["station_id"]).collect() == []


def test_the_yearly_means_behind_breaks_are_truncated(spark):
    by_year = defaultdict(list)
    for k, value in enumerate([-75, -74, -76, -74, 33, 34]):
        by_year[START.year + 1 + k // 4].append(("s", 20 + 366 * (k // 4), "TMIN", value))
    found = series_breaks(readings_of(spark, sum(by_year.values(), []))).orderBy("from_year").collect()
    assert [r.level for r in found] == [-74.0, 33.0]

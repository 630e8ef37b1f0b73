"""Stations under two ids against a comparison of all pairs, on readings made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from stationstats.operators.twins import close_pairs, duplicate_stations, placed_prints

READINGS = "station_id string, obs_date date, element string, value bigint"
START = dt.date(2020, 1, 1)


def readings(seed: int):
    """Stations with few different values, so that strangers share many; some copy a part of another's readings."""
    rng = random.Random(seed)
    stations = {}
    for k in range(40):
        own = {(START + dt.timedelta(rng.randrange(40)), rng.choice(["TMIN", "TMAX"]), rng.randrange(4)) for _ in range(rng.choice([3, 6, 20, 70]))}
        stations[f"s{k}"] = own
        copied = {x for x in sorted(own) if rng.random() < rng.choice([0.45, 0.55, 0.7, 1])}
        stations[f"s{k}X"] = copied | {(START, "TMIN", 100 + j) for j in range(rng.choice([0, 0, 2]))}
    return stations


def all_pairs(stations, min_shared, min_similarity):
    found = set()
    for a, b in combinations(sorted(stations), 2):
        shared, union = len(stations[a] & stations[b]), len(stations[a] | stations[b])
        if shared >= min_shared and shared / union >= min_similarity:
            found.add((a, b, shared, shared / union))
    return found


@pytest.mark.parametrize("seed,min_shared,min_similarity", [(1, 5, 0.5), (2, 5, 0.5), (3, 1, 0.3), (4, 2, 0.7)])
def test_pairs_equal_a_comparison_of_all(spark, seed, min_shared, min_similarity):
    stations = readings(seed)
    rows = [(s, *x) for s, own in stations.items() for x in sorted(own)]
    found = duplicate_stations(spark.createDataFrame(rows + rows[:50], READINGS), min_shared, min_similarity).collect()
    expected = all_pairs(stations, min_shared, min_similarity)
    assert len(found) == len(expected) > 10
    assert set(map(tuple, found)) == expected


def test_strangers_with_many_common_prints_are_not_compared(spark):
    """Each holds a quarter of the same 800 prints, so any two share about 50, but far from half of all."""
    rng = random.Random(5)
    every = [(START + dt.timedelta(day), "TMIN", value) for day in range(40) for value in range(20)]
    stations = {f"s{k:02}": set(rng.sample(every, 200)) for k in range(12)}
    stations["s00X"] = set(sorted(stations["s00"])[:160])
    rows = [(s, *x) for s, own in stations.items() for x in sorted(own)]
    pairs = close_pairs(placed_prints(spark.createDataFrame(rows, READINGS)), 5, 0.5).collect()
    assert [(x.station_a, x.station_b) for x in pairs] == [("s00", "s00X")]


def test_no_readings_and_no_dates(spark):
    assert duplicate_stations(spark.createDataFrame([], READINGS)).collect() == []
    undated = [(s, None, "TMIN", k) for s in "ab" for k in range(9)]
    assert duplicate_stations(spark.createDataFrame(undated, READINGS)).collect() == []


def test_thresholds_are_checked(spark):
    with pytest.raises(ValueError):
        duplicate_stations(spark.createDataFrame([], READINGS), min_similarity=0)

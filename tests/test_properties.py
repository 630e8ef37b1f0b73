"""Results that must not depend on splits, order or partitioning.

Readings are generated small and odd: empty and padded station ids, negative
values, the -9999 sentinel, stations with one element only, repeated rows.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationstats.operators import (
    STATION,
    STATION_YEAR,
    finalize_means,
    merge_summaries,
    spread_elements,
    station_means,
    station_year_means,
    summarize,
)

READING_SCHEMA = "obs_id bigint, station_id string, year int, element string, value bigint"

readings_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "", "C C", "é"]),
        st.integers(2015, 2018),
        st.sampled_from(["TMIN", "TMAX", "PRCP"]),
        st.one_of(st.integers(-400, 400), st.just(-9999), st.just(3_000_000_000)),
    ),
    min_size=0,
    max_size=40,
)


def _frame(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], READING_SCHEMA)


def _brute_means(rows, by_year: bool, truncate: bool):
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for station, year, element, value in rows:
        if element not in ("TMIN", "TMAX"):
            continue
        key = (station, year) if by_year else (station,)
        slot = 0 if element == "TMIN" else 2
        sums[key][slot] += value
        sums[key][slot + 1] += 1

    def mean(total, count):
        if count == 0:
            return None
        if truncate:
            quotient = abs(total) // count
            return float(quotient if total >= 0 else -quotient)
        return total / count

    return {key: (mean(v[0], v[1]), mean(v[2], v[3])) for key, v in sums.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings_strategy, seed=st.integers(0, 1000))
def test_merged_split_summaries_equal_one_pass(spark, rows, seed):
    obs = _frame(spark, rows)
    rng = random.Random(seed)
    parts = [[], [], []]
    for row in rows:
        parts[rng.randrange(3)].append(row)
    summaries = [summarize(_frame(spark, part), STATION_YEAR) for part in parts]
    merged = merge_summaries(*summaries, keys=STATION_YEAR)
    whole = summarize(obs, STATION_YEAR)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in whole.collect())
    rolled = finalize_means(merge_summaries(merged, keys=STATION), STATION)
    assert sorted(tuple(r) for r in rolled.collect()) == sorted(tuple(r) for r in station_means(obs).collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings_strategy)
def test_means_match_brute_force(spark, rows):
    obs = _frame(spark, rows)
    got = {(r.station_id,): (r.mean_tmin, r.mean_tmax) for r in station_means(obs).collect()}
    assert got == _brute_means(rows, by_year=False, truncate=False)
    yearly = {(r.station_id, r.year): (r.mean_tmin, r.mean_tmax) for r in station_year_means(obs).collect()}
    assert yearly == _brute_means(rows, by_year=True, truncate=True)


def test_spread_rows_merge_into_the_summary(spark):
    rows = [("A", 2015, "TMIN", -75), ("A", 2015, "TMIN", 0), ("A", 2015, "TMAX", 10), ("A", 2015, "TMAX", 10)]
    obs = _frame(spark, rows)
    spread = spread_elements(obs)
    assert spread.columns == ["obs_id", "station_id", "year", "tmin_sum", "tmin_count", "tmax_sum", "tmax_count"]
    merged = merge_summaries(spread, keys=STATION_YEAR).collect()
    assert [tuple(r) for r in merged] == [("A", 2015, -75, 2, 20, 2)]
    yearly = station_year_means(obs).collect()
    assert [tuple(r) for r in yearly] == [("A", 2015, -37.0, 10.0)]


def test_truncation_toward_zero_never_negative_zero(spark):
    obs = _frame(spark, [("S", 2015, "TMIN", -1), ("S", 2015, "TMIN", 0)])
    row = station_year_means(obs).first()
    assert row.mean_tmin == 0.0 and math.copysign(1.0, row.mean_tmin) == 1.0

"""Every named query against its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from stationstats.plans import climate_queries, feed_queries, line_queries, summary_queries

MODULES = (climate_queries, feed_queries, line_queries, summary_queries)
PAIRS = [
    (name[: -len("_SQL")].lower(), module)
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL")
]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sorted(rows):
    return sorted((_norm(tuple(r)) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, test_data_dir):
    folder = test_data_dir / request.param
    con = duckdb.connect()
    for table in ("obs_lines", "daily_obs", "station_summaries"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield str(folder), con
    con.close()


@pytest.mark.parametrize("query,module", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, tables, query, module):
    folder, con = tables
    got = _sorted(getattr(module, query)(spark, folder).collect())
    expected = _sorted(con.execute(getattr(module, query.upper() + "_SQL")).fetchall())
    assert got == expected


@pytest.mark.parametrize("query", ["parse_observations", "means_report", "series_report"])
def test_strict_queries_fail_on_the_tables_malformed_lines(spark, test_data_dir, query):
    with pytest.raises(Exception, match="malformed observation line"):
        getattr(line_queries, query)(spark, str(test_data_dir / "sf0.001")).collect()

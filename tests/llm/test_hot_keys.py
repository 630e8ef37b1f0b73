"""Keys that hold most rows: joins, components, copies and common passages. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationstats.llm.components import connected_components
from stationstats.llm.contamination import contamination
from stationstats.llm.hot_keys import looked_up
from stationstats.llm.near_duplicates import near_duplicates
from stationstats.llm.vectors import near_vectors

N = 6000


@pytest.fixture
def shuffled_joins(spark):
    """Joins that send rows to the task of their key, as those of large tables do."""
    own = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {key: spark.conf.get(key) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_a_busy_key_is_shared_out(spark, shuffled_joins):
    rows = spark.range(N).select(F.col("id").alias("row"), F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id") % 50).alias("key"))
    values = rows.groupBy("key").agg(F.count("*").alias("n"), (F.first("key") * 2).alias("value"))
    found = looked_up(rows, values, "key", "row", N).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.row for r in found) == list(range(N))
    assert all(r.value == 2 * r.key for r in found)
    assert max(Counter(r.task for r in found).values()) < N / 4


def test_components_around_hubs(spark):
    star = spark.range(1, N).select(F.lit(N).cast("bigint").alias("a"), F.col("id").alias("b"))
    other = spark.range(N + 1, N + 500).select(F.col("id").alias("a"), F.lit(N + 500).cast("bigint").alias("b"))
    found = {r.node: r.component for r in connected_components(star.union(other)).collect()}
    assert found == {k: 1 if k <= N else N + 1 for k in range(1, N + 501)}


def test_most_documents_are_copies(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(k, text if k % 4 else f"{text} and {k} is told apart by many other words like {k * 7} or {k * 9}") for k in range(800)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(found) == 800
    assert all(r.component_id == (1 if k % 4 else k) and r.kept == (k == 1 or k % 4 == 0) for k, r in found.items())


def test_most_vectors_are_copies(spark):
    rows = [(k, [1.0, 2.0, 3.0] if k % 4 else [-1.0, float(k), 0.0]) for k in range(0, 800)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    assert all(r.n_links == 599 and r.component_id == 1 for k, r in found.items() if k % 4)


def test_a_passage_in_many_items_and_documents(spark):
    common = " ".join(f"common{k}" for k in range(14))
    items = [(f"i{k:03}", f"{common} item{k}" if k % 2 else common) for k in range(120)] + [("z", "a whole short item"), ("none", None)]
    docs = [(k, f"start{k} {common} end{k}" + (" a whole short item" if k % 3 == 0 else "")) for k in range(600)] + [(-1, "clean words only")]
    found = contamination(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id string, text string")
    ).collect()
    shared = [f"i{k:03}" for k in range(120)]
    for r in found:
        short = r.doc_id % 3 == 0 and r.doc_id >= 0
        assert (r.n_hit, r["items"]) == ((0, []) if r.doc_id < 0 else (14 + 4 * short, shared + ["z"] * short))
    assert len(found) == 601


def test_the_last_step_does_not_repeat_the_earlier_ones(spark):
    """The driver plans and keeps every exchange of a plan, so steps read stored tables instead of each other's plans."""
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(words if k < 3 else words[k : k + 20])) for k in range(9)]
    plan = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") <= 6

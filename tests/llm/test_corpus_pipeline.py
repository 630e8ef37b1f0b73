"""Stages of the corpus pipeline on small rows made up for the tests."""

from corpus_pipeline import one_of_each_group, without_benchmarks

SCHEMA = "doc_id bigint, text string"


def words(start, count):
    return " ".join(f"w{k}" for k in range(start, start + count))


def test_benchmark_passages_go_without_an_id_too(spark, fresh_dir):
    spark.createDataFrame([(1, words(0, 20))], "item_id bigint, text string").write.parquet(str(fresh_dir / "benchmark.parquet"))
    clean = [(None, words(100, 30)), (1, words(200, 30)), (3, None)]
    docs = spark.createDataFrame([*clean, (None, words(0, 30)), (1, words(5, 40)), (2, words(0, 30))], SCHEMA)
    rest = without_benchmarks(spark, docs, str(fresh_dir))
    assert rest.columns == docs.columns and sorted(map(tuple, rest.collect()), key=str) == sorted(clean, key=str)


def test_one_of_each_group_whatever_the_ids(spark):
    a, b, c, d = (words(k, 30) for k in (0, 100, 200, 300))
    docs = spark.createDataFrame([(None, a), (None, a), (7, b), (7, c), (5, c), (9, d), (None, d), (8, d), (None, None)], SCHEMA)
    rest = one_of_each_group(spark, docs, "")
    assert rest.columns == docs.columns
    assert sorted(map(tuple, rest.collect()), key=str) == sorted([(None, a), (7, b), (5, c), (8, d), (None, None)], key=str)

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.hot_keys import looked_up
from stationstats.sources.storage import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Spark keeps the shuffle and checkpoint files of tables that are no longer
    used until the driver collects its garbage, which a small heap can put off
    for the whole job. So each call first asks for a collection.
    """
    spark = df.sparkSession
    work_dir(spark)
    spark.sparkContext._jvm.System.gc()
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour. The
    link table never grows, and the number of turns grows with the logarithm of
    the number of nodes. Links with a null end are ignored, repeated links and
    links of a node with itself change nothing; without links the result is empty.
    The links of a node that has very many are shared out among tasks.
    """
    edges = stored(
        links.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    total = edges.count()
    if not total:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("n"))
        large = looked_up(both.where("b > a"), least, "a", "b", 2 * total).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct())  # it is read five times below; the driver would plan and run it for each
        least = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        small = looked_up(large, least, "a", "b", total).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(least.select("a", "low")).distinct()
        del both, least, large, small  # their shuffle files can go once the new links are stored
        edges = stored(edges)
        # A sum over hashes of the links tells whether the turn changed any of them.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))

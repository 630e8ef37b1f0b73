"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those it
keeps, whole and with all their columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.llm.components import stored
from stationstats.llm.contamination import contamination
from stationstats.llm.key_filter import without
from stationstats.llm.language import with_language
from stationstats.llm.near_duplicates import near_duplicates
from stationstats.llm.packing import packed
from stationstats.llm.quality import quality_scores
from stationstats.llm.queries import GOOD, language_model, quality_model, table, tokenizer_file
from stationstats.sources.storage import run_folder

SURE = 0.5  # least score of a document's language


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    model = quality_model(docs, table(spark, sf_dir, "labels"))
    return quality_scores(docs, model).where(F.col("score") >= GOOD).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is surely in one of the languages of the corpus."""
    found = with_language(docs, language_model(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= SURE)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, if any has one.

    Rows are told apart by a number, so missing and repeated ids do no harm. The
    numbered rows are written first, because another reading could number them differently.
    """
    folder = run_folder(spark, "numbered-documents")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = near_duplicates(numbered, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    members = stored(groups.join(numbered.select("row", "doc_id"), "row"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    return without(numbered, stored(members.select("row").join(first, "row", "left_anti")), "row").drop("row")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item; their text alone decides, with or without an id."""
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    found = contamination(keyed, table(spark, sf_dir, "benchmark"), id_col="text_key").where("contaminated")
    return without(keyed, stored(found.select(F.col("doc_id").alias("text_key")).distinct()), "text_key").drop("text_key")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of token sequences, with their ids."""
    return packed(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to a folder of this run and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

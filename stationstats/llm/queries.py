"""Named queries: each operator over its whole table, with the settings used in production.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.llm.archives import read_archives, write_archives
from stationstats.llm.contamination import contamination
from stationstats.llm.html_text import main_texts
from stationstats.llm.language import LanguageModel, fit_languages, vocabulary, with_language
from stationstats.llm.near_duplicates import Similarity, near_duplicates
from stationstats.llm.packing import packed
from stationstats.llm.quality import QualityModel, fit_quality, quality_scores
from stationstats.llm.repeated_lines import repeated_lines, with_kept_lines
from stationstats.llm.vectors import near_vectors
from stationstats.sources.storage import run_folder

GOOD = 0.3  # score from which a text counts as good


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates: 85 hundredths of their three-word shingles in common."""
    return near_duplicates(table(spark, sf_dir, "documents"), Similarity(shingle=3, percent=85, depth=5))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in passages of ten words of a benchmark item."""
    found = contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("items", ","), 256)).drop("items")


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's group of near duplicates by cosine."""
    return near_vectors(table(spark, sf_dir, "embeddings"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents as token sequences of at most 4096 ids, one row per piece of a document."""
    return packed(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def fold(folds: int) -> Column:
    """The part, out of ``folds``, that a document's id puts it in; one part is held out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality classifier, learned from all documents but those of part 0 of 5."""
    return fit_quality(docs, labels, fold(5) != 0)


def language_model(docs: DataFrame) -> LanguageModel:
    """The language model, learned from all documents but those of part 2 of 4."""
    return fit_languages(docs, fold(4) != 2, vocabulary(tokenizer_file("piece_bpe_32k.model")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good each document's text is, from 0 to 1, and whether that is good enough."""
    docs = table(spark, sf_dir, "documents")
    scored = quality_scores(docs.select("doc_id", "text"), quality_model(docs, table(spark, sf_dir, "labels")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document's text, and how sure it is."""
    docs = table(spark, sf_dir, "documents")
    found = with_language(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each page and its length in code points."""
    texts = main_texts(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives in a folder of this run, and list the records read back."""
    folder = run_folder(spark, "archives")
    write_archives(table(spark, sf_dir, "pages"), folder)

    def page(record: str) -> Column:
        return F.split(record, ":")[2].try_cast("bigint")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"),
    )


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses because ten documents have them, and a digest of what it keeps."""
    docs = table(spark, sf_dir, "documents")
    kept = with_kept_lines(docs, repeated_lines(docs, min_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

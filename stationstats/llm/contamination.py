"""Passages of benchmark items inside documents, found by winnowing.

Both sides keep the least hash of every few consecutive word grams, so any two
texts that share ``window`` consecutive words keep a common one. Kept grams are
joined on their hash, and each hit is extended word by word to the passage that
both texts share; it counts when it is a whole window or longer. Items shorter
than a window are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.components import stored
from stationstats.llm.hot_keys import looked_up
from stationstats.llm.key_filter import key_bits, may_hold
from stationstats.llm.words import ALPHANUMERIC, gram_hashes, hashed_words, mix, smaller_batches

GRAM = 5


def _kept_grams(words: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that winnowing keeps, over the words of many texts at once."""
    grams = gram_hashes(words, GRAM)
    span = window - GRAM + 1
    windows = len(words) - window + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = grams[:windows].copy()
    for k in range(1, span):
        np.minimum(least, grams[k : k + windows], out=least)
    text_end = np.repeat(at[1:], np.diff(at))
    inside = np.arange(windows) + window <= text_end[:windows]
    kept = np.zeros(len(grams), bool)
    for k in range(span):
        kept[k : k + windows] |= inside & (grams[k : k + windows] == least)
    where = np.flatnonzero(kept)
    return where, grams[where]


def _whole_grams(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all grams of ``size`` words that lie within one text."""
    grams = mix(gram_hashes(words, size) + np.uint64(size))
    where = np.flatnonzero(np.arange(len(grams)) + size <= np.repeat(at[1:], np.diff(at))[: len(grams)])
    return where, grams[where]


def _around(words: np.ndarray, at: np.ndarray, where: np.ndarray, window: int, edge: int) -> np.ndarray:
    """The words of every window that can hold the gram at ``where``; ``edge`` stands for places outside the text."""
    margin = window - GRAM
    place = where[:, None] + np.arange(-margin, window)
    text = np.searchsorted(at, where, "right") - 1
    outside = (place < at[text][:, None]) | (place >= at[text + 1][:, None])
    return np.where(outside, np.uint64(edge), words[np.clip(place, 0, len(words) - 1)])


def _binaries(rows: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in rows], pa.binary())


def _item_grams(items: DataFrame, window: int) -> DataFrame:
    """``gram, size, item, near`` for every benchmark item: its kept grams, or itself whole when it is short."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, 1):
            words, at, _, _ = hashed_words(batch.column(1), ALPHANUMERIC)
            where, grams = _kept_grams(words, at, window)
            near, size = _binaries(_around(words, at, where, window, 1)), np.full(len(where), window)
            lengths = np.diff(at)
            for short in range(1, window):
                whole = at[:-1][lengths == short]
                place, own = _whole_grams(words, at, short)
                own = own[np.isin(place, whole)]
                where, grams = np.concatenate([where, whole]), np.concatenate([grams, own])
                size = np.concatenate([size, np.full(len(whole), short)])
                near = pa.concat_arrays([near, pa.nulls(len(whole), pa.binary())])
            item = batch.column(0).take(pa.array(np.searchsorted(at, where, "right") - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(size, pa.int32()), item, near], ["gram", "size", "item", "near"]
            )

    return items.mapInArrow(rows, "gram bigint, size int, item string, near binary").distinct()


def _document_grams(bits, window: int, shorts: list[int]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, 2):
            words, at, _, _ = hashed_words(batch.column(2), ALPHANUMERIC)
            found = []
            for size in [window, *shorts]:
                where, grams = _kept_grams(words, at, window) if size == window else _whole_grams(words, at, size)
                known = may_hold(bits.value, grams)
                where, grams = where[known], grams[known]
                near = _binaries(_around(words, at, where, window, 0)) if size == window else pa.nulls(len(where), pa.binary())
                found.append((where, grams, np.full(len(where), size), near))
            where, grams, size = (np.concatenate(x) for x in list(zip(*found))[:3])
            near = pa.concat_arrays([x[3] for x in found])
            text = np.searchsorted(at, where, "right") - 1
            order = np.argsort(text, kind="stable")
            hits = pa.StructArray.from_arrays(
                [
                    pa.array(grams[order].view(np.int64)), pa.array(size[order], pa.int32()),
                    pa.array((where - at[text])[order]), near.take(pa.array(order)),
                ],
                ["gram", "size", "place", "near"],
            )
            ends = np.searchsorted(text[order], np.arange(len(at)), "left").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(at)), pa.ListArray.from_arrays(pa.array(ends), hits)],
                ["row", "doc_id", "n_words", "hits"],
            )

    return rows


def _passages(window: int):
    """Each hit extended as far as both texts agree, if that makes a window."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = window - GRAM
        for batch in batches:
            place, size = batch.column(1).to_numpy(), batch.column(2).to_numpy().astype(np.int64)
            first, end = place.copy(), place + size
            long = np.flatnonzero(size == window)
            if len(long):
                ours, theirs = (
                    np.frombuffer(b"".join(batch.column(k).take(pa.array(long)).to_pylist()), np.uint64).reshape(len(long), -1)
                    for k in (3, 4)
                )
                same = ours == theirs
                before = np.cumprod(same[:, :margin][:, ::-1], axis=1).sum(axis=1)
                after = np.cumprod(same[:, margin + GRAM :], axis=1).sum(axis=1)
                agree = same[:, margin : margin + GRAM].all(axis=1) & (before + GRAM + after >= window)
                first[long] = place[long] - before
                end[long] = np.where(agree, place[long] + GRAM + after, first[long])
            found = end > first
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(5), pa.array(first), pa.array(end - 1)], ["row", "context", "first", "last"]
            ).filter(pa.array(found))

    return rows


def _named(passages: DataFrame, known: DataFrame, total: int) -> DataFrame:
    """``row, items`` for each document with passages; documents with the same passages share one look-up of their items."""
    found = passages.groupBy("row").agg(F.sort_array(F.collect_set("context")).alias("contexts"))
    found = found.withColumn("passages", F.xxhash64("contexts"))
    different = found.groupBy("passages").agg(F.count("*").alias("n"), F.first("contexts").alias("contexts"))
    items = different.select("passages", "n", F.explode("contexts").alias("context")).join(known.select("context", "item").distinct(), "context")
    items = items.groupBy("passages", "n").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return looked_up(found.select("row", "passages"), items, "passages", "row", total).select("row", "items")


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items, contaminated``, one row per row of ``docs``.

    A word of a document is hit when it lies in a passage of ``window`` words
    that an item has too, or in a whole item shorter than that. ``items`` lists
    the ids of the items found, sorted as strings. Words are runs of ASCII
    letters and digits and of non-ASCII characters; A-Z equal a-z. Null and empty
    texts have no words on either side and hit nothing. Repeated documents each
    get their row, repeated items count once by their id, items without id count
    as one with an empty id. Without items nothing is hit.
    """
    spark = docs.sparkSession
    known = stored(
        _item_grams(
            items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.col(item_text_col).cast("string")), window
        ).withColumn("context", F.xxhash64("gram", "size", "near"))
    )
    shorts = sorted(r[0] for r in known.where(F.col("size") < window).select("size").distinct().collect())
    bits = spark.sparkContext.broadcast(key_bits(known, F.col("gram")))
    scanned = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
        .mapInArrow(
            _document_grams(bits, window, shorts),
            "row bigint, doc_id bigint, n_words bigint, hits array<struct<gram: bigint, size: int, place: bigint, near: binary>>",
        )
    )
    hits = scanned.where(F.size("hits") > 0).select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    # Items that agree around a gram are compared as one; what they are called comes in afterwards.
    contexts = known.select("gram", "size", "context", F.col("near").alias("item_near")).distinct()
    passages = stored(
        hits.join(contexts, ["gram", "size"])
        .select("row", "place", "size", "near", "item_near", "context")
        .mapInArrow(_passages(window), "row bigint, context bigint, first bigint, last bigint")
    )
    words = passages.select("row", "first", "last").distinct()
    words = words.select("row", F.explode(F.sequence("first", "last")).alias("place")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    named = _named(passages, known, scanned.count())
    none = F.array().cast("array<string>")
    return (
        scanned.select("row", "doc_id", "n_words")
        .join(words.join(named, "row"), "row", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
            F.coalesce("items", none).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )

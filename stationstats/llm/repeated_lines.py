"""Lines that many documents share, found without moving any text.

Every line becomes a hash. The hashes are sorted in ranges by hash, document and
position, so a line that is in a third of all documents spreads over many tasks.
Each task streams over its range and tells which lines go; what one task can't
know, how often its first and last line occur in the ranges beside it, comes from
a first pass that returns two rows for each task. The result is a compressed
bitmap of lines for each document that loses any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stationstats.llm.components import stored
from stationstats.llm.words import smaller_batches

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_hashes(text: Column, min_chars: int = 1) -> Column:
    """A hash for each line of ``text``; null for lines whose key has under ``min_chars`` characters.

    The key of a line is the line without ASCII white space at its ends and with A-Z in lower case.
    """

    def hashed(line: Column) -> Column:
        key = F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)
        return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), hashed)


def document_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart: a hash of id and text, so rows equal in both are one document."""
    return F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))


def _runs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and how many documents it has."""
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    new_doc = new_key | np.concatenate([[True], docs[1:] != docs[:-1]])
    starts = np.flatnonzero(new_key)
    return starts, np.add.reduceat(new_doc.astype(np.int64), starts)


def _numbers(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def _range_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a task's range, with their numbers of documents there."""
    first, last, before = None, None, None
    for keys, docs, _ in map(_numbers, batches):
        if not len(keys):
            continue
        starts, counts = _runs(keys, docs)
        if last and last[0] == keys[0]:
            counts[0] += last[1] - (before == docs[0])
        else:
            first = first or last
        if len(starts) > 1:
            first = first or (int(keys[0]), int(counts[0]))
        last, before = (int(keys[-1]), int(counts[-1])), docs[-1]
    ends = [x for x in (first, last) if x]
    if ends:
        part = TaskContext.get().partitionId()
        columns = [[part] * len(ends), [x[0] for x in ends], [x[1] for x in ends]]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["part", "key", "docs"])


def _common_lines(ranged: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """``doc, position`` of every line that goes, from hashes sorted in ranges."""
    ends = sorted(ranged.mapInArrow(_range_ends, "part bigint, key bigint, docs bigint").collect())
    total: dict[int, int] = {}
    begins: dict[int, int] = {}
    for part, key, docs in ends:
        total[key] = total.get(key, 0) + docs
        begins.setdefault(key, part)
    known = np.array(sorted(key for key in total if total[key] >= min_docs), np.int64)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        going = None  # a common key whose first line has been passed already
        held = [np.zeros(0, np.int64)] * 3  # lines of a key that may still turn out to be common

        def gone(rows: list[np.ndarray], last: bool) -> pa.RecordBatch:
            nonlocal going, held
            keys, docs, places = rows
            starts, counts = _runs(keys, docs)
            common = (counts >= min_docs) | np.isin(keys[starts], known)
            passed = going is not None and keys[0] == going
            common[0] |= passed
            drop = np.repeat(common, np.diff(np.append(starts, len(keys))))
            if keep_first:
                drop[starts] = False
                drop[0] = common[0] and (passed or begins.get(int(keys[0]), part) < part)
            if common[-1]:
                going, held = keys[-1], [x[:0] for x in rows]
            elif not last:
                held = [x[starts[-1] :] for x in rows]
            return pa.RecordBatch.from_arrays([pa.array(docs[drop]), pa.array(places[drop])], ["doc", "position"])

        for batch in batches:
            if batch.num_rows:
                yield gone([np.concatenate(x) for x in zip(held, _numbers(batch))], False)

    return ranged.mapInArrow(lines, "doc bigint, position bigint")


@F.arrow_udf(BinaryType())
def _bitmaps(sizes: pa.Array, dropped: pa.Array) -> pa.Array:
    out = []
    for size, places in zip(sizes.to_pylist(), dropped):
        keep = np.ones(size, bool)
        keep[places.values.to_numpy()] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc, n_lines, n_dropped, kept`` for each document that shares lines with many others.

    A line goes when at least ``min_docs`` documents have one with the same key
    (see :func:`line_hashes`); ``keep_first`` spares the first of them by
    document id and position. ``doc`` is the :func:`document_key`, and ``kept``
    a compressed bitmap for :func:`with_kept_lines`. Documents that keep all
    lines are left out. A null or empty text is one empty line, whose key is too
    short to be shared. Equal rows are one document. Keys are 64-bit hashes: two
    different lines could be taken for one another by chance once a corpus holds
    several billion different lines.
    """
    if min_docs < 1 or min_chars < 1:
        raise ValueError("min_docs and min_chars must be at least 1")
    hashed = stored(
        docs.select(
            F.col(id_col).alias("id"), document_key(id_col, text_col).alias("doc"), line_hashes(F.col(text_col), min_chars).alias("keys")
        )
    ).dropDuplicates(["doc"])
    lines = hashed.select("id", "doc", F.posexplode("keys").alias("position", "key")).where("key is not null")
    ranged = lines.repartitionByRange("key", "id", "doc").sortWithinPartitions("key", "id", "doc", "position")
    dropped = _common_lines(stored(ranged.select("key", "doc", F.col("position").cast("bigint"))), min_docs, keep_first)
    lists = dropped.groupBy("doc").agg(F.collect_list("position").alias("dropped"))
    found = hashed.select("doc", F.size("keys").alias("n_lines")).join(lists, "doc")
    return found.select("doc", "n_lines", F.size("dropped").alias("n_dropped"), _bitmaps("n_lines", "dropped").alias("kept"))


def with_kept_lines(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_dropped, text``: every row of ``docs``, its text without the lines that ``found`` drops."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), document_key(id_col, text_col).alias("doc"))
    joined = texts.join(found.select("doc", "n_dropped", "kept"), "doc", "left")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, 1):
            texts, sizes = [], []
            for text, kept in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                sizes.append(text.count("\n") + 1)
                if kept is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(kept), np.uint8), count=sizes[-1])
                    text = "\n".join(compress(text.split("\n"), bits))
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), batch.column(2), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    columns = joined.select("doc_id", "text", F.coalesce(F.col("n_dropped").cast("bigint"), F.lit(0)).alias("n_dropped"), "kept")
    return columns.mapInArrow(rows, f"doc_id {kind}, n_lines bigint, n_dropped bigint, text string")

"""Near-duplicate documents by MinHash signatures searched as an LSH forest.

Each distinct set of word shingles gets a MinHash signature. The forest is a
number of sort orders of the signatures, each starting at another position of
the signature. Sets that agree on the first ``depth`` positions of an order lie
together in one region of it, and the longer their common prefix, the closer
they lie. The search depth adapts to the region: in a small region every pair
is a candidate; in a crowded one only the neighbours with the longest common
prefixes are, and after these have been linked, the pairs that still lie in
different groups are compared as well. So no candidate of a crowded region is
lost, and a region full of copies is never expanded into all its pairs.
Candidates become links only when their full shingle sets are similar enough.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.components import connected_components, stored
from stationstats.llm.hot_keys import looked_up
from stationstats.llm.key_filter import may_match
from stationstats.llm.words import SPACED, gram_hashes, hashed_words, mix, smaller_batches


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how the forest searches for it.

    ``shingle`` words make a shingle; two documents are linked when the Jaccard
    similarity of their shingle sets is at least ``percent`` hundredths. The
    number of sort orders follows from ``missed``, the chance that a pair of
    exactly that similarity shares no region.
    """

    shingle: int = 5
    percent: int = 80
    depth: int = 4
    missed: float = 1e-5
    crowded: int = 32
    block_bytes: int = 8 << 20

    @property
    def orders(self) -> int:
        return math.ceil(math.log(self.missed) / math.log(1 - (self.percent / 100) ** self.depth))

    @property
    def positions(self) -> int:
        return self.orders * self.depth

    @property
    def enough(self) -> int:
        """Equal bytes of two sketches from which a pair is checked: five deviations under the threshold."""
        share, n = self.percent / 100, min(SKETCH, self.positions)
        return math.floor(n * share - 5 * math.sqrt(n * share * (1 - share)))


SKETCH = 64  # bytes of a signature that travel with it, one for each of so many positions
_DEEPER = 4  # positions after the first ``depth`` ones that sort a region


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one document's word hashes.

    A document of fewer than ``size`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    return np.unique(gram_hashes(words, min(size, max(len(words), 1))))


def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(71).integers(1, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least hash of the set under each multiplier, worked on in blocks of bounded size."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[None, at : at + 4096] * factors[:, None]).min(axis=1), out=least)
    return least


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    doc, text = F.col(id_col).cast("bigint"), F.col(text_col).cast("string")
    return docs.select(doc.alias("doc"), F.xxhash64(doc, text).alias("text_key"), text.alias("text"))


def shingled(docs: DataFrame, like: Similarity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, text_key, n_shingles, id, signature`` for each row of ``docs``.

    ``id`` is a hash of the shingle set, so equal sets share it; it and the
    signature are null for texts without words. ``text_key`` is a hash of the document's id and text, so that one of many
    copies can be fetched without the others.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _multipliers(like.positions)
        for batch in smaller_batches(batches, 2):
            words, at, _, _ = hashed_words(batch.column(2), SPACED)
            sizes, ids, signatures = [], [], []
            for first, end in zip(at[:-1].tolist(), at[1:].tolist()):
                own = shingle_set(words[first:end], like.shingle)
                sizes.append(len(own))
                ids.append(_set_id(own) if len(own) else None)
                signatures.append(signature(own, factors).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                    pa.array(signatures, pa.binary()),
                ],
                ["doc", "text_key", "n_shingles", "id", "signature"],
            )

    return _texts(docs, id_col, text_col).mapInArrow(
        rows, "doc bigint, text_key bigint, n_shingles bigint, id bigint, signature binary"
    )


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True)


def _planted(sets: DataFrame, like: Similarity) -> DataFrame:
    """One row per set and sort order: its region there, its place in the region, and its sketch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(batch.num_rows, -1)
            sketch = pa.array([x.tobytes() for x in (found[:, :SKETCH] >> np.uint32(24)).astype(np.uint8)], pa.binary())
            for order in range(like.orders):
                turned = np.take(found, np.arange(like.depth + _DEEPER) + order * like.depth, axis=1, mode="wrap")
                region = np.full(len(found), order + 1, np.uint64)
                for k in range(like.depth):
                    region = mix(region ^ turned[:, k])
                place = [x.tobytes() for x in turned[:, like.depth :].astype(">u4")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(region.view(np.int64)), pa.array(place, pa.binary()), batch.column(0), sketch],
                    ["region", "place", "id", "sketch"],
                )

    return sets.select("id", "signature").mapInArrow(rows, "region bigint, place binary, id bigint, sketch binary")


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


_FOUND = "a bigint, b bigint, region bigint"


def _neighbours(like: Similarity):
    """Candidates among sorted rows of ``_planted``, as (a, b); members of crowded regions, as (a, region)."""

    def found(a, b) -> pa.RecordBatch:
        ends = pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))
        return pa.RecordBatch.from_arrays([*ends, pa.nulls(len(a), pa.int64())], ["a", "b", "region"])

    def members(region, ids) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(region)], ["a", "b", "region"]
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last region so far, which may go on in the next batch
        crowd = None  # the last region, if it is known to be crowded

        def pairs(region, ids, sketch, crowd):
            if not len(region):
                return
            size = np.diff(np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1], [True]])))
            many = np.repeat(size > like.crowded, size)
            if crowd is not None:
                many |= region == crowd
            for lag in range(1, like.crowded):
                same = region[lag:] == region[:-lag]
                if lag > 2:
                    same &= ~many[lag:]
                near = np.flatnonzero(same)
                if not len(near):
                    break
                for part in np.array_split(near, len(near) // 65536 + 1):
                    close = part[(sketch[part] == sketch[part + lag]).sum(axis=1) >= like.enough]
                    if len(close):
                        yield found(ids[close], ids[close + lag])
            if many.any():
                yield members(region[many], ids[many])

        for batch in batches:
            if not batch.num_rows:
                continue
            new = batch.column(0).to_numpy(), batch.column(2).to_numpy(), _sketches(batch.column(3))
            region, ids, sketch = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            opens = int(np.flatnonzero(region != region[-1])[-1]) + 1 if (region != region[-1]).any() else 0
            if len(region) - opens <= like.crowded and region[-1] != crowd:
                yield from pairs(region[:opens], ids[:opens], sketch[:opens], crowd)
                crowd, held = None, (region[opens:], ids[opens:], sketch[opens:])
            else:
                crowd_before, crowd = crowd, region[-1]
                yield from pairs(region, ids, sketch, crowd_before)
                held = region[-2:], ids[-2:], sketch[-2:]
        if held is not None:
            yield from pairs(*held, crowd)

    return rows


def _across(like: Similarity):
    """Links within one pair of blocks of a crowded region whose ends lie in different groups."""

    def links(table: pa.Table) -> pa.Table:
        ids, group = table["id"].to_numpy(), table["grp"].to_numpy()
        left, right = (table[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right"))
        sets = _sets(table["text"], like)
        size = np.array([len(x) for x in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        at = np.concatenate([[0], np.cumsum(size)])
        names, count = np.unique(group, return_counts=True)
        small = group != names[count.argmax()]  # any pair across groups has an end outside the largest one
        mark = np.zeros(int(flat.max()) + 1, np.int32)
        a, b = [], []
        for i in np.flatnonzero(small).tolist():
            own = flat[at[i] : at[i + 1]]
            mark[own] = 1
            common = np.add.reduceat(mark[flat], at[:-1])
            mark[own] = 0
            linked = 100 * common >= like.percent * (size + size[i] - common)
            linked &= (group != group[i]) & ((left[i] & right) | (right[i] & left))
            _, first = np.unique(group[linked], return_index=True)  # one link to each other group joins them
            other = ids[linked][first]
            a.append(np.full(len(other), ids[i]))
            b.append(other)
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    return links


def _links_across(crowds: DataFrame, groups: DataFrame, texts: DataFrame, text_keys: DataFrame, like: Similarity) -> DataFrame:
    """Links of crowded regions that the linked neighbours left in different groups.

    Regions that lie wholly in one group are done. The members of the others are
    dealt into blocks that hold a bounded amount of text, and each pair of
    blocks is compared, over the full sets, in a group of its own.
    """
    members = crowds.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "region", "id", F.coalesce("component", "id").alias("grp")
    )
    mixed = members.groupBy("region").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low <> high")
    members = stored(members.join(mixed.select("region"), "region"))
    if members.isEmpty():
        return members.select(F.col("id").alias("a"), F.col("id").alias("b"))
    members = members.join(_texts_of(members.select("id"), texts, text_keys), "id")
    size = members.groupBy("region").agg(F.sum(F.octet_length("text")).alias("size"))
    size = size.select("region", F.ceil(F.col("size") / like.block_bytes).cast("int").alias("blocks"))
    dealt = members.join(size, "region").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    sided = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "region", "id", "grp", "text",
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") <= F.col("other")).alias("is_left"), (F.col("own") >= F.col("other")).alias("is_right"),
    )
    return sided.groupBy("region", "i", "j").applyInArrow(_across(like), "a bigint, b bigint").distinct()


def _sets(texts: pa.Array, like: Similarity) -> list[np.ndarray]:
    """The full shingle set of each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    words, at, _, _ = hashed_words(texts, SPACED)
    return [shingle_set(words[i:j], like.shingle) for i, j in zip(at[:-1].tolist(), at[1:].tolist())]


def _texts_of(ids: DataFrame, texts: DataFrame, text_keys: DataFrame) -> DataFrame:
    """``id, text`` for each of the sets in ``ids``."""
    wanted = stored(text_keys.join(ids.distinct(), "id"))
    return texts.where(may_match(wanted, "text_key")).join(wanted, "text_key").dropDuplicates(["id"]).select("id", "text")


def _confirmed(pairs: DataFrame, texts: DataFrame, text_keys: DataFrame, like: Similarity) -> DataFrame:
    """The candidate pairs of sets that are similar enough, compared over their full shingles."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, 2):
            linked = []
            for x, y in zip(_sets(batch.column(2), like), _sets(batch.column(3), like)):
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= like.percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = stored(pairs)
    found = _texts_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), texts, text_keys)
    full = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
    return full.select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included, and ``kept`` marks the row that has it. A null or blank text has
    no shingles and is linked with nothing; a row without id joins the others of
    its group but is never kept; rows repeated with the same id are kept or
    dropped alike. An empty table gives an empty result; other columns are ignored.
    """
    texts = _texts(docs, id_col, text_col)
    sets = stored(shingled(docs, like, id_col, text_col))
    known = sets.where("id is not null")
    # Tables that several steps read are stored, so that no step's plan holds those of the others.
    classes = stored(
        known.groupBy("id").agg(F.min("doc").alias("first_doc"), F.min("text_key").alias("text_key"), F.count("*").alias("n"))
    )
    total = sets.count()
    signatures = known.groupBy("id").agg(F.first("signature").alias("signature"))
    planted = _planted(signatures, like).repartition("region").sortWithinPartitions("region", "place")
    found = stored(planted.mapInArrow(_neighbours(like), _FOUND))
    text_keys = classes.select("id", "text_key")
    links = stored(_confirmed(found.where("region is null").select("a", "b").distinct(), texts, text_keys, like))
    groups = connected_components(links)
    crowds = found.where("region is not null").select("region", F.col("a").alias("id")).distinct()
    more = stored(_links_across(crowds, groups, texts, text_keys, like))
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(more))
    named = stored(groups.join(classes.select(F.col("id").alias("node"), "first_doc"), "node"))
    leaders = named.groupBy("component").agg(F.min("first_doc").alias("leader"), F.count("*").alias("n"))
    leaders = looked_up(named, leaders, "component", "node", total).select(F.col("node").alias("id"), "leader")
    labels = classes.select("id", "first_doc", "n").join(leaders, "id", "left")
    labels = stored(labels.select("id", "n", F.coalesce("leader", "first_doc").alias("component_id")))
    rows = looked_up(known, labels, "id", "doc", total).select("doc", "n_shingles", "component_id")
    alone = sets.where("id is null").select("doc", "n_shingles", F.col("doc").alias("component_id"))
    return rows.union(alone).select(
        F.col("doc").alias("doc_id"), "n_shingles", "component_id",
        F.coalesce(F.col("doc") == F.col("component_id"), F.lit(False)).alias("kept"),
    )

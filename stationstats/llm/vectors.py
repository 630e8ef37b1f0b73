"""Near-duplicate embeddings by random-hyperplane signs in several tables.

The signs of a vector against random planes form its bucket in each table. Only
vectors that share a bucket are compared, by exact cosine in double precision.
The number of planes follows from the number of vectors, so that buckets stay
small, and the number of tables from the planes, so that the chance to miss a
pair at the threshold stays the same at every size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.components import connected_components, stored
from stationstats.llm.hot_keys import looked_up


@dataclass(frozen=True)
class SignTables:
    """``cosine`` links two vectors; ``missed`` is the chance that a pair just at it shares no bucket.

    ``bucket`` is the mean number of vectors in a bucket, ``block`` the most rows
    that one task compares with one another: larger buckets are dealt into blocks.
    """

    cosine: float = 0.95
    missed: float = 1e-4
    bucket: int = 128
    block: int = 2048

    def planes(self, vectors: int) -> int:
        return min(62, max(2, math.ceil(math.log2(max(vectors, 1) / self.bucket))))

    def tables(self, planes: int) -> int:
        share = (1 - math.acos(self.cosine) / math.pi) ** planes
        return max(1, math.ceil(math.log(self.missed) / math.log1p(-share)))


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of doubles scaled to length 1, by Arrow list arrays of equal length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    raw = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.sqrt((raw * raw).sum(axis=1, keepdims=True))


def _signs(planes: int, tables: int):
    def rows(batches):
        drawn: dict[int, np.ndarray] = {}
        for batch in batches:
            width = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(width).tolist():
                own = batch.filter(pa.array(width == size))
                if size not in drawn:
                    drawn[size] = np.random.default_rng([size, 17]).standard_normal((size, planes * tables))
                above = (_unit(own.column(1)) @ drawn[size] > 0).reshape(own.num_rows, tables, planes)
                codes = above @ (1 << np.arange(planes, dtype=np.int64))
                flat = pa.array(codes.reshape(-1))
                at = pa.array(np.arange(0, len(flat) + 1, tables, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), own.column(2), pa.ListArray.from_arrays(at, flat)],
                    ["id", "vector", "copies", "codes"],
                )

    return rows


def _compare(cosine: float):
    """Within one pair of blocks: partial link counts, and links that join what is connected there.

    A pair that meets in several tables counts in the first of them only.
    """

    def links(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        earlier = codes[:, : table["tbl"][0].as_py()]
        left, right = (table[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right"))
        widths = np.diff(table["vector"].combine_chunks().offsets.to_numpy())
        partners, low = np.zeros(len(ids), np.int64), ids.copy()
        for size in np.unique(widths).tolist():
            own = np.flatnonzero(widths == size)
            unit = _unit(table["vector"].combine_chunks().take(pa.array(own)))
            starts, ends = [], []
            for at in range(0, len(own), 256):
                x, y = np.nonzero(unit[at : at + 256] @ unit.T >= cosine)
                x, y = own[x + at], own[y]
                keep = (x != y) & ((left[x] & right[y]) | (left[y] & right[x]))
                x, y = x[keep], y[keep]
                for k in range(0, len(x), 1 << 18):
                    i, j = x[k : k + (1 << 18)], y[k : k + (1 << 18)]
                    new = ~(earlier[i] == earlier[j]).any(axis=1)
                    np.add.at(partners, i[new], copies[j[new]])
                starts.append(x.astype(np.int32))
                ends.append(y.astype(np.int32))
            x, y = np.concatenate(starts), np.concatenate(ends)
            while True:  # the smallest id spreads along the links of this block
                before = low.copy()
                np.minimum.at(low, x, low[y])
                if (before == low).all():
                    break
        some = (partners > 0) | (low != ids)
        return pa.table({"id": ids[some], "n": partners[some], "low": low[some]})

    return links


def near_vectors(
    vectors: DataFrame, how: SignTables = SignTables(), id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per row of ``vectors``.

    ``n_links`` counts the other rows whose cosine with the row reaches the
    threshold, ``component_id`` is the smallest id that links lead to, the row's
    own included, and ``kept`` marks the row that has it. Vectors that are null,
    empty or all zero, or hold a null or a non-finite number, link with nothing;
    so do vectors of different lengths. Equal vectors are compared once and
    counted by their number. A row without id takes part but is never kept. An
    empty table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("doc"), F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector")
    ).withColumn("key", F.xxhash64("vector"))
    good = rows.where("vector is not null")
    classes = stored(good.groupBy("key").agg(F.min("doc").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    planes = how.planes(classes.count())
    tables = how.tables(planes)
    signed = classes.select(F.col("key").alias("id"), "vector", "copies").mapInArrow(
        _signs(planes, tables), "id bigint, vector array<double>, copies bigint, codes array<bigint>"
    )
    placed = signed.select("*", F.posexplode("codes").alias("tbl", "code"))
    size = signed.select(F.posexplode("codes").alias("tbl", "code")).groupBy("tbl", "code").count().where("count > 1")
    size = size.select("tbl", "code", F.ceil(F.col("count") / how.block).cast("int").alias("blocks"))
    dealt = placed.join(size, ["tbl", "code"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    sided = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "tbl", "code", "id", "vector", "copies", "codes",
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") <= F.col("other")).alias("is_left"), (F.col("own") >= F.col("other")).alias("is_right"),
    )
    found = stored(
        sided.groupBy("tbl", "code", "i", "j").applyInArrow(_compare(how.cosine), "id bigint, n bigint, low bigint")
    )
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("others"))
    total = vectors.count()
    named = groups.join(classes.select(F.col("key").alias("node"), "first"), "node")
    leaders = named.groupBy("component").agg(F.min("first").alias("leader"), F.count("*").alias("n"))
    leaders = looked_up(named, leaders, "component", "node", total)
    labels = (
        classes.select(F.col("key").alias("id"), "first", "copies")
        .join(counts, "id", "left")
        .join(leaders.select(F.col("node").alias("id"), "leader"), "id", "left")
        .select(
            F.col("id").alias("key"), F.col("copies").alias("n"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("leader", "first").alias("component_id"),
        )
    )
    linked = looked_up(good.select("doc", "key"), labels, "key", "doc", total).select("doc", "n_links", "component_id")
    alone = rows.where("vector is null").select("doc", F.lit(0).cast("bigint").alias("n_links"), F.col("doc").alias("component_id"))
    return linked.union(alone).select(
        F.col("doc").alias("vec_id"), "n_links", "component_id",
        F.coalesce(F.col("doc") == F.col("component_id"), F.lit(False)).alias("kept"),
    )

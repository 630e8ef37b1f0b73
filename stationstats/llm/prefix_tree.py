"""The tree of all beginnings that conversations share.

A node is a distinct sequence of first turns, named by a 128-bit hash of it: the
exclusive or of the hashes of its turns and their places. Conversations are first
grouped by blocks of turns of fixed length, so copies meet once for each block.
Turns are told apart only in blocks whose beginning continues in several ways;
any other block is one unbranched stretch of nodes.

Totals over subtrees need no walk over the tree. Each node belongs to its
smallest conversation, so a conversation owns the end of its path; it adds the
total of what it owns to every node above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.components import stored
from stationstats.llm.key_filter import may_match
from stationstats.llm.running import in_pieces, running

NODE = ["node_a", "node_b"]  # the two halves of a node's hash; both are 0 for the root
PARENT = ["parent_a", "parent_b"]


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth``, the node and its parent, and the bytes of its last text, for every turn."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    order = ["turn", "a", "b"]
    placed = running(in_pieces(hashed, "conv_id", order), "conv_id", order, {"depth": F.lit(1)})
    own = F.xxhash64("depth", "a", "b"), F.xxhash64("b", "depth", "a")
    placed = placed.select("conv_id", "piece", "depth", "bytes", own[0].alias("own_a"), own[1].alias("own_b"))
    found = running(placed, "conv_id", ["depth"], {"node_a": F.col("own_a"), "node_b": F.col("own_b")}, xor=True)
    above = [F.col(f"node_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(f"parent_{x}") for x in "ab"]
    return stored(found.select("conv_id", "depth", *NODE, *above, "bytes"))


def _nodes(paths: DataFrame, block: int) -> DataFrame:
    """Every node but the root, with its number of conversations and the smallest of them."""
    turn = F.struct("depth", *NODE, *PARENT, "bytes")
    blocks = paths.groupBy("conv_id", F.expr(f"(depth - 1) div {block}").alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ends = [F.element_at("turns", -1)[x].alias(f"end_{x[-1]}") for x in NODE]
    blocks = blocks.select("conv_id", "turns", F.col("turns")[0]["parent_a"].alias("start"), *ends)
    distinct = stored(
        blocks.groupBy("start", "end_a", "end_b").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")
        )
    )
    forks = distinct.groupBy("start").agg(*(f(x).alias(f"{f.__name__}_{x}") for f in (F.min, F.max) for x in ("end_a", "end_b")))
    branches = may_match(forks.where("min_end_a <> max_end_a or min_end_b <> max_end_b"), "start")
    columns = ["depth", *NODE, *PARENT, "bytes", "conv_id", "n_convs"]
    whole = distinct.where(~branches).select(F.inline("turns"), "conv_id", "n_convs").select(columns)
    split = distinct.where(branches).select(F.inline("turns"), "conv_id", "n_convs")
    split = split.groupBy(columns[:6]).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return whole.union(split)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = 8) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored.
    Turns follow each other by ``turn``, null first; turns with the same number
    stand in an order that depends on their content alone, and repeated rows
    are repeated turns. A null role or text is empty. Turns without ``conv_id`` belong
    to no conversation and are left out. ``conversations`` may name more ids in
    ``conv_id``, for conversations without turns. Without any conversation there is no root.

    Nodes: ``node_a, node_b`` (the hash), ``conv_id`` (the smallest member),
    ``depth, parent_conv_id, n_convs, n_children``, and over the subtree with
    the node itself ``n_leaves`` and ``saved_bytes``: the text that members
    share with an earlier one. Ends: ``node_a, node_b, conv_id``.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    paths = _paths(turns)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.where(F.col("conv_id").isNotNull()).distinct()
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last"))
    ends = stored(ids.join(last, "conv_id", "left").select(*(F.coalesce(F.col("last")[x], F.lit(0)).alias(x) for x in NODE), "conv_id"))

    zero = F.lit(0).cast("bigint")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nothing = F.lit(None).cast("bigint")
    root = root.select(*[zero.alias(x) for x in ("depth", *NODE)], *[nothing.alias(x) for x in PARENT], zero.alias("bytes"), "conv_id", "n_convs")
    nodes = stored(_nodes(paths, block).union(root))

    children = nodes.groupBy(*(F.col(p).alias(n) for p, n in zip(PARENT, NODE))).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = nodes.withColumn("leaf", (F.col("n_children") == 0).cast("bigint")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    upwards = [F.col("depth").desc()]
    own = {"own_leaves": F.col("leaf"), "own_saved": F.col("saved")}
    owned = stored(running(in_pieces(nodes, "conv_id", upwards), "conv_id", upwards, own))

    owners = owned.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")).where("top > 0")
    above = paths.join(owners, "conv_id").where("depth < top").select(*NODE, "leaves", "saved")
    above = above.union(owners.select(zero, zero, "leaves", "saved"))
    added = above.groupBy(NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("more"))
    parents = owned.select(*(F.col(n).alias(p) for n, p in zip(NODE, PARENT)), F.col("conv_id").alias("parent_conv_id"))
    found = owned.join(added, NODE, "left").join(parents, PARENT, "left")
    return found.select(
        *NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("leaves", zero)).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("more", zero)).alias("saved_bytes"),
    ), ends


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each node in a batch as one row of text."""
    for batch in batches:
        texts: dict[tuple[int, int], list[str]] = {}
        firsts = {}
        for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
            texts.setdefault((a, b), []).append(str(conv))
            firsts.setdefault((a, b), conv)
        rows = [(*node, firsts[node], ",".join(found)) for node, found in texts.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("node_a", "node_b", "first", "ids"), row)) for row in rows], _JOINED)


_JOINED = pa.schema([("node_a", pa.int64()), ("node_b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, from its rows of text in order."""
    node, digest = None, None
    names = ["node_a", "node_b", "ends_sha256"]
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names)


def end_digests(ends: DataFrame) -> DataFrame:
    """``node_a, node_b, ends_sha256``: a digest of the comma-joined ids that end at each node, in ascending order.

    Ids are sorted in ranges and joined there, so the task that digests the ends
    of a common conversation reads a few long texts, one after the other.
    """
    ranged = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    texts = ranged.select(*NODE, "conv_id").mapInArrow(_joined, "node_a bigint, node_b bigint, first bigint, ids string")
    together = texts.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return together.mapInArrow(_hashed, "node_a bigint, node_b bigint, ends_sha256 string")


def tree_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_tree`, each with a digest of the conversations that end there."""
    nodes, ends = prefix_tree(turns, conversations)
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(end_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), digest
    )

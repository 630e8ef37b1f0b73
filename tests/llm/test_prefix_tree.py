"""The tree of conversation beginnings against brute force, on small conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from stationstats.llm.prefix_tree import prefix_tree, tree_digests

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, node_a string"
rng = random.Random(3)


def tree_in_memory(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        leaves = sum(not children[n] for n in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((convs[0], len(node), parent, len(convs), len(children[node]), leaves, saved, digest))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def conversations():
    """Chains that share beginnings of all lengths, copies of one, a very long one, and some without turns."""
    say = [("user", "hi"), ("assistant", "hé"), ("user", ""), ("", "")]
    long = tuple(("user", f"turn {k}") for k in range(250))
    made = {c: tuple(rng.choice(say[:3]) for _ in range(rng.randint(0, 11))) for c in range(-5, 60)}
    made |= {c: made[7] for c in range(100, 160)} | {c: long[: 40 * (c - 200)] for c in range(200, 206)}
    return made | {300: long, 301: long[:17] + (say[3],)}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_tree_equals_brute_force(spark, conversations, adaptive):
    rows = [(c, k * 2 - 3, role or None, text or None, "own", "own") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "", "")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id bigint")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        got = sorted(map(tuple, tree_digests(turns, ids).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert got == tree_in_memory(conversations)


@pytest.mark.parametrize("block", [1, 3])
def test_block_length_changes_nothing(spark, conversations, block):
    few = {c: t for c, t in conversations.items() if t and c < 103}
    rows = [(c, k, role, text, "", "") for c, turns in few.items() for k, (role, text) in enumerate(turns)]
    nodes, ends = prefix_tree(spark.createDataFrame(rows, SCHEMA), block=block)
    assert sorted(map(tuple, nodes.drop("node_a", "node_b").collect()), key=repr) == [r[:-1] for r in tree_in_memory(few)]
    assert ends.count() == len(few)


def test_turns_without_number_come_first_and_repeats_count(spark):
    rows = [(1, None, "user", "a", "", ""), (1, 5, "user", "b", "", ""), (1, 5, "user", "b", "", ""), (2, None, "user", "a", "", "")]
    nodes, _ = prefix_tree(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.depth, r.n_convs) for r in nodes.collect()) == [(0, 2), (1, 2), (2, 1), (3, 1)]


def test_no_conversations(spark):
    assert tree_digests(spark.createDataFrame([], SCHEMA)).collect() == []

"""Shared lines and periodic runs against brute force, on small rows made up for the tests."""

import random
from collections import defaultdict

import pytest

from stationstats.llm.repeated_lines import repeated_lines, with_kept_lines
from stationstats.llm.repeats import periodic_runs, repeat_digests, without_repeats

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, doc string, kept string, runs string"
rng = random.Random(11)


def line_key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def kept_texts(docs, min_docs, min_chars, keep_first):
    """The text that each document keeps, by counting over all lines in memory."""
    holders, first = defaultdict(set), {}
    ordered = sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0))
    for doc in ordered:
        for place, line in enumerate((doc[1] or "").split("\n")):
            holders[line_key(line)].add(doc)
            first.setdefault(line_key(line), (doc, place))
    out = {}
    for doc in ordered:
        lines = []
        for place, line in enumerate((doc[1] or "").split("\n")):
            key = line_key(line)
            common = len(key) >= min_chars and len(holders[key]) >= min_docs
            if not common or keep_first and first[key] == (doc, place):
                lines.append(line)
        out[doc] = "\n".join(lines)
    return out


@pytest.mark.parametrize("min_docs,min_chars,keep_first", [(3, 1, False), (3, 1, True), (1, 4, True), (40, 1, False)])
@pytest.mark.parametrize("partitions", [1, 7])
def test_shared_lines_equal_brute_force(spark, min_docs, min_chars, keep_first, partitions):
    pool = ["Share this", " share THIS\t", "ÉTÉ", "été", "a", "", "  ", "All rights reserved", "x y", "x  y", "\x00"]
    docs = [(k, "\n".join(rng.choices(pool, k=rng.randint(1, 6)) + ["on every page"] * (k % 3))) for k in range(60)]
    docs += [(None, "Share this\na"), (None, None), (70, None), (71, ""), (72, "\n\n"), (73, "on every page\n" * 3000), docs[5], docs[5]]
    rows = spark.createDataFrame([(*d, "own", "own", "own") for d in docs], SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = with_kept_lines(rows, repeated_lines(rows, min_docs, min_chars, keep_first)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    expected = kept_texts(docs, min_docs, min_chars, keep_first)
    assert sorted((r.doc_id or -1, r.text) for r in got) == sorted((d[0] or -1, expected[d]) for d in docs)
    assert all(r.n_lines - r.n_dropped == (r.text.count("\n") + 1 if r.text or r.n_lines > r.n_dropped else 0) for r in got)


def test_operators_on_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_lines(none).collect() == [] and with_kept_lines(none, repeated_lines(none)).collect() == []
    assert repeat_digests(without_repeats(none)).collect() == []


def runs_by_comparison(words):
    """Every maximal stretch with a period, by comparing the text with itself at each distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end - start + period), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs_equal_brute_force():
    for _ in range(1500):
        words = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 40))
        assert periodic_runs(words) == runs_by_comparison(words)


def test_long_repetition_takes_little_time():
    assert periodic_runs([0] * 60_000) == [(0, 60_000, 1)]
    assert periodic_runs(list(range(20_000)) * 2) == [(0, 40_000, 20_000)]


@pytest.mark.parametrize("min_words", [2, 7, 12])
def test_texts_without_repeats(spark, min_words):
    texts = [None, "", " \t", "la", "la " * 30, "La la " * 12, "a b c  d\n" * 5 + "a b"]
    for _ in range(40):
        loop = [f"w{rng.randrange(5)}" for _ in range(rng.randint(1, 9))]
        before, after = ([f"v{rng.randrange(3)}" for _ in range(rng.randint(0, 12))] for _ in range(2))
        texts.append(" ".join(before + loop * rng.randint(1, 5) + loop[:2] + after + before))
    rows = spark.createDataFrame([(k, t, "own", "own", "own") for k, t in enumerate(texts)], SCHEMA).coalesce(2)
    for row in without_repeats(rows, min_words).collect():
        words = (texts[row.doc_id] or "").split()
        runs = [r for r in runs_by_comparison(words) if r[1] >= min_words]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_longest_run_is_described(spark):
    text = "x " * 12 + "- " + "a b " * 8 + "a"
    rows = spark.createDataFrame([(1, text, "", "", ""), (2, "x", "", "", "")], SCHEMA)
    found = {r.doc_id: r for r in repeat_digests(without_repeats(rows)).collect()}
    assert tuple(found[1])[1:6] == (2, 13, 17, 2, 8500)
    assert tuple(found[2])[1:6] == (0, None, None, None, None)

"""Periodic runs of words: stretches of text that say the same words over and over.

A run is a maximal stretch whose words equal those a fixed distance before, for
at least two whole periods. Runs are found with a suffix automaton: its states
are the distinct stretches of words, and each state's link leads to the longest
ending that occurs elsewhere too. Reading the text word by word, the way from
the current state to the root holds all endings of what has been read. Link-cut
access walks that way in pieces that were last seen at the same place. A piece
whose stretch is at least as long as the distance to that place is a square, and
squares with the same start and period make up one run.

Only stretches in which groups of words recur can hold a run, so all other words
are set aside first, on whole record batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.words import SPACED_CASED, gram_hashes, hashed_words, mix, smaller_batches


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words``: each state's greatest length and link, and the state of each leading part."""
    steps: list[dict[int, int]] = [{}]
    length, link, reached = [0], [-1], []
    last = 0
    for word in words:
        new = len(length)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if length[target] > length[at] + 1:
                twin = len(length)
                steps.append(steps[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = twin
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = twin
                    at = link[at]
                target = twin
            link[new] = target
        last = new
        reached.append(new)
    return length, link, reached


class _LastSeen:
    """The tree of links, cut into paths of states that were last seen at the same word.

    Each path is kept as a splay tree ordered by depth; the root of that tree
    holds the word. State 0, the empty stretch, belongs to no path.
    """

    def __init__(self, link: list[int]) -> None:
        self._up = [0, *link[1:]]
        self._above, self._below = [0] * len(link), [0] * len(link)
        self._seen = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, above, below = self._up, self._above, self._below
        parent = up[x]
        top = up[parent]
        if above[parent] == x:
            moved = above[parent] = below[x]
            below[x] = parent
        else:
            moved = below[parent] = above[x]
            above[x] = parent
        if moved:
            up[moved] = parent
        if above[top] == parent:
            above[top] = x
        elif below[top] == parent:
            below[top] = x
        else:
            self._seen[x] = self._seen[parent]
        up[parent], up[x] = x, top

    def _splay(self, x: int) -> None:
        up, above, below = self._up, self._above, self._below
        while True:
            parent = up[x]
            if above[parent] != x and below[parent] != x:
                return
            top = up[parent]
            if above[top] == parent or below[top] == parent:
                self._rotate(parent if (above[top] == parent) == (above[parent] == x) else x)
            self._rotate(x)

    def access(self, state: int, now: int) -> Iterator[tuple[int, int]]:
        """Mark the way from ``state`` to the root as seen ``now``; yields each piece's deepest state and when it was last seen."""
        lower = 0
        while state:
            self._splay(state)
            seen = self._seen[state]
            if seen >= 0:
                yield state, seen
            rest = self._below[state]
            if rest:
                self._seen[rest] = seen
            self._below[state] = lower
            lower, state = state, self._up[state]
        self._seen[lower] = now


def periodic_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs of at least two periods as ``(start, length, period)``, by start and then period."""
    length, link, reached = _automaton(words)
    paths = _LastSeen(link)
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(reached):
        for deepest, seen in paths.access(state, now):
            period = now - seen
            if length[deepest] >= period:
                ends[now - length[deepest] - period + 1, period] = now
    return [(start, end - start + 1, period) for (start, period), end in sorted(ends.items())]


def _recurring(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that a run can hold, and the number of the stretch each lies in.

    ``words`` are the word hashes of several texts, ``at`` the offsets of the
    texts. Every word of a run lies in ``size`` consecutive words that occur
    twice within the run, so a stretch that is left holds its runs whole.
    """
    where, zone = np.arange(len(words)), np.repeat(np.arange(len(at) - 1), np.diff(at))
    while True:
        grams = gram_hashes(words[where], size)
        inside = np.flatnonzero(zone[: len(grams)] == zone[size - 1 :]) if len(grams) else grams
        if not len(inside):
            return where[:0], zone[:0]
        keys = mix(grams[inside] ^ mix(zone[inside].astype(np.uint64)))
        order = np.argsort(keys, kind="stable")
        same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
        twice = inside[order[same[1:] | same[:-1]]]
        edge = np.zeros(len(where) + 1, np.int64)
        np.add.at(edge, twice, 1)
        np.add.at(edge, twice + size, -1)
        kept = np.flatnonzero(np.cumsum(edge[:-1]))
        shrunk = len(kept) < 0.9 * len(where)
        where, zone = where[kept], zone[kept]
        if len(where):
            zone = np.cumsum(np.concatenate([[0], (np.diff(where) > 1) | (np.diff(zone) > 0)]))
        if not shrunk:
            return where, zone


_FOUND = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


def without_repeats(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, text``: each document's periodic runs, and its text with each run cut to its first period.

    Words are separated by ASCII white space and compared as they are. ``runs``
    holds the runs of at least ``min_words`` words, by start and then period;
    starts count words from 0. In ``text`` one space separates the words. A null
    or empty text has no runs and an empty text; equal rows are treated alike,
    each for itself. Other columns of ``docs`` are not returned.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, 1):
            words, at, _, _ = hashed_words(batch.column(1), SPACED_CASED)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            where, zone = _recurring(words, at, (min_words + 1) // 2)
            borders = np.flatnonzero(np.diff(zone, prepend=-1, append=-1)) if len(zone) else []
            for first, end in zip(borders[:-1], borders[1:]):
                if end - first < min_words:
                    continue
                doc = int(np.searchsorted(at, where[first], "right")) - 1
                begin = int(where[first] - at[doc])
                codes = np.unique(words[where[first:end]], return_inverse=True)[1].tolist()
                runs[doc] += [(begin + s, n, p) for s, n, p in periodic_runs(codes) if n >= min_words]
            texts = []
            for text, found in zip(batch.column(1), runs):
                parts = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                if found:
                    keep = np.ones(len(parts), bool)
                    for start, length, period in found:
                        keep[start + period : start + length] = False
                    parts = [parts[k] for k in np.flatnonzero(keep)]
                texts.append(b" ".join(parts))
            kinds = batch.schema.field(0).type, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
            found = [[dict(zip(("start", "length", "period"), run)) for run in each] for each in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(kinds[0]), pa.array(found, kinds[1]), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "text"],
            )

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(rows, _FOUND)


def repeat_digests(found: DataFrame) -> DataFrame:
    """The results of :func:`without_repeats` as numbers and digests.

    ``start, length, period`` and ``exponent_milli`` (thousandths of a period
    that it spans) describe the longest run, the first one of several; they are
    null without runs.
    """
    ranked = F.transform(
        "runs",
        lambda r: F.struct(
            r["length"].alias("length"), (-r["start"]).alias("earlier"), (-r["period"]).alias("shorter"),
            r["start"].alias("start"), r["period"].alias("period"),
        ),
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", F.array_max(ranked))
    length, start, period = (F.col("top").getField(x) for x in ("length", "start", "period"))
    return top.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )

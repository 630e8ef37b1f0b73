"""Token sequences of nearly equal length, packed by multiway differencing.

Each task packs the documents it reads, in groups of a bounded number of tokens,
so nothing is shuffled. Documents longer than a sequence fill whole ones first.
What remains is dealt to sequences of nearly equal length by the Karmarkar-Karp
method: partial partitions are merged, the fullest sequences of one with the
emptiest of the other, starting with the most uneven ones. While a sequence
exceeds its capacity, the number of sequences rises. Documents are cut only if
keeping them whole would take over 2 % more sequences than their tokens fill.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.tokens import WordTokenizer
from stationstats.llm.words import SLICE_BYTES, smaller_batches

GROUP = 512  # full sequences' worth of tokens that are packed together


def near_equal(sizes: list[int], ways: int) -> list[list[int]]:
    """Deal items into ``ways`` lists of nearly equal total size; the lists hold item numbers."""
    if ways == 1 or not sizes:
        return [list(range(len(sizes)))] + [[] for _ in range(ways - 1)]
    left, right = [-1] * len(sizes), [-1] * len(sizes)  # node k < len(sizes) is item k, later ones join two nodes
    parts = [(-size, k) for k, size in enumerate(sizes)]
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # load and node of each sequence, by the part's number

    def taken() -> tuple[np.ndarray, np.ndarray]:
        """The most uneven part; that of a single item is laid out only now, since there can be very many."""
        size, k = heapq.heappop(parts)
        if k in merged:
            return merged.pop(k)
        load, node = np.zeros(ways, np.int64), np.full(ways, -1, np.int64)
        load[-1], node[-1] = -size, k
        return load, node

    heapq.heapify(parts)
    turn = len(sizes)
    while len(parts) > 1:
        (load, node), (other, more) = taken(), taken()
        load, more = load + other[::-1], more[::-1]
        node = np.where(node < 0, more, node), np.where(node < 0, -1, more)
        both = np.flatnonzero(node[1] >= 0)
        left += node[0][both].tolist()
        right += node[1][both].tolist()
        node[0][both] = np.arange(len(left) - len(both), len(left))
        order = np.argsort(load, kind="stable")
        load, node = load[order] - load[order[0]], node[0][order]
        heapq.heappush(parts, (-int(load[-1]), turn))
        merged[turn] = load, node
        turn += 1
    out = []
    for top in taken()[1].tolist():
        items, open_nodes = [], [top]
        while open_nodes:
            k = open_nodes.pop()
            if k >= len(sizes):
                open_nodes += (right[k], left[k])
            elif k >= 0:
                items.append(k)
        out.append(items)
    return out


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(item, start, length)`` that hold every position of every item once."""
    full, rest = [], []
    for k, length in enumerate(lengths):
        whole = length // capacity * capacity
        full += [[(k, at, capacity)] for at in range(0, whole, capacity)]
        if length > whole:
            rest.append((k, whole, length - whole))
    total = sum(x[2] for x in rest)
    least = ways = -(-total // capacity)
    longest = capacity
    while rest:
        bins = near_equal([x[2] for x in rest], ways)
        fullest = max(sum(rest[i][2] for i in items) for items in bins)
        if fullest <= capacity:
            return full + [[rest[i] for i in items] for items in bins if items]
        # The fullest sequence lies about as far above the mean with a few more sequences.
        room = capacity - (fullest - total // ways)
        ways = max(ways + 1, -(-total // room) if room > 0 else 0)
        if room <= 0 or ways > least + max(1, least // 50):
            longest, ways = -(-longest // 2), least
            parts = ((k, at, size, -(-size // longest)) for k, at, size in rest)
            rest = [(k, at + size * i // n, size * (i + 1) // n - size * i // n) for k, at, size, n in parts for i in range(n)]
    return full


_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def packed(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, with_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, with the sequence it lies in and its place there.

    ``tokenizer`` is the path of a ``tokenizers`` file; every document's ids end
    with ``end_id``, so a null or empty text is that id alone. Pieces of a
    sequence lie gapless from offset 0 and hold at most ``capacity`` ids. Padding
    takes about 2 % of the ids, and at most two sequences more for each task. ``with_ids`` adds
    the ids themselves as ``ids``. Repeated documents are packed each for
    itself; without rows there are no pieces. Sequence ids are unique and the
    same whenever a task runs again over the same rows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int | None, np.ndarray]] = []
        tokens = 0

        def pack() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in pack_lengths([len(ids) for _, ids in waiting], capacity):
                offset = 0
                for k, start, length in pieces:
                    doc, ids = waiting[k]
                    own = ids[start : start + length]
                    row = (doc, start, length, zlib.crc32(own.astype("<u4").tobytes()), len(ids), sequence, offset)
                    out.append((*row, own) if with_ids else row)
                    offset += length
                sequence += 1
            columns = list(zip(*out))
            arrays = [pa.array(x, pa.int64()) for x in columns[:7]]
            if with_ids:
                ends = np.cumsum([0, *columns[2]], dtype=np.int32)
                arrays.append(pa.ListArray.from_arrays(ends, np.concatenate(columns[7]).view(np.int32)))
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in smaller_batches(batches, 1, SLICE_BYTES):
            ids, at = encoder.encode(batch.column(1))
            for doc, first, end in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                waiting.append((doc, np.append(ids[first:end], np.uint32(end_id))))
                tokens += end - first + 1
                if tokens >= GROUP * capacity:
                    yield pack()
                    waiting, tokens = [], 0
            del batch, ids  # else they stay while the next ones are read
        if waiting:
            yield pack()

    schema = _PIECES + ", ids array<int>" * with_ids
    names = [x.split(":")[0].split(" ")[0] for x in schema.split(", ")]
    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(rows, schema)

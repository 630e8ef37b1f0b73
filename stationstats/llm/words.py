"""Words of UTF-8 text as 64-bit hashes, computed on whole Arrow batches with numpy.

A word is a maximal run of bytes that a byte table marks as word bytes. Each
word becomes the polynomial hash of its mapped bytes, read off one running sum,
so the cost per byte is a handful of vector operations and no Python string is
made. Text is worked on in slices of bounded size; a slice ends at a separator,
so words are never cut.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_UPPER = np.arange(0x41, 0x5B)


def _byte_values(separators: list[tuple[int, int]], lower: bool = True) -> np.ndarray:
    """A 64-bit value for each byte, 0 for separators; A-Z count as a-z when ``lower``."""
    values = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        values[_UPPER] = values[_UPPER + 32]
    for first, last in separators:
        values[first : last + 1] = 0
    return values


#: Words are runs of anything but ASCII white space.
SPACED = _byte_values([(0x09, 0x0D), (0x20, 0x20)])
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = _byte_values([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
#: Words are runs of anything but ASCII white space, and case matters.
SPACED_CASED = _byte_values([(0x09, 0x0D), (0x20, 0x20)], lower=False)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its texts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def smaller_batches(batches, column: int, size: int = 4 << 20):
    """The same rows in record batches whose texts in ``column`` take about ``size`` bytes, one text at least.

    Python workers outlive their tasks, so the room of a batch that has been
    worked on goes back to the system; Arrow would keep it for later batches.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(at, end - at)
            at = end
        del batch
        pa.default_memory_pool().release_unused()


def _slices(raw: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
    """Cut points (in bytes) so that each slice ends at the end of a text or after a separator."""
    at, end = 0, len(raw)
    while at < end:
        cut = min(end, at + SLICE_BYTES)
        if cut < end:
            k = int(np.searchsorted(offsets, cut, "right")) - 1
            if offsets[k] > at:
                cut = int(offsets[k])
            else:  # one text longer than a slice: cut it after a separator, however far that is
                stop = int(offsets[k + 1])
                while cut < stop and is_word[raw[cut - 1]]:
                    ahead = np.flatnonzero(~is_word[raw[cut : min(stop, cut + SLICE_BYTES)]])
                    cut = cut + int(ahead[0]) + 1 if len(ahead) else min(stop, cut + SLICE_BYTES)
        yield at, cut
        at = cut


def hashed_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a string array: (hashes, offsets of each text's words, first byte, end byte).

    The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``; the byte
    positions refer to :func:`text_buffer`. A null or empty text has no words.
    """
    raw, text_at = text_buffer(texts)
    is_word = table != 0
    hashes, firsts, ends = [], [], []
    for at, cut in _slices(raw, text_at, is_word):
        part = raw[at:cut]
        value = table[part]
        word = value != 0
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = text_at[np.searchsorted(text_at, at, "right") : np.searchsorted(text_at, cut, "left")] - at
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        first, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        size = SLICE_BYTES
        while size < len(part):
            size *= 2
        power, inverse = _powers(size)
        value *= power[: len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value, out=total[1:])
        hashes.append(mix((total[end] - total[first]) * inverse[first]))
        firsts.append(first + at)
        ends.append(end + at)
    if not hashes:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(text_at), np.int64), none, none
    first = np.concatenate(firsts)
    return np.concatenate(hashes), np.searchsorted(first, text_at, "left"), first, np.concatenate(ends)


_STEP = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes; order counts."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = (total ^ words[k : k + count]) * _STEP[k % len(_STEP)]
        total ^= total >> np.uint64(32)
    return total

"""Language of texts by a unigram model over pieces that sums over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; its probability is the sum over all of
them, which a forward pass over the letters yields. Piece probabilities are
learned by expectation maximisation, where every segmentation counts with its
share. Words are runs of letters in lower case; each distinct word of a stretch
of text is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stationstats.llm.words import mix, smaller_batches, text_buffer

LONGEST_WORD = 40  # letters; longer runs are worked on in stretches of this length
_BASE = np.uint64(0x9E3779B97F4A7C15)
_START = 0x2581  # the vocabulary's mark for the start of a word
_FEW = 1e-9  # probability of a single letter that no piece covers
_LIFT = 1e5  # factor for each letter of a long run, which keeps its probability within the range of a double


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case form, and 0 for all that are not letters."""
    lower = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            small = letter.lower()
            lower[code] = ord(small) if len(small) == 1 else code
    return lower, mix(np.arange(0x110000, dtype=np.uint64) + np.uint64(77))


def _piece_hash(codes: np.ndarray) -> int:
    """Polynomial hash of a few code points, as :class:`Lattice` computes it for stretches of words."""
    values = _letters()[1][codes]
    total = np.uint64(0)
    with np.errstate(over="ignore"):
        for value in values[::-1]:
            total = total * _BASE + value
    return int(total)


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(code points, first, end, text) of all runs of letters, long runs cut into stretches."""
    raw, at = text_buffer(texts)
    lower, _ = _letters()
    codes = lower[np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    at = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[at]  # offsets in code points
    letter = np.concatenate([[False], codes != 0, [False]])
    opens, closes = letter[1:-1] & ~letter[:-2], letter[1:-1] & ~letter[2:]
    inner = at[1:-1]
    inner = inner[(inner > 0) & (inner < len(codes))]
    opens[inner] = codes[inner] != 0
    closes[inner - 1] = codes[inner - 1] != 0
    first, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    parts = -(-(end - first) // LONGEST_WORD)
    if len(parts) and parts.max() > 1:
        last = np.repeat(end, parts)
        turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + turn * LONGEST_WORD
        end = np.minimum(first + LONGEST_WORD, last)
    return codes, first, end, np.searchsorted(at, first, "right") - 1


def vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece model file."""
    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(k) for k in range(model.get_piece_size())]


@dataclass(frozen=True)
class Pieces:
    """The letter pieces of a vocabulary, found by hash: inside words and at their start."""

    hashes: np.ndarray
    order: np.ndarray
    known: np.ndarray
    longest: int  # letters

    @classmethod
    def of(cls, vocabulary: list[str]) -> Pieces:
        usable = [p for p in vocabulary if p.lstrip("▁").isalpha() and p.lower() == p and len(p) <= LONGEST_WORD]
        hashes = np.array([_piece_hash(np.array([ord(c) for c in p])) for p in usable], np.uint64)
        order = np.argsort(hashes)
        known = np.zeros(1 << 20, bool)
        known[hashes >> np.uint64(44)] = True
        return cls(hashes[order], order, known, max((len(p.lstrip("▁")) for p in usable), default=1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the pieces, -1 where it is none."""
        out = np.full(len(hashes), -1, np.int64)
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[place] == hashes[maybe], place, -1)
        return out


class Lattice:
    """All segmentations of some distinct words, as steps ``(start, end, words, pieces)`` in letter order.

    With ``whole`` unset they are parts from inside of words, which no piece for the start of a word fits.
    """

    def __init__(self, codes: np.ndarray, first: np.ndarray, length: np.ndarray, pieces: Pieces, whole: bool = True) -> None:
        self.length = length
        values = _letters()[1]
        longest = int(length.max(initial=0))
        inside = np.arange(longest) < length[:, None]
        letters = np.where(inside, codes[np.minimum(first[:, None] + np.arange(longest), max(len(codes) - 1, 0))], 0)
        value = values[letters]
        mark = values[_START]
        self.steps = []
        for start in range(longest):
            total, power = np.zeros(len(length), np.uint64), np.uint64(1)
            for end in range(start + 1, min(longest, start + pieces.longest) + 1):
                rows = np.flatnonzero(length >= end)
                total = total + value[:, end - 1] * power
                with np.errstate(over="ignore"):
                    power = power * _BASE
                found = pieces.find(total[rows])
                if end == start + 1:  # a letter without a piece still has a way through
                    self.steps.append((start, end, rows, np.where(found < 0, len(pieces.hashes), found)))
                else:
                    self.steps.append((start, end, rows[found >= 0], found[found >= 0]))
                if start == 0 and whole:
                    opening = pieces.find(mark + total[rows] * _BASE)
                    self.steps.append((0, end, rows[opening >= 0], opening[opening >= 0]))

    def forward(self, chance: np.ndarray, lift: float = 1.0) -> np.ndarray:
        """Probability of reaching each letter of each word, per language: [letter, word, language]."""
        reach = np.zeros((int(self.length.max(initial=0)) + 1, len(self.length), chance.shape[1]))
        reach[0] = 1
        for start, end, rows, found in self.steps:
            reach[end, rows] += reach[start, rows] * chance[found] * lift ** (end - start)
        return reach

    def onward(self, chance: np.ndarray, given: int, lift: float) -> np.ndarray:
        """How the first ``given`` letters lead to the later ones: [letter, word, given letter, language]."""
        reach = np.zeros((int(self.length.max(initial=0)) + 1, len(self.length), given, chance.shape[1]))
        for k in range(given):
            reach[k, :, k] = 1
        for start, end, rows, found in self.steps:
            if end >= given:
                reach[end, rows] += reach[start, rows] * chance[found][:, None] * lift ** (end - start)
        return reach

    def expected(self, chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, where word ``i`` occurs ``weight[i]`` times per language."""
        reach = self.forward(chance)
        words = np.arange(len(self.length))
        total = reach[self.length, words]
        rest = np.zeros_like(reach)
        rest[self.length, words] = weight / np.maximum(total, 1e-300)
        uses = np.zeros_like(chance)
        for start, end, rows, found in reversed(self.steps):
            share = chance[found] * rest[end, rows]
            np.add.at(uses, found, reach[start, rows] * share)
            rest[start, rows] += share
        return uses


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each piece and language, the piece's probability."""

    languages: list[str]
    pieces: Pieces
    chance: np.ndarray

    def _words(self, codes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Logarithm of each word's probability, per language."""
        where, codes_of = distinct_words(codes, first, end)
        scores = np.zeros((len(where), len(self.languages)))
        order = np.argsort((end - first)[where], kind="stable")
        for at in range(0, len(where), 20_000):
            own = where[order[at : at + 20_000]]
            lattice = Lattice(codes, first[own], (end - first)[own], self.pieces)
            scores[order[at : at + 20_000]] = np.log(lattice.forward(self.chance)[lattice.length, np.arange(len(own))] + 1e-300)
        return scores[codes_of]

    def _runs(self, codes: np.ndarray, first: np.ndarray, end: np.ndarray, later: np.ndarray, each: np.ndarray) -> None:
        """Put the logarithm of each long run's probability into ``each``, in the place of its first stretch.

        A piece can lie across two stretches, so a stretch takes over the
        probabilities of reaching the last letters before it.
        """
        given, lifted = self.pieces.longest, np.log(_LIFT)
        goes_on = np.zeros(len(first) + 1, bool)
        goes_on[later] = True
        for at in range(0, len(later), 200):
            own = later[at : at + 200]
            heads = own[~goes_on[own - 1]] - 1
            opening = Lattice(codes, first[heads], (end - first)[heads], self.pieces).forward(self.chance, _LIFT)
            begun = dict(zip(heads.tolist(), opening[LONGEST_WORD - given + 1 :].swapaxes(0, 1)))
            lattice = Lattice(codes, first[own] - given + 1, (end - first)[own] + given - 1, self.pieces, whole=False)
            onward = lattice.onward(self.chance, given, _LIFT)
            for k, (stretch, length) in enumerate(zip(own.tolist(), lattice.length.tolist())):
                if stretch - 1 in begun:
                    head, state = stretch - 1, begun[stretch - 1]
                    each[head] = -LONGEST_WORD * lifted
                size = np.maximum(state.max(axis=0), 1e-300)
                state = np.einsum("egl,gl->el", onward[length - given + 1 : length + 1, k], state / size)
                each[head] += np.log(size) - (length - given + 1) * lifted
                if not goes_on[stretch + 1]:
                    each[head] += np.log(state[-1] + 1e-300)

    def word_scores(self, codes: np.ndarray, first: np.ndarray, end: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each word of :func:`letter_words`, per language; a long run's stands at its first stretch."""
        each = np.zeros((len(first), len(self.languages)))
        later = np.flatnonzero((first[1:] == end[:-1]) & (text[1:] == text[:-1])) + 1  # stretches that continue a run
        alone = np.ones(len(first), bool)
        alone[later] = alone[later - 1] = False
        each[alone] = self._words(codes, first[alone], end[alone])
        if len(later):
            self._runs(codes, first, end, later, each)
        return each

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        codes, first, end, text = letter_words(texts)
        count = np.bincount(text, minlength=len(texts))
        if not self.languages or not len(first):
            return ["und"] * len(texts), np.zeros(len(texts))
        each = self.word_scores(codes, first, end, text)
        total = np.stack([np.bincount(text, each[:, k], len(texts)) for k in range(len(self.languages))], axis=1)
        # How sure ten average words of the text make it: whole texts would all come out as 1.
        total = total / np.maximum(count, 1)[:, None] * np.minimum(count, 10)[:, None]
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        names = [self.languages[k] if n else "und" for k, n in zip(best.tolist(), count.tolist())]
        return names, np.where(count > 0, odds.max(axis=1) / odds.sum(axis=1), 0)


def distinct_words(codes: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence of each distinct word, and for each word the number of its distinct form."""
    value = _letters()[1][codes]
    hashes, length = np.zeros(len(first), np.uint64), end - first
    order = np.argsort(-length, kind="stable")
    longer = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    for k in range(int(length.max(initial=0))):
        rows = order[: longer[k]]
        hashes[rows] = (hashes[rows] ^ value[first[rows] + k]) * _BASE
        hashes[rows] ^= hashes[rows] >> np.uint64(29)
    _, where, codes_of = np.unique(hashes, return_index=True, return_inverse=True)
    return where, codes_of


def fit_languages(
    docs: DataFrame, learn: Column, vocabulary: list[str], rows_per_language: int = 1000, turns: int = 4,
    text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
) -> LanguageModel:
    """Learn piece probabilities from documents where ``learn`` holds and the language is given.

    About ``rows_per_language`` documents of each language, drawn by a hash of
    the id, are used whole. Without such documents the model knows no language.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull())
    sizes = dict(known.groupBy(F.col(lang_col).cast("string")).count().collect())  # one row per language
    pieces = Pieces.of(vocabulary)
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces.hashes) + 1, 0)))
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col(id_col)), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, rows_per_language / sizes[name]))])
    chosen = known.where(draw < share[F.col(lang_col).cast("string")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, 1):
            codes, first, end, text = letter_words(batch.column(1))
            where, form = distinct_words(codes, first, end)
            names = np.array(batch.column(0).to_pylist(), object)
            tongue, numbers = np.unique(names.astype(str), return_inverse=True)
            pair, count = np.unique(form * len(tongue) + numbers[text], return_counts=True)
            words = [codes[first[k] : end[k]].tobytes().decode("utf-32-le") for k in where[pair // len(tongue)].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tongue[pair % len(tongue)].tolist(), pa.string()), pa.array(words, pa.string()), pa.array(count)],
                ["lang", "word", "n"],
            )

    counts = chosen.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).mapInArrow(
        counted, "lang string, word string, n bigint"
    )
    table = counts.groupBy("word", "lang").agg(F.sum("n").alias("n")).toArrow()
    words = table["word"].combine_chunks().dictionary_encode()
    weight = np.zeros((len(words.dictionary), len(languages)))
    weight[words.indices.to_numpy(), [languages.index(x) for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    weight /= np.maximum(weight.sum(axis=0), 1) / 1e6
    codes, first, end, _ = letter_words(words.dictionary)
    chance = np.full((len(pieces.hashes) + 1, len(languages)), 1 / (len(pieces.hashes) + 1))
    order = np.argsort(end - first, kind="stable")
    blocks = [order[at : at + 20_000] for at in range(0, len(order), 20_000)]
    for _ in range(turns):
        uses = np.full_like(chance, 0.1)
        for own in blocks:
            uses += Lattice(codes, first[own], (end - first)[own], pieces).expected(chance, weight[own])
        chance = uses / uses.sum(axis=0)
        chance[-1] = _FEW
    return LanguageModel(languages, pieces, chance)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: the likeliest language and how sure it is, from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model knows no language. Every row and column is kept; input
    columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    fields = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary, whatever the corpus

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, at):
            names, scores = shared.value.predict(batch.column(at))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(rows, fields)

"""Text quality by positive-unlabelled learning.

Trusted good documents and unlabelled ones train a classifier that never sees a
document marked bad. With the share of good documents in the corpus known, the
risk of a classifier can be estimated from these two samples alone; its negative
part is kept from falling below zero, where it would only fit noise.
Texts are judged by their form: which characters they use and how they repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.llm.words import SLICE_BYTES, SPACED_CASED, gram_hashes, hashed_words, mix, smaller_batches, text_buffer

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"'\"()-", b"#$%&*+=@^_~", b"|<>[]{}/\\", b"\n"]
FEATURES = len(_CLASSES) + 5


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of shares for each text; zeros for a text without words.

    Shares of the bytes that are not spaces: capitals, digits and kinds of
    signs. Shares of the words: repeats of the word before, long ones, and
    one-byte ones; of all runs of four words, those seen before in the text. The last is
    the mean word length.
    """
    raw, at = text_buffer(texts)
    words, word_at, first, end = hashed_words(texts, SPACED_CASED)
    out = np.zeros((len(at) - 1, FEATURES))
    count = np.diff(word_at)
    some = count > 0
    if not some.any():
        return out
    kind = np.zeros(256, np.uint8)
    for k, members in enumerate(_CLASSES):
        kind[list(members)] = k + 1
    kinds, length = kind[raw], end - first

    def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return (total[offsets[1:]] - total[offsets[:-1]])[some]

    size = per_text(length, word_at)
    for k in range(len(_CLASSES)):
        out[some, k] = per_text(kinds == k + 1, at) / size
    again = np.concatenate([[False], words[1:] == words[:-1]])
    again[word_at[:-1][some]] = False
    text = np.repeat(np.arange(len(count)), count)
    runs = mix(gram_hashes(words, 4) ^ text[: max(len(words) - 3, 0)].astype(np.uint64))
    seen = np.ones(len(words), bool)
    seen[np.unique(runs, return_index=True)[1]] = False
    seen[len(runs) :] = False
    for k, values in enumerate((again, length > 24, length == 1, seen)):
        out[some, len(_CLASSES) + k] = per_text(values, word_at) / count[some]
    out[some, -1] = size / count[some] / 10
    return out


@dataclass(frozen=True)
class QualityModel:
    """A logistic score over scaled features and their squares."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.centre) / self.scale, -8, 8)
        return np.concatenate([np.clip(z, -2, 2), z * z / 8, np.ones((len(z), 1))], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(features) @ self.weights, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600) -> QualityModel:
    """The model of least non-negative risk, by gradient steps of adapted size."""
    model = QualityModel(good.mean(axis=0), good.std(axis=0) + 0.01, np.zeros(2 * good.shape[1] + 1), prior)
    p, u = model.inputs(good), model.inputs(unlabelled)
    w = np.zeros(p.shape[1])
    squares = slice(good.shape[1], 2 * good.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        fp, fu = np.clip(p @ w, -30, 30), np.clip(u @ w, -30, 30)
        bad_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        good_slope = -prior * ((1 / (1 + np.exp(fp))) @ p) / len(p)
        bad_slope = (1 / (1 + np.exp(-fu))) @ u / len(u) - prior * ((1 / (1 + np.exp(-fp))) @ p) / len(p)
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        w = w - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w[squares] = np.minimum(w[squares], 0)  # what is far from the usual in any way is no better for it
    return QualityModel(model.centre, model.scale, w, prior)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in smaller_batches(batches, 1, SLICE_BYTES):
        rows = pa.array(list(text_features(batch.column(1))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["good", "features"])


def fit_quality(
    docs: DataFrame, labels: DataFrame, learn: Column, good_rows: int = 20_000, unlabelled_rows: int = 40_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel:
    """Learn from documents where ``learn`` holds, a condition on the id column.

    About ``good_rows`` documents labelled 1 are the trusted ones and about
    ``unlabelled_rows`` documents, whatever their label, the unlabelled ones;
    both are drawn by a hash of the id. The share of good documents is that
    among the labels. Null and repeated labels are ignored. Without good labels
    or documents every text scores one half.
    """
    marks = labels.where(learn & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, label_col).distinct()
    good, marked = marks.agg(F.sum((F.col(label_col) == 1).cast("long")), F.count("*")).first()
    total = docs.where(learn).count()
    if not good or not total:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(2 * FEATURES + 1), 0.5)
    prior = min(0.98, max(0.02, good / marked))

    def drawn(salt: str, rows: int, of: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), F.col(id_col)), F.lit(1 << 30)) < int(min(1, rows / of) * (1 << 30))

    trusted = marks.where((F.col(label_col) == 1) & drawn("good", good_rows, good)).select(id_col, F.lit(True).alias("good"))
    chosen = docs.where(learn).select(id_col, F.col(text_col).cast("string").alias("text"), drawn("any", unlabelled_rows, total).alias("any"))
    # The trusted ids are a drawn sample of about good_rows rows, so sending them to every task is safe.
    chosen = chosen.join(F.broadcast(trusted), id_col, "left").where("any or good")
    roles = F.array(F.when(F.col("good"), True), F.when(F.col("any"), False))  # a document can be in both samples
    rows = chosen.select(F.explode(roles).alias("good"), "text").where("good is not null")
    table = rows.mapInArrow(_featured, "good boolean, features array<double>").toArrow()
    if not table.num_rows:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(2 * FEATURES + 1), 0.5)
    features = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    is_good = table["good"].to_numpy()
    return fit_positive_unlabelled(features[is_good], features[~is_good], prior)


def quality_scores(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for better texts.

    A null or empty text is scored like any other, by features that are all
    zero. Every row and column is kept; an input column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    fields = docs.select("*", F.lit(0.0).alias("score")).schema
    at = docs.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, at, SLICE_BYTES):
            scores = pa.array(model.scores(text_features(batch.column(at))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.mapInArrow(rows, fields)

"""Quality grades by ordinal cumulative-link regression on hashed text.

One weight vector over hashed word and word-shape features is shared by all
grades; ordered thresholds cut its score into grades, so that
``P(grade >= k) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
#: Distinct words whose features a worker remembers before it starts afresh.
REMEMBERED = 500_000
_SHAPES = bytes(
    65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else 97 if 97 <= c <= 122 or c >= 128 else c for c in range(256)
)
_REPEAT = crc32(b"repeated word") % (1 << BITS)
_EMPTY = crc32(b"no words") % (1 << BITS)


class Features(dict):
    """Hashed features of words, kept for words seen lately (at most ``REMEMBERED``)."""

    def __missing__(self, word: bytes) -> int:
        """The word's hash and its shape's, packed into one number."""
        shape = bytearray()
        for c in word.translate(_SHAPES):
            if shape[-2:] != bytes((c, c)):
                shape.append(c)
        if len(self) >= REMEMBERED:
            self.clear()
        found = crc32(word.lower()) % (1 << BITS) << BITS | crc32(b"shape " + shape[:12]) % (1 << BITS)
        self[word] = found
        return found

    def tokens(self, text: str | None) -> np.ndarray:
        """Two features a word, and two more for each word that repeats the one before it."""
        words = (text or "").encode("utf-8", "replace").split()
        if not words:
            return np.array([_EMPTY])
        both = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        repeats = int(np.count_nonzero(both[1:] == both[:-1]))
        return np.concatenate([both >> BITS, both & ((1 << BITS) - 1), np.full(2 * repeats, _REPEAT)])

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct features and the square roots of their shares, a vector of length 1."""
        index, count = np.unique(self.tokens(text), return_counts=True)
        return index, np.sqrt(count / count.sum())


@dataclass
class GradeModel:
    """Shared weights, ascending thresholds, and the least tail probability that selects a document."""

    weights: np.ndarray
    thresholds: np.ndarray
    cutoff: float = 0.5

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...; one row a document."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(score)[:, None], -60, 60)))


def fit_ordinal(
    vectors: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, rounds: int = 100, rate: float = 0.5,
    decay: float = 1e-5, least_docs: int = 20,
) -> GradeModel:
    """Fit weights and thresholds by gradient steps (Adam) on the cumulative-link likelihood.

    Features of fewer than ``least_docs`` documents get no weight, as they would
    only recall single documents. All grades from 0 to the largest given one take part; with a single grade
    the thresholds stay at the prior and every document gets that grade's side.
    """
    levels = int(grades.max()) if len(grades) else 1
    levels = max(levels, 1)
    sizes = np.array([len(i) for i, _ in vectors], int)
    row = np.repeat(np.arange(len(vectors)), sizes)
    index = np.concatenate([i for i, _ in vectors]) if len(vectors) else np.zeros(0, int)
    value = np.concatenate([v for _, v in vectors]) if len(vectors) else np.zeros(0)
    common = np.bincount(index, minlength=1 << BITS)[index] >= min(least_docs, len(vectors) // 100)
    row, value = row[common], value[common]
    used, index = np.unique(index[common], return_inverse=True)
    # thresholds are a first cut and positive gaps, so their order holds
    w, cut = np.zeros(len(used)), np.concatenate([[-1.0], np.zeros(levels - 1)])
    moments = [np.zeros(len(w) + levels), np.zeros(len(w) + levels)]
    for step in range(1, rounds + 1 if len(vectors) else 1):
        score = np.bincount(row, value * w.astype(np.float32)[index], len(vectors))
        thresholds = np.cumsum(np.concatenate([cut[:1], np.exp(cut[1:])]))
        above = 1 / (1 + np.exp(np.clip(np.r_[-50.0, thresholds, 50.0] - score[:, None], -60, 60)))
        high, low = above[np.arange(len(grades)), grades], above[np.arange(len(grades)), grades + 1]
        p = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / p, low * (1 - low) / p
        d_score = -(d_high - d_low) / len(grades)
        d_cut = np.zeros(levels + 2)
        np.add.at(d_cut, grades, d_high / len(grades))
        np.add.at(d_cut, grades + 1, -d_low / len(grades))
        d_cut = np.cumsum(d_cut[1:-1][::-1])[::-1] * np.concatenate([[1.0], np.exp(cut[1:])])
        slope = np.concatenate([np.bincount(index, value * d_score.astype(np.float32)[row], len(w)) + decay * w, d_cut])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        w, cut = w - move[: len(w)], cut - move[len(w) :] * 0.2
    weights = np.zeros(1 << BITS)
    weights[used] = w
    return GradeModel(weights, np.cumsum(np.concatenate([cut[:1], np.exp(cut[1:])])))


def fit_grades(docs: DataFrame, ratings: DataFrame, sample_docs: int = 8000) -> GradeModel:
    """Fit the model on at most ``sample_docs`` rated documents, those with the smallest hashed ids.

    ``ratings`` holds ``doc_id`` and ``grade`` (0 is worst; nulls are left out).
    """
    rated = ratings.where("grade is not null and doc_id is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features()
        for batch in batches:
            found = [features.vector(t) for t in batch.text]
            packed = [(i.astype("<i4").tobytes(), v.astype("<f4").tobytes()) for i, v in found]
            yield pd.DataFrame(
                {"doc_id": batch.doc_id, "grade": batch.grade, "i": [i for i, _ in packed], "v": [v for _, v in packed]}
            )

    # the chosen ratings are at most sample_docs rows, so they go to every task
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # vectors travel as bytes; as lists of numbers they would take many times the memory on the driver
    rows = sample.mapInPandas(vectors, "doc_id long, grade int, i binary, v binary").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    unpacked = [(np.frombuffer(i, "<i4"), np.frombuffer(v, "<f4")) for i, v in zip(rows.i, rows.v, strict=True)]
    return fit_ordinal(unpacked, rows.grade.to_numpy(int))


def grade_documents(docs: DataFrame, model: GradeModel, into: str = "graded") -> DataFrame:
    """Add a struct column ``into`` to ``docs``, replacing one of that name.

    ``expected_grade`` is the mean grade under the model, ``top_probability`` the
    probability of the best grade, and ``keep`` tells whether that reaches the
    model's cutoff. Null and empty texts count as texts without words and get
    that feature's grade; equal texts get equal grades.
    """

    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = Features()
        for texts in batches:
            found = (features.vector(t) for t in texts)
            tails = model.tails(np.fromiter((v @ model.weights[i] for i, v in found), float, len(texts)))
            top = tails[:, -1]
            yield pd.DataFrame(
                {"expected_grade": tails.sum(axis=1), "top_probability": top, "keep": top >= model.cutoff}
            )

    kind = "expected_grade double, top_probability double, keep boolean"
    # marked so that a filter on the result doesn't run the function a second time
    scored = F.pandas_udf(grade, kind).asNondeterministic()
    return docs.withColumn(into, scored("text"))

"""Quality classifier: ordinal cumulative-link regression on graded ratings.

All grades share one weight per hashed word; ordered thresholds cut the weighted sum into grades.
The model gives a document's expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import LETTERS_AND_DIGITS, NOT_WHITE, append_columns, byte_keys, find_words, hash_words, text_slices

BUCKET_BITS = 20
MAX_RATED = 15_000
PENALTY = 2.0
ROUNDS = 400


def make_features():
    """Per text: the distinct hash buckets of its words and of its runs of other signs."""
    kinds = [LETTERS_AND_DIGITS, NOT_WHITE & ~LETTERS_AND_DIGITS]
    keys = [byte_keys(kind, fold_case=True) for kind in kinds]

    def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found, sizes = [], []
        for _, offsets, data in text_slices(texts):
            rows, buckets = [], []
            for kind, key in zip(kinds, keys):
                starts, _, first = find_words(data, offsets, kind)
                rows.append(np.repeat(np.arange(len(offsets) - 1), np.diff(first)))
                buckets.append((hash_words(data, starts, key) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
            cells = np.unique((np.concatenate(rows) << BUCKET_BITS) | np.concatenate(buckets))
            found.append(cells & ((1 << BUCKET_BITS) - 1))
            sizes.append(np.bincount(cells >> BUCKET_BITS, minlength=len(offsets) - 1))
        if not found:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    return features


@dataclass
class GradeModel:
    """Weight per hash bucket, and the ascending thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[bounds])


def above(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Per row: the probability of a grade above each threshold, between columns of ones and zeros."""
    inner = 1 / (1 + np.exp(np.clip(thresholds[None, :] - sums[:, None], -30, 30)))
    return np.hstack([np.ones((len(sums), 1)), inner, np.zeros((len(sums), 1))])


def fit_grades(buckets: np.ndarray, bounds: np.ndarray, grades: np.ndarray, n_grades: int, penalty: float = PENALTY, rounds: int = ROUNDS) -> GradeModel:
    """Penalised maximum likelihood by gradient steps of adapted size.

    Thresholds are a first value and positive gaps, so they stay in order. Every bucket in the
    rated documents gets a weight; the penalty holds that of rare ones down.
    """
    used, cells = np.unique(buckets, return_inverse=True)
    row_of = np.repeat(np.arange(len(grades)), np.diff(bounds))
    share = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(np.log(1 / share - 1) + 1e-3 * np.arange(n_grades - 1))
    theta = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros(len(theta)), np.zeros(len(theta))
    rows = np.arange(len(grades))
    for step in range(1, rounds + 1):
        weights, first, gaps = theta[: len(used)], theta[len(used)], np.exp(theta[len(used) + 1 :])
        over = above(row_sums(weights[cells], bounds), first + np.concatenate([[0], np.cumsum(gaps)]))
        chance = np.maximum(over[rows, grades] - over[rows, grades + 1], 1e-12)
        slope = over * (1 - over)
        low, high = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        by_threshold = np.array([low[grades == k + 1].sum() - high[grades == k].sum() for k in range(n_grades - 1)])
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(cells, (high - low)[row_of], len(used)) + penalty * weights, tail[:1], tail[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta = theta - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    weights[used] = theta[: len(used)]
    return GradeModel(weights, theta[len(used)] + np.concatenate([[0], np.cumsum(np.exp(theta[len(used) + 1 :]))]))


def fit_rated(docs: DataFrame, ratings: DataFrame, n_grades: int, max_rated: int = MAX_RATED) -> GradeModel:
    """Fit on documents with a rating: `ratings` has doc_id and grade (0 to n_grades - 1).

    At most `max_rated` rated documents are used, those whose ids hash lowest, so the fit's size
    doesn't grow with the corpus. Null grades and ids are left out. Without any rating all
    documents get the same probabilities.
    """
    chosen = ratings.where(f"doc_id is not null and grade between 0 and {n_grades - 1}").select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rated)
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def make():
        features = make_features()

        def run(texts: pa.Array) -> list:
            buckets, bounds = features(texts)
            return [pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(buckets.astype(np.int32)))]

        return run

    sample = append_columns(rated, ["text"], "buckets array<int>", make, ["doc_id", "grade"]).orderBy("doc_id", "grade").toArrow()
    grades = sample.column("grade").to_numpy().astype(np.int64)
    if not len(grades):
        return GradeModel(np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(n_grades - 1))
    lists = sample.column("buckets").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return fit_grades(lists.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]), grades, n_grades)


def grade_documents(docs: DataFrame, model: GradeModel, wanted_grade: int, keep: list[str] | None = None) -> DataFrame:
    """Add expected_grade and tail_probability, the chance of `wanted_grade` or better, of `text`.

    A null or empty text has no features and gets what the thresholds alone say.
    """

    def make():
        features = make_features()

        def run(texts: pa.Array) -> list:
            buckets, bounds = features(texts)
            over = above(row_sums(model.weights[buckets], bounds), model.thresholds)
            return [over[:, 1:-1].sum(axis=1), over[:, wanted_grade]]

        return run

    return append_columns(docs, ["text"], "expected_grade double, tail_probability double", make, keep)

"""Ordinal quality grades of documents from a cumulative-link regression on their words.

All grades share one weight per hashed text feature; ordered thresholds on the
summed weights separate them. So a document has a probability for each grade,
an expected grade, and a tail probability by which documents are selected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishpatch.llm.texts import map_texts

TRAINING_ROWS = 12_000
SEEN_AT_LEAST = 15
PASSES, STEP, DECAY = 200, 0.05, 5e-5
_PART = re.compile(r"[^\W_]+|[^\w\s]+")
_CACHED = 300_000


def shares(parts: list[str]) -> list[str]:
    """Coarse shares of repeated neighbours, capitals and symbols, as features of their own."""
    n = max(1, len(parts))
    repeats = sum(a == b for a, b in zip(parts, parts[1:]))
    capitals = sum(p.isupper() and len(p) > 1 for p in parts)
    symbols = sum(not p[0].isalnum() and p not in ".,;:" for p in parts)
    return [f" {kind} {min(9, 20 * count // n)}" for kind, count in
            (("repeats", repeats), ("capitals", capitals), ("symbols", symbols))]


def distinct_parts(text: str | None) -> set[str]:
    parts = _PART.findall(text or "")
    return {*map(str.lower, parts), *shares(parts)}


@dataclass
class OrdinalModel:
    """Sorted feature hashes with their weights, and one threshold between neighbouring grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grades(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade for each score."""
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -50, 50)))
        return np.diff(below, axis=1, prepend=0, append=1)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Fit by full-batch Adam on the likelihood; features of very few rows are left out."""
    features, index, seen = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    row_of = np.repeat(np.arange(len(rows)), [*map(len, rows)])
    place = np.cumsum(seen >= SEEN_AT_LEAST) - 1
    used = seen[index] >= SEEN_AT_LEAST
    index, row_of, features = place[index[used]], row_of[used], features[seen >= SEEN_AT_LEAST]
    levels = int(grades.max(initial=0)) + 1
    share = np.clip(np.cumsum(np.bincount(grades, minlength=levels))[:-1] / len(rows), 1e-4, 1 - 1e-4)
    base = np.log(share / (1 - share))
    # Thresholds are a first value and positive gaps, so they stay in order.
    free = np.r_[np.zeros(len(features)), base[:1], np.log(np.maximum(np.diff(base), 0.1))]
    n = len(features)
    mean, spread = np.zeros_like(free), np.zeros_like(free)
    at = np.arange(len(rows))
    for t in range(1, PASSES + 1):
        gaps = np.exp(free[n + 1:])
        cuts = np.cumsum(np.r_[free[n:n + 1], gaps])
        scores = np.bincount(row_of, free[index], minlength=len(rows))
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - cuts, -50, 50)))
        edges = np.concatenate([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))], axis=1)
        slopes = edges * (1 - edges)
        chance = np.maximum(edges[at, grades + 1] - edges[at, grades], 1e-9)
        up, down = slopes[at, grades + 1] / chance, slopes[at, grades] / chance
        slope = np.empty_like(free)
        slope[:n] = np.bincount(index, ((up - down) / len(rows))[row_of], minlength=n) + DECAY * free[:n]
        by_cut = np.array([(np.where(grades == k + 1, down, 0) - np.where(grades == k, up, 0)).mean()
                           for k in range(levels - 1)])
        slope[n:] = np.cumsum(by_cut[::-1])[::-1]
        slope[n + 1:] *= gaps
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        free -= STEP * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return OrdinalModel(features, free[:n].astype(np.float32), np.cumsum(np.r_[free[n:n + 1], np.exp(free[n + 1:])]))


def train_quality(docs: DataFrame, ratings: DataFrame, rows: int = TRAINING_ROWS) -> OrdinalModel | None:
    """Fit on at most `rows` rated documents, drawn by a hash of their id.

    `ratings` has doc_id and grade, an int from 0 (worst). Rows with a null id or
    grade, and ratings without a document, take no part; None if nothing is left.
    """
    chosen = (ratings.where("doc_id is not null and grade is not null").select("doc_id", "grade")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows))
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def make():  # signed 64-bit columns hold the unsigned hashes
        return lambda texts: [[np.array([*map(xxhash.xxh3_64_intdigest, distinct_parts(t))], np.uint64)
                               .view(np.int64) for t in texts]]

    found = map_texts(rated, "features array<long>", make, ("doc_id", "grade")).toArrow().to_pydict()
    if not found["grade"]:
        return None
    order = np.lexsort((found["grade"], found["doc_id"]))
    grades = np.array(found["grade"], np.int64)[order]
    return fit_ordinal([np.array(found["features"][i], np.int64).view(np.uint64) for i in order], grades)


class PartWeights(dict):
    def __init__(self, model: OrdinalModel):
        self.known = dict(zip(model.features.tolist(), model.weights.tolist()))

    def __missing__(self, part: str) -> float:
        if len(self) >= _CACHED:
            self.clear()
        weight = self[part] = self.known.get(xxhash.xxh3_64_intdigest(part), 0.0)
        return weight


def grade_documents(docs: DataFrame, model: OrdinalModel | None,
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: the columns to keep, expected_grade double, top_probability double.

    The last is the probability of the highest grade. Without a model both are
    null. A null text is graded like an empty one. Repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        fitted = shared.value
        weights = fitted and PartWeights(fitted)

        def apply(texts):
            if not fitted:
                return [[None] * len(texts)] * 2
            scores = np.array([sum(map(weights.__getitem__, distinct_parts(t))) for t in texts])
            chances = fitted.grades(scores)
            return [chances @ np.arange(chances.shape[1]), chances[:, -1]]

        return apply

    return map_texts(docs, "expected_grade double, top_probability double", make, keep)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from 0/1 labels: 0 toxic, 1 clean of low quality, 2 clean of high quality."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))

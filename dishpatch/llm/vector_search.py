"""Exact top-k search by inner product in an impact-ordered index of integer vectors.

Within a block of vectors, the index lists for each dimension and each band of values
the vectors that have such a value: a posting segment. A query takes the segments in
descending order of what they can add to a score. When the segments that are left
cannot change who may be among the best, these possible members get their exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishpatch.llm.blocks import integer_vectors, matrix, search_blocks

#: Vector components of a block.
NUMBERS = 524_288
BANDS = 24
CHECKS = 8
POSSIBLE_PER_RESULT = 60


class ImpactIndex:
    """Posting segments of one block of vectors, each with its bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        width = max(1, -(-2 * int(np.abs(vectors).max(initial=0)) // BANDS))
        bands = self.vectors // width
        self.rows, dimension, band = [], [], []
        for d in range(vectors.shape[1]):
            by_band = np.argsort(bands[:, d], kind="stable")
            values, starts = np.unique(bands[by_band, d], return_index=True)
            self.rows += np.split(by_band, starts[1:])
            dimension += [d] * len(values)
            band += values.tolist()
        self.dimension, self.low = np.array(dimension), np.array(band) * width
        self.high = self.low + width - 1

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best vectors but the query's own, ties by id."""
        weight = query[self.dimension]
        least, most = np.minimum(weight * self.low, weight * self.high), np.maximum(weight * self.low, weight * self.high)
        order = np.argsort(-np.maximum(np.abs(least), np.abs(most)), kind="stable")
        floor, slack = np.zeros(len(self.ids), np.int64), np.abs(query) * int((self.high - self.low).max(initial=0))
        others = self.ids != own
        k = min(k, int(others.sum()))
        possible = np.flatnonzero(others)
        for done, part in enumerate(np.array_split(order, CHECKS), 1):
            for segment in part:
                floor[self.rows[segment]] += least[segment]
            if done < CHECKS // 2 or k == 0:
                continue
            # What a dimension can still add: the error of a processed band, or any band left.
            left = order[sum(map(len, np.array_split(order, CHECKS)[:done])):]
            up, down = slack.copy(), np.zeros_like(slack)
            np.maximum.at(up, self.dimension[left], most[left])
            np.minimum.at(down, self.dimension[left], least[left])
            bound = np.partition(floor[others], -k)[-k] + down.sum()
            possible = np.flatnonzero(others & (floor + up.sum() >= bound))
            if len(possible) <= POSSIBLE_PER_RESULT * k:
                break
        scores = self.vectors[possible] @ query
        first = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][first], scores[first]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The k best other rows for each query row: query_id, rank from 1, the key, score.

    Components are floor(scale * x); the score is their inner product, and ties go to the
    smaller key. Every row is indexed and every query meets every block. Vectors that are
    null, or hold a null or non-finite component, take no part; shorter ones count as
    filled up with zeros. Keys must be unique. An empty table or query set gives no rows.
    """
    rows = integer_vectors(vectors, key, vector, scale)
    asked = integer_vectors(vectors.where(is_query), key, vector, scale)
    index = lambda block: ImpactIndex(block["id"].to_numpy(), matrix(block["v"]).astype(np.int64))

    def answer(index: ImpactIndex, queries: pa.RecordBatch) -> pa.RecordBatch:
        whole = matrix(queries["v"], index.vectors.shape[1]).astype(np.int64)
        own = queries["id"].to_numpy()
        found = [index.best(query, id_, k) for id_, query in zip(own, whole)]
        ids, scores = (np.concatenate(column) for column in zip(*found))
        asker = np.repeat(own, [len(ids) for ids, _ in found])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (asker, ids, scores)], names=["query_id", key, "score"])

    best = search_blocks(rows, asked, index, answer, f"query_id long, {key} long, score long", NUMBERS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))

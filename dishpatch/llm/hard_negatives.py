"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Each block of rows is a cover tree. Every level splits a node around centres that lie far
apart, and keeps how far a node's rows reach from its centre. One more component gives all
rows the same norm, so on the sphere this reach bounds every inner product in the node. The
descent takes the node with the highest bound first, skips nodes outside the wanted windows of
scores, and compares the rows of the remaining leaves exactly.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishpatch.llm.blocks import integer_vectors, matrix, search_blocks
from dishpatch.llm.storage import written

CHILDREN, LEAF = 16, 256


class CoverTree:
    """Rows in nested groups; the children of a node follow one another."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = (vectors ** 2).sum(axis=1)
        self.norm = float(np.sqrt(squares.max(initial=0)))
        sphere = np.column_stack([vectors, np.sqrt(np.maximum(self.norm ** 2 - squares, 0))])
        centres, reach, self.children, self.members = [0], [np.pi], [None], [np.arange(len(ids))]
        node = 0
        while node < len(centres):
            rows = self.members[node]
            if len(rows) > LEAF:
                chosen, owner, distance = self.spread(sphere[rows])
                if len(chosen) > 1:
                    self.children[node] = slice(len(centres), len(centres) + len(chosen))
                    self.members[node] = None
                    for i, centre in enumerate(chosen):
                        mine = owner == i
                        chord = np.sqrt(distance[mine].max()) / (2 * self.norm)
                        centres.append(rows[centre])
                        reach.append(2 * np.arcsin(min(1.0, chord)))
                        self.children.append(None)
                        self.members.append(rows[mine])
            node += 1
        self.centres, self.reach = vectors[centres], np.array(reach)
        self.ids, self.labels, self.vectors = ids, labels, vectors

    @staticmethod
    def spread(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Centres that are far apart, the nearest centre of each point, and the squared distance to it."""
        nearest, owner, chosen = np.full(len(points), np.inf), np.zeros(len(points), int), [0]
        while True:
            distance = ((points - points[chosen[-1]]) ** 2).sum(axis=1)
            closer = distance < nearest
            owner[closer] = len(chosen) - 1
            nearest = np.minimum(nearest, distance)
            farthest = int(nearest.argmax())
            if len(chosen) == CHILDREN or nearest[farthest] == 0:
                return chosen, owner, nearest
            chosen.append(farthest)

    def bounds(self, query: np.ndarray, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest score that rows of each node can have."""
        most = float(np.sqrt(query @ query)) * self.norm
        angle = np.arccos(np.clip(self.centres[nodes] @ query / (most or 1), -1, 1))
        slack = 1e-6 * most
        return (most * np.cos(np.minimum(np.pi, angle + self.reach[nodes])) - slack,
                most * np.cos(np.maximum(0, angle - self.reach[nodes])) + slack)

    def best(self, query: np.ndarray, own: int, label: int, same: bool, low: np.ndarray, high: np.ndarray,
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best rows within each window of scores, ties by id.

        Rows have the label, or another one, and are never the query's own.
        """
        floor, found = low.astype(float), [(np.array([], np.int64), np.array([]))] * len(low)
        heap = [(-np.inf, 0)]
        while heap:
            top, node = heappop(heap)
            if -top < floor.min():
                break
            if self.children[node] is not None:
                inside = self.children[node]
                for child, least, most in zip(range(inside.start, inside.stop), *self.bounds(query, inside)):
                    if ((most >= floor) & (least <= high)).any():
                        heappush(heap, (-most, child))
                continue
            rows = self.members[node]
            scores = self.vectors[rows] @ query
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own) & (scores >= floor.min())
            rows, scores = rows[fits], scores[fits]
            for window in range(len(low)) if len(rows) else ():
                fits = (scores >= floor[window]) & (scores <= high[window])
                if fits.any():
                    ids = np.r_[found[window][0], self.ids[rows[fits]]]
                    all_scores = np.r_[found[window][1], scores[fits]]
                    first = np.lexsort((ids, -all_scores))[:k]
                    found[window] = ids[first], all_scores[first]
                    if len(first) == k:
                        floor[window] = all_scores[first[-1]]
        return found


def best_in_windows(rows: DataFrame, asked: DataFrame, same: bool, k: int) -> DataFrame:
    """id, window, rank, found, score: the k best rows for each window of each asked row.

    `asked` has windows array<struct<window, low, high>>, whose bounds are inclusive.
    """
    def answer(tree: CoverTree, batch: pa.RecordBatch) -> pa.RecordBatch:
        queries, out = matrix(batch["v"], tree.vectors.shape[1]), []
        for query, own, label, windows in zip(queries, *(batch[c].to_pylist() for c in ("id", "label", "windows"))):
            low, high = (np.array([w[end] for w in windows]) for end in ("low", "high"))
            for window, (ids, scores) in zip(windows, tree.best(query, own, label, same, low, high, k)):
                out += [(own, window["window"], i, s) for i, s in zip(ids.tolist(), scores.astype(np.int64).tolist())]
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["id", "window", "found", "score"])

    index = lambda block: CoverTree(block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["v"]))
    found = search_blocks(rows, asked, index, answer, "id long, window long, found long, score long")
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least: int = 80, most: int = 100, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score.

    A score is the inner product with the anchor of components floor(scale * x); ties go to the
    smaller key. An anchor's positives are the best other rows of its label. For each, the
    negatives are the best rows of other labels with `least` to `most` per cent of its score.
    Rows with a null key or label, or whose vector is null or holds a null or non-finite
    component, take no part; shorter vectors count as filled up with zeros. Keys must be
    unique. Anchors without positives or negatives, and empty tables, give no rows.
    """
    anchor = F.coalesce(is_anchor, F.lit(False))
    rows = written(integer_vectors(vectors.where(F.col(label).isNotNull()), key, vector, scale,
                                   label=F.col(label).cast("long"), anchor=anchor), "vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(-(1 << 62)).alias("low"),
                             F.lit(1 << 62).alias("high")))
    near = written(best_in_windows(rows, anchors.withColumn("windows", whole), True, positives)
                   .select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = F.ceil(F.lit(least) * F.col("positive_score") / 100), F.floor(F.lit(most) * F.col("positive_score") / 100)
    windows = near.groupBy("id").agg(F.collect_list(F.struct(
        F.col("positive_id").alias("window"), low.alias("low"), high.alias("high"))).alias("windows"))
    far = best_in_windows(rows, anchors.join(windows, "id"), False, negatives).withColumnRenamed("window", "positive_id")
    return far.join(near, ["id", "positive_id"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

"""Searches of a table of vectors in blocks: each block is indexed once, and all queries stream past it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vector components of a block.
NUMBERS = 2_000_000


def integer_vectors(vectors: DataFrame, key: str, vector: str, scale: int, **others: Column) -> DataFrame:
    """id, whole-number components v and other columns of the rows whose vector has only finite numbers."""
    parts = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(sound)
            .select(F.col(key).cast("long").alias("id"), parts.alias("v"), *[c.alias(n) for n, c in others.items()]))


def matrix(column: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """The lists as rows of doubles, filled up with zeros or cut to the width (the longest list)."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else \
        pc.list_flatten(column).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width).astype(float)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = place < width
    rows = np.zeros((len(lengths), width))
    rows[np.repeat(np.arange(len(lengths)), lengths)[inside], place[inside]] = values[inside]
    return rows


def search_blocks(rows: DataFrame, asked: DataFrame, index: Callable[[pa.Table], object],
                  answer: Callable[[object, pa.RecordBatch], pa.RecordBatch], fields: str,
                  numbers: int = NUMBERS) -> DataFrame:
    """What `answer` returns for every block of `rows` and every batch of `asked`.

    Both tables have an id and a vector v. A block is sorted before its queries, so a task
    holds one index and one batch of queries at a time.
    """
    size = rows.agg(F.sum(F.size("v"))).first()[0] or 0
    blocks = -(-size // numbers) or 1
    held = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("asks", F.lit(False))
    sent = (asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .withColumn("asks", F.lit(True)))
    dealt = (held.unionByName(sent, allowMissingColumns=True).repartitionById(blocks, F.col("block"))
             .sortWithinPartitions("block", "asks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members, built = None, [], None
        for batch in batches:
            places = batch["block"].to_numpy()
            for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places)) + 1):
                rows = batch.slice(part[0], len(part))
                if places[part[0]] != block:
                    block, members, built = places[part[0]], [], None
                first = len(part) - pc.sum(rows["asks"]).as_py()
                if first:
                    members.append(rows.slice(0, first))
                if first < len(part) and members:
                    built = built or index(pa.Table.from_batches(members))
                    yield answer(built, rows.slice(first))

    return dealt.mapInArrow(run, fields)

"""Running a function over the whole texts of a table, in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS, CHARS = 256, 4_000_000


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with few rows and, unless one text is longer, few bytes of its last column."""
    start = size = 0
    for i in range(batch.num_rows):
        text = batch.column(batch.num_columns - 1)[i]
        length = len(text.as_buffer()) if text.is_valid else 0
        if i > start and (i - start >= ROWS or size + length > CHARS):
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(rows: DataFrame, fields: str, make: Callable[[], Callable[[list[str | None]], Sequence]],
              keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per input row: the columns to keep and what the function returns for its text.

    `make` runs once per task and returns a function from a list of texts to one
    list or Arrow array per field. Other columns never leave the JVM, and a text to keep
    is sent only once.
    """
    others = [c for c in keep if c != text]
    chosen = rows.select(*others, F.col(text).cast("string").alias(text if text in keep else "_whole_text"))
    added = StructType.fromDDL(fields)
    kept = len(others) + (text in keep)
    schema = StructType([*(chosen.schema[:kept]), *added])
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for part in slices(batch):
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, t)
                          for c, t in zip(apply(part.columns[-1].to_pylist()), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:kept], *arrays], names=schema.names)

    return chosen.mapInArrow(run, schema).select(*keep, *added.names)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)

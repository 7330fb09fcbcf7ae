"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dishpatch.sources.storage import work_root


def written(table: DataFrame, name: str) -> DataFrame:
    """The table, computed once, with its lineage cut and its size known to the planner."""
    path = f"{work_root(table.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)

"""CSV sources and sinks.

``load_csv`` reads an operator's CSV export with a declared schema (comma
separated, '"' as quote and escape, one header line). ``export_csv`` writes
a DataFrame as a CSV folder with a header and publishes it only when the
write completed: each export goes to a new folder, and a small pointer
dataset naming the latest complete folder is replaced afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "nullValue": "", "emptyValue": ""}


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of CSV files with a header, in which NULL stands for null.

    Columns that the files omit are left out. A value that does not fit its type, or a
    header in another order than the schema, is an error. Fields may hold line breaks, so
    each file is read by one task: export large tables as many files.
    """
    options = dict(CSV_OPTIONS, nullValue="NULL", lineSep="\n", mode="FAILFAST", enforceSchema="false")
    header = spark.read.options(**options).csv(path).columns
    present = T.StructType([f for f in schema if f.name in header]) if header else schema
    return spark.read.schema(present).options(**options).csv(path)


def export_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` under ``root`` as a new CSV folder, then point
    ``root/_latest`` at it. Returns the folder written."""
    target = f"{root.rstrip('/')}/export-{uuid.uuid4().hex[:12]}"
    df.write.options(**CSV_OPTIONS).mode("error").csv(target)
    spark = df.sparkSession
    spark.createDataFrame([(target,)], "path string").coalesce(1) \
        .write.mode("overwrite").json(f"{root.rstrip('/')}/_latest")
    return target


def latest_export(spark: SparkSession, root: str) -> str | None:
    try:
        row = spark.read.schema("path string").json(f"{root.rstrip('/')}/_latest").first()
    except AnalysisException:
        return None
    return None if row is None else row.path


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)

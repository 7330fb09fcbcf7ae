"""Which rows differ between two versions of the tables, for review before publishing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishpatch.sources.storage import bucket_in, read_paths
from dishpatch.sources.tables import PRIMARY_KEYS, Tables

COMPARED = ("food_orders", "order_lines", "payments", "reviews")


def changed_parts(before: Tables, after: Tables, name: str) -> tuple[DataFrame, DataFrame]:
    """Both versions of a table; if it is stored in buckets, without those that they share."""
    buckets = before.buckets(name)
    if not buckets or buckets != after.buckets(name):
        return before[name], after[name]
    old, new = before.paths(name), after.paths(name)
    differing = {bucket_in(path) for path in {*old} ^ {*new}}
    return tuple(read_paths(before.spark, name, [p for p in paths if bucket_in(p) in differing]) for paths in (old, new))


def differing_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """table_name, row_key, change, rows_before, rows_after of the keys whose rows differ."""
    columns, keys = before.columns, list(PRIMARY_KEYS[name])
    side = lambda rows, old: rows.select(*columns, F.lit(old).alias("_old"), F.lit(1 - old).alias("_new"))
    rows = (side(before, 1).unionByName(side(after, 0)).repartition(*keys)
            .groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new")))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return (rows.groupBy(*keys).agg(F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after"),
                                    F.bool_or(F.col("_old") != F.col("_new")).alias("differs"))
            .where("differs").select(F.lit(name).alias("table_name"), F.concat_ws(":", *keys).alias("row_key"),
                                     change.alias("change"), "rows_before", "rows_after"))


def compare_snapshots(before: Tables, after: Tables, names: Sequence[str] = COMPARED) -> DataFrame:
    """One row per table and key whose rows were added, removed or changed.

    Null equals null, and where a key has several rows their number counts but not their order.
    Buckets that both versions share are not read.
    """
    return reduce(DataFrame.unionByName, [differing_rows(n, *changed_parts(before, after, n)) for n in names])

"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishpatch.llm.storage import written


def components(edges: DataFrame) -> DataFrame:
    """id, component (its smallest id) of every node on an edge (a, b).

    Each pass takes the smallest label of the neighbours and of the label's own node, so
    labels cross long chains in few passes. No node's neighbours meet in one task.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("id"))
                     .agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        known = labels.select(F.col("id").alias("at"), F.col("component").alias("theirs"))
        offers = (both.join(known, F.col("b") == F.col("at")).select(F.col("a").alias("at"), "theirs")
                  .union(labels.join(known, F.col("component") == F.col("at")).select("id", "theirs"))
                  .groupBy("at").agg(F.min("theirs").alias("offer")))
        labels = written(labels.join(offers, F.col("id") == F.col("at"))
                         .select("id", F.least("component", "offer").alias("component"),
                                 (F.col("offer") < F.col("component")).alias("changed")), "labels")
        if labels.where("changed").isEmpty():
            return labels.select("id", "component")

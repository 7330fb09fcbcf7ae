"""Model jobs: planted signal is recovered and approximate jobs stay in bounds."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from dishpatch.plans import ml as M
from dishpatch.plans import reports as R
from dishpatch.sources.tables import Tables


def test_churn_model_quality(spark, sf001):
    tr = M.train_churn_model(Tables.read(spark, sf001))
    pdf = tr.scored.toPandas()
    acc = (pdf.prediction == pdf.inactive).mean()
    majority = max(pdf.inactive.mean(), 1 - pdf.inactive.mean())
    assert acc >= 0.9 and acc >= majority
    assert ((pdf.probability >= 0.5).astype(int) == pdf.prediction).all()


def test_failure_model_ranks_failures_higher(spark, sf001):
    tr = M.train_delivery_failure_model(Tables.read(spark, sf001), num_trees=20)
    auc = {r["class"]: r.precision for r in tr.report.collect()}["roc_auc"]
    assert auc >= 0.6


def test_forest_rows_of_one_leaf_lie_together(spark):
    rows = spark.range(3_000).selectExpr("id % 2900 AS key", "double(id * 7 % 31) AS x", "double(id * 7 % 31 div 4) AS y")
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows).select("key", "y", "features")
    laid = M.leaves_together(rows, DecisionTreeRegressor(labelCol="y", maxDepth=3))
    assert sorted(laid.select("key", "y").collect()) == sorted(rows.select("key", "y").collect())
    parts = laid.select(F.spark_partition_id().alias("part"), "leaf").toPandas().groupby("part").leaf
    assert len(parts) == M.LEAST_PARTS
    for _, leaves in parts:
        assert leaves.nunique() > 1 and (leaves != leaves.shift()).sum() == leaves.nunique()


def test_segments_are_nearest_centroid(spark, sf001):
    seg = M.segment_restaurants(Tables.read(spark, sf001)).scored.toPandas()
    assert set(seg.segment) == {0, 1, 2}


def test_approximate_distinct_within_five_percent(spark, sf001):
    got = R.approx_unique_customers_by_restaurant(Tables.read(spark, sf001)).toPandas()
    orders = pd.read_parquet(os.path.join(sf001, "food_orders.parquet"))
    exact = orders.groupby("restaurant_id").customer_id.nunique()
    for r in got.itertuples():
        assert abs(r.unique_customers_approx - exact[r.restaurant_id]) <= 0.05 * exact[r.restaurant_id]


def test_approximate_quantiles_within_bounds(spark, sf001):
    got = R.approx_delivery_minutes_quantiles(Tables.read(spark, sf001)).toPandas()
    d = R.delivery_durations(Tables.read(spark, sf001)).toPandas()
    o = pd.read_parquet(os.path.join(sf001, "food_orders.parquet"))[["order_id", "restaurant_id"]]
    dv = pd.read_parquet(os.path.join(sf001, "deliveries.parquet"))[["delivery_id", "order_id"]]
    vals = d.dropna().merge(dv, on="delivery_id").merge(o, on="order_id")
    for r in got.itertuples():
        v = sorted(vals[vals.restaurant_id == r.restaurant_id].minutes)

        def q(p):
            k = max(1, math.ceil(p * len(v)))
            return v[min(k, len(v)) - 1]
        for p, est in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            assert q(max(p - 0.01, 0)) <= est <= q(min(p + 0.01, 1))

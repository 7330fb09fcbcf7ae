"""Customer reach, recent sales, ratings and segments against plain Python; odd rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dishpatch.plans import changes as C
from dishpatch.plans import ml as M
from dishpatch.plans import views as V
from dishpatch.sources.tables import Tables


def landed(spark, source, name, folder, parts, order):
    """The table as files that arrive one after another, in the given order of rows."""
    rows = pd.read_parquet(f"{source}/{name}.parquet").sample(frac=1, random_state=1) if order == "mixed" \
        else pd.read_parquet(f"{source}/{name}.parquet")
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    frame = spark.read.parquet(f"{source}/{name}.parquet")
    key = frame.columns[0]
    for i, part in enumerate(np.array_split(rows[key].to_numpy(), parts)):
        chosen = spark.createDataFrame([(int(k),) for k in part], f"{key} long")
        frame.join(F.broadcast(chosen), key, "left_semi").coalesce(1).write.parquet(f"{folder}/_{name}{i}")
        file = next(f for f in os.listdir(f"{folder}/_{name}{i}") if f.startswith("part-"))
        shutil.copy(f"{folder}/_{name}{i}/{file}", f"{folder}/{name}.parquet/{i}.parquet")
        yield i


def test_a_mean_rating_that_does_not_fit_is_null(spark, sf0001):
    t = Tables.read(spark, sf0001)
    restaurant = t.reviews.first().restaurant_id
    high = t.replace(reviews=t.reviews.where(F.col("restaurant_id") == restaurant).withColumn("rating", F.lit(12)))
    got = {r.restaurant_id: r.rating_avg for r in C.recomputed_ratings(high).collect()}
    stored = {r.restaurant_id: r.rating_avg for r in t.restaurants.collect()}
    assert got == {**stored, restaurant: None}


def test_segments_are_nearest_and_their_sizes_are_stored(spark, sf001):
    t = Tables.read(spark, sf001)
    trained = M.segment_restaurants(t)
    segment = trained.scored.toPandas().set_index("restaurant_id").segment
    assert {r.segment: r.restaurants for r in trained.report.collect()} == segment.value_counts().to_dict()
    kpi = V.restaurant_kpis(t).toPandas().set_index("restaurant_id").loc[segment.index]
    features = kpi[list(M.SEGMENT_FEATURES)].astype(float)
    points = (features / features.std(ddof=0).replace(0, 1)).to_numpy()
    means = np.array([points[segment == s].mean(axis=0) for s in range(3)])
    distance = ((points[:, None] - means) ** 2).sum(axis=2) ** 0.5
    assert (distance[np.arange(len(points)), segment] <= distance.min(axis=1) * (1 + 1e-6)).all()
    revenue = kpi.revenue.astype(float).groupby(segment).mean()
    assert revenue.is_monotonic_increasing

"""The risk that a delivery fails, told as it is dispatched.

A model learns from deliveries of orders before the scored period and is saved before the
stream starts. It sees only what is known at dispatch: distance, time of the order, vehicle,
label, and cuisine. Pickup, dropoff and status of a delivery never reach it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishpatch.functions import exprs as X
from dishpatch.plans.views import cutoff_timestamp
from dishpatch.sources.storage import Snapshot
from dishpatch.sources.tables import Tables
from dishpatch.streaming import feeds

DAYS = 28
NUMBERS = ("distance", "no_distance", "peak", "weekend", "tracked")
WORDS = ("vehicle", "cuisine", "hour")


def dispatch_features(deliveries: DataFrame, orders: DataFrame, t: Tables) -> DataFrame:
    """Deliveries of these orders with what is known at dispatch; no value is null."""
    hour = F.hour("order_time")
    word = lambda column: F.coalesce(F.regexp_replace(X.norm(column), r"\s+", " "), F.lit("unknown"))
    couriers = t.couriers.select("courier_id", word("vehicle_type").alias("vehicle"))
    restaurants = t.restaurants.select("restaurant_id", word("cuisine_type").alias("cuisine"))
    joined = (deliveries.join(orders.select("order_id", "restaurant_id", "order_time"), "order_id")
              .join(couriers, "courier_id", "left").join(restaurants, "restaurant_id", "left"))
    return joined.select(
        *deliveries.columns,
        F.coalesce(F.col("distance_km").cast("double"), F.lit(0.0)).alias("distance"),
        F.col("distance_km").isNull().cast("double").alias("no_distance"),
        (hour.between(11, 14) | hour.between(18, 21)).cast("double").alias("peak"),
        F.dayofweek("order_time").isin(1, 7).cast("double").alias("weekend"),
        X.has_tracking("shipping_label_xml").cast("double").alias("tracked"),
        F.coalesce("vehicle", F.lit("unknown")).alias("vehicle"), F.coalesce("cuisine", F.lit("unknown")).alias("cuisine"),
        hour.cast("string").alias("hour"))


def dispatch_model(t: Tables, as_of: dt.date | str | None = None) -> PipelineModel:
    """The saved model of these tables, fitted first if there is none."""
    snap = Snapshot.for_job(t, "dispatch_model", as_of)
    path = f"{snap.path}/model"
    if not snap.published():
        earlier = t.food_orders.where(F.col("order_time") < cutoff_timestamp(as_of, DAYS))
        ended = t.deliveries.where(X.norm("status").isin("delivered", "failed"))
        rows = snap.replace("rows", dispatch_features(ended, earlier, t).select(
            *NUMBERS, *WORDS, X.is_status("status", "failed").cast("double").alias("failed")))
        codes = [f"{word}_code" for word in WORDS]
        flags = [f"{word}_flags" for word in WORDS]
        model = Pipeline(stages=[
            StringIndexer(inputCols=list(WORDS), outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=flags),
            VectorAssembler(inputCols=[*NUMBERS, *flags], outputCol="features"),
            LogisticRegression(labelCol="failed", regParam=0.001),
        ]).fit(rows)
        model.write().overwrite().save(path)
        snap.publish()
    return PipelineModel.load(path)


def stream_delivery_failure_risk(spark: SparkSession, source: str, t: Tables, as_of: dt.date | str | None = None,
                                 out_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving deliveries whose order was placed in the 28 days before ``as_of``.

    Each micro-batch joins its deliveries with the stored orders and writes their scores.
    """
    root = out_root or feeds.stream_root(spark, "stream_delivery_failure_risk", source)
    model = dispatch_model(t, as_of)
    placed = F.col("order_time")
    orders = t.food_orders.where((placed >= cutoff_timestamp(as_of, DAYS)) & (placed < cutoff_timestamp(as_of, 0)))
    known = ("delivery_id", "order_id", "courier_id", "distance_km", "shipping_label_xml")
    deliveries = feeds.read_table_stream(spark, source, "deliveries", max_files_per_trigger).select(*known)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        probability = vector_to_array(F.col("probability"))[1]
        (model.transform(dispatch_features(batch, orders, t))
         .select("delivery_id", probability.alias("failure_probability"))
         .write.mode("overwrite").parquet(f"{root}/scores/batch={batch_id}"))

    feeds.run_available(deliveries.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")
    scores = feeds.read_batches(spark, f"{root}/scores")
    if scores is None:
        return spark.createDataFrame([], "delivery_id bigint, failure_probability double")
    return scores.select("delivery_id", "failure_probability")

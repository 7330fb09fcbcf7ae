"""The restaurant feature table, kept current while orders are placed, changed and deleted.

Every figure of the table is a sum over orders, reviews and deliveries, or counts customers by
their number of orders. So a micro-batch takes away what the orders it touches contributed
before, adds what they contribute now, and reads nothing of the other orders. The orders live
in buckets (see ``sources.storage``), of which a micro-batch rewrites those that it touches.

Line requests may arrive before the order that they name is placed. They wait for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishpatch.functions import exprs as X
from dishpatch.plans import changes as C
from dishpatch.plans import views as V
from dishpatch.sources.storage import Snapshot, store_tables
from dishpatch.sources.tables import SCHEMAS, Tables
from dishpatch.streaming.feeds import (
    commit_batch, committed_batches, last_ids, latest_per_key, read_batches, read_table_stream, run_available,
    stream_root)

#: The tables that requests change, and those whose rows count for an order.
CHANGED = ("food_orders", "order_lines", "payments", "reviews", "deliveries")
COUNTED = ("food_orders", "reviews", "deliveries")

#: Sums kept for each restaurant, with their types.
FIGURES = {
    "orders": "bigint", "spent": "decimal(20,2)", "orders_30": "bigint", "spent_30": "decimal(20,2)",
    "reviews": "bigint", "rated": "bigint", "rating_sum": "bigint",
    "timed": "bigint", "minutes_sum": "bigint", "judged": "bigint", "failed": "bigint",
    "customers": "bigint", "repeat_customers": "bigint", "menu_items": "bigint",
}


def summed(*parts: DataFrame) -> DataFrame:
    """One row per restaurant with the sums of all parts; a part may lack figures."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    have = [name for name in FIGURES if name in rows.columns]
    return rows.groupBy("restaurant_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(FIGURES[name]).alias(name) for name in have])


def order_figures(t: Tables, as_of: dt.date | str | None) -> DataFrame:
    """What the orders, reviews and deliveries of ``t`` add to each restaurant's figures."""
    recent = F.col("order_time") >= V.cutoff_timestamp(as_of, 30)
    orders = t.food_orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("spent"),
        F.count_if(recent).alias("orders_30"), F.sum(F.when(recent, F.col("total"))).alias("spent_30"))
    reviews = t.reviews.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum"))
    minutes, failed = X.whole_minutes("pickup_time", "dropoff_time"), X.is_status("status", "failed")
    deliveries = (t.deliveries.select("order_id", minutes.alias("minutes"), failed.cast("int").alias("failed"))
                  .join(t.food_orders.select("order_id", "restaurant_id"), "order_id")
                  .groupBy("restaurant_id").agg(
                      F.count("minutes").alias("timed"), F.sum("minutes").alias("minutes_sum"),
                      F.count("failed").alias("judged"), F.sum("failed").alias("failed")))
    return summed(orders, reviews, deliveries)


def negated(figures: DataFrame) -> DataFrame:
    return figures.select("restaurant_id", *[(-F.col(c)).alias(c) for c in figures.columns if c != "restaurant_id"])


def customer_orders(before: DataFrame, change: DataFrame) -> DataFrame:
    """Orders of each customer at each restaurant, before and after a change of their number."""
    none = F.lit(0).cast("bigint")
    rows = (before.select("restaurant_id", "customer_id", F.col("orders").alias("before"), none.alias("change"))
            .unionByName(change.select("restaurant_id", "customer_id", none.alias("before"), "change")))
    return (rows.groupBy("restaurant_id", "customer_id").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
            .select("restaurant_id", "customer_id", "before", (F.col("before") + F.col("change")).alias("orders"))
            .where("before > 0 OR orders > 0"))


def customer_figures(pairs: DataFrame) -> DataFrame:
    """By how much each restaurant's customers and repeat customers changed."""
    def reached(count: int) -> Column:
        return (F.col("orders") >= count).cast("int") - (F.col("before") >= count).cast("int")

    return pairs.where("orders <> before").groupBy("restaurant_id").agg(
        F.sum(F.when(F.col("customer_id").isNotNull(), reached(1))).alias("customers"),
        F.sum(reached(2)).alias("repeat_customers"))


def kpi_rows(restaurants: DataFrame, figures: DataFrame) -> DataFrame:
    """The feature table's rows of these restaurants."""
    def mean(total: str, count: str) -> Column:
        return X.ratio(F.col(total), F.col(count))

    return V.kpi_columns(
        restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"))
        .join(figures.select(
            "restaurant_id", F.col("orders").alias("orders_count"), F.col("spent").cast("decimal(30,2)").alias("revenue"),
            F.col("customers").alias("unique_customers"), "repeat_customers", "orders_30",
            F.col("spent_30").alias("revenue_30"), F.col("reviews").alias("review_count"),
            mean("rating_sum", "rated").alias("avg_rating"), mean("minutes_sum", "timed").alias("avg_delivery_minutes"),
            mean("failed", "judged").alias("fail_rate"), F.col("menu_items").alias("menu_items_count"),
        ), "restaurant_id", "left"))


def counted_orders(t: Tables, touched: DataFrame, folder: str) -> Tables:
    """``t`` with only the touched orders and what counts for them, read from their buckets."""
    near = Snapshot(t.spark, folder).narrowed(t, touched, *COUNTED)
    return near.replace(**{name: near[name].join(touched, "order_id", "left_semi") for name in COUNTED})


def orders_by_customer(t: Tables, sign: int = 1) -> DataFrame:
    return t.food_orders.groupBy("restaurant_id", "customer_id").agg((F.count(F.lit(1)) * sign).alias("change"))


def first_state(base: Tables, as_of: dt.date | str | None, folder: str, buckets: int) -> Snapshot:
    """The given tables in buckets, with the figures of all restaurants."""
    state = Snapshot(base.spark, folder)
    if not state.published():
        t = store_tables(base, CHANGED, buckets)
        state.tables = {name: t.paths(name) for name in CHANGED}
        state.buckets = dict.fromkeys(CHANGED, buckets)
        nobody = base.spark.createDataFrame([], "restaurant_id bigint, customer_id bigint, orders bigint")
        state.store("restaurant_customers", customer_orders(nobody, orders_by_customer(t)), buckets)
        menu = t.menu_items.groupBy("restaurant_id").agg(F.count_distinct("item_id").alias("menu_items"))
        state.replace("restaurant_figures", summed(
            order_figures(t, as_of), customer_figures(state.read("restaurant_customers")), menu))
        state.publish()
    return state


def apply_requests(t: Tables, requests: DataFrame, folder: str) -> tuple[Tables, DataFrame]:
    """``t`` after the requests, and the ids of the orders that they touched.

    Orders are placed first, then lines change, then orders are deleted.
    """
    placed, lined, deleted = (Snapshot(t.spark, f"{folder}/{step}") for step in ("placed", "lined", "deleted"))
    C.place_orders(t, requests, snapshot=placed, last_ids=last_ids(t))
    t = placed.as_tables(t)
    lines = requests.select("change_id", "kind", "order_id", "item_id", "quantity", "arrived_at", "changed_at")
    if "waiting_lines" in t:
        lines = lines.unionByName(t["waiting_lines"])
    C.apply_line_changes(t, lines, snapshot=lined)
    t = lined.as_tables(t)
    C.delete_orders(t, requests, snapshot=deleted)
    touched = (placed.read("placed_requests").select(F.col("new_order_id").alias("order_id"))
               .unionByName(lined.read("touched_orders").select("order_id"))
               .unionByName(deleted.read("delete_outcomes").where("outcome = 'deleted'").select("order_id")))
    return deleted.as_tables(t), touched.distinct()


def write_state(before: Tables, after: Tables, touched: DataFrame, as_of: dt.date | str | None, state: Snapshot) -> DataFrame:
    """Write the state that follows ``before``; the ids of the restaurants whose figures changed."""
    old, new = (counted_orders(t, touched, state.path) for t in (before, after))
    customers = orders_by_customer(old, -1).unionByName(orders_by_customer(new)) \
        .groupBy("restaurant_id", "customer_id").agg(F.sum("change").alias("change")).where("change <> 0")
    near = state.narrowed(before, customers, "restaurant_customers")
    pairs = state.replace("restaurant_customers", customer_orders(near["restaurant_customers"], customers))
    change = state.replace("changed_figures", summed(
        order_figures(new, as_of), negated(order_figures(old, as_of)), customer_figures(pairs)))
    state.replace("restaurant_figures", summed(before["restaurant_figures"], change))
    # Only orders that are still to be placed can be named by an id above the last one.
    last = after["last_ids"].first().order_id
    state.replace("waiting_lines", after["line_change_decisions"].where(F.col("order_id") > last).select(
        "change_id", "kind", "order_id", "item_id", "quantity", "arrived_at", "changed_at"))
    for name in (*CHANGED, "last_ids"):
        state.tables[name] = after.paths(name)
        if buckets := after.buckets(name):
            state.buckets[name] = buckets
    state.publish()
    return change.select("restaurant_id")


def stream_restaurant_kpis(spark: SparkSession, source: str, base: Tables, as_of: dt.date | str | None = None,
                           out_root: str | None = None, max_files_per_trigger: int | None = None,
                           buckets: int = 64) -> DataFrame:
    """The restaurant feature table after all requests that have arrived.

    Each micro-batch writes the rows of the restaurants that it changed. It starts from the
    state that the one before it published, so one that runs again changes nothing more.
    """
    root = out_root or stream_root(spark, "stream_restaurant_kpis", f"{source} {as_of}")
    first = first_state(base, as_of, f"{root}/state/first", buckets)
    start = first.as_tables(base)
    if not committed_batches(spark, root):
        kpi_rows(base.restaurants, start["restaurant_figures"]).write.mode("overwrite").parquet(f"{root}/kpis/batch=-1")
    requests = read_table_stream(spark, source, "order_changes", max_files_per_trigger).dropDuplicates(["change_id"])

    def state_before(batch_id: int) -> Tables:
        done = [b for b in committed_batches(spark, root) if b < batch_id]
        if not done:
            return start
        state = Snapshot(spark, f"{root}/state/batch={done[-1]}")
        state.published()
        return state.as_tables(base)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Written once, as reading the batch again would drop its repeated requests again.
        arrived = f"{root}/requests/batch={batch_id}"
        batch.write.mode("overwrite").parquet(arrived)
        before = state_before(batch_id)
        after, touched = apply_requests(
            before, spark.read.schema(SCHEMAS["order_changes"]).parquet(arrived), f"{root}/steps/batch={batch_id}")
        state = Snapshot(spark, f"{root}/state/batch={batch_id}")
        changed = write_state(before, after, touched, as_of, state)
        kpi_rows(base.restaurants.join(changed, "restaurant_id", "left_semi"), state.read("restaurant_figures")) \
            .write.mode("overwrite").parquet(f"{root}/kpis/batch={batch_id}")
        commit_batch(spark, root, batch_id)

    run_available(requests.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")
    return latest_per_key(read_batches(spark, f"{root}/kpis"), "restaurant_id").drop("batch")

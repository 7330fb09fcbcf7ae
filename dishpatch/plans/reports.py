"""Reports: rankings, scorecards and checks over the loaded tables.

Ranked reports with a row limit always sort on a unique key last, so the
output is deterministic. Per-entity figures are aggregated before they are
joined, and windows partition by entity-sized keys only (never a global
window over fact rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishpatch.functions import exprs as X
from dishpatch.plans import views as V
from dishpatch.sources.tables import Tables


def top_customers_by_spend(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total spend."""
    return (V.customer_order_summary(t)
            .orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id")).limit(n))


def top_restaurants_by_revenue(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` restaurants with the highest revenue in the performance view."""
    return (V.restaurant_performance(t)
            .orderBy(F.desc_nulls_last("revenue"), F.asc("restaurant_id")).limit(n))


def latest_order_totals(t: Tables, n: int = 5) -> DataFrame:
    """Money columns of the ``n`` orders with the highest ids."""
    return (t.food_orders.select("order_id", "subtotal", "tax", "delivery_fee", "total")
            .orderBy(F.desc("order_id")).limit(n))


def delivery_durations(t: Tables) -> DataFrame:
    """Whole minutes pickup to dropoff of delivered deliveries with a dropoff."""
    d = t.deliveries
    return d.filter(X.is_status("status", "delivered") & F.col("dropoff_time").isNotNull()) \
        .select("delivery_id", X.whole_minutes("pickup_time", "dropoff_time").alias("minutes"))


def tracking_numbers(t: Tables) -> DataFrame:
    """Tracking number from every delivery's label (case-sensitive tag)."""
    return t.deliveries.select("delivery_id", "order_id",
                               X.tracking_number("shipping_label_xml").alias("tracking_number"))


def top_spice_levels(t: Tables, n: int = 20) -> DataFrame:
    """Each customer's most ordered spice level(s) among the top ``n`` rows.

    Lines are counted per (customer, level) after one join chain; the rank
    window is partitioned by customer, so no task holds more than one
    customer's few levels.
    """
    cust = V.customers_with_users(t).select(
        "customer_id", "full_name",
        X.json_text_at("preferences_json", "$.spicy").alias("likes_spicy"))
    items = t.menu_items.select(
        "item_id", X.json_string_at("allergens_json", "$.spice_level").alias("spice_level"))
    lines = (t.order_lines.select("order_id", "item_id")
             .join(t.food_orders.select("order_id", "customer_id"), "order_id")
             .join(items, "item_id"))
    counts = lines.groupBy("customer_id", "spice_level").agg(
        F.count(F.lit(1)).alias("times_ordered"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("times_ordered"))
    top = counts.withColumn("rk", F.rank().over(w)).filter("rk = 1")
    return (top.join(cust, "customer_id")
            .select("customer_id", "full_name", "likes_spicy",
                    F.col("spice_level").alias("top_spice_level"), "times_ordered")
            .orderBy(F.desc("times_ordered"), F.asc("customer_id"),
                     F.asc_nulls_last("top_spice_level"))
            .limit(n))


def _courier_stats(t: Tables) -> DataFrame:
    d = t.deliveries.select(
        "courier_id",
        X.is_status("status", "delivered").alias("is_delivered"),
        X.is_status("status", "failed").alias("is_failed"),
        X.whole_minutes("pickup_time", "dropoff_time").alias("minutes"),
        X.has_tracking("shipping_label_xml").alias("ht"))
    return d.groupBy("courier_id").agg(
        F.count_if("is_delivered").alias("deliveries"),
        F.sum(F.when(F.col("is_delivered"), F.col("minutes"))).alias("min_sum"),
        F.count(F.when(F.col("is_delivered"), F.col("minutes"))).alias("min_n"),
        F.count_if(F.col("is_delivered") & (F.col("ht") == 1)).alias("with_tracking"),
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if("is_failed").alias("failed"),
        F.count_if(F.col("is_failed") & (F.col("ht") == 0)).alias("failed_untracked"),
        F.count_if(F.col("ht") == 0).alias("untracked"),
    )


def courier_performance(t: Tables, min_deliveries: int = 5,
                        corrected: bool = False) -> DataFrame:
    """Per courier with at least ``min_deliveries`` delivered deliveries.

    Counts, minutes and tracked counts are over delivered rows, failure rates
    over all the courier's rows. By default the no-tracking failure rate is
    failed-and-untracked over *all* deliveries, as the original query had it;
    ``corrected=True`` divides by untracked deliveries only.
    """
    s = _courier_stats(t)
    names = (t.couriers.select("courier_id", "user_id")
             .join(t.app_users.select(F.col("user_id"), F.col("full_name").alias("courier_name")),
                   "user_id"))
    den = F.col("untracked") if corrected else F.col("all_rows")
    return (s.filter(F.col("deliveries") >= min_deliveries)
            .join(names, "courier_id")
            .select(
                "courier_id", "courier_name",
                F.col("deliveries").cast("bigint"),
                X.round_ratio(F.col("min_sum"), F.col("min_n"), 1).cast("decimal(10,1)")
                .alias("avg_minutes"),
                F.col("with_tracking").cast("bigint"),
                X.round_ratio(F.col("failed") * 100, F.col("all_rows"), 2).cast("decimal(5,2)")
                .alias("fail_rate_pct"),
                X.round_ratio(F.col("failed_untracked") * 100, den, 2).cast("decimal(5,2)")
                .alias("fail_rate_no_tracking_pct"))
            .orderBy(F.asc_nulls_first("avg_minutes"),
                     F.asc_nulls_first("fail_rate_no_tracking_pct"), F.asc("courier_id")))


def primary_city(t: Tables) -> DataFrame:
    """Per customer, the city of the default address, else the highest id."""
    w = Window.partitionBy("customer_id").orderBy(
        F.desc((F.col("is_default") == 1).cast("int")), F.desc("address_id"))
    return (t.addresses.select("customer_id", "address_id", "is_default", "city")
            .withColumn("rn", F.row_number().over(w)).filter("rn = 1")
            .select("customer_id", "city"))


def top_payment_method(t: Tables) -> DataFrame:
    """Per customer, the most frequent JSON payment method (case kept) over
    their orders' payments; NULL is a value; ties to the smallest text."""
    pays = (t.payments.select("order_id", X.json_text_at("transaction_json", "$.method")
                              .alias("method"))
            .join(t.food_orders.select("order_id", "customer_id"), "order_id"))
    counts = pays.groupBy("customer_id", "method").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("n"), F.asc_nulls_last("method"))
    return (counts.withColumn("rn", F.row_number().over(w)).filter("rn = 1")
            .select("customer_id", F.col("method").alias("top_payment_method")))


def city_spend_ranking(t: Tables, n: int = 100) -> DataFrame:
    """Dense rank of customers by spend within their primary city.

    Cities compare ignoring case and accents (collation ``UNICODE_CI_AI``).
    A rank depends only on rows that sort before it, so the first ``n`` rows
    are taken first and only these are ranked, however large a city is.
    """
    cust = V.customers_with_users(t).select("customer_id", "full_name")
    spend = t.food_orders.groupBy("customer_id").agg(
        F.sum("total").alias("total_spent"), F.count(F.lit(1)).alias("orders_count"))
    track = (t.deliveries.select("order_id", X.has_tracking("shipping_label_xml").alias("ht"))
             .join(t.food_orders.select("order_id", "customer_id"), "order_id")
             .groupBy("customer_id").agg(F.sum("ht").alias("ht_sum"),
                                         F.count(F.lit(1)).alias("ht_n")))
    df = (cust.join(primary_city(t), "customer_id")
          .join(spend, "customer_id", "left")
          .join(top_payment_method(t), "customer_id", "left")
          .join(track, "customer_id", "left"))
    city_key = F.collate("city", X.CI_AI)
    total = F.coalesce(F.col("total_spent"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    w = Window.partitionBy(city_key).orderBy(F.desc("total_spent"))
    pct = X.round_ratio(F.col("ht_sum") * 100, F.col("ht_n"), 2)
    return (df.select(
        "customer_id", "full_name", "city", total.alias("total_spent"),
        F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        "top_payment_method", pct.cast("decimal(5,2)").alias("tracking_share_pct"))
        .orderBy(city_key, F.desc("total_spent"), "customer_id").limit(n)
        .withColumn("city_spend_rank", F.dense_rank().over(w).cast("int"))
        .orderBy(city_key, "city_spend_rank", "customer_id"))


def restaurant_scorecard(t: Tables, n: int = 20) -> DataFrame:
    """Top ``n`` restaurants by revenue with rating, delivery time, failure
    rate and their revenue and rating ranks among restaurants with orders.

    The rank windows run over one row per restaurant (a reference table), so
    the single-partition global window is bounded by the restaurant count.
    """
    o = t.food_orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("total").alias("revenue"))
    r = t.reviews.groupBy("restaurant_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("review_count"))
    d = (t.deliveries.select("order_id", "pickup_time", "dropoff_time", "status")
         .join(t.food_orders.select("order_id", "restaurant_id"), "order_id")
         .groupBy("restaurant_id").agg(
             F.sum(X.whole_minutes("pickup_time", "dropoff_time")).alias("min_sum"),
             F.count(X.whole_minutes("pickup_time", "dropoff_time")).alias("min_n"),
             F.count_if(X.is_status("status", "failed")).alias("failed"),
             F.count(F.lit(1)).alias("deliveries")))
    df = (o.join(t.restaurants.select("restaurant_id", F.col("name").alias("restaurant_name")),
                 "restaurant_id")
          .join(r, "restaurant_id", "left").join(d, "restaurant_id", "left")
          .select(
              "restaurant_id", "restaurant_name",
              F.col("orders_count").cast("bigint"),
              F.col("revenue").cast("decimal(20,2)"),
              X.round_ratio(F.col("rating_sum"), F.col("review_count"), 2)
              .cast("decimal(5,2)").alias("avg_rating"),
              F.col("review_count").cast("bigint"),
              X.round_ratio(F.col("min_sum"), F.col("min_n"), 1).cast("decimal(10,1)")
              .alias("avg_delivery_minutes"),
              X.round_ratio(F.col("failed") * 100, F.col("deliveries"), 2).cast("decimal(5,2)")
              .alias("fail_rate_pct")))
    rev_w = Window.orderBy(F.desc("revenue"))
    rat_w = Window.orderBy(F.desc(F.coalesce("avg_rating", F.lit(0))))
    return (df.withColumn("revenue_rank", F.rank().over(rev_w).cast("int"))
            .withColumn("rating_rank", F.rank().over(rat_w).cast("int"))
            .orderBy(F.desc_nulls_last("revenue"), F.desc_nulls_last("avg_rating"),
                     F.asc("restaurant_id"))
            .limit(n))


def top_items_per_restaurant(t: Tables, k: int = 3) -> DataFrame:
    """Each restaurant's ``k`` items with most order lines."""
    per_item = (t.order_lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
        .join(t.menu_items.select("item_id", "restaurant_id"), "item_id"))
    w = Window.partitionBy("restaurant_id").orderBy(F.desc("lines"), F.asc("item_id"))
    return (per_item.withColumn("item_rank", F.row_number().over(w))
            .filter(F.col("item_rank") <= k)
            .select("restaurant_id", "item_id", F.col("lines").cast("bigint"),
                    F.col("quantity").cast("bigint"), F.col("item_rank").cast("int")))


def hourly_order_profile(t: Tables) -> DataFrame:
    """Orders, revenue and cancellations per restaurant, weekday and hour."""
    o = t.food_orders
    return o.groupBy(
        "restaurant_id",
        F.dayofweek("order_time").cast("int").alias("order_dow"),
        F.hour("order_time").cast("int").alias("order_hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").cast("decimal(20,2)").alias("revenue"),
        F.count_if(X.is_status("status", "cancelled")).alias("cancelled"),
    )


def daily_order_activity(t: Tables) -> DataFrame:
    """Orders, revenue, customers, delivered and cancelled per calendar day.

    Distinct customers are counted per day by first reducing to
    (day, customer) pairs, which keeps the exact distinct count a plain
    two-level aggregation.
    """
    o = t.food_orders.select(
        F.to_date("order_time").alias("order_date"), "customer_id", "total",
        X.is_status("status", "delivered").alias("d"),
        X.is_status("status", "cancelled").alias("c"))
    pairs = o.groupBy("order_date", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"),
        F.count_if("d").alias("delivered"), F.count_if("c").alias("cancelled"))
    return pairs.groupBy("order_date").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.count("customer_id").cast("bigint").alias("customers"),
        F.sum("delivered").cast("bigint").alias("delivered"),
        F.sum("cancelled").cast("bigint").alias("cancelled"))


def approx_unique_customers_by_restaurant(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Orders and a HyperLogLog++ estimate of distinct customers per restaurant.

    The sketch is mergeable, so the hot restaurant is aggregated map-side
    like any other; ``rsd`` 0.01 keeps estimates well within 5%.
    """
    return t.food_orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("unique_customers_approx"))


def approx_delivery_minutes_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per restaurant."""
    d = (t.deliveries.filter(X.is_status("status", "delivered"))
         .select("order_id", X.whole_minutes("pickup_time", "dropoff_time").alias("m"))
         .filter(F.col("m").isNotNull())
         .join(t.food_orders.select("order_id", "restaurant_id"), "order_id"))
    q = F.percentile_approx("m", [0.5, 0.9], accuracy)
    return d.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q")) \
        .select("restaurant_id", "deliveries",
                F.col("q")[0].cast("double").alias("p50_minutes"),
                F.col("q")[1].cast("double").alias("p90_minutes"))

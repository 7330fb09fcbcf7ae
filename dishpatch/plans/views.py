"""The summary, performance and feature datasets.

Each function takes a :class:`~dishpatch.sources.tables.Tables` and returns a
lazy DataFrame. Facts are aggregated to one row per entity *before* they are
joined to the entity table, so every join is one-to-one and no join fans out
(the hot restaurant and heavy customers are absorbed by map-side partial
aggregation rather than by a skewed join).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishpatch.functions import exprs as X
from dishpatch.sources.tables import Tables

#: Default report date: the day after the last order in the operator's export.
DEFAULT_AS_OF = dt.date(2026, 7, 1)


def _as_of(as_of: dt.date | str | None):
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def cutoff_timestamp(as_of: dt.date | str | None, days: int):
    """Midnight ``days`` before ``as_of``, as a zone-less timestamp literal."""
    day = (as_of if isinstance(as_of, dt.date) else
           dt.date.fromisoformat(as_of) if as_of else DEFAULT_AS_OF)
    # From text, as a datetime literal would pass through the local time zone.
    return F.lit(f"{day - dt.timedelta(days=days)} 00:00:00").cast("timestamp_ntz")


def customers_with_users(t: Tables) -> DataFrame:
    """customer_accounts rows that have an app_users row, with full_name."""
    users = t.app_users.select(F.col("user_id").alias("customer_id"), "full_name", "created_at")
    return t.customer_accounts.join(users, "customer_id")


def order_activity(orders: DataFrame) -> DataFrame:
    """Per customer: orders, spend, mean order, delivered/cancelled, last order."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total").alias("total_spent"),
        F.avg("total").alias("avg_order_value"),
        F.count_if(X.is_status("status", "delivered")).alias("delivered_orders"),
        F.count_if(X.is_status("status", "cancelled")).alias("cancelled_orders"),
        F.max("order_time").alias("last_order_time"),
    )


def customer_order_summary(t: Tables) -> DataFrame:
    """Per customer: order count, total and mean spend, delivered orders."""
    cust = customers_with_users(t).select("customer_id", "full_name")
    act = order_activity(t.food_orders)
    return cust.join(act, "customer_id", "left").select(
        "customer_id", "full_name",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
        F.col("avg_order_value").cast("decimal(14,6)").alias("avg_order_value"),
        F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
    )


def restaurant_performance(t: Tables, corrected: bool = False) -> DataFrame:
    """Per restaurant: orders, revenue, mean rating.

    By default this reproduces the original view, which joined orders and
    reviews on the restaurant alone, so orders and revenue are multiplied by
    the review count. The same numbers come from multiplying the two
    per-restaurant aggregates, without materialising the orders x reviews
    product. ``corrected=True`` drops the factor.
    """
    o = t.food_orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"))
    r = t.reviews.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("r"), F.avg("rating").alias("avg_rating"))
    base = (t.restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"))
            .join(o, "restaurant_id", "left").join(r, "restaurant_id", "left"))
    n = F.coalesce("n", F.lit(0))
    if corrected:
        orders_count, revenue, rev_type = n, F.col("s"), "decimal(20,2)"
    else:
        factor = F.greatest(F.coalesce("r", F.lit(0)), F.lit(1))
        orders_count = n * factor
        revenue = F.col("s") * factor.cast("decimal(20,0)")
        rev_type = "decimal(30,2)"
    return base.select(
        "restaurant_id", "restaurant_name",
        orders_count.cast("bigint").alias("orders_count"),
        revenue.cast(rev_type).alias("revenue"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
    )


def payment_mix(t: Tables) -> DataFrame:
    """Per customer: share of their orders' payments by JSON method."""
    method = F.lower(X.json_text_at("transaction_json", "$.method"))
    pays = t.payments.select("order_id", method.alias("m")).join(
        t.food_orders.select("order_id", "customer_id"), "order_id")
    n = F.count(F.lit(1))
    return pays.groupBy("customer_id").agg(*[
        (F.count_if(F.col("m") == w) / n).alias(f"pm_{w}_share")
        for w in ("card", "wallet", "cash")])


def tracking_share(t: Tables) -> DataFrame:
    """Per customer: mean tracking flag over their orders' deliveries."""
    d = t.deliveries.select("order_id", X.has_tracking("shipping_label_xml").alias("ht")).join(
        t.food_orders.select("order_id", "customer_id"), "order_id")
    return d.groupBy("customer_id").agg(F.avg("ht").alias("tracking_share"))


def customer_retention(t: Tables, as_of: dt.date | str | None = None,
                       corrected: bool = False) -> DataFrame:
    """Fifteen-column customer feature table with a retention label.

    By default a customer without orders keeps NULL counts and falls through
    to ``High_Activity``, as the original view did; ``corrected=True`` counts
    zero orders and labels them ``Inactive``.
    """
    day = _as_of(as_of)
    cust = customers_with_users(t).select("customer_id", "created_at", "preferences_json")
    act = order_activity(t.food_orders)
    fb = t.reviews.groupBy("customer_id").agg(F.avg("rating").alias("avg_feedback_rating"))
    df = (cust.join(act, "customer_id", "left")
          .join(fb, "customer_id", "left")
          .join(payment_mix(t), "customer_id", "left")
          .join(tracking_share(t), "customer_id", "left"))
    has_orders = F.col("total_orders").isNotNull()

    def count_col(c):
        col = F.col(c)
        if corrected:
            col = F.when(has_orders, col).otherwise(F.lit(0))
        return col.cast("bigint").alias(c)

    n = F.col("total_orders")
    if corrected:
        n = F.coalesce(n, F.lit(0))
    category = (F.when(n == 0, "Inactive").when(n < 5, "Low_Activity")
                .when(n < 15, "Medium_Activity").otherwise("High_Activity"))
    recent = F.datediff(day, F.to_date("last_order_time")) <= 60
    return df.select(
        "customer_id",
        F.datediff(day, F.to_date("created_at")).cast("int").alias("days_as_customer"),
        X.json_bool_int_at("preferences_json", "$.spicy").alias("likes_spicy"),
        X.json_length_at("preferences_json", "$.favorite_cuisines").alias("favorite_cuisines_count"),
        count_col("total_orders"), count_col("delivered_orders"), count_col("cancelled_orders"),
        F.col("avg_feedback_rating").cast("double"),
        F.col("total_spent").cast("decimal(20,2)"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("pm_card_share", "pm_wallet_share", "pm_cash_share", "tracking_share")],
        category.alias("retention_category"),
        F.when(recent, 1).otherwise(0).cast("int").alias("is_active_recent_60d"),
    )


def delivery_features(t: Tables) -> DataFrame:
    """One row per delivery whose order, courier and restaurant exist."""
    o = t.food_orders.select("order_id", "restaurant_id", "order_time")
    c = t.couriers.select("courier_id", "vehicle_type")
    r = t.restaurants.select("restaurant_id")
    d = t.deliveries.select("delivery_id", "order_id", "courier_id", "pickup_time",
                            "dropoff_time", "status", "shipping_label_xml")
    hour = F.hour("order_time")
    dow = F.dayofweek("order_time")
    return (d.join(o, "order_id").join(c, "courier_id").join(r, "restaurant_id").select(
        "delivery_id", "order_id", "restaurant_id", "courier_id",
        X.whole_minutes("pickup_time", "dropoff_time").alias("minutes_to_deliver"),
        X.is_status("status", "failed").cast("int").alias("failed_flag"),
        hour.cast("int").alias("order_hour"),
        dow.cast("int").alias("order_dow"),
        dow.isin(1, 7).cast("int").alias("is_weekend"),
        (hour.between(11, 14) | hour.between(18, 21)).cast("int").alias("is_peak"),
        X.whole_minutes("order_time", "pickup_time").alias("prep_minutes"),
        "vehicle_type",
        X.has_tracking("shipping_label_xml").alias("has_tracking"),
    ))


def recent_delivery_baselines(t: Tables, key: str, prefix: str,
                              as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Per ``key`` (restaurant_id or courier_id): mean minutes and failure rate
    over deliveries whose order was placed since midnight ``days`` before
    ``as_of`` (no upper bound)."""
    o = (t.food_orders.filter(F.col("order_time") >= cutoff_timestamp(as_of, days))
         .select("order_id", "restaurant_id"))
    d = t.deliveries.select("order_id", "courier_id", "pickup_time", "dropoff_time", "status")
    return d.join(o, "order_id").groupBy(key).agg(
        F.avg(X.whole_minutes("pickup_time", "dropoff_time")).alias(f"{prefix}_avg_minutes_{days}d"),
        F.avg(X.is_status("status", "failed").cast("int")).alias(f"{prefix}_fail_rate_{days}d"),
    )


DELIVERY_NUMERIC_FEATURES = (
    "delivery_id", "order_id", "restaurant_id", "courier_id", "order_hour", "order_dow",
    "is_weekend", "is_peak", "prep_minutes", "has_tracking", "rest_avg_minutes_30d",
    "rest_fail_rate_30d", "courier_avg_minutes_30d", "courier_fail_rate_30d",
)


def delivery_performance(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Seventeen-column delivery feature table with thirty-day baselines."""
    base = delivery_features(t)
    rest = recent_delivery_baselines(t, "restaurant_id", "rest", as_of)
    cour = recent_delivery_baselines(t, "courier_id", "courier", as_of)
    df = base.join(rest, "restaurant_id", "left").join(cour, "courier_id", "left")
    baselines = ("rest_avg_minutes_30d", "rest_fail_rate_30d",
                 "courier_avg_minutes_30d", "courier_fail_rate_30d")
    return df.select(
        "delivery_id", "order_id", "restaurant_id", "courier_id", "minutes_to_deliver",
        "failed_flag", "order_hour", "order_dow", "is_weekend", "is_peak", "prep_minutes",
        "vehicle_type", "has_tracking",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in baselines],
    )


def restaurant_kpis(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Fifteen-column restaurant feature table.

    All order figures come from one two-level aggregation: orders are first
    reduced to (restaurant, customer) pairs, which also yields the repeat
    customers, then to restaurants.
    """
    cutoff = cutoff_timestamp(as_of, 30)
    recent = F.col("order_time") >= cutoff
    pairs = t.food_orders.groupBy("restaurant_id", "customer_id").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("total").alias("spent"),
        F.count_if(recent).alias("cnt_30"),
        F.sum(F.when(recent, F.col("total"))).alias("spent_30"),
    )
    orders = pairs.groupBy("restaurant_id").agg(
        F.sum("cnt").alias("orders_count"),
        F.sum("spent").alias("revenue"),
        F.count("customer_id").alias("unique_customers"),
        F.count_if(F.col("cnt") >= 2).alias("repeat_customers"),
        F.sum("cnt_30").alias("orders_30"),
        F.sum("spent_30").alias("revenue_30"),
    )
    reviews = t.reviews.groupBy("restaurant_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
    deliv = (t.deliveries.select("order_id", "pickup_time", "dropoff_time", "status")
             .join(t.food_orders.select("order_id", "restaurant_id"), "order_id")
             .groupBy("restaurant_id").agg(
                 F.avg(X.whole_minutes("pickup_time", "dropoff_time")).alias("avg_delivery_minutes"),
                 F.avg(X.is_status("status", "failed").cast("int")).alias("fail_rate")))
    menu = t.menu_items.groupBy("restaurant_id").agg(
        F.count_distinct("item_id").alias("menu_items_count"))
    return kpi_columns(
        t.restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"))
        .join(orders, "restaurant_id", "left").join(reviews, "restaurant_id", "left")
        .join(deliv, "restaurant_id", "left").join(menu, "restaurant_id", "left"))


def kpi_columns(df: DataFrame) -> DataFrame:
    """The restaurant feature table from its figures, which are null where nothing was counted."""
    zero = F.lit(0)
    revenue = F.coalesce(F.col("revenue"), zero.cast("decimal(20,2)")).cast("decimal(20,2)")
    return df.select(
        "restaurant_id", "restaurant_name",
        F.coalesce("orders_count", zero).cast("bigint").alias("orders_count"),
        revenue.alias("revenue"),
        (F.col("revenue") / F.nullif(F.col("orders_count"), zero)).cast("decimal(24,6)")
        .alias("avg_order_value"),
        F.coalesce("unique_customers", zero).cast("bigint").alias("unique_customers"),
        F.coalesce("repeat_customers", zero).cast("bigint").alias("repeat_customers"),
        F.coalesce(X.ratio(F.col("repeat_customers"), F.col("unique_customers")), F.lit(0.0))
        .alias("reorder_rate"),
        F.coalesce(F.col("avg_rating").cast("double"), F.lit(0.0)).alias("avg_rating"),
        F.coalesce("review_count", zero).cast("bigint").alias("review_count"),
        F.coalesce(F.col("avg_delivery_minutes").cast("double"), F.lit(0.0))
        .alias("avg_delivery_minutes"),
        F.coalesce(F.col("fail_rate").cast("double"), F.lit(0.0)).alias("fail_rate"),
        F.coalesce("menu_items_count", zero).cast("bigint").alias("menu_items_count"),
        F.coalesce("orders_30", zero).cast("bigint").alias("orders_30"),
        F.coalesce(F.col("revenue_30"), zero.cast("decimal(20,2)")).cast("decimal(20,2)")
        .alias("revenue_30"),
    )

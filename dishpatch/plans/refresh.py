"""The end-to-end refresh: load, apply the change feed, rebuild outputs.

Each step reads the snapshot the previous step published, so a rerun after
a stop resumes from the last published step (published snapshots are
reused, not recomputed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dishpatch.plans import analytics as A
from dishpatch.plans import baselines as B
from dishpatch.plans import changes as C
from dishpatch.plans import demand as D
from dishpatch.plans import load as L
from dishpatch.plans import ml as M
from dishpatch.plans import operations as O
from dishpatch.plans import promises as PR
from dishpatch.plans import reach as RE
from dishpatch.plans import recommendations as RR
from dishpatch.plans import reports as R
from dishpatch.plans import returning as RC
from dishpatch.plans import views as V
from dishpatch.sources.csv import export_csv, read_export
from dishpatch.sources.storage import Snapshot, input_identity, run_key, work_root
from dishpatch.sources.tables import Tables

RETENTION_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("days_as_customer", T.IntegerType()),
    T.StructField("likes_spicy", T.IntegerType()),
    T.StructField("favorite_cuisines_count", T.IntegerType()),
    T.StructField("total_orders", T.LongType()), T.StructField("delivered_orders", T.LongType()),
    T.StructField("cancelled_orders", T.LongType()),
    T.StructField("avg_feedback_rating", T.DoubleType()),
    T.StructField("total_spent", T.DecimalType(20, 2)),
    T.StructField("pm_card_share", T.DoubleType()), T.StructField("pm_wallet_share", T.DoubleType()),
    T.StructField("pm_cash_share", T.DoubleType()), T.StructField("tracking_share", T.DoubleType()),
    T.StructField("retention_category", T.StringType()),
    T.StructField("is_active_recent_60d", T.IntegerType()),
])


def export_retention_csv(t: Tables, root: str | None = None, as_of=None) -> DataFrame:
    """Write the retention dataset (numeric NULLs as 0) as CSV with a header
    and return the written rows read back with their types."""
    df = V.customer_retention(t, as_of)
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() != "string"]
    df = df.fillna(0, subset=numeric)
    root = root or f"{work_root(t.spark)}/dishpatch/exports/retention/{run_key('retention', input_identity(t))}"
    path = export_csv(df, root)
    return read_export(t.spark, path, RETENTION_SCHEMA)


def apply_change_feed(t: Tables) -> Tables:
    """Apply every kind of change request, each on the previous snapshot."""
    steps = [("place_orders", C.place_orders), ("apply_line_changes", C.apply_line_changes),
             ("delete_orders", C.delete_orders),
             ("set_customer_preferences", C.set_customer_preferences),
             ("annotate_shipping_labels", C.annotate_shipping_labels)]
    current = t
    for name, step in steps:
        snap = Snapshot.for_job(t, f"refresh_{name}")
        step(current, t.order_changes, snapshot=snap)
        snap.published()
        current = snap.as_tables(current)
    return current


def outputs_of(current: Tables, num_trees: int) -> dict[str, DataFrame]:
    """Every view, report, chart table, dataset and model score of one table set, by job name."""
    return {
        "customer_order_summary": V.customer_order_summary(current),
        "restaurant_performance": V.restaurant_performance(current),
        "restaurant_performance_corrected": V.restaurant_performance(current, corrected=True),
        "customer_retention_dataset": V.customer_retention(current),
        "customer_retention_corrected": V.customer_retention(current, corrected=True),
        "delivery_performance_dataset": V.delivery_performance(current),
        "restaurant_kpi_dataset": V.restaurant_kpis(current),
        "top_customers_by_spend": R.top_customers_by_spend(current),
        "top_restaurants_by_revenue": R.top_restaurants_by_revenue(current),
        "latest_order_totals": R.latest_order_totals(current),
        "delivery_durations": R.delivery_durations(current),
        "courier_performance": R.courier_performance(current),
        "courier_performance_corrected": R.courier_performance(current, corrected=True),
        "city_spend_ranking": R.city_spend_ranking(current),
        "restaurant_scorecard": R.restaurant_scorecard(current),
        "top_spice_levels": R.top_spice_levels(current),
        "tracking_numbers": R.tracking_numbers(current),
        "top_items_per_restaurant": R.top_items_per_restaurant(current),
        "hourly_order_profile": R.hourly_order_profile(current),
        "daily_order_activity": R.daily_order_activity(current),
        "reconcile_payments": O.reconcile_payments(current),
        "courier_daily_load": O.courier_daily_load(current),
        "courier_overlapping_deliveries": O.courier_overlapping_deliveries(current),
        "restaurant_menu_coverage": O.restaurant_menu_coverage(current),
        "items_ordered_together": O.items_ordered_together(current),
        "customer_cohort_retention": O.customer_cohort_retention(current),
        "restaurant_customer_reach": RE.restaurant_customer_reach(current),
        "delivery_baselines_as_of_order": B.delivery_baselines_as_of_order(current),
        "approx_unique_customers_by_restaurant": R.approx_unique_customers_by_restaurant(current),
        "approx_delivery_minutes_quantiles": R.approx_delivery_minutes_quantiles(current),
        "delivery_minutes_histogram": A.delivery_minutes_histogram(current),
        "delivery_dataset_minutes_histogram": A.delivery_dataset_minutes_histogram(current),
        "vehicle_failure_rates": A.vehicle_failure_rates(current),
        "retention_category_counts": A.retention_category_counts(current),
        "spend_by_retention_points": A.spend_by_retention_points(current),
        "rating_revenue_points": A.rating_revenue_points(current),
        "prep_vs_delivery_points": A.prep_vs_delivery_points(current),
        "restaurant_segment_points": M.restaurant_segment_points(current),
        "churn_dataset": M.churn_dataset(current),
        "restaurant_demand_dataset": D.restaurant_demand_dataset(current),
        "forecast_restaurant_demand": D.forecast_restaurant_demand(current).scored,
        "forecast_customer_return": RC.forecast_customer_return(current).scored,
        "recommend_restaurants": RR.recommend_restaurants(current).scored,
        "promise_arrival_times": PR.promise_arrival_times(current).scored,
        "train_churn_model": M.train_churn_model(current).scored,
        "train_delivery_time_model": M.train_delivery_time_model(current, num_trees).scored,
        "train_delivery_failure_model": M.train_delivery_failure_model(current, num_trees).scored,
        "train_delivery_time_model_corrected": M.train_delivery_time_model(current, num_trees, corrected=True).scored,
        "score_delivery_failure_risk": M.score_delivery_failure_risk(current, num_trees),
        "segment_restaurants": M.segment_restaurants(current).scored,
        "model_quality_report": M.model_quality_report(current, num_trees),
    }


def refresh_all_outputs(t: Tables, num_trees: int = 300) -> DataFrame:
    """Load and validate, apply the change feed, then rebuild every output;
    returns (output, row_count). A published refresh is only counted again."""
    snap = Snapshot.for_job(t, "refresh_all_outputs", num_trees)
    if not snap.published():
        current = apply_change_feed(L.loaded_tables(t))
        for name, df in outputs_of(current, num_trees).items():
            snap.replace(name, df)
        snap.publish()
    rows = [(name, snap.read(name).count()) for name in snap.tables]
    return t.spark.createDataFrame(rows, "output string, row_count long")

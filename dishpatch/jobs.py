"""Runnable jobs: each reads the raw tables below ``data_dir`` and returns
its result as a DataFrame.

These are the entry points a scheduler or a notebook calls; the functions
they wrap take a :class:`~dishpatch.sources.tables.Tables` and can be
composed on snapshots produced by other jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishpatch.plans import analytics as A
from dishpatch.plans import baselines as B
from dishpatch.plans import changes as C
from dishpatch.plans import demand as D
from dishpatch.plans import load as L
from dishpatch.plans import ml as M
from dishpatch.plans import operations as O
from dishpatch.plans import promises as PR
from dishpatch.plans import quality as Q
from dishpatch.plans import reach as RE
from dishpatch.plans import recommendations as RR
from dishpatch.plans import refresh as RF
from dishpatch.plans import reports as R
from dishpatch.plans import returning as RC
from dishpatch.plans import search as SE
from dishpatch.plans import views as V
from dishpatch.sources.tables import Tables
from dishpatch.streaming import dispatch_risk as DR
from dishpatch.streaming import feeds as S
from dishpatch.streaming import restaurant_kpis as RK


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.read(spark, data_dir)


# --- views and datasets -----------------------------------------------------

def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.customer_order_summary(_t(spark, data_dir))


def restaurant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.restaurant_performance(_t(spark, data_dir))


def restaurant_performance_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.restaurant_performance(_t(spark, data_dir), corrected=True)


def customer_retention_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.customer_retention(_t(spark, data_dir))


def customer_retention_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.customer_retention(_t(spark, data_dir), corrected=True)


def delivery_performance_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.delivery_performance(_t(spark, data_dir))


def delivery_baselines_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.delivery_baselines_as_of_order(_t(spark, data_dir))


def restaurant_kpi_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.restaurant_kpis(_t(spark, data_dir))


# --- reports ----------------------------------------------------------------

def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_customers_by_spend(_t(spark, data_dir))


def top_restaurants_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_restaurants_by_revenue(_t(spark, data_dir))


def latest_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_order_totals(_t(spark, data_dir))


def delivery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delivery_durations(_t(spark, data_dir))


def tracking_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tracking_numbers(_t(spark, data_dir))


def top_spice_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_spice_levels(_t(spark, data_dir))


def courier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.courier_performance(_t(spark, data_dir))


def courier_performance_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.courier_performance(_t(spark, data_dir), corrected=True)


def city_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.city_spend_ranking(_t(spark, data_dir))


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.restaurant_scorecard(_t(spark, data_dir))


def top_items_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_items_per_restaurant(_t(spark, data_dir))


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_order_profile(_t(spark, data_dir))


def daily_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_order_activity(_t(spark, data_dir))


def approx_unique_customers_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_unique_customers_by_restaurant(_t(spark, data_dir))


def approx_delivery_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_delivery_minutes_quantiles(_t(spark, data_dir))


# --- operations ---------------------------------------------------------------

def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.reconcile_payments(_t(spark, data_dir))


def courier_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.courier_daily_load(_t(spark, data_dir))


def courier_overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.courier_overlapping_deliveries(_t(spark, data_dir))


def restaurant_menu_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.restaurant_menu_coverage(_t(spark, data_dir))


def items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.items_ordered_together(_t(spark, data_dir))


def restaurant_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return RE.restaurant_customer_reach(_t(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.customer_cohort_retention(_t(spark, data_dir))


# --- data quality -----------------------------------------------------------

def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique_keys(_t(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_required_columns(_t(spark, data_dir))


def check_enum_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_enum_domains(_t(spark, data_dir))


def check_text_and_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_text_and_json(_t(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_value_ranges(_t(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_foreign_keys(_t(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_row_counts(_t(spark, data_dir))


# --- changes ----------------------------------------------------------------

def recompute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.recompute_order_totals(_t(spark, data_dir))


def recompute_restaurant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.recompute_restaurant_ratings(_t(spark, data_dir))


def audit_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.audit_order_totals(_t(spark, data_dir))


def apply_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.apply_line_changes(_t(spark, data_dir))


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.place_orders(_t(spark, data_dir))


def delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.delete_orders(_t(spark, data_dir))


def set_customer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.set_customer_preferences(_t(spark, data_dir))


def annotate_shipping_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.annotate_shipping_labels(_t(spark, data_dir))


# --- chart tables -----------------------------------------------------------

def delivery_minutes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delivery_minutes_histogram(_t(spark, data_dir))


def delivery_dataset_minutes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delivery_dataset_minutes_histogram(_t(spark, data_dir))


def vehicle_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vehicle_failure_rates(_t(spark, data_dir))


def retention_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.retention_category_counts(_t(spark, data_dir))


def spend_by_retention_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.spend_by_retention_points(_t(spark, data_dir))


def rating_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rating_revenue_points(_t(spark, data_dir))


def prep_vs_delivery_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.prep_vs_delivery_points(_t(spark, data_dir))


# --- models -----------------------------------------------------------------

def churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.churn_dataset(_t(spark, data_dir))


def churn_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.churn_holdout_split(_t(spark, data_dir))


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.train_churn_model(_t(spark, data_dir)).scored


def delivery_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.delivery_feature_statistics(_t(spark, data_dir))


def delivery_holdout_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.delivery_holdout_splits(_t(spark, data_dir))


def train_delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.train_delivery_time_model(_t(spark, data_dir)).scored


def train_delivery_time_model_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.train_delivery_time_model(_t(spark, data_dir), corrected=True).scored


def train_delivery_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.train_delivery_failure_model(_t(spark, data_dir)).scored


def score_delivery_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_delivery_failure_risk(_t(spark, data_dir))


def segment_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.segment_restaurants(_t(spark, data_dir)).scored


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_quality_report(_t(spark, data_dir))


def restaurant_segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.restaurant_segment_points(_t(spark, data_dir))


def restaurant_demand_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.restaurant_demand_dataset(_t(spark, data_dir))


def forecast_restaurant_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.forecast_restaurant_demand(_t(spark, data_dir)).scored


def recommend_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.recommend_restaurants(_t(spark, data_dir)).scored


def promise_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.promise_arrival_times(_t(spark, data_dir)).scored


def forecast_customer_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.forecast_customer_return(_t(spark, data_dir)).scored


# --- streams ----------------------------------------------------------------

def ingest_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ingest_order_changes(spark, data_dir)


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stream_order_totals(spark, data_dir, _t(spark, data_dir))


def stream_restaurant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stream_restaurant_ratings(spark, data_dir, _t(spark, data_dir))


def stream_restaurant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return RK.stream_restaurant_kpis(spark, data_dir, _t(spark, data_dir))


def stream_recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stream_recent_sales(spark, data_dir)


def stream_delivery_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return DR.stream_delivery_failure_risk(spark, data_dir, _t(spark, data_dir))


def stream_place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stream_place_orders(spark, data_dir, _t(spark, data_dir))


# --- loading, publishing, export, search, refresh ---------------------------

def load_domain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_domain_tables(_t(spark, data_dir))


def apply_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.column_defaults_report(spark, data_dir)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.publish_views(L.loaded_tables(_t(spark, data_dir)))


def export_retention_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.export_retention_csv(_t(spark, data_dir))


def search_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.search_menu_items(_t(spark, data_dir))


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.refresh_all_outputs(_t(spark, data_dir))

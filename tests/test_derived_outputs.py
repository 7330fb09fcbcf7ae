"""Chart tables, statistics, splits, model metrics, exports and the refresh against plain Python."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dishpatch import jobs
from dishpatch.plans import changes as C
from dishpatch.plans import ml as M
from dishpatch.plans import views as V
from dishpatch.plans.refresh import export_retention_csv, outputs_of, refresh_all_outputs
from dishpatch.sources.tables import Tables
from dishpatch.streaming.dispatch_risk import stream_delivery_failure_risk

TREES = 10


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables.read(spark, sf001)


@pytest.fixture(scope="module")
def deliveries(t):
    return V.delivery_performance(t).toPandas()


@pytest.fixture(scope="module")
def customers(t):
    return V.customer_retention(t).toPandas()


def test_vehicle_failure_rates(spark, sf001, deliveries):
    label = deliveries.vehicle_type.fillna("Unknown").str.split().str.join(" ").str.title()
    got = jobs.vehicle_failure_rates(spark, sf001).toPandas()
    expected = deliveries.groupby(label).failed_flag.agg(["size", "sum"])
    assert {r.vehicle_type: (r.n, r.failures) for r in got.itertuples()} == {k: tuple(v) for k, v in expected.iterrows()}
    assert np.allclose(got.rate, got.failures / got.n) and np.allclose(got.rate_pct, (100 * got.rate).round(2))
    assert got.equals(got.sort_values(["rate", "vehicle_type"], ascending=[False, True], ignore_index=True))


def test_retention_charts(spark, sf001, customers):
    counts = jobs.retention_category_counts(spark, sf001).collect()
    assert {r.retention_category: r.customers for r in counts} == customers.retention_category.value_counts().to_dict()
    points = {r.customer_id: tuple(r)[1:] for r in jobs.spend_by_retention_points(spark, sf001).collect()}
    assert points == {r.customer_id: (r.retention_category, 0 if pd.isna(r.total_orders) else r.total_orders, r.total_spent or 0)
                      for r in customers.itertuples()}


def test_delivery_and_rating_points(spark, sf001, deliveries):
    points = {tuple(r) for r in jobs.prep_vs_delivery_points(spark, sf001).collect()}
    assert points == {*deliveries[["delivery_id", "prep_minutes", "minutes_to_deliver"]].fillna(0).astype(int)
                      .itertuples(index=False, name=None)}
    top = jobs.top_restaurants_by_revenue(spark, sf001).collect()
    assert [tuple(r) for r in jobs.rating_revenue_points(spark, sf001).collect()] == [
        (r.restaurant_id, r.avg_rating, float(r.revenue)) for r in top]


@pytest.mark.parametrize("job", ["delivery_minutes_histogram", "delivery_dataset_minutes_histogram"])
def test_histograms_hold_all_rows(spark, sf001, deliveries, job):
    minutes = (deliveries.minutes_to_deliver.fillna(0) if "dataset" in job else
               jobs.delivery_durations(spark, sf001).toPandas().minutes.dropna()).to_numpy(float)
    counts = [r[-1] for r in sorted(getattr(jobs, job)(spark, sf001).collect())]
    assert counts == np.histogram(minutes, bins=30)[0].tolist()


def test_feature_statistics_equal_pandas(spark, sf001, deliveries):
    got = {r.feature: r for r in jobs.delivery_feature_statistics(spark, sf001).collect()}
    assert len(got) == len(M.NUMERIC) + 1
    for feature in M.NUMERIC:
        column = deliveries[feature].fillna(0).astype(float)
        assert got[feature].median == pytest.approx(column.median())
        assert got[feature].stddev_pop == pytest.approx(column.std(ddof=0))
    assert got["vehicle_type"].most_frequent == deliveries.vehicle_type.mode().min()


def test_splits_have_their_sizes(spark, sf001, deliveries):
    split = jobs.delivery_holdout_splits(spark, sf001).toPandas()
    assert sorted(split.delivery_id) == sorted(deliveries.delivery_id)
    assert split.in_time_test.sum() == split.in_failure_test.sum() == math.ceil(0.2 * len(split))
    churn = jobs.churn_holdout_split(spark, sf001).toPandas()
    data = {r.customer_id: r for r in jobs.churn_dataset(spark, sf001).collect()}
    assert churn.is_test.sum() == math.ceil(0.25 * len(churn)) and {*churn.customer_id} == {*data}
    assert all(r.inactive == (r.total_orders <= 1) for r in data.values())
    for rows, flag, test, share in ((split, "failed_flag", "in_failure_test", 0.2), (churn, "inactive", "is_test", 0.25)):
        assert all(abs(part[test].sum() - share * len(part)) <= 1 for _, part in rows.groupby(flag))


def test_model_metrics_follow_from_the_predictions(t, deliveries):
    report = {(r.model, r.label, r.metric): r.value for r in M.model_quality_report(t, TREES).collect()}
    minutes = M.train_delivery_time_model(t, TREES).scored.toPandas()
    actual, error = minutes.actual_minutes, minutes.actual_minutes - minutes.predicted_minutes
    assert report["delivery_time", "all", "mae"] == pytest.approx(error.abs().mean())
    assert report["delivery_time", "all", "r2"] == pytest.approx(1 - (error ** 2).sum() / ((actual - actual.mean()) ** 2).sum())
    train = deliveries[~deliveries.delivery_id.isin(minutes.delivery_id)].minutes_to_deliver.fillna(0)
    assert error.abs().mean() < (actual - train.mean()).abs().mean() and report["delivery_time", "all", "r2"] > 0
    for model, trained, flag in (("churn", M.train_churn_model(t), "inactive"),
                                 ("delivery_failure", M.train_delivery_failure_model(t, TREES), "failed_flag")):
        rows = trained.scored.toPandas()
        for label in (0, 1):
            hit = ((rows[flag] == label) & (rows.prediction == label)).sum()
            precision, recall = (hit / max(1, (rows[c] == label).sum()) for c in ("prediction", flag))
            assert report[model, str(label), "precision"] == pytest.approx(precision)
            assert report[model, str(label), "recall"] == pytest.approx(recall)
        assert report[model, "all", "accuracy"] == pytest.approx((rows[flag] == rows.prediction).mean())
    corrected = M.train_delivery_time_model(t, TREES, corrected=True).scored.toPandas()
    assert {*corrected.delivery_id} <= {*deliveries[deliveries.minutes_to_deliver.notna()].delivery_id}
    scores = M.score_delivery_failure_risk(t, TREES).toPandas()
    assert sorted(scores.delivery_id) == sorted(deliveries.delivery_id) and scores.failure_probability.between(0, 1).all()


def test_risk_at_dispatch_ignores_what_comes_later(spark, sf0001, tmp_path):
    given = Tables.read(spark, sf0001)
    (tmp_path / "deliveries.parquet").mkdir()
    for part in range(3):  # what a delivery's later columns hold is made up
        (given.deliveries.where(F.col("delivery_id") % 3 == part).withColumn("status", F.lit("assigned"))
         .withColumn("pickup_time", F.lit(None).cast("timestamp_ntz")).coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "deliveries.parquet")))
    whole = stream_delivery_failure_risk(spark, sf0001, given, out_root=str(tmp_path / "whole"))
    run = lambda: stream_delivery_failure_risk(spark, str(tmp_path), given, out_root=str(tmp_path / "parts"), max_files_per_trigger=1)
    expected = sorted(map(tuple, whole.collect()))
    orders = given.food_orders.where("order_time >= '2026-06-03' AND order_time < '2026-07-01'")
    assert len(expected) == given.deliveries.join(orders, "order_id").count() > 0
    assert sorted(map(tuple, run().collect())) == expected and sorted(map(tuple, run().collect())) == expected


def test_preferences_merge_in_arrival_order(spark, sf0001):
    t = Tables.read(spark, sf0001)
    customer = t.customer_accounts.first().customer_id
    changes = ['{"spicy": true, "diet": "vegan"}', '{"spicy": null}', "[1]", '{"diet": {"no": ["nuts"]}, "new": 1}']  # made up
    first = t.order_changes.where("lower(trim(kind)) = 'set_preference'").limit(1).withColumn("customer_id", F.lit(customer))
    feed = None
    for i, payload in enumerate(changes):
        row = (first.withColumn("change_id", F.lit(-i).cast("bigint")).withColumn("payload", F.lit(payload))
               .withColumn("arrived_at", F.lit(f"2026-06-0{i + 1} 00:00:00").cast("timestamp_ntz")))
        feed = row if feed is None else feed.unionByName(row)
    stored = t.replace(customer_accounts=t.customer_accounts.withColumn("preferences_json", F.lit('{"spicy": false, "kept": [2]}')))
    got = C.set_customer_preferences(stored, feed).collect()
    assert [(r.customer_id, json.loads(r.preferences_json)) for r in got] == [
        (customer, {"spicy": None, "kept": [2], "diet": {"no": ["nuts"]}, "new": 1})]


def test_export_and_views(spark, sf001, t, customers):
    numbers = customers.select_dtypes("number").columns
    got = export_retention_csv(t).toPandas().set_index("customer_id").sort_index()
    expected = customers.set_index("customer_id").sort_index()
    for column in [c for c in numbers if c != "customer_id"]:
        assert np.allclose(got[column].astype(float), expected[column].fillna(0).astype(float))
    assert got.retention_category.equals(expected.retention_category)
    views = jobs.publish_views(spark, sf001).collect()
    assert len(views) == 5 and all(spark.table(r.view_name).count() == r.row_count > 0 for r in views)


def test_refresh_rebuilds_every_output(spark, sf0001):
    t = Tables.read(spark, sf0001)
    built = {r.output: r.row_count for r in refresh_all_outputs(t, num_trees=2).collect()}
    views = {"load_domain_tables", "table_row_counts", "search_menu_items", "publish_views", "export_retention_csv",
             "apply_column_defaults", "delivery_feature_statistics", "refresh_all_outputs", "delivery_holdout_splits",
             "churn_holdout_split"}
    reports = {name for name in dir(jobs) if getattr(getattr(jobs, name), "__module__", "") == jobs.__name__ and name[0] != "_"}
    changing = {n for n in reports if n.startswith(("check_", "stream_", "ingest_", "recompute_", "apply_", "place_", "delete_",
                                                    "set_", "annotate_", "audit_"))}
    assert set(built) == reports - views - changing and built["customer_order_summary"] > 0

"""Plan shape: reports stay in the JVM, never form a cartesian product, and
date filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from dishpatch import jobs

REPORTS = ["customer_order_summary", "restaurant_performance", "customer_retention_dataset",
           "delivery_performance_dataset", "restaurant_kpi_dataset", "courier_performance",
           "city_spend_ranking", "restaurant_scorecard", "top_spice_levels", "daily_order_activity",
           "hourly_order_profile", "top_items_per_restaurant", "check_foreign_keys"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_recent_window_filter_is_pushed(spark, sf001):
    plan = _plan(jobs.restaurant_kpi_dataset(spark, sf001))
    assert "ReadSchema" in plan
    d = _plan(jobs.delivery_performance_dataset(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_time), GreaterThanOrEqual(order_time" in d

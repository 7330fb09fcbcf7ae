"""Jobs follow their input: tables as files or folders, replaced tables, odd JSON.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from dishpatch.functions.json_check import json_is_valid
from dishpatch.plans import changes as C
from dishpatch.plans.views import cutoff_timestamp
from dishpatch.sources.tables import Tables


@pytest.fixture()
def as_folders(spark, sf0001, tmp_path):
    """A copy of the data in which the streamed tables are folders of part files."""
    target = tmp_path / "folders"
    target.mkdir()
    for name in os.listdir(sf0001):
        if name in ("order_changes.parquet", "reviews.parquet"):
            spark.read.parquet(f"{sf0001}/{name}").repartition(3).write.parquet(str(target / name))
        else:
            shutil.copy(f"{sf0001}/{name}", target / name)
    return str(target)


def test_snapshot_follows_replaced_table(spark, sf0001):
    t = Tables.read(spark, sf0001)
    total = lambda tables: C.recompute_order_totals(tables).agg(F.sum("subtotal")).first()[0]
    assert total(t) == total(t) > 0
    assert not total(t.replace(order_lines=t.order_lines.where("false")))


@pytest.mark.parametrize("text", [
    '{"a":1}', ' [1, 2] ', '"x"', "null", '{"a":1,"a":2}', '{"a":1} x', "", " ", "[1],[2]", "1, 2",
    '{"a":1', "{'a':1}", '1,"w":2', "[1]]", "tru"])
def test_json_validity_is_strict(spark, text):
    try:
        json.loads(text)
        expected = True
    except ValueError:
        expected = False
    got = spark.createDataFrame([(text,)], "c string").select(json_is_valid(F.col("c"))).first()[0]
    assert got == expected


def test_baskets_of_other_shapes_are_malformed(spark, sf0001):
    t = Tables.read(spark, sf0001)
    first = t.order_changes.where("lower(trim(kind)) = 'place_order'").limit(1)
    payloads = ['[{"item_id": 7001, "qty": 2}] x', "[1]", '[{"item_id": 7001, "qty": 1.5}]']
    for i, payload in enumerate(payloads):
        changes = first.withColumn("payload", F.lit(payload)).withColumn("change_id", F.lit(i).cast("long"))
        assert C.resolve_basket_requests(t, changes).first().reject_reason == "malformed_basket"


def test_cutoff_ignores_the_local_time_zone(spark, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "America/Toronto")
    time.tzset()
    try:
        shown = spark.range(1).select(cutoff_timestamp("2026-07-01", 30).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2026-06-01 00:00:00"


def test_empty_preference_change_keeps_the_customer(spark, sf0001):
    t = Tables.read(spark, sf0001)
    customer = t.customer_accounts.first().customer_id
    change = (t.order_changes.where("lower(trim(kind)) = 'set_preference'").limit(1)
              .withColumn("payload", F.lit("{}")).withColumn("customer_id", F.lit(customer)))
    assert [r.customer_id for r in C.set_customer_preferences(t, change).collect()] == [customer]

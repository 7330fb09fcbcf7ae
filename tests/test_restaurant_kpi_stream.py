"""The streamed restaurant feature table against the one rebuilt from all orders."""

from __future__ import annotations

import shutil

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dishpatch.plans import changes as C
from dishpatch.plans import views as V
from dishpatch.sources.storage import Snapshot
from dishpatch.sources.tables import SCHEMAS, Tables
from dishpatch.streaming.restaurant_kpis import stream_restaurant_kpis


def made_up_requests(t):
    """Requests made up for the test: lines for an order that is placed only later, and
    deletions of orders, of which the second one is asked for twice."""
    orders = t.food_orders.join(t.payments, "order_id", "left_anti").join(t.deliveries, "order_id", "left_anti")
    free = [r.order_id for r in orders.select("order_id").distinct().orderBy("order_id").limit(3).collect()]
    next_id = t.food_orders.agg(F.max("order_id")).first()[0] + 40
    item = t.menu_items.agg(F.min("item_id")).first()[0]
    first, last = t.order_changes.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    rows = [(1, "add_line", next_id, item, 3, first), (2, "Delete_Order ", free[0], None, None, first),
            (3, "add_line", free[0], item, 2, last), (4, "delete_order", free[1], None, None, last),
            (4, "delete_order", free[1], None, None, last), (5, "remove_line", next_id, item, None, last)]
    made = t.spark.createDataFrame(rows, "change_id long, kind string, order_id long, item_id long, quantity int, arrived_at timestamp_ntz")
    return made.withColumn("changed_at", F.col("arrived_at")).unionByName(t.order_changes.limit(0), allowMissingColumns=True) \
        .select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["order_changes"]])


def test_stream_equals_rebuilt_table(spark, sf0001, tmp_path):
    given = Tables.read(spark, sf0001)
    feed = given.order_changes.unionByName(made_up_requests(given)).orderBy("arrived_at", "change_id").toArrow()
    folder = tmp_path / "order_changes.parquet"
    folder.mkdir()
    source, out = str(tmp_path), f"{tmp_path}/out"
    written = set()
    for i, part in enumerate(np.array_split(np.arange(len(feed)), 3)):
        pq.write_table(feed.take(part), folder / f"{i}.parquet")
        got = stream_restaurant_kpis(spark, source, given, out_root=out, buckets=4)  # a restart for each file
        if i < 2:
            rows = spark.read.parquet(f"{out}/kpis").where(F.col("batch") == i)
            written |= {r.restaurant_id for r in rows.collect()}
    t = given.replace(order_changes=spark.read.schema(SCHEMAS["order_changes"]).parquet(str(folder)))
    for step in (C.place_orders, C.apply_line_changes, C.delete_orders):
        snapshot = Snapshot.for_job(t, f"kpi_{step.__name__}")
        step(t, snapshot=snapshot)
        t = snapshot.as_tables(t)
    expected = V.restaurant_kpis(t)
    assert got.schema.simpleString() == expected.schema.simpleString()
    rebuilt = sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, got.collect())) == rebuilt
    assert rebuilt != sorted(map(tuple, V.restaurant_kpis(given).collect()))
    # As if the last micro-batch had stopped before it was committed, so that it runs again.
    for name in ("2", ".2.crc"):
        (tmp_path / "out/_checkpoint/commits" / name).unlink(missing_ok=True)
    shutil.rmtree(tmp_path / "out/committed/batch=2")
    again = stream_restaurant_kpis(spark, source, given, out_root=out, buckets=4)
    assert sorted(map(tuple, again.collect())) == rebuilt
    assert (tmp_path / "out/committed/batch=2").exists()
    assert 0 < len(written) <= len(rebuilt)

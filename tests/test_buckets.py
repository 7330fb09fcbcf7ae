"""Tables in buckets: changes rewrite only what they touch, and snapshots compare by bucket.

All changes here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dishpatch.plans import changes as C
from dishpatch.plans.compare import changed_parts, compare_snapshots
from dishpatch.sources import storage
from dishpatch.sources.storage import Snapshot, bucket_in, store_tables
from dishpatch.sources.tables import BUCKET_KEYS, PRIMARY_KEYS, Tables


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    return store_tables(Tables.read(spark, sf0001), buckets=8)


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def after(step, t, changes, name):
    snap = Snapshot.for_job(t, f"tested_{name}", changes)
    result = step(t, changes, snapshot=snap)
    assert snap.published()
    return snap.as_tables(t), result


def test_stored_tables_are_the_given_ones(spark, sf0001, stored):
    given = Tables.read(spark, sf0001)
    for name in BUCKET_KEYS:
        assert rows(stored[name]) == rows(given[name])
        assert len(stored.paths(name)) == len({bucket_in(p) for p in stored.paths(name)}) <= 8


@pytest.mark.parametrize("step", [C.place_orders, C.apply_line_changes, C.delete_orders,
                                  C.set_customer_preferences, C.annotate_shipping_labels])
def test_changes_in_buckets_equal_changes_of_whole_tables(spark, sf0001, stored, step):
    given = Tables.read(spark, sf0001)
    whole, whole_result = after(step, given, given.order_changes, step.__name__)
    parts, parts_result = after(step, stored, given.order_changes, step.__name__)
    assert rows(whole_result) == rows(parts_result)
    for name in BUCKET_KEYS:
        assert rows(whole[name]) == rows(parts[name]), name


def test_a_change_to_one_order_rewrites_one_bucket(stored):
    change = (stored.order_changes.where("lower(trim(kind)) = 'add_line'").limit(1)
              .withColumn("order_id", F.lit(stored.order_lines.first().order_id)).withColumn("kind", F.lit("remove_line"))
              .withColumn("item_id", F.lit(stored.order_lines.first().item_id)))
    changed, result = after(C.apply_line_changes, stored, change, "one_order")
    assert result.count() == 1
    for name in ("order_lines", "food_orders"):
        assert len({*stored.paths(name)} - {*changed.paths(name)}) == 1
        assert len({*changed.paths(name)} - {*stored.paths(name)}) == 1
        old, new = changed_parts(stored, changed, name)
        assert 0 < old.count() < stored[name].count() / 4 and new.count() > 0
    assert changed.paths("payments") == stored.paths("payments")


def test_added_rows_are_merged_as_they_pile_up(spark, sf0001, stored, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MERGE", 3)
    for t in (Tables.read(spark, sf0001), stored):
        most, expected = 0, rows(t.payments)
        for i in range(11):
            new = t.payments.limit(1).withColumn("payment_id", F.lit(i).cast("bigint")).withColumn("order_id", F.lit(5).cast("bigint"))
            snap = Snapshot(spark, f"{tmp_path}/{bool(t.buckets('payments'))}{i}")
            snap.append("payments", t, new)
            expected += rows(new)
            t = snap.as_tables(t)
            most = max(most, len(t.paths("payments")))
        assert rows(t.payments) == expected and most <= 8 + 6


def differences_by_hand(name, before, after_):
    key = lambda row: ":".join(str(row[c]) for c in PRIMARY_KEYS[name])
    old, new = {}, {}
    for table, rows_ in ((old, before), (new, after_)):
        for row in rows_:
            table.setdefault(key(row), Counter())[tuple(row)] += 1
    return {(name, k, "removed" if k not in new else "added" if k not in old else "changed",
             old.get(k, Counter()).total(), new.get(k, Counter()).total())
            for k in old.keys() | new.keys() if old.get(k) != new.get(k)}


@pytest.mark.parametrize("in_buckets", [False, True])
def test_comparison_equals_comparing_all_rows(spark, sf0001, stored, in_buckets):
    before = stored if in_buckets else Tables.read(spark, sf0001)
    changed = before
    for step in (C.place_orders, C.apply_line_changes, C.delete_orders):
        changed, _ = after(step, changed, before.order_changes, f"compared_{step.__name__}")
    expected = set()
    for name in ("food_orders", "order_lines", "payments", "reviews"):
        expected |= differences_by_hand(name, before[name].collect(), changed[name].collect())
    assert {tuple(r) for r in compare_snapshots(before, changed).collect()} == expected != set()
    assert {r.change for r in compare_snapshots(before, changed).collect()} == {"added", "removed", "changed"}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(n, k, swapped[c], b, a) for n, k, c, a, b in compare_snapshots(changed, before).collect()} == expected
    assert compare_snapshots(before, before).isEmpty()

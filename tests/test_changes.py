"""Change jobs against sequential brute force and hand-computed cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from dishpatch.plans import changes as C
from dishpatch.sources.tables import SCHEMAS, Tables


def _pd(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _r2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute_force_line_changes(data_dir):
    """Apply add_line / remove_line one at a time in arrival order."""
    ch = _pd(data_dir, "order_changes").drop_duplicates("change_id")
    ch = ch[ch.kind.str.strip().str.lower().isin(["add_line", "remove_line"])]
    ch = ch.sort_values(["arrived_at", "change_id"])
    orders = _pd(data_dir, "food_orders")
    fees = dict(zip(orders.order_id, orders.delivery_fee))
    price = dict(zip(*[_pd(data_dir, "menu_items")[c] for c in ("item_id", "price")]))
    lines = _pd(data_dir, "order_lines")
    state = {}
    for r in lines.itertuples():
        state.setdefault((r.order_id, r.item_id), []).append(r.line_total)
    touched = set()
    for r in ch.itertuples():
        key = (r.order_id, r.item_id)
        if r.kind.strip().lower() == "add_line":
            if r.order_id not in fees or r.item_id not in price or pd.isna(r.quantity) \
                    or r.quantity <= 0 or state.get(key):
                continue
            state[key] = [_r2(price[r.item_id] * int(r.quantity))]
            touched.add(r.order_id)
        elif state.get(key):
            state[key] = []
            touched.add(r.order_id)
    out = {}
    for o in touched:
        lt = [v for (oo, _), vs in state.items() if oo == o for v in vs]
        sub = sum(lt, Decimal("0.00"))
        out[o] = (len(lt), sub, _r2(sub * Decimal("0.13")), _r2(sub * Decimal("1.13") + fees[o]))
    return out


def test_apply_line_changes_matches_sequential(spark, sf0001):
    got = {r.order_id: (r.line_count, r.subtotal, r.tax, r.total)
           for r in C.apply_line_changes(Tables.read(spark, sf0001)).collect()}
    assert got == brute_force_line_changes(sf0001)


def test_recompute_totals_hand_case(spark):
    o = spark.createDataFrame([(1, Decimal("3.99")), (2, Decimal("3.99")), (3, Decimal("3.99"))],
                              "order_id long, delivery_fee decimal(10,2)")
    for c in ("customer_id", "restaurant_id", "address_id"):
        o = o.withColumn(c, o.order_id * 0)
    orders = o.selectExpr("order_id", "customer_id", "restaurant_id", "address_id",
                          "timestamp_ntz'2026-01-01 12:00:00' as order_time", "'placed' as status",
                          "cast(0 as decimal(10,2)) subtotal", "cast(0 as decimal(10,2)) tax",
                          "delivery_fee", "cast(0 as decimal(10,2)) total",
                          "cast(null as string) special_instructions")
    lines = spark.createDataFrame(
        [(1, 10, 2, Decimal("12.50"), Decimal("25.00")), (1, 11, 1, Decimal("4.25"), Decimal("4.25")),
         (2, 10, 1, Decimal("0.50"), Decimal("0.50"))], SCHEMAS["order_lines"])
    t = Tables.of(spark, food_orders=orders, order_lines=lines)
    got = {r.order_id: (r.subtotal, r.tax, r.total) for r in C.recomputed_totals(t).collect()}
    assert got[1] == (Decimal("29.25"), Decimal("3.80"), Decimal("37.04"))
    assert got[2] == (Decimal("0.50"), Decimal("0.07"), Decimal("4.56"))
    assert got[3] == (Decimal("0.00"), Decimal("0.00"), Decimal("3.99"))


def _empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def test_place_orders_hand_case(spark):
    # Made-up catalogue and requests for the test.
    items = spark.createDataFrame(
        [(1, 1, 1, "m", 1, "Dal", None, Decimal("10.00"), None, 1, None)], SCHEMAS["menu_items"])
    cust = spark.createDataFrame([(5, "Gold", None)], SCHEMAS["customer_accounts"])
    rest = spark.createDataFrame([(1, 9, "R", "Thai", None, None, None, None)], SCHEMAS["restaurants"])
    addr = spark.createDataFrame([(7, 5, "l", "c", "p", "z", "CA", None, None, 1)], SCHEMAS["addresses"])
    t0 = dt.datetime(2026, 6, 1, 12, 0)
    reqs = spark.createDataFrame([
        (1, "place_order", None, 5, 1, 7, None, None, '[{"item_id": 1, "qty": 2}, {"item_id": 99, "qty": 1}]', t0, t0),
        (2, "PLACE_ORDER", None, 5, 1, 7, None, None, '[{"item_id": 1, "qty": 1}, {"item_id": 1, "qty": 1}]', t0, t0 + dt.timedelta(seconds=1)),
        (3, "place_order", None, 5, 1, 7, None, None, 'not json', t0, t0 + dt.timedelta(seconds=2)),
        (4, "place_order", None, 6, 1, 7, None, None, '[{"item_id": 1, "qty": 1}]', t0, t0 + dt.timedelta(seconds=3)),
        (5, "place_order", None, 5, 1, 7, None, None, '[{"item_id": 1, "qty": 0}]', t0, t0 + dt.timedelta(seconds=4)),
        (6, "place_order", None, 5, 1, 7, None, None, '[]', t0, t0 + dt.timedelta(seconds=5)),
        (7, "place_order", None, 5, 1, 7, None, None, '[{"item_id": 1, "qty": 3}]', t0, t0 + dt.timedelta(seconds=6)),
    ], SCHEMAS["order_changes"])
    t = Tables.of(spark, menu_items=items, customer_accounts=cust, restaurants=rest, addresses=addr,
                  food_orders=_empty(spark, "food_orders"), order_lines=_empty(spark, "order_lines"),
                  payments=_empty(spark, "payments"), order_changes=reqs)
    got = {r.change_id: r for r in C.place_orders(t).collect()}
    assert (got[1].new_order_id, got[1].new_payment_id, got[1].line_count) == (6001, 9001, 1)
    assert got[1].subtotal == Decimal("20.00") and got[1].total == Decimal("26.59")
    assert got[2].reject_reason == "repeated_item"
    assert got[3].reject_reason == "malformed_basket"
    assert got[4].reject_reason == "unknown_reference"
    assert got[5].reject_reason == "bad_quantity"
    assert got[6].reject_reason == "no_known_items"
    assert (got[7].new_order_id, got[7].new_payment_id) == (6002, 9002)


def test_delete_orders_outcomes(spark, sf0001):
    t = Tables.read(spark, sf0001)
    got = {r.order_id: r for r in C.delete_orders(t).collect()}
    ch = _pd(sf0001, "order_changes")
    ch = ch[ch.kind.str.strip().str.lower() == "delete_order"]
    orders = set(_pd(sf0001, "food_orders").order_id)
    blocked = set(_pd(sf0001, "payments").order_id) | set(_pd(sf0001, "deliveries").order_id)
    lines = _pd(sf0001, "order_lines").order_id.value_counts()
    for o in set(ch.order_id.dropna()):
        exp = "not_found" if o not in orders else "blocked" if o in blocked else "deleted"
        assert got[o].outcome == exp
        if exp == "deleted":
            assert got[o].lines_removed == lines.get(o, 0)
    assert len(got) == len(set(ch.order_id.dropna()))

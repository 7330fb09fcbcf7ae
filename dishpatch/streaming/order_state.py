"""The lines of every order as keyed state, changed by the line requests that arrive.

The state store holds each order's lines, so a micro-batch reads and writes only the
orders that its requests name. The first micro-batch fills the store from the stored tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from dishpatch.functions import exprs as X
from dishpatch.sources.tables import Tables

LINES = "array<struct<item_id:bigint,quantity:int,unit_price:decimal(8,2),line_total:decimal(10,2)>>"
CHANGED_ORDER = f"order_id bigint, delivery_fee decimal(10,2), lines {LINES}"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Start streams with the state store that keyed state needs."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before) if before else spark.conf.unset(_PROVIDER)


class OrderLines(StatefulProcessor):
    """Applies additions and removals to one order's lines, in arrival order.

    An addition needs a known order and item, a positive quantity, and that the order has no
    line of the item. A removal takes all lines of the item. The state also holds the ids of
    the requests it has seen, so a request counts once however often it arrives.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.order = handle.getValueState("order", f"delivery_fee decimal(10,2), lines {LINES}, seen array<bigint>")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.order.update((initialState.delivery_fee, initialState.lines, []))

    def handleInputRows(self, key, rows, timerValues):
        found = self.order.get()
        requests = sorted(rows, key=lambda r: (r.arrived_at, r.change_id))
        if found is None:
            return
        fee, lines, seen = found[0], [tuple(line) for line in found[1]], list(found[2])
        known, changed = set(seen), False
        for r in requests:
            if r.change_id in known:
                continue
            known.add(r.change_id)
            seen.append(r.change_id)
            held = any(line[0] == r.item_id for line in lines)
            if r.kind == "remove_line" and held:
                lines, changed = [line for line in lines if line[0] != r.item_id], True
            elif r.kind == "add_line" and not held and r.price is not None and (r.quantity or 0) > 0:
                total = (r.price * r.quantity).quantize(Decimal("0.01"), ROUND_HALF_UP)
                lines, changed = [*lines, (r.item_id, r.quantity, r.price, total)], True
        self.order.update((fee, lines, seen))
        if changed:
            yield Row(order_id=key[0], delivery_fee=fee, lines=lines)

    def close(self) -> None:
        pass


def changed_orders(changes: DataFrame, base: Tables) -> DataFrame:
    """A stream of the orders that line requests changed, with all their lines."""
    items = base.menu_items.select("item_id", "price").dropDuplicates(["item_id"])
    requests = (changes.select("change_id", X.norm("kind").alias("kind"), "order_id", "item_id", "quantity", "arrived_at")
                .where(F.col("kind").isin("add_line", "remove_line") & F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
                .join(items, "item_id", "left"))
    lines = base.order_lines.groupBy("order_id").agg(
        F.collect_list(F.struct("item_id", "quantity", "unit_price", "line_total")).alias("lines"))
    orders = (base.food_orders.select("order_id", "delivery_fee").join(lines, "order_id", "left")
              .select("order_id", "delivery_fee", F.coalesce("lines", F.array().cast(LINES)).alias("lines")))
    return requests.groupBy("order_id").transformWithState(
        OrderLines(), CHANGED_ORDER, "Update", "None", initialState=orders.groupBy("order_id"))

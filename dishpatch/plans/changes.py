"""Set-based upkeep of derived columns and the change feed's requests.

The operational database kept totals and ratings current with row
triggers and placed orders with a stored procedure. Here each of those is a
batch job over whole tables or over a batch of change requests, and each
touches only the keys its input touches: unaffected rows keep their stored
values.

Change requests come from ``order_changes``. A change_id delivered more
than once is used once, and requests apply in (arrived_at, change_id) order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishpatch.functions import exprs as X
from dishpatch.operators.sequence import with_sequence
from dishpatch.sources.storage import Snapshot
from dishpatch.sources.tables import SCHEMAS, Tables

#: Sales tax rate applied to the subtotal.
TAX_RATE = Decimal("0.13")
#: Delivery fee of orders placed from basket requests.
DELIVERY_FEE = Decimal("3.99")
#: First ids are these plus one when the tables are empty.
ORDER_ID_BASE = 6000
PAYMENT_ID_BASE = 9000


def tax_of(subtotal: Column) -> Column:
    return F.round(subtotal * F.lit(TAX_RATE), 2).cast("decimal(10,2)")


def total_of(subtotal: Column, fee: Column) -> Column:
    return F.round(subtotal * F.lit(Decimal(1) + TAX_RATE) + fee, 2).cast("decimal(10,2)")


def changes_of_kind(changes: DataFrame, *kinds: str) -> DataFrame:
    """Distinct change_ids of the given kinds (kind trimmed, lower-cased)."""
    return (changes.withColumn("kind", X.norm("kind"))
            .filter(F.col("kind").isin(*kinds))
            .dropDuplicates(["change_id"]))


def present_keys(table: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of ``table`` that the requests refer to.

    The semi join lets the (small) request side be the build side, so the
    big table is streamed once instead of being de-duplicated in full.
    """
    wanted = requests.select(key).filter(F.col(key).isNotNull()).distinct()
    return table.select(key).join(wanted, key, "left_semi").distinct()


# --- totals and ratings -----------------------------------------------------

def line_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.sum("line_total").alias("line_sum"), F.count(F.lit(1)).alias("line_count"))


def recomputed_totals(t: Tables) -> DataFrame:
    """Every order with subtotal, tax and total recomputed from its lines."""
    o = t.food_orders.join(line_sums(t.order_lines), "order_id", "left")
    sub = F.coalesce(F.col("line_sum"), F.lit(Decimal("0.00"))).cast("decimal(10,2)")
    return o.withColumn("subtotal", sub) \
        .withColumn("tax", tax_of(F.col("subtotal"))) \
        .withColumn("total", total_of(F.col("subtotal"), F.col("delivery_fee"))) \
        .select(*SCHEMAS["food_orders"].fieldNames())


def recompute_order_totals(t: Tables, publish: bool = True) -> DataFrame:
    """Order money columns as the line triggers keep them; writes food_orders."""
    snap = Snapshot.for_job(t, "recompute_order_totals")
    if not snap.published():
        snap.replace("food_orders", recomputed_totals(t))
        if publish:
            snap.publish()
    return snap.read("food_orders").select("order_id", "subtotal", "tax", "delivery_fee", "total")


def audit_order_totals(t: Tables) -> DataFrame:
    """Orders whose stored money columns differ from the recomputed ones."""
    c = recomputed_totals(t).select(
        "order_id", F.col("subtotal").alias("computed_subtotal"),
        F.col("tax").alias("computed_tax"), F.col("total").alias("computed_total"))
    s = t.food_orders.select("order_id", F.col("subtotal").alias("stored_subtotal"),
                             F.col("tax").alias("stored_tax"), F.col("total").alias("stored_total"))
    joined = s.join(c, "order_id")
    differs = (~F.col("stored_subtotal").eqNullSafe(F.col("computed_subtotal"))
               | ~F.col("stored_tax").eqNullSafe(F.col("computed_tax"))
               | ~F.col("stored_total").eqNullSafe(F.col("computed_total")))
    return joined.filter(differs).select(
        "order_id", "stored_subtotal", "computed_subtotal", "stored_tax", "computed_tax",
        "stored_total", "computed_total")


def rating_sums(reviews: DataFrame) -> DataFrame:
    """Sum and number of the ratings of each restaurant with reviews."""
    return reviews.groupBy("restaurant_id").agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("review_count"))


def with_ratings(restaurants: DataFrame, sums: DataFrame) -> DataFrame:
    """Restaurants with their mean rating; those without reviews keep the stored one.

    Ratings outside one to five count too. A mean that the column cannot hold, 10 or more, is null.
    """
    mean = X.round_ratio(F.col("rating_sum"), F.col("review_count"), 2).try_cast("decimal(3,2)")
    return (restaurants.join(sums, "restaurant_id", "left")
            .withColumn("rating_avg", F.when(F.col("review_count") > 0, mean).otherwise(F.col("rating_avg")))
            .select(*SCHEMAS["restaurants"].fieldNames()))


def recomputed_ratings(t: Tables) -> DataFrame:
    return with_ratings(t.restaurants, rating_sums(t.reviews))


def recompute_restaurant_ratings(t: Tables, publish: bool = True) -> DataFrame:
    """Restaurants' rating_avg as the review trigger keeps it; writes restaurants."""
    snap = Snapshot.for_job(t, "recompute_restaurant_ratings")
    if not snap.published():
        snap.replace("restaurants", recomputed_ratings(t))
        if publish:
            snap.publish()
    return snap.read("restaurants").select("restaurant_id", "rating_avg")


# --- line additions and removals --------------------------------------------

LINE_CHANGE_KINDS = ("add_line", "remove_line")


def resolve_line_changes(t: Tables, changes: DataFrame) -> DataFrame:
    """Decide every add_line / remove_line request in arrival order.

    Requests on different (order, item) pairs do not interact, and whether a
    pair has lines after a request depends only on the last effective request
    before it: a valid addition leaves the pair with a line (added now or
    already there), a removal leaves it empty. So each request is decided by
    a window over its own pair, in arrival order, with no sequential loop.
    Returns one row per request with ``accepted`` / ``effective`` flags and
    a ``reason`` for rejected additions.
    """
    ch = changes.select("change_id", "kind", "order_id", "item_id", "quantity",
                        "arrived_at", "changed_at")
    orders = present_keys(t.food_orders, ch, "order_id").withColumn("order_known", F.lit(True))
    items = t.menu_items.select("item_id", "price").dropDuplicates(["item_id"])
    pairs = ch.select("order_id", "item_id").distinct()
    had = (t.order_lines.join(pairs, ["order_id", "item_id"], "left_semi")
           .groupBy("order_id", "item_id").agg((F.count(F.lit(1)) > 0).alias("had_lines")))
    df = (ch.join(orders, "order_id", "left").join(items, "item_id", "left")
          .join(had, ["order_id", "item_id"], "left"))
    is_add = F.col("kind") == "add_line"
    reason = (F.when(~is_add, F.lit(None))
              .when(F.col("order_known").isNull(), "unknown_order")
              .when(F.col("price").isNull(), "unknown_item")
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity"))
    df = df.withColumn("reason", reason).withColumn(
        "sets_state", F.when(is_add & F.col("reason").isNull(), F.lit(True))
        .when(~is_add, F.lit(False)))
    w = (Window.partitionBy("order_id", "item_id").orderBy("arrived_at", "change_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.last("sets_state", ignorenulls=True).over(w),
                        F.coalesce(F.col("had_lines"), F.lit(False)))
    df = df.withColumn("had_before", before)
    df = df.withColumn("reason", F.when(is_add & F.col("reason").isNull() & F.col("had_before"),
                                        F.lit("line_exists")).otherwise(F.col("reason")))
    accepted = is_add & F.col("reason").isNull()
    removed = ~is_add & F.col("had_before")
    return df.withColumn("accepted", accepted).withColumn("effective", accepted | removed)


def applied_lines(t: Tables, decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New order_lines after the decided requests, and the pairs they changed."""
    eff = decided.filter("effective")
    w = Window.partitionBy("order_id", "item_id").orderBy(F.desc("arrived_at"), F.desc("change_id"))
    last = eff.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    added = last.filter("accepted").select(
        "order_id", "item_id", F.col("quantity").cast("int"),
        F.col("price").cast("decimal(8,2)").alias("unit_price"),
        F.round(F.col("price") * F.col("quantity"), 2).cast("decimal(10,2)").alias("line_total"))
    changed_pairs = eff.select("order_id", "item_id").distinct()
    kept = t.order_lines.join(changed_pairs, ["order_id", "item_id"], "left_anti")
    return kept.unionByName(added), changed_pairs


def refreshed_orders(t: Tables, new_lines: DataFrame, touched: DataFrame) -> DataFrame:
    """Touched orders with totals recomputed from ``new_lines``."""
    sums = line_sums(new_lines.join(touched, "order_id", "left_semi"))
    o = t.food_orders.join(touched, "order_id", "left_semi").join(sums, "order_id", "left")
    sub = F.coalesce(F.col("line_sum"), F.lit(Decimal("0.00"))).cast("decimal(10,2)")
    return (o.withColumn("subtotal", sub)
            .withColumn("tax", tax_of(F.col("subtotal")))
            .withColumn("total", total_of(F.col("subtotal"), F.col("delivery_fee")))
            .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("bigint")))


def with_refreshed_orders(orders: DataFrame, refreshed: DataFrame) -> DataFrame:
    """``orders`` with the refreshed rows swapped in by order_id."""
    cols = SCHEMAS["food_orders"].fieldNames()
    return (orders.join(refreshed.select("order_id"), "order_id", "left_anti")
            .unionByName(refreshed.select(*cols)).select(*cols))


def apply_line_changes(t: Tables, changes: DataFrame | None = None,
                       snapshot: Snapshot | None = None) -> DataFrame:
    """Apply line additions and removals; refresh touched orders' totals.

    Writes the new order_lines, food_orders with touched orders refreshed,
    and the rejected additions with their reason, as one snapshot.
    Returns one row per touched order.
    """
    changes = changes_of_kind(t.order_changes if changes is None else changes,
                              *LINE_CHANGE_KINDS)
    snap = snapshot or Snapshot.for_job(t, "apply_line_changes", changes)
    if not snap.published():
        t = snap.narrowed(t, changes, "order_lines", "food_orders")
        decided = resolve_line_changes(t, changes)
        work = snap.replace("line_change_decisions", decided)
        new_lines, _ = applied_lines(t, work)
        touched = work.filter("effective").select("order_id").distinct()
        lines_df = snap.replace("order_lines", new_lines)
        refreshed = snap.replace("touched_orders", refreshed_orders(t, lines_df, touched))
        snap.replace("food_orders", with_refreshed_orders(t.food_orders, refreshed))
        snap.replace("rejected_line_changes", work.filter(
            (F.col("kind") == "add_line") & F.col("reason").isNotNull())
            .select("change_id", "order_id", "item_id", "quantity", "reason"))
        snap.publish()
    return snap.read("touched_orders").select(
        "order_id", "line_count", "subtotal", "tax", "total")


# --- order placement --------------------------------------------------------

BASKET = "array<struct<item_id:bigint,qty:int>>"


def resolve_basket_requests(t: Tables, changes: DataFrame) -> DataFrame:
    """One row per place_order request with its reject reason (or NULL) and,
    for accepted requests, the priced lines as an array."""
    req = changes.select("change_id", "customer_id", "restaurant_id", "address_id", "payload",
                         "changed_at", "arrived_at")
    v = X.json_doc("payload")
    entries = F.when(X.json_type(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
    # A missing or null quantity is a bad quantity, not a malformed basket.
    kind = lambda e, path: F.coalesce(X.json_type(F.try_variant_get(e, path, "variant")), F.lit("VOID"))
    shaped = F.forall(entries, lambda e: (kind(e, "$.item_id") == "BIGINT")
                      & kind(e, "$.qty").isin("BIGINT", "VOID"))
    basket = F.when(shaped, F.try_variant_get(v, "$", BASKET))
    req = req.withColumn("basket", basket)
    cust = present_keys(t.customer_accounts, req, "customer_id").withColumn("_c", F.lit(True))
    rest = present_keys(t.restaurants, req, "restaurant_id").withColumn("_r", F.lit(True))
    addr = present_keys(t.addresses, req, "address_id").withColumn("_a", F.lit(True))
    req = (req.join(cust, "customer_id", "left").join(rest, "restaurant_id", "left")
           .join(addr, "address_id", "left"))
    entries = (req.filter(F.col("basket").isNotNull())
               .select("change_id", F.posexplode("basket").alias("pos", "e"))
               .select("change_id", "pos", F.col("e.item_id").alias("item_id"),
                       F.col("e.qty").alias("qty")))
    items = t.menu_items.select("item_id", "price").dropDuplicates(["item_id"])
    priced = entries.join(items, "item_id", "left")
    per_req = priced.groupBy("change_id").agg(
        (F.count("item_id") > F.count_distinct("item_id")).alias("repeated"),
        F.count_if(F.col("qty").isNull() | (F.col("qty") <= 0)).alias("bad_qty"),
        F.count("price").alias("known"),
        F.sort_array(F.collect_list(F.when(F.col("price").isNotNull(), F.struct(
            F.col("pos"), F.col("item_id"), F.col("qty"), F.col("price"))))).alias("lines"))
    req = req.join(per_req, "change_id", "left")
    reason = (F.when(F.col("basket").isNull(), "malformed_basket")
              .when(F.col("_c").isNull() | F.col("_r").isNull() | F.col("_a").isNull(),
                    "unknown_reference")
              .when(F.coalesce("repeated", F.lit(False)), "repeated_item")
              .when(F.coalesce("bad_qty", F.lit(0)) > 0, "bad_quantity")
              .when(F.coalesce("known", F.lit(0)) == 0, "no_known_items"))
    return req.withColumn("reject_reason", reason).drop("_c", "_r", "_a", "repeated", "bad_qty")


def highest_ids(t: Tables) -> tuple[int, int]:
    """The last order_id and payment_id that were given out."""
    order = t.food_orders.agg(F.max("order_id")).first()[0]
    payment = t.payments.agg(F.max("payment_id")).first()[0]
    return ORDER_ID_BASE if order is None else order, PAYMENT_ID_BASE if payment is None else payment


def place_orders(t: Tables, changes: DataFrame | None = None,
                 snapshot: Snapshot | None = None, last_ids: tuple[int, int] | None = None) -> DataFrame:
    """Turn basket requests into placed orders with lines and a pending card
    payment; ids continue without gaps from the given last ones or the current maxima.

    Appends to food_orders, order_lines and payments (only the new rows are
    written) and keeps rejected requests, all in one snapshot. Returns one
    row per request.
    """
    changes = changes_of_kind(t.order_changes if changes is None else changes, "place_order")
    snap = snapshot or Snapshot.for_job(t, "place_orders", changes)
    if not snap.published():
        decided = snap.replace("order_decisions", resolve_basket_requests(t, changes))
        accepted = with_sequence(decided.filter(F.col("reject_reason").isNull()),
                                 ["arrived_at", "change_id"], "rank")
        base_o, base_p = last_ids or highest_ids(t)
        accepted = (accepted
                    .withColumn("new_order_id", F.lit(base_o).cast("bigint") + F.col("rank"))
                    .withColumn("new_payment_id", F.lit(base_p).cast("bigint") + F.col("rank")))
        lines = accepted.select("new_order_id", F.explode("lines").alias("l")).select(
            F.col("new_order_id").alias("order_id"), F.col("l.item_id").alias("item_id"),
            F.col("l.qty").cast("int").alias("quantity"),
            F.col("l.price").cast("decimal(8,2)").alias("unit_price"),
            F.round(F.col("l.price") * F.col("l.qty"), 2).cast("decimal(10,2)").alias("line_total"))
        lines = snap.replace("placed_lines", lines)
        sums = line_sums(lines)
        fee = F.lit(DELIVERY_FEE).cast("decimal(10,2)")
        placed = (accepted.join(sums, accepted.new_order_id == sums.order_id, "left")
                  .withColumn("subtotal", F.coalesce("line_sum", F.lit(Decimal("0.00")))
                              .cast("decimal(10,2)"))
                  .select("change_id", "new_order_id", "new_payment_id", "customer_id",
                          "restaurant_id", "address_id", "changed_at", "subtotal",
                          tax_of(F.col("subtotal")).alias("tax"),
                          total_of(F.col("subtotal"), fee).alias("total"),
                          F.col("line_count").cast("int").alias("line_count")))
        placed = snap.replace("placed_requests", placed)
        count = placed.count()
        snap.replace("last_ids", t.spark.createDataFrame(
            [(base_o + count, base_p + count)], "order_id bigint, payment_id bigint"))
        snap.append("food_orders", t, placed.select(
            F.col("new_order_id").alias("order_id"), "customer_id", "restaurant_id", "address_id",
            F.col("changed_at").alias("order_time"), F.lit("placed").alias("status"),
            "subtotal", "tax", fee.alias("delivery_fee"), "total",
            F.lit(None).cast("string").alias("special_instructions")))
        snap.append("order_lines", t, lines)
        snap.append("payments", t, placed.select(
            F.col("new_payment_id").alias("payment_id"), F.col("new_order_id").alias("order_id"),
            F.lit("card").alias("method"), F.col("total").alias("amount"),
            F.lit("pending").alias("status"),
            F.to_json(F.struct(F.lit("sp_place_order").alias("created_by")))
            .alias("transaction_json")))
        snap.replace("rejected_orders", decided.filter(F.col("reject_reason").isNotNull())
                     .select("change_id", "reject_reason"))
        snap.replace("order_requests", decided.select("change_id", "reject_reason"))
        snap.publish()
    placed = snap.read("placed_requests")
    reqs = snap.read("order_requests")
    return reqs.join(placed, "change_id", "left").select(
        "change_id", "new_order_id", "new_payment_id", "subtotal", "tax", "total",
        "line_count", "reject_reason")


# --- deletes ----------------------------------------------------------------

def delete_orders(t: Tables, changes: DataFrame | None = None,
                  snapshot: Snapshot | None = None) -> DataFrame:
    """Delete requested orders with their lines and reviews unless a payment
    or delivery refers to them. Restaurants' rating_avg is left as stored."""
    changes = changes_of_kind(t.order_changes if changes is None else changes, "delete_order")
    snap = snapshot or Snapshot.for_job(t, "delete_orders", changes)
    if not snap.published():
        t = snap.narrowed(t, changes, "food_orders", "order_lines", "reviews", "payments", "deliveries")
        req = changes.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
        known = t.food_orders.join(req, "order_id", "left_semi").select("order_id").distinct() \
            .withColumn("_known", F.lit(True))
        blockers = (t.payments.select("order_id").unionByName(t.deliveries.select("order_id"))
                    .join(req, "order_id", "left_semi").distinct().withColumn("_blocked", F.lit(True)))
        lines = (t.order_lines.join(req, "order_id", "left_semi").groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_lines")))
        revs = (t.reviews.join(req, "order_id", "left_semi").groupBy("order_id")
                .agg(F.count(F.lit(1)).alias("_reviews")))
        outcome = (F.when(F.col("_known").isNull(), "not_found")
                   .when(F.col("_blocked").isNotNull(), "blocked").otherwise("deleted"))
        res = (req.join(known, "order_id", "left").join(blockers, "order_id", "left")
               .join(lines, "order_id", "left").join(revs, "order_id", "left")
               .withColumn("outcome", outcome))
        deleted = F.col("outcome") == "deleted"
        res = res.select("order_id", "outcome",
                         F.when(deleted, F.coalesce("_lines", F.lit(0))).otherwise(0)
                         .cast("bigint").alias("lines_removed"),
                         F.when(deleted, F.coalesce("_reviews", F.lit(0))).otherwise(0)
                         .cast("bigint").alias("reviews_removed"))
        res = snap.replace("delete_outcomes", res)
        gone = res.filter("outcome = 'deleted'").select("order_id")
        for name in ("food_orders", "order_lines", "reviews"):
            snap.replace(name, t[name].join(gone, "order_id", "left_anti"))
        snap.publish()
    return snap.read("delete_outcomes")


# --- preferences and labels -------------------------------------------------

def set_customer_preferences(t: Tables, changes: DataFrame | None = None,
                             snapshot: Snapshot | None = None) -> DataFrame:
    """Merge JSON-object payloads into customers' preferences, key by key,
    later changes winning; malformed stored preferences start empty."""
    changes = changes_of_kind(t.order_changes if changes is None else changes, "set_preference")
    snap = snapshot or Snapshot.for_job(t, "set_customer_preferences", changes)
    if not snap.published():
        t = snap.narrowed(t, changes, "customer_accounts")
        obj = "map<string,variant>"
        pv = X.json_doc("payload")
        valid = (changes.filter(X.json_type(pv).startswith("OBJECT"))
                 .join(t.customer_accounts.select("customer_id").distinct(), "customer_id", "left_semi"))
        upd = valid.select("customer_id", "arrived_at", "change_id",
                           F.explode(F.try_variant_get(pv, "$", obj)).alias("k", "v"))
        w = Window.partitionBy("customer_id", "k").orderBy(F.desc("arrived_at"), F.desc("change_id"))
        latest = (upd.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
                  .groupBy("customer_id").agg(F.map_from_entries(F.collect_list(
                      F.struct("k", "v"))).alias("new_keys")))
        touched = valid.select("customer_id").distinct()
        cust = t.customer_accounts.join(touched, "customer_id", "left_semi")
        sv = X.json_doc("preferences_json")
        old = F.when(X.json_type(sv).startswith("OBJECT"), F.try_variant_get(sv, "$", obj)) \
            .otherwise(F.create_map().cast(obj))
        merged = cust.join(latest, "customer_id", "left").withColumn(
            "m", F.map_concat(F.map_filter(old, lambda k, _: ~F.array_contains(
                F.map_keys(F.coalesce("new_keys", F.create_map().cast(obj))), k)),
                F.coalesce("new_keys", F.create_map().cast(obj))))
        merged = merged.withColumn("preferences_json", F.to_json(F.col("m")))
        out = snap.replace("updated_preferences", merged.select("customer_id", "preferences_json"))
        acc = t.customer_accounts
        snap.replace("customer_accounts", acc.join(out.select("customer_id"), "customer_id", "left_anti")
                     .unionByName(acc.join(out.withColumnRenamed("preferences_json", "_p"),
                                           "customer_id").withColumn("preferences_json", F.col("_p"))
                                  .drop("_p").select(*acc.columns)))
        snap.publish()
    return snap.read("updated_preferences")


def annotate_shipping_labels(t: Tables, changes: DataFrame | None = None,
                             snapshot: Snapshot | None = None) -> DataFrame:
    """Insert courier notes after ``</carrier>`` in each order's delivery label,
    applying an order's notes in arrival order."""
    changes = changes_of_kind(t.order_changes if changes is None else changes, "annotate_label")
    snap = snapshot or Snapshot.for_job(t, "annotate_shipping_labels", changes)
    if not snap.published():
        t = snap.narrowed(t, changes, "deliveries")
        notes = (changes.filter(F.col("order_id").isNotNull() & F.col("payload").isNotNull())
                 .groupBy("order_id").agg(F.sort_array(F.collect_list(
                     F.struct("arrived_at", "change_id", "payload"))).alias("notes")))
        d = t.deliveries.join(notes, "order_id")
        # Each note replaces every '</carrier>' with '</carrier><note>..</note>'; applying
        # the notes in order nests later notes right after '</carrier>'.
        label = F.aggregate("notes", F.col("shipping_label_xml"), lambda acc, n: F.replace(
            acc, F.lit("</carrier>"), F.concat(F.lit("</carrier><note>"), n["payload"],
                                              F.lit("</note>"))))
        changed = d.withColumn("new_label", label).filter(
            F.col("shipping_label_xml").contains("</carrier>"))
        out = snap.replace("annotated_labels", changed.select(
            "delivery_id", F.col("new_label").alias("shipping_label_xml")))
        dv = t.deliveries
        snap.replace("deliveries", dv.join(out.select("delivery_id"), "delivery_id", "left_anti")
                     .unionByName(dv.drop("shipping_label_xml").join(out, "delivery_id")
                                  .select(*dv.columns)))
        snap.publish()
    return snap.read("annotated_labels")

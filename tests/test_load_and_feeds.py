"""The load, courier notes and change-feed ingest against plain Python, and the order of
sorted reports."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pytest
from dishpatch.functions import exprs as X
from dishpatch.plans import changes as C
from dishpatch.sources.tables import Tables


def test_folded_keys_ignore_every_accent(spark):
    words = ["Phở", "bếp", "école", "ÉCOLE", "đá", "Ωμέγα", "한국"]
    got = spark.createDataFrame([(w,) for w in words], "w string").select(X.fold_key("w")).collect()
    assert [r[0] for r in got] == ["pho", "bep", "ecole", "ecole", "đa", "ωμεγα", "한국"]


def test_notes_enter_labels_in_arrival_order(spark, sf0001):
    changes = pd.read_parquet(f"{sf0001}/order_changes.parquet").drop_duplicates("change_id")
    notes = changes[(changes.kind.str.strip().str.lower() == "annotate_label") & changes.payload.notna()]
    expected = {}
    by_order = {order: rows.payload.tolist() for order, rows in
                notes.sort_values(["arrived_at", "change_id"]).groupby("order_id")}
    for d in pd.read_parquet(f"{sf0001}/deliveries.parquet").itertuples():
        label = d.shipping_label_xml
        if d.order_id in by_order and isinstance(label, str) and "</carrier>" in label:
            for note in by_order[d.order_id]:
                label = label.replace("</carrier>", f"</carrier><note>{note}</note>")
            expected[d.delivery_id] = label
    got = C.annotate_shipping_labels(Tables.read(spark, sf0001)).collect()
    assert {r.delivery_id: r.shipping_label_xml for r in got} == expected != {}

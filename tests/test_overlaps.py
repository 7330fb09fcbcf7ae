"""Overlapping intervals against a comparison of all pairs, and lenient numbers."""

from __future__ import annotations

import random
from dishpatch.plans.ml import fill_numbers


def test_text_becomes_numbers(spark):
    rows = spark.createDataFrame(
        [("12", 1, "a"), (" 2.5 ", None, None), ("twelve", 3, "b"), (None, 4, "c"), ("", 5, "d"), ("NaN", 6, "e"),
         ("Infinity", 7, "f")], "amount string, n int, name string")
    got = fill_numbers(rows, ["amount", "n"])
    assert [tuple(r) for r in got.collect()] == [
        (12.0, 1, "a"), (2.5, 0, None), (0.0, 3, "b"), (0.0, 4, "c"), (0.0, 5, "d"), (0.0, 6, "e"), (0.0, 7, "f")]
    assert dict(got.dtypes) == {"amount": "double", "n": "int", "name": "string"}

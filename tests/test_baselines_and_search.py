"""Baselines as of each order and ranked menu searches against plain Python, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pandas as pd
import pytest
from dishpatch.plans.search import rank_items
from dishpatch.sources.tables import Tables


def test_ranked_searches_equal_scoring_by_hand(spark, sf0001):
    items = pd.read_parquet(f"{sf0001}/menu_items.parquet")
    plain = str.maketrans("éèñûç", "eenuc")
    words = lambda text: [w.lower().translate(plain) for w in re.findall(r"[^\W_]+", text or "")]
    counts = {r.item_id: Counter(words(r.name_) + words(r.description)) for r in items.rename(columns={"name": "name_"}).itertuples()}
    held = Counter(term for c in counts.values() for term in c)
    searches = ["Curry rice", "curry RICE curry", "creme", "jalapeño!", "with", "unseen", "", None, "unseen curry"]
    expected = set()
    for search in searches:
        terms = set(words(search))
        scores = {i: round(sum(c[t] * math.log10(len(items) / held[t]) ** 2 for t in terms & c.keys()), 6)
                  for i, c in counts.items() if terms & c.keys()}
        expected |= {(search, rank, i, scores[i]) for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:10], 1)}
    asked = spark.createDataFrame([(s,) for s in searches * 2], "search string")
    for block in (1000, 2):
        got = [tuple(r) for r in rank_items(Tables.read(spark, sf0001), asked, block=block).collect()]
        assert len(got) == len(expected) and set(got) == expected

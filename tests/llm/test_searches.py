"""Searches and URL verdicts against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dishpatch.llm import blocks, lexical_search
from dishpatch.llm.hard_negatives import CoverTree, mine_hard_negatives
from dishpatch.llm.urls import Vocabulary, host_and_path, judge_urls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def ranked_by_hand(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    held = Counter(t for _, c in counts for t in c)
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    texts, found = {}, set()
    for item, text in items:
        texts.setdefault(item, set()).update(terms(text))
    for item, wanted in texts.items():
        scores = []
        for i, c in counts:
            length = 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * length)) for t in wanted & c.keys())
            if score and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_document_search_equals_scoring_by_hand(spark):
    rng = random.Random(1)
    vocabulary = ["École", "naïve", "日本", "a", "B2", "the", "The", "x\u00a0y", "½", "word", "long" * 40]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n\n", "_", "-"]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(40)] + [(400, None), (401, ""), (402, "?!"), (None, "the word"), (403, text(30_000))]
    items = [(7, "the WORD"), (8, "naïve 日本 ½"), (9, None), (10, "..."), (None, "b2"), (7, "École"), (11, "unseen")]
    frame = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for cells in (lexical_search.CELLS, 5):
        got = lexical_search.search_documents(frame, asked, 20, cells=cells).collect()
        assert {tuple(r) for r in got} == ranked_by_hand(docs, items, 20) and len(got) == 60
    assert lexical_search.search_documents(frame.where("false"), asked).isEmpty()
    assert lexical_search.search_documents(frame, asked.where("false")).isEmpty()


def negatives_by_hand(rows, anchors, least, most):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    found = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a]
                    and least * scores[p] <= 100 * scores[i] <= most * scores[p]][:5]
            found |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(size=6) * 0.3).round(2).tolist(), int(rng.integers(4))) for i in range(900)]
    rows += [(1000 + i, rows[40][1], i % 3) for i in range(400)]  # copies of one row
    rows += [(2000, [0.0] * 6, 1)]
    odd = [(3000, None, 1), (3001, [None] * 6, 1), (3002, [float("inf")] * 6, 1), (3003, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, score int")
    monkeypatch.setattr(blocks.search_blocks, "__defaults__", (3000,))
    anchors = [*range(0, 900, 90), 1001, 2000]
    for least, most in ((80, 100), (30, 60)):
        got = mine_hard_negatives(table, F.col("vec_id").isin(anchors), least=least, most=most).collect()
        assert {tuple(r) for r in got} == negatives_by_hand(rows, anchors, least, most) and got
    assert mine_hard_negatives(table.where("false"), F.lit(True)).isEmpty()


def test_bounds_hold_for_every_row_below_a_node():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(3000, 4)) * 100)
    tree = CoverTree(np.arange(3000), np.zeros(3000, int), vectors)
    rows_of = lambda node: (tree.members[node] if tree.children[node] is None else np.concatenate(
        [rows_of(n) for n in range(tree.children[node].start, tree.children[node].stop)]))
    query = np.floor(rng.normal(size=4) * 100)
    least, most = tree.bounds(query, slice(0, len(tree.centres)))
    assert sorted(rows_of(0)) == [*range(3000)] and len(tree.centres) > 20
    for node in range(len(tree.centres)):
        scores = vectors[rows_of(node)] @ query
        assert least[node] <= scores.min() and scores.max() <= most[node]


def test_url_verdicts(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/")]
    cases = {
        "HTTPS://WWW.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://casino.org?a/b": ("casino.org", "", None, "block"),
        "http://a.com/fr/poker#x": ("a.com", "/fr/poker", "com/fr/", "allow"),
        "http://telecom/fr/": ("telecom", "/fr/", None, "allow"),
        "http://free-bets.net/Free": ("free-bets.net", "/Free", None, "block"),
        "http://free-free.net/": ("free-free.net", "/", None, "allow"),
        "http://essex.net/casinoville?ref=porn": ("essex.net", "/casinoville", None, "allow"),
        "no scheme/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://" + "a" * 100_000: ("a" * 100_000, "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "kept") for i, url in enumerate([*cases] * 2)], "page_id long, url string, rule string")
    got = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [*cases.values()] * 2
    assert judge_urls(pages.where("false"), rules).isEmpty()


def test_terms_count_once_and_at_their_bounds():
    rng, vocabulary = random.Random(4), Vocabulary(["aa", "ab-a"], ["a", "b"])
    for _ in range(500):
        text = "".join(rng.choices("ab-. ", k=12))
        expected = {t for t in ("aa", "ab-a", "a", "b") if re.search(rf"(?<![a-z]){t}(?![a-z])", text)}
        assert vocabulary.hits(text) == expected
    assert host_and_path("a://b://c") == ("b:", "//c")

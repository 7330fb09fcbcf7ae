"""Every stage of the corpus pipeline on odd tables; all texts, ratings and secrets are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

rng = random.Random(11)
words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))
PASSAGE, CLEAN, LONG = words(12), [words(40) for _ in range(30)], words(60_000)
COLUMNS = ["doc_id", "text", "top_probability", "n_hit", "items", "found", "found_in", "_words", "redacted",
           "spans", "row", "class_id", "n_chars", "ids"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def docs(spark, rows):
    extra = ", ".join(f"{c} string" for c in COLUMNS[2:-2])
    return spark.createDataFrame([(i, text, *[f"{c}!" for c in COLUMNS[2:-2]], len(text or ""), None) for i, text in rows],
                                 f"doc_id long, text string, {extra}, n_chars long, ids string")


ODD = [*enumerate(CLEAN), (0, CLEAN[0]), (None, CLEAN[1]), (None, words(30)), (None, None), (None, None), (5, words(20)),
       (40, None), (41, ""), (42, LONG), (43, f"{words(30)} {PASSAGE} {words(5)}"), (None, f"{PASSAGE} {words(9)}"),
       (44, f"{words(20)} password: hunter22x {words(4)}")]


def kept(spark, folder, stage, rows):
    given = docs(spark, rows)
    found = stage(spark, given, folder)
    assert found.columns == given.columns
    assert all(r["spans"] == "spans!" and r["found_in"] == "found_in!" for r in found.collect())
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_stages_keep_what_they_should(spark, folder):
    texts = lambda rows: sorted(rows, key=str)
    assert kept(spark, folder, pipeline.select_quality, ODD) == texts(ODD)
    once = [r for i, r in enumerate(ODD) if r not in ODD[:i] or r[1] is None]
    once.remove((None, CLEAN[1]))
    assert kept(spark, folder, pipeline.drop_near_duplicates, ODD) == texts(once)
    assert kept(spark, folder, pipeline.drop_contaminated, ODD) == texts([r for r in ODD if PASSAGE not in (r[1] or "")])
    redacted = kept(spark, folder, pipeline.redact_secrets, ODD)
    assert len(redacted) == len(ODD) and not any("hunter22x" in (text or "") for _, text in redacted)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_empty_tables_stay_empty(spark, folder, name, stage):
    assert stage(spark, docs(spark, []), folder).isEmpty()


def test_ratings_decide(spark, folder, tmp_path):
    rows = [(i, f"{words(20)} {'awful junk' if i % 2 else 'fine prose'}") for i in range(200)]
    spark.createDataFrame([(i, 1, i % 2) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = kept(spark, str(tmp_path), pipeline.select_quality, rows)
    assert found == sorted((r for r in rows if r[0] % 2 == 0), key=str)

"""From raw documents to token ids: five stages, each over all that the one before it kept.

In every stage, a null text counts as empty, and further columns may have any names. Rows that
repeat, or share an id or a null one, are judged by their own text; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishpatch.llm.bpe import encode_and_decode, tokenizer_spec
from dishpatch.llm.decontamination import find_passages
from dishpatch.llm.near_duplicates import near_duplicate_classes
from dishpatch.llm.quality import grade_documents, label_grades, train_quality
from dishpatch.llm.secrets import scan_secrets
from dishpatch.llm.storage import written
from dishpatch.llm.texts import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Run a stage on numbered columns, so that none clashes with those that operators add."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        numbered = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*numbered), sf_dir).select(*numbered).toDF(*docs.columns)

    return run


@keeps_columns
def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likely to have the highest grade; all if nothing is rated."""
    model = train_quality(docs, label_grades(read_table(spark, sf_dir, "labels")))
    return grade_documents(docs, model, keep=tuple(docs.columns)).where("coalesce(top_probability >= 0.5, true)")


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the first one; repeated rows are copies.

    Documents without a text stay, as nothing tells whether they are copies.
    """
    rows = written(docs.withColumn("row", F.monotonically_increasing_id()), "rows")
    classes = near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "text"))
    return rows.join(classes.where("doc_id <> class_id").select(F.col("doc_id").alias("row")), "row", "left_anti")


@keeps_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return find_passages(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret; n_chars follows the new text."""
    @keeps_columns
    def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = tuple(c for c in docs.columns if c != "text")
        return scan_secrets(docs, keep=others).withColumnRenamed("redacted", "text")

    clean = redact(spark, docs, sf_dir)
    counted = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return clean.withColumns(counted)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ids and number of tokens of every document."""
    return encode_and_decode(docs, tokenizer_spec()).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents that every stage keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs

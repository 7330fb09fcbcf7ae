"""The corpus jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishpatch.llm.bpe import encode_and_decode, tokenizer_spec
from dishpatch.llm.decontamination import find_passages
from dishpatch.llm.languages import predict_languages, train_languages
from dishpatch.llm.lexical_search import search_documents
from dishpatch.llm.licenses import find_licenses, train_licenses
from dishpatch.llm.likelihood import encode_texts, score_tokens, train_network
from dishpatch.llm.near_duplicates import near_duplicate_classes
from dishpatch.llm.quality import grade_documents, label_grades, train_quality
from dishpatch.llm.secrets import scan_secrets, spans_text
from dishpatch.llm.storage import written
from dishpatch.llm.texts import read_table, sha256
from dishpatch.llm.token_counts import count_tokens
from dishpatch.llm.urls import judge_urls
from dishpatch.llm.vector_search import top_matches

#: Domains and path beginnings with a fixed verdict; the longest that fits a URL decides.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    coded = encode_and_decode(read_table(spark, folder, "documents"), tokenizer_spec())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        sha256(F.array_join("ids", " ")).alias("ids_sha256"),
                        sha256(F.col("decoded")).alias("decoded_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece length of every document."""
    return count_tokens(read_table(spark, folder, "documents"),
                        tokenizer_spec(name="byte_bpe_50k.json"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of known formats, and all spans."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    known = spans_text(F.filter("spans", lambda s: s.kind != "novel"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        sha256(known).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
                        count("novel"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is selected."""
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, label_grades(read_table(spark, folder, "labels")))
    return (grade_documents(docs, model)
            .withColumn("selected", F.coalesce(F.col("top_probability") >= 0.5, F.lit(True))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is never learnt from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict_languages(docs, train_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark passages, and the items that these belong to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document fits the corpus, by masked pseudo-likelihood."""
    tokens = written(encode_texts(read_table(spark, folder, "documents"), tokenizer_spec()), "tokens")
    return score_tokens(tokens, train_network(tokens))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read_table(spark, folder, "documents")
    return find_licenses(docs, train_licenses(docs))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be kept, by its URL."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "terms")

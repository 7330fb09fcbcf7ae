"""Benchmark passages in training documents, found by a positional inverted index.

The index holds the positions in all documents of those terms that some benchmark
window needs: its two rarest. Shifted by their places in the window, both posting
lists give the same start where the window may occur. There the document's own
words decide. Lists that meet only nearly are proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishpatch.llm.storage import written

WINDOW_WORDS = 10
NEAR_WORDS = 8
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_array(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case.

    Null has no words.
    """
    only_ascii = F.octet_length(text) == F.length(text)
    small = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))
    parts = F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.filter(parts, lambda w: w != ""), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """phrase (words joined by spaces), words and items (ids as strings) of each distinct window."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), word_array(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - size + 1))
    return (split.where(F.size("w") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("words"))
            .groupBy(F.array_join("words", " ").alias("phrase"), "words")
            .agg(F.sort_array(F.collect_set("item_id")).alias("items")))


def rarest_terms(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window's two rarest terms by their number in all documents, with their offsets.

    A window of one distinct term has it twice. Columns: term, phrase, offset, place (0 or 1).
    """
    terms = written(windows.select(F.explode("words").alias("term")).distinct(), "terms")
    counts = (docs.select(F.explode(word_array(F.col("text"))).alias("term")).join(terms, "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    counts = written(counts, "term-counts")
    placed = windows.select("phrase", F.posexplode("words").alias("offset", "term"))
    by_rarity = Window.partitionBy("phrase").orderBy("n", "term")
    # A term that no document holds rules its windows out.
    ranked = (placed.groupBy("phrase", "term").agg(F.min("offset").alias("offset"))
              .join(counts, "term", "left").fillna(0, ["n"])
              .withColumn("rank", F.row_number().over(by_rarity))
              .withColumn("least", F.min("n").over(Window.partitionBy("phrase")))
              .withColumn("terms", F.count("*").over(Window.partitionBy("phrase"))))
    places = F.when(F.col("terms") == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.col("rank") - 1))
    return (ranked.where("rank <= 2 and least > 0")
            .select("term", "phrase", "offset", F.explode(places).alias("place")))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  near: int = NEAR_WORDS) -> DataFrame:
    """Every row of docs with what it shares with the benchmark.

    Adds n_words and n_hit (words inside an occurrence of a window), items (sorted ids
    with an occurring window) and near_items (sorted ids of which two rare terms stand at
    most `near` words from their distance, without an exact match). An item shorter than
    the window is one window. Texts without words, and a benchmark without any, match
    nothing; `near` is at most 20. Rows that repeat, or share a null or repeated id, are judged by their own text.
    """
    windows = written(benchmark_windows(items, window).withColumn("number", F.monotonically_increasing_id()),
                      "windows")
    terms = written(rarest_terms(windows, docs).join(windows.select("phrase", "number"), "phrase")
                    .select("term", "number", "offset", "place"), "window-terms")
    postings = (docs.select("doc_id", F.posexplode(word_array(F.col("text"))).alias("position", "term"))
                .join(terms, "term")
                .select("doc_id", "number", "place", (F.col("position") - F.col("offset")).alias("start")))
    # Starts are gathered as bits by stretches of `near` words. The second term is also listed
    # in the neighbouring stretches, so each pair meets once: its bits begin a stretch earlier.
    stretch = F.floor(F.col("start") / near).cast("int")
    stretches = F.when(F.col("place") == 0, F.array(stretch)).otherwise(F.array(stretch - 1, stretch, stretch + 1))
    bit = F.expr(f"shiftleft(1L, start - (stretch - place) * {near})")
    bits = lambda place: F.bit_or(F.when(F.col("place") == place, bit).otherwise(F.lit(0).cast("long")))
    offsets = F.sequence(F.lit(0), F.lit(near - 1))
    held = lambda i, column: F.expr(column).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i)) != 0
    within = lambda i: F.call_function("shiftright", F.col("second"), i).bitwiseAND(F.lit((1 << 2 * near + 1) - 1)) != 0
    met = (postings.withColumn("stretch", F.explode(stretches)).groupBy("doc_id", "number", "stretch")
           .agg(bits(0).alias("first"), bits(1).alias("second"))
           .where("first <> 0 and second <> 0")
           .where(F.exists(offsets, lambda i: held(i, "first") & within(i)))
           .select("doc_id", "number", F.transform(
               F.filter(offsets, lambda i: held(i, f"first & shiftright(second, {near})")),
               lambda i: F.col("stretch") * near + i).alias("starts")))
    phrase = F.when(F.size("starts") > 0, F.col("phrase")).alias("phrase")
    found = (met.join(windows.select("number", "phrase", "items", F.size("words").alias("length")), "number")
             .groupBy("doc_id").agg(F.collect_set(F.struct(phrase, "length", "items", "starts")).alias("found"))
             .withColumnRenamed("doc_id", "found_in"))
    whole = docs.join(written(found, "found"), docs["doc_id"].eqNullSafe(F.col("found_in")), "left")
    words = F.col("_words")
    exact = F.transform("found", lambda f: F.struct(
        f["items"].alias("items"), f["length"].alias("length"),
        F.filter(f["starts"], lambda s: (s >= 0) & (
            F.array_join(F.slice(words, s + 1, f["length"]), " ") == f["phrase"])).alias("starts")))
    covered = F.flatten(F.transform("_exact", lambda f: F.flatten(
        F.transform(f["starts"], lambda s: F.sequence(s, s + f["length"] - 1)))))
    ids = lambda rows: F.array_sort(F.array_distinct(F.flatten(F.transform(rows, lambda f: f["items"]))))
    none = F.array().cast("array<string>")
    return (whole.withColumn("_words", word_array(F.col("text")))
            .withColumn("_exact", exact)
            .select(*[docs[c] for c in docs.columns],
                    F.size("_words").cast("long").alias("n_words"),
                    F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(ids(F.filter("_exact", lambda f: F.size(f["starts"]) > 0)), none).alias("items"),
                    F.coalesce(ids(F.col("found")), none).alias("_close"))
            .withColumn("near_items", F.array_except("_close", "items")).drop("_close"))

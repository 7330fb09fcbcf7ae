"""Search over menu item names and descriptions.

Words are the maximal runs of letters and digits; words and terms compare
ignoring case and accents. The keyword search filters inside the scan's stage. The
ranked search answers a whole table of searches from each item's word counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishpatch.functions import exprs as X
from dishpatch.sources.tables import Tables

DEFAULT_TERMS = ("curry", "garlic")
#: Pairs of search and term that go to every task at once.
BLOCK = 100_000


def words_of(text: Column) -> Column:
    """The words of a text as stored, in order."""
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def item_text() -> Column:
    return F.concat_ws(" ", F.col("name"), F.col("description"))


def search_menu_items(t: Tables, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    spark = t.spark
    folded = sorted({r[0] for r in spark.createDataFrame([(x,) for x in terms], "w string")
                     .select(X.fold_key("w")).collect() if r[0]})
    words = t.menu_items.select("item_id", "restaurant_id", F.explode(words_of(item_text())).alias("word"))
    hits = words.withColumn("term", X.fold_key("word")).filter(F.col("term").isin(folded))
    return (hits.groupBy("item_id", "restaurant_id")
            .agg(F.count_distinct("term").cast("int").alias("matched_terms")))


def term_counts(items: DataFrame) -> DataFrame:
    """item_id, term, occurrences: the postings of each item, which stay in one partition.

    A menu is small next to the work of scoring it, so every core gets a part."""
    cores = items.sparkSession.sparkContext.defaultParallelism
    return (items.select("item_id", item_text().alias("text")).repartition(cores, "item_id")
            .select("item_id", F.explode(words_of(F.col("text"))).alias("word"))
            .groupBy("item_id", X.fold_key("word").alias("term")).agg(F.count(F.lit(1)).alias("occurrences")))


def rank_items(t: Tables, searches: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The k best items for each different ``search``: search, rank from 1, item_id, score.

    A term weighs the square of log10(items / items that hold it), times its occurrences in the
    item. Equal scores, rounded to six decimals, go by item_id. Only items with at least one term
    are listed; null searches and those without words have no rows. Searches go to the items
    in blocks, and each partition of items passes on only its own k best per search.
    """
    postings = term_counts(t.menu_items)
    holders = postings.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    wanted = (searches.select("search").distinct()
              .select("search", F.explode(F.array_distinct(F.transform(words_of(F.col("search")), X.fold_key))).alias("term")))
    weight = F.pow(F.log10(F.lit(t.menu_items.count()) / F.col("holders")), F.lit(2))
    weighted = wanted.join(holders, "term").select("search", "term", weight.alias("weight"))
    blocks = max(1, -(-wanted.count() // block))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "item_id")
    ranked = None
    for part in range(blocks):
        asked = F.broadcast(weighted.where(F.pmod(F.xxhash64("search"), F.lit(blocks)) == part))
        best = (postings.join(asked, "term").groupBy("item_id", "search")
                .agg(F.round(F.sum(F.col("occurrences") * F.col("weight")), 6).alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("search", "rank", "item_id", "score"))
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked

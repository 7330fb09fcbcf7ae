"""Classes of near-duplicate documents by order min-hash.

Each sketch of a text keeps its few smallest labelled shingles in text order, so two
texts meet in it if these shingles and their order survived the edits. Texts that meet
are first compared with one leader, the text that most others resemble. What this leaves
in different classes is compared within small groups; larger crowds are dealt into new
random groups as long as that finds links. What then is still apart in a large crowd is
joined on the rarest shingles of each text, which two similar texts cannot all differ in.
Every link is verified by a banded alignment of the whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishpatch.llm.components import components
from dishpatch.llm.hashing import WordHashes
from dishpatch.llm.shingles import (
    labelled_shingles, order_sketches, shared_counts, similar_in_order, word_hashes)
from dishpatch.llm.storage import written
from dishpatch.llm.texts import map_texts

SIMILARITY = 0.8
SKETCHES, MINIMA = 16, 3
GROUP = 48
#: Cells that count shingles, the part of them that is added up in one task, and a cell's limit.
CELLS, BLOCK, FULL = 1 << 22, 1 << 16, (1 << 16) - 1


def profiles(docs: DataFrame) -> DataFrame:
    """doc_id, content (equal for texts of equal words), size in shingles, sketches."""
    def make():
        hashes = WordHashes()

        def apply(texts):
            contents, sizes, sketches = [], [], []
            for text in texts:
                words = word_hashes(text, hashes)
                shingles = labelled_shingles(words)
                told = words.tobytes() or (text or "").encode()
                contents.append(None if text is None else xxhash.xxh3_128_hexdigest(told))
                sizes.append(len(shingles))
                sketches.append(order_sketches(shingles, SKETCHES, MINIMA).view(np.int64) if len(shingles) else [])
            return contents, sizes, sketches

        return apply

    return map_texts(docs, "content string, size int, sketches array<long>", make)


def shingles_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """id and shingles, shortened to 32 bits, of the documents with these ids."""
    def make():
        hashes = WordHashes()
        return lambda texts: [[labelled_shingles(word_hashes(t, hashes)).astype(np.uint32).view(np.int32)
                               for t in texts]]

    return map_texts(docs.join(ids, F.col("doc_id") == F.col("id"), "left_semi"), "shingles array<int>",
                     make).withColumnRenamed("doc_id", "id")


def verified(pairs: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_a, of_b = batch.column(2), batch.column(3)
            alike = [similar_in_order(of_a[i].values.to_numpy(), of_b[i].values.to_numpy(), least)
                     for i in range(batch.num_rows)]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    side = lambda name: shingles.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(compare, "a long, b long"))


def links_in_groups(met: DataFrame, shingles: DataFrame, round_: int, least: float) -> DataFrame:
    """Links (a, b) between classes whose texts are similar, within groups of few texts.

    Crowds that fit into one group are only compared in the first round.
    """
    groups = F.ceil(F.col("crowd") / GROUP)
    dealt = (met.where((groups > 1) | F.lit(round_ == 1))
             .withColumn("part", F.pmod(F.xxhash64("id", "sketch", F.lit(round_)), groups)))
    mixed = (dealt.groupBy("sketch", "part").agg(F.min("class").alias("low"), F.max("class").alias("high"))
             .where("low < high").select("sketch", "part"))

    def compare(group: pa.Table) -> pa.Table:
        rows = sorted(zip(group["id"].to_pylist(), group["class"].to_pylist(),
                          (x.values.to_numpy() for x in group["shingles"])), key=lambda r: r[0])
        merged = {class_: class_ for _, class_, _ in rows}
        sizes = np.array([len(x) for _, _, x in rows])
        needed = least * (sizes[:, None] + sizes) / (1 + least) - 1e-6
        found = []
        for i, j in np.argwhere(np.tril(shared_counts([x for _, _, x in rows]) >= needed, -1)).tolist():
            a, b = rows[i][1], rows[j][1]
            if merged[a] != merged[b] and similar_in_order(rows[i][2], rows[j][2], least):
                found.append((a, b))
                old, new = merged[a], merged[b]
                merged = {k: new if v == old else v for k, v in merged.items()}
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return (dealt.join(mixed, ["sketch", "part"]).select("sketch", "part", "id", "class").join(shingles, "id")
            .groupBy("sketch", "part").applyInArrow(compare, "a long, b long"))


def cell_counts(held: DataFrame) -> np.ndarray:
    """How many of these texts have a shingle in each of `CELLS` cells; full cells count no further.

    Each task hands over its counts in compressed blocks, however many texts it has read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint16)
        for batch in batches:
            for text in batch["shingles"]:
                cells = np.unique(text.values.to_numpy() & CELLS - 1)
                counts[cells] += counts[cells] < FULL
        for block, part in enumerate(np.split(counts, CELLS // BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [zstandard.compress(part, 1)]})

    def add(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, np.int64)
        for batch in blocks:
            for part in batch["counts"]:
                total += np.frombuffer(zstandard.decompress(part.as_py()), np.uint16)
        yield pa.RecordBatch.from_pydict({"block": batch["block"][:1], "counts": [np.minimum(total, FULL).astype(np.uint16).tobytes()]})

    fields = "block int, counts binary"
    found = held.select("shingles").mapInArrow(count, fields).groupBy("block").applyInArrow(add, fields).toArrow()
    counts = np.zeros((CELLS // BLOCK, BLOCK), np.uint16)
    for block, part in zip(found["block"].to_pylist(), found["counts"].to_pylist()):
        counts[block] = np.frombuffer(part, np.uint16)
    return counts.ravel()


def rarest_shingles(met: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """shingle, place, id, class, size: the rarest shingles of the texts in large crowds of
    several classes, with their places (from 0) in the order of rareness.

    Of n shingles, n - ceil(least * n) + 1 are taken: any text similar by `least` has one of them
    among its own. This holds for every order that all texts share, so it is enough to know
    rareness by cells. Shingles alone in their cell are in no other text and only count for the places.
    """
    large = met.where(F.col("crowd") > GROUP)
    mixed = (large.groupBy("sketch").agg(F.min("class").alias("low"), F.max("class").alias("high"))
             .where("low < high").select("sketch"))
    apart = written(large.join(mixed, "sketch", "left_semi").select("id", "class").distinct(), "apart")
    held = apart.join(shingles, "id").select("id", "class", "shingles")
    shared = met.sparkSession.sparkContext.broadcast(cell_counts(held))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for id_, class_, text in zip(*(batch.column(i) for i in range(3))):
                size, own = len(text), np.unique(text.values.to_numpy())
                n = counts[own & CELLS - 1]
                first = np.lexsort((own, n))[:size - math.ceil(least * size - 1e-9) + 1]
                place = np.flatnonzero(n[first] > 1).astype(np.int32)
                same = lambda value, kind: pa.array(np.full(len(place), value.as_py(), kind))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[first[place]]), pa.array(place), same(id_, np.int64), same(class_, np.int64),
                     pa.array(np.full(len(place), size, np.int32))], names=["shingle", "place", "id", "class", "size"])

    return held.mapInArrow(rank, "shingle int, place int, id long, class long, size int")


def pairs_by_rarest(rarest: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts from different classes that can be similar by `least`.

    The first shingle that two texts share must leave enough others behind it in both. Each
    pair is looked up from its shorter text, of which fewer shingles can come first. Whole
    classes are looked up before their texts, so texts of one class never meet.
    """
    needed = lambda total: F.ceil(least * total / (1 + least) - 1e-9)
    side = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("left", "id", "class", "size")]
    rarest = rarest.withColumn("left", F.col("size") - F.col("place"))
    short = rarest.where(F.col("left") >= needed(2 * F.col("size"))).select("shingle", *side("a"))
    classes = (rarest.groupBy("shingle", F.col("class").alias("class_b"))
               .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"), F.max("left").alias("most")))
    possible = ((F.col("class_a") != F.col("class_b")) & (F.col("size_a") <= F.col("largest"))
                & (F.least("left_a", "most") >= needed(F.col("size_a") + F.greatest("size_a", "smallest"))))
    return (short.join(classes.withColumnRenamed("shingle", "theirs"), (F.col("shingle") == F.col("theirs")) & possible)
            .select(*short.columns, "class_b").join(rarest.select("shingle", *side("b")), ["shingle", "class_b"])
            .where((F.col("size_a") <= F.col("size_b"))
                   & (F.least("left_a", "left_b") >= needed(F.col("size_a") + F.col("size_b"))))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def joined_classes(met: DataFrame, links: DataFrame) -> DataFrame:
    """The texts and their sketches, with linked classes (a, b) made one."""
    joined = components(links).withColumnRenamed("id", "class")
    return written(met.join(joined, "class", "left")
                   .select("id", "sketch", "crowd", F.coalesce("component", "class").alias("class")), "met")


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, class_id (the smallest doc_id of its class).

    Texts are linked if their five-word shingles, in order, are similar by `least`; a class
    holds all texts that links connect. Texts of the same words are copies, as are equal
    texts without words. A null text is alone in its class, and a null id stays null. Rows
    that repeat get the same class; ids should be unique, or their texts share one.
    """
    rows = written(profiles(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), "profiles")
    texts = written(rows.where("content is not null and doc_id is not null").groupBy("content")
                    .agg(F.min(F.struct("doc_id", "size", "sketches")).alias("first"))
                    .select("content", F.col("first.doc_id").alias("id"), "first.size", "first.sketches"), "texts")
    met = texts.select("id", "size", F.explode("sketches").alias("sketch"))
    crowds = met.groupBy("sketch").agg(F.count("*").alias("crowd")).where("crowd > 1")
    met = written(met.join(crowds, "sketch"), "met")
    resembled = written(met.groupBy("id").agg(F.sum("crowd").alias("resembled")), "resembled")
    shingles = written(shingles_of(docs, resembled.select("id")), "shingles")

    ranked = met.join(resembled, "id")
    leaders = ranked.groupBy("sketch").agg(F.max(F.struct("resembled", "id", "size")).alias("b"))
    pairs = (ranked.join(leaders, "sketch")
             .where((F.col("id") != F.col("b.id"))
                    & (F.least("size", "b.size") >= least * F.greatest("size", "b.size")))
             .select(F.col("id").alias("a"), F.col("b.id").alias("b")).distinct())
    links = written(verified(written(pairs, "pairs"), shingles, least), "links")
    met, round_ = met.withColumn("class", F.col("id")), 0
    while not links.isEmpty() or round_ == 0:
        met = joined_classes(met, links)
        round_ += 1
        links = written(links_in_groups(met, shingles, round_, least), "links")
    rarest = written(rarest_shingles(met, shingles, least), "rarest")
    links = written(verified(written(pairs_by_rarest(rarest, least), "pairs"), shingles, least), "links")
    classes = met.select("id", "class").distinct()
    if not links.isEmpty():
        named = lambda end: classes.select(F.col("id").alias(end), F.col("class").alias(f"class_{end}"))
        links = links.join(named("a"), "a").join(named("b"), "b").selectExpr("class_a a", "class_b b")
        classes = joined_classes(met, links).select("id", "class").distinct()
    named = texts.select("content", "id").join(classes, "id", "left")
    return (rows.join(named.select("content", F.coalesce("class", "id").alias("class_id")), "content", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))

"""Documents ranked for many items at once by scanning their texts, without a document index.

An Aho-Corasick automaton of all terms of the items runs over every text. Terms and texts are
brought into a form in which each word stands between blanks, so only whole words match. The
first scan counts in how many documents each term occurs; the second one scores them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishpatch.llm.texts import slices

#: Terms times items of one block; a block's table of both goes to every task.
CELLS = 4_000_000
#: Rows of the first scan that count documents with terms, and all terms.
DOCUMENTS, WORDS = -1, -2
#: Per cent of the length norm that follows a document's length; the rest is the same for all.
BY_LENGTH = 50

#: ASCII letters become lower-case, digits stay, and other ASCII characters become blanks.
_BYTES = bytes(c if c > 127 or chr(c).isdigit() else ord(chr(c).lower()) if chr(c).isalpha() else 32
               for c in range(256))


def plain_words(text: str | None) -> bytes:
    """The UTF-8 text with a blank before and after each word; a word has no other ASCII than a-z and 0-9."""
    return b" %s " % (text or "").encode().translate(_BYTES)


@dataclass
class Block:
    """A few items and their different terms."""
    items: list
    terms: dict[bytes, int]
    held: list[set[bytes]]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, number in self.terms.items():
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found

    def places(self) -> np.ndarray:
        """1 where a term (row) belongs to an item (column)."""
        table = np.zeros((len(self.terms), len(self.items)))
        for column, terms in enumerate(self.held):
            table[[self.terms[t] for t in terms], column] = 1
        return table


def item_blocks(items: DataFrame, key: str, cells: int) -> Iterator[Block]:
    """All items that have terms, in blocks of bounded size. Rows with one key are one item."""
    block = Block([], {}, [])
    rows = items.select(key, F.col("text").cast("string")).orderBy(key).toLocalIterator()
    for item, texts in groupby(rows, key=lambda row: row[0]):
        terms = {term for _, text in texts for term in plain_words(text).split()}
        if block.items and len(block.terms.keys() | terms) * (len(block.items) + 1) > cells:
            yield block
            block = Block([], {}, [])
        if terms:
            block.items.append(item)
            block.held.append(terms)
            for term in terms:
                block.terms.setdefault(term, len(block.terms))
    if block.items:
        yield block


def scan(batches: Iterator[pa.RecordBatch], block: Block) -> Iterator[tuple[pa.Array, list[int], list]]:
    """Per slice of documents: their ids, word counts, and (term numbers, occurrences) of each."""
    automaton = block.automaton()
    for batch in batches:
        for part in slices(batch):
            texts = [plain_words(text) for text in part.column(1).to_pylist()]
            found = [np.unique(np.fromiter((n for _, n in automaton.iter(text.decode("latin-1"))), np.int64),
                               return_counts=True) for text in texts]
            yield part.column(0), [len(text.split()) for text in texts], found


def corpus_counts(texts: DataFrame, block: Block) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and in how many documents each term of the block occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = words = 0
        held = np.zeros(len(block.terms), np.int64)
        for _, sizes, found in scan(batches, block):
            documents += sum(size > 0 for size in sizes)
            words += sum(sizes)
            held += np.bincount(np.concatenate([terms for terms, _ in found]), minlength=len(held))
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[seen, DOCUMENTS, WORDS]),
                                          pa.array(np.r_[held[seen], documents, words])], names=["term", "n"])

    total = dict(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return (total.get(DOCUMENTS, 0), total.get(WORDS, 0),
            np.array([total.get(term, 0) for term in range(len(block.terms))]))


class Best:
    """The k best documents of each item so far: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.floor = k, np.ones(items)
        self.rows, self.waiting, self.limit = [], 0, 8 * k * items

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        document, item = np.nonzero(scores >= self.floor)
        self.rows.append((item, ids[document], scores[document, item]))
        self.waiting += len(item)
        if self.waiting > self.limit:
            self.shrink()

    def shrink(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.rows:
            return np.array([], int), np.array([], int), np.array([])
        item, ids, scores = (np.concatenate(column) for column in zip(*self.rows))
        order = np.lexsort((ids, -scores, item))
        item, ids, scores = item[order], ids[order], scores[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.floor[item[last]] = scores[last]
        kept = place < self.k
        self.rows, self.waiting = [(item[kept], ids[kept], scores[kept])], 0
        return self.rows[0]


def rank_block(texts: DataFrame, block: Block, k: int) -> DataFrame:
    """item (its place in the block), doc_id, score: k documents of each item and task."""
    n_docs, n_words, held = corpus_counts(texts, block)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, best = block.places(), Best(len(block.items), k)
        for ids, sizes, found in scan(batches, block):
            scores = np.zeros((len(ids), len(block.items)))
            for row, (size, (terms, times)) in enumerate(zip(sizes, found)):
                if len(terms):
                    length = 100 - BY_LENGTH + BY_LENGTH * size * n_docs // n_words
                    # Whole numbers below 2 ** 53 in sum, so doubles are exact.
                    scores[row] = weights[terms] * (10 ** 9 * times // (1000 * times + 20 * length)) @ places[terms]
            best.add(ids.to_numpy(zero_copy_only=False), scores)
        item, ids, scores = best.shrink()
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids, pa.int64()),
                                          pa.array(scores.astype(np.int64))], names=["item", "doc_id", "score"])

    return texts.where("doc_id is not null").mapInArrow(score, "item int, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "item_id",
                     cells: int = CELLS) -> DataFrame:
    """The k best documents for each item: the key, rank from 1, doc_id, score (above 0).

    A word is a run of letters, digits and non-ASCII characters; only A-Z ignore case. Each term
    of an item counts once, by its rareness w and its occurrences tf in the document, which
    weigh less in long ones: w * tf / (tf + length / 50), in whole numbers. Ties go to the
    smaller doc_id. Null and empty texts never match. Documents without an id are counted but
    not listed, and repeated documents are listed each. Items with the same key, null included,
    are one item with the terms of all their texts; those without terms have no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranked = None
    for block in item_blocks(items, key, cells):
        keys = docs.sparkSession.createDataFrame([*enumerate(block.items)], f"item int, key {dict(items.dtypes)[key]}")
        found = rank_block(texts, block, k)
        # Each task hands over k documents an item; these meet in two steps, as tasks can be many.
        for group in (["item", F.xxhash64("doc_id") % 64], ["item"]):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        named = found.join(F.broadcast(keys), "item").select(F.col("key").alias(key), "rank", "doc_id", "score")
        ranked = named if ranked is None else ranked.unionByName(named)
    if ranked is None:
        return items.select(key).where("false").selectExpr(key, "0 rank", "0L doc_id", "0L score")
    return ranked

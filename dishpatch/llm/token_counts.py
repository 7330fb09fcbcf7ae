"""Greedy word-piece lengths of texts, counted in one pass without building pieces.

The vocabulary is a trie of byte strings. Where the next byte has no branch, the
longest pieces of what was read so far are final: the automaton adds their
precomputed number and follows a failure link to the node of the unread rest.
Every byte is read once, however long a word is.
"""

from __future__ import annotations

import json
from collections import deque
from functools import lru_cache

from pyspark.sql import DataFrame

from dishpatch.llm.bpe import byte_characters
from dishpatch.llm.texts import map_texts

CACHED = 300_000


class PieceCounter(dict):
    """Number of greedy longest-match pieces of a word, which starts with a space.

    Pieces with a leading space only start words; all others continue them.
    The vocabulary must hold every single byte.
    """

    def __init__(self, pieces: list[bytes]):
        branches: list[dict[int, int]] = [{}]
        final = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in branches[node]:
                    branches[node][byte] = len(branches)
                    final[len(branches)] = False
                    branches.append({})
                node = branches[node][byte]
            final[node] = True
        self.branches = branches
        self.popped, self.link = [0] * len(branches), [0] * len(branches)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in branches[parent].items():
                queue.append(node)
                if final[node]:
                    self.popped[node] = 1
                else:
                    self.popped[node], at = self.popped[parent], self.link[parent]
                    while byte not in branches[at]:
                        self.popped[node] += self.popped[at]
                        at = self.link[at]
                    self.link[node] = branches[at][byte]

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED:
            self.clear()
        count = node = 0
        branches, popped, link = self.branches, self.popped, self.link
        for byte in b" " + word.encode():
            while byte not in branches[node]:
                count += popped[node]
                node = link[node]
            node = branches[node][byte]
        while node:
            count += popped[node]
            node = link[node]
        self[word] = count
        return count


@lru_cache(1)
def piece_counter(spec: str) -> PieceCounter:
    """From the text of a byte-level tokenizer file; its special tokens are left out."""
    tokenizer = json.loads(spec)
    special = {t["content"] for t in tokenizer["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    return PieceCounter([bytes(map(byte_of.__getitem__, token))
                         for token in tokenizer["model"]["vocab"] if token not in special])


def count_tokens(docs: DataFrame, spec: str) -> DataFrame:
    """Per document: doc_id, n_words long (split at white space), n_tokens long.

    A null or blank text has 0 of both. Rows are independent: repeated rows repeat,
    an empty table stays empty, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def make():
        counts = piece_counter(shared.value)

        def apply(texts):
            words = [(text or "").split() for text in texts]
            return [[*map(len, words)], [sum(map(counts.__getitem__, w)) for w in words]]

        return apply

    return map_texts(docs, "n_words long, n_tokens long", make)

"""Byte-pair encoding and decoding with forced-boundary splitting.

Two neighbouring bytes that no vocabulary token holds side by side can never end
up in one token, so the text is certainly cut between them. Each word is split
at these cuts, every fragment is encoded on its own, and the ids are joined.
Fragments repeat far more often than texts, so most of them are looked up.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from dishpatch.llm.texts import map_texts

WORD_END = "</w>"
CACHED = 600_000
WIDE = re.compile("[^\x00-\xff]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


@lru_cache
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """The pattern of words in texts of characters up to `last`; a short one matches faster."""
    kinds: dict[str, list[str]] = {"L": [], "N": [], "Z": ["\t-\r\x85"]}
    for kind, codes in groupby(range(last + 1), lambda code: unicodedata.category(chr(code))[0]):
        if kind in kinds:
            first, *rest = codes
            kinds[kind].append(f"\\U{first:08x}-\\U{rest[-1] if rest else first:08x}")
    letter, number, space = map("".join, kinds.values())
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{space}{letter}{number}]+")


def word_ends() -> dict[str, str]:
    """A private character for each byte that ends a word."""
    return {c: chr(0xE000 + b) for b, c in enumerate(byte_characters())}


def fragment_encoder(model: dict) -> Tokenizer:
    """The same merges over fragments of words, in which a word's last byte is a letter of its own.

    The vocabulary marks the end of a word by a suffix, which a fragment from the middle
    must not get. Here the last byte and its suffix together are one private character.
    """
    ends = word_ends()

    def renamed(token: str) -> str:
        plain = token.removesuffix(WORD_END)
        return token if plain == token else plain[:-1] + ends[plain[-1]]

    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    return Tokenizer(BPE({renamed(t): i for t, i in model["vocab"].items()},
                         [(renamed(a), renamed(b)) for a, b in pairs]))


class Words(dict):
    """The ids of each word learnt; it starts anew when full."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        self.vocab = model["vocab"]
        plain = (token.removesuffix(WORD_END) for token in self.vocab)
        self.inside = {pair for token in plain for pair in zip(token, token[1:])}
        self.characters = byte_characters()
        self.ends = word_ends()
        self.encoder = fragment_encoder(model)

    def split(self, word: str) -> list[str]:
        """The word's fragments between certain cuts."""
        plain = word.isascii() and word.isprintable()
        shown = word if plain else "".join([self.characters[b] for b in word.encode()])
        ended = shown[:-1] + self.ends[shown[-1]]
        if self.inside.issuperset(zip(shown, shown[1:])):
            return [ended]
        cuts = [i for i, pair in enumerate(zip(shown, shown[1:]), 1) if pair not in self.inside]
        return [ended[a:b] for a, b in zip([0, *cuts], [*cuts, len(shown)])]

    def learn(self, words: set[str]) -> None:
        if len(self) > CACHED:
            self.clear()
        parts = {word: self.split(word) for word in words if word not in self}
        new = [*{part for split in parts.values() for part in split}]
        encoded = self.encoder.encode_batch_fast(new, add_special_tokens=False)
        ids = {part: encoding.ids for part, encoding in zip(new, encoded)}
        for word, split in parts.items():
            self[word] = tuple(chain.from_iterable([ids[part] for part in split]))


class Codec:
    """Encodes and decodes with a lower-casing, word-end BPE tokenizer file."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        self.words = Words(spec)
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.special_ids = {token: (i,) for token, i in self.special.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = [""] * (max(*self.words.vocab.values(), *self.special.values()) + 1)
        for token, i in (self.words.vocab | self.special).items():
            self.tokens[i] = token
        self.library = Tokenizer.from_str(spec)
        self.bytes = {c: b for b, c in enumerate(byte_characters())}

    def split_words(self, text: str) -> list[str]:
        if not text.isascii():
            if WIDE.search(text) and any(unicodedata.category(c) == "Cn" for c in {*text}):
                # Characters newer than this Python's tables: the library knows more of them.
                shown = self.library.pre_tokenizer.pre_tokenize_str(
                    self.library.normalizer.normalize_str(text))
                return [bytes(self.bytes[c] for c in word).decode() for word, _ in shown]
            # A capital sigma becomes the same small letter wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return word_pattern(sys.maxunicode if WIDE.search(text) else 0xFF).findall(text)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; strings of special tokens become these tokens."""
        parts = [self.split.split(text) if "<|" in text else [text] for text in texts]
        words = [[[p] if p in self.special else self.split_words(p) for p in text] for text in parts]
        self.words.learn({word for text in words for part in text for word in part} - self.special.keys())
        known = self.words | self.special_ids if any(len(p) > 1 for p in parts) else self.words
        return [[*chain.from_iterable(map(known.__getitem__, chain.from_iterable(text)))]
                for text in words]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(1)
def codec(spec: str) -> Codec:
    return Codec(spec)


def tokenizer_spec(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, spec: str) -> DataFrame:
    """Per document: doc_id, ids array<int>, decoded string.

    A null text counts as empty and has no ids. Rows are independent, so repeated
    ids or texts give repeated rows, an empty table gives an empty one, and other
    columns of `docs` are ignored. Texts of any length are encoded whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        coder = codec(shared.value)

        def apply(texts):
            encoded = coder.encode([text or "" for text in texts])
            offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            ids = np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1])
            return [pa.ListArray.from_arrays(offsets, ids), [coder.decode(e) for e in encoded]]

        return apply

    return map_texts(docs, "ids array<int>, decoded string", make)

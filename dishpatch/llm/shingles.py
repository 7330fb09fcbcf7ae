"""Word shingles of a text and their order min-hash sketches, in numpy."""

from __future__ import annotations

import math
import re
from bisect import bisect_left

import numpy as np

from dishpatch.llm.hashing import WordHashes, mix

SHINGLE_WORDS = 5
_WORD = re.compile(r"[^\W_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of the lower-case words of a text, in order; none for null."""
    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def labelled_shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of `size` words, labelled with how often it occurred before.

    The label makes each element unique within its text, so repeated passages
    count as often as they occur. A text with fewer words is one shingle.
    """
    if len(words) == 0:
        return words
    n = max(1, len(words) - size + 1)
    rolled = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        rolled = mix(rolled + words[i : i + n] + _STEP)
    order = np.argsort(rolled, kind="stable")
    ranked = rolled[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    if len(starts) == n:
        return rolled
    seen = np.arange(n) - np.repeat(starts, np.diff(np.r_[starts, n]))
    labels = np.empty(n, np.uint64)
    labels[order] = seen
    return np.where(labels > 0, mix(rolled + labels * _STEP), rolled)


def order_sketches(shingles: np.ndarray, sketches: int, minima: int) -> np.ndarray:
    """Per sketch, one hash of its `minima` smallest shingles kept in text order."""
    seeds = mix(np.arange(1, sketches + 1, dtype=np.uint64) * _STEP)[:, None]
    if len(shingles) > minima:
        ranks = (shingles ^ seeds) * (seeds | np.uint64(1))
        first = np.sort(np.argpartition(ranks, minima - 1, axis=1)[:, :minima], axis=1)
        chosen = shingles[first]
    else:
        chosen = np.broadcast_to(shingles, (sketches, len(shingles)))
    value = seeds[:, 0]
    for column in chosen.T:
        value = mix(value + column + _STEP)
    return value


def similar_in_order(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether two texts share enough labelled shingles in the same order.

    The similarity is m / (len(a) + len(b) - m) for the longest common subsequence m. To
    reach `least`, few shingles may be left out, so only a narrow band of the alignment
    table can matter, and only its matching cells are looked at.
    """
    total = len(a) + len(b)
    needed = math.ceil(least * total / (1 + least) - 1e-9)
    if min(len(a), len(b)) < needed:
        return False
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    near = np.abs(at_a - at_b) <= total - 2 * needed
    if near.sum() < needed:
        return False
    in_b = at_b[near][np.argsort(at_a[near])]
    if (np.diff(in_b) > 0).all():
        return True
    ends: list[int] = []
    for j in in_b.tolist():
        place = bisect_left(ends, j)
        ends[place:place + 1] = [j]
    return len(ends) >= needed


def shared_counts(texts: list[np.ndarray], width: int = 16_384) -> np.ndarray:
    """Number of shingles that each two of a few texts share, in any order."""
    owner = np.repeat(np.arange(len(texts)), [*map(len, texts)])
    values, column = np.unique(np.concatenate(texts), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, len(values), width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        held = np.zeros((len(texts), width), np.float32)
        held[owner[part], column[part] - start] = 1
        shared += held @ held.T
    return shared

"""Stable 64-bit hashes of words and numbers, equal in every process."""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 300_000
_A, _B, _SHIFT = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(31)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * _A
    values = (values ^ (values >> np.uint64(27))) * _B
    return values ^ (values >> _SHIFT)


class WordHashes(dict):
    """Word to hash, computed once per word; it starts anew when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

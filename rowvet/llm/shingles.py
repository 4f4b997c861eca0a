"""Word shingles of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED = 1_000_000


class WordHashes(dict):
    """Word -> 64-bit hash, remembered per worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        h = self[word] = xxhash.xxh64_intdigest(word)
        return h


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted.

    Words are split at spaces and ASCII controls, A-Z lower-cased.  A text with fewer
    words has its whole sequence as one shingle; without words the set is empty.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(h))
    total = h[: len(h) - size + 1]
    for k in range(1, size):
        total = mix(total) + h[k : len(h) - size + 1 + k]
    return np.unique(mix(total + np.uint64(size)))

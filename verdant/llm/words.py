"""Words and word shingles of whole texts as 64-bit hashes, for use inside tasks.

A word is a run of characters other than the space and U+0009 to U+000D; A-Z
count as a-z. Python's ``bytes.split`` and ``bytes.lower`` follow exactly this
rule on UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Distinct words whose hashes a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93))


class WordHashes(dict):
    """Word to 64-bit hash, computed at the first use of a word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of ``text`` in order; none for null."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX[2]
    values = values ^ (values >> np.uint64(29))
    values = values * _MIX[1]
    return values ^ (values >> np.uint64(32))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A shorter, non-empty text gives one shingle of all its words.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    run = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        run = mixed(run * _MIX[0] + words[i:len(words) - size + 1 + i])
    return np.unique(run)

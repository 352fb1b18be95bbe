"""Word hashes and shingles (runs of consecutive words) as arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

from orderlake.llm.memory import Remembered, kept_by_worker

SHINGLE_WORDS = 5

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(Remembered):
    """Word (as UTF-8) to a 64-bit hash of it, or of what ``normal`` makes of it; 0 if that is empty."""

    def __init__(self, normal: Callable[[bytes], bytes] | None = None):
        super().__init__()
        self.normal = normal

    def __missing__(self, word: bytes) -> int:
        kept = self.normal(word) if self.normal else word
        return self.keep(word, xxh3_64_intdigest(kept) | 1 if kept else 0)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of the words as they are. Hashing a word takes less time than looking it up among many."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) | np.uint64(1)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; fewer words make one run together, none make none."""
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    last = len(hashes) - size + 1
    mixed = hashes[:last].copy()
    for i in range(1, size):
        mixed ^= mixed >> np.uint64(29)
        mixed *= _MULTIPLIER
        mixed += hashes[i : i + last]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed

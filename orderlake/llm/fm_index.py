"""A compressed full-text index over sequences of numbers, searched from the back.

The index keeps the Burrows-Wheeler transform of the text in a wavelet matrix:
one row of bits for each bit of a symbol, with a running count for every 64
bits. Adding a symbol to the front of a pattern takes one step through the
rows, for all patterns at once.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Bits in 64-bit words, and how many are set before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        counts = np.bitwise_count(self.words)
        self.before = (np.cumsum(counts) - counts).astype(np.int64)
        self.zeros = len(bits) - int(bits.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """Finds patterns of up to ``depth`` symbols in a text of symbols from 0 up; 0 separates its parts."""

    def __init__(self, text: np.ndarray, depth: int):
        n, self.depth = len(text), depth
        # Suffixes in the order of their first ``depth`` symbols: ranks of longer and longer starts.
        rank, known = text.astype(np.int64), 1
        while known < depth:
            step = min(known, depth - known)
            later = np.concatenate([rank[step:], np.zeros(step, np.int64)])
            _, rank = np.unique(rank * (int(rank.max()) + 1) + later if n else rank, return_inverse=True)
            known += step
        self.suffixes = np.argsort(rank, kind="stable")
        self.starts = np.flatnonzero(np.diff(rank[self.suffixes], prepend=-1))
        row = text[self.suffixes - 1].astype(np.int64)
        counts = np.bincount(text)
        self.first = np.cumsum(counts) - counts
        self.rows: list[tuple[int, BitRow]] = []
        for shift in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            bits = (row >> shift & 1).astype(np.uint8)
            self.rows.append((shift, BitRow(bits)))
            row = np.concatenate([row[bits == 0], row[bits == 1]])
        symbols = np.arange(len(counts))
        self.bottom = self._down(symbols, np.zeros(len(counts), np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, row in self.rows:
            ones = row.rank(at)
            at = np.where(symbols >> shift & 1, row.zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 of the suffixes that start with each pattern (one a row)."""
        last = patterns[:, -1]
        ends = np.append(self.first[1:], len(self.suffixes))
        low, high = self.first[last], ends[last]
        for column in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, column]
            base = self.first[symbol] - self.bottom[symbol]
            low, high = base + self._down(symbol, low), base + self._down(symbol, high)
        return low, high

    def least(self, values: np.ndarray, low: np.ndarray) -> np.ndarray:
        """For found patterns of full depth, the least of ``values`` (one for each place of the text) where they start."""
        smallest = np.minimum.reduceat(values[self.suffixes], self.starts)
        return smallest[np.searchsorted(self.starts, low, side="right") - 1]

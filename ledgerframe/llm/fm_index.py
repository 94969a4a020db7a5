"""A compressed full-text index over word sequences.

The Burrows-Wheeler transform of the sequences is held as a wavelet tree (in
its matrix form): one packed bit vector per bit of a word number, with running
counts per 64 bits.  Backward search runs for many patterns at once.
"""

from __future__ import annotations

import numpy as np


def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions in order of their first ``depth`` symbols at least, by
    prefix doubling."""
    _, rank = np.unique(text, return_inverse=True)
    step = 1
    while step < depth:
        ahead = np.zeros(len(rank), dtype=np.int64)
        ahead[:-step] = rank[step:] + 1
        _, new = np.unique(rank * (len(rank) + 1) + ahead, return_inverse=True)
        rank, step = new, step * 2
        if rank.max() == len(rank) - 1:
            break
    return np.argsort(rank, kind="stable")


class _Level:
    """One packed bit vector with rank support."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, dtype=bool)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.blocks).astype(np.int32)
        self.before = np.concatenate(([0], np.cumsum(ones)[:-1])).astype(np.int32)
        self.zeros = int(len(bits) - ones.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        block = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & low)


class FmIndex:
    """Counts word sequences of up to ``depth`` words in ``text``, an array of
    word numbers from 1; 0 separates sequences."""

    def __init__(self, text: np.ndarray, depth: int):
        order = _sorted_suffixes(text, depth)
        last = text[order - 1]
        size = int(text.max()) + 1 if len(text) else 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        self.length = len(text)
        self.levels = []
        for bit in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            ones = (last >> bit) & 1 == 1
            self.levels.append((bit, _Level(ones)))
            last = np.concatenate((last[~ones], last[ones]))
        # where each symbol's part of the lowest level begins
        self.begin = np.searchsorted(self._lowest(last), self._lowest(np.arange(size)))

    def _lowest(self, symbols: np.ndarray) -> np.ndarray:
        """Sort key of symbols on the lowest level: their bits in reverse."""
        key = np.zeros(len(symbols), dtype=np.int64)
        for bit, _ in self.levels:
            key |= ((symbols >> bit) & 1) << (len(self.levels) - 1 - bit)
        return key

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more word in front."""
        at = np.concatenate((low, high))
        both = np.concatenate((symbol, symbol))
        for bit, level in self.levels:
            ones = level.ones(at)
            at = np.where((both >> bit) & 1 == 1, level.zeros + ones, at - ones)
        at += (self.first[symbol] - self.begin[symbol])[np.arange(len(at)) % len(symbol)]
        return at[: len(low)], at[len(low) :]

    def repeated(self, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether each ``text[begin:end]`` occurs at least twice."""
        low, high = np.zeros(len(begin), dtype=np.int64), np.full(len(begin), self.length)
        at = end - 1
        live = np.arange(len(begin))
        found = np.ones(len(begin), dtype=bool)
        while len(live):
            low[live], high[live] = self.extend(text[at[live]], low[live], high[live])
            found[live] = high[live] - low[live] >= 2
            at[live] -= 1
            live = live[found[live] & (at[live] >= begin[live])]
        return found

"""Word boundaries and word hashes of whole Arrow string arrays, in NumPy.

A string array is one byte buffer plus offsets.  The helpers here find the
words of every text in that buffer at once, so no Python loop runs per word.
Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_WHITE = b"\t\n\x0b\x0c\r "
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _bytes_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


#: Bytes of words that end only at white space.
NOT_WHITE = ~_bytes_table(_WHITE)
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = _bytes_table(b"0123456789" + _UPPER + _UPPER.lower() + bytes(range(128, 256)))
#: Bytes of words made of letters and everything beyond ASCII.
LETTERS = _bytes_table(_UPPER + _UPPER.lower() + bytes(range(128, 256)))

KEEP_CASE = np.arange(256, dtype=np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, the same in every process."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_VALUES = random_words(256, 1)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and the n + 1 offsets into them."""
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if large else np.int32
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, dtype=np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of about ``limit`` bytes, whole texts each, so that
    working memory follows the longest text and not the batch."""
    if len(texts) == 0:
        return
    _, at = buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield texts.slice(first, last - first)
        first = last


@dataclass
class Words:
    """Words of several texts: word k covers bytes ``start[k]`` to ``end[k]``;
    text i holds words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def hashes(self, fold: np.ndarray = KEEP_CASE, prefix: int | None = None, seed: int = 0) -> np.ndarray:
        """A 64-bit hash per word, or per word's first ``prefix`` bytes."""
        size = self.end - self.start
        if prefix is not None:
            size = np.minimum(size, prefix)
        if len(size) == 0:
            return np.zeros(0, dtype=np.uint64)
        begin = np.concatenate(([0], np.cumsum(size)[:-1]))
        inside = np.arange(int(size.sum())) - np.repeat(begin, size)
        values = _BYTE_VALUES[fold[self.data[np.repeat(self.start, size) + inside]]]
        with np.errstate(over="ignore"):
            total = np.add.reduceat(values * (random_words(int(size.max()), 2) | np.uint64(1))[inside], begin)
            return mix(total + size.astype(np.uint64) + np.uint64(seed))


def words(texts: pa.Array, member: np.ndarray, longest: int | None = None) -> Words:
    """Maximal runs of ``member`` bytes of every text; with ``longest``, runs
    beyond that many bytes are cut into parts of that size."""
    data, offsets = buffers(texts)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = member[data]
    change = np.diff(inside)
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # a word never runs from one text into the next
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate((start, cuts))), np.sort(np.concatenate((end, cuts)))
    if longest is not None and len(start) and int((end - start).max()) > longest:
        parts = -(-(end - start) // longest)
        nth = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(start, parts) + nth * longest
        end = np.minimum(start + longest, np.repeat(end, parts))
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)

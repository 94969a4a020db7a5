"""Finds stretches of words that repeat themselves many times over, as broken
crawls and generators produce them, and collapses each to its first period.

A run of period q is a stretch in which words q apart are equal, as long as
that holds.  Runs of at least ``TIMES`` periods and ``LEAST`` words count.

Seed and extend.  Such a run overlaps its own copy q words further on by a
guaranteed number of words.  For periods from b to 2b - 1 the least overlap is
the seed length: every run then starts with a seed whose next occurrence in the
document lies exactly one period away.  So neighbouring occurrences of a seed
are all the pairs that are needed, n at most for each b, however often it
occurs.  A pair is extended in both directions along its lag, unless the
furthest position covered for that lag lies beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.text_arrays import NOT_WHITE, Words, mix, slices, words

TIMES = 4
LEAST = 6

_BASE = 0x9E3779B97F4A7C15
_STRUCT = "n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


class SeedHashes:
    """Hashes of any number of consecutive words, each in constant time."""

    def __init__(self, ids: np.ndarray):
        n = len(ids)
        self.back = np.full(n + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        power = np.full(n + 1, _BASE, dtype=np.uint64)
        self.back[0] = power[0] = 1
        self.back, power = np.multiply.accumulate(self.back), np.multiply.accumulate(power)
        self.sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(ids * power[:n], dtype=np.uint64)))

    def at(self, start: np.ndarray, size: int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.back[start])


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements are equal."""
    at, step = 0, 64
    while at < len(left):
        differ = np.flatnonzero(left[at : at + step] != right[at : at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return len(left)


def find_runs(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period.

    ``ids`` numbers the words of several documents; document i holds those from
    ``first[i]`` to ``first[i + 1]``, and no run leaves its document.
    """
    begin, end = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    hashes = SeedHashes(ids)
    found = []
    places = np.arange(len(ids))
    b = 1
    while len(places):
        size = max(LEAST - b, (TIMES - 1) * b)
        places = places[places + size <= end[places]]
        keys = mix(hashes.at(places, size) + end[places].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        again = keys[order][1:] == keys[order][:-1]
        here, there = places[order][:-1][again], places[order][1:][again]
        near = (there - here >= b) & (there - here < 2 * b)
        seeds = np.stack((here[near], (there - here)[near]), axis=1)
        seeds = seeds[np.argsort(seeds[:, 0])]
        # a seed right after one of the same lag lies on the same extension
        follows = (np.diff(seeds, axis=0) == (1, 0)).all(axis=1)
        covered: dict[int, int] = {}
        for at, lag in seeds[np.append(True, ~follows)[: len(seeds)]].tolist():
            if at < covered.get(lag, 0):
                continue
            low, high = int(begin[at]), int(end[at])
            start = at - _matching(ids[low:at][::-1], ids[low + lag : at + lag][::-1])
            covered[lag] = stop = at + _matching(ids[at : high - lag], ids[at + lag : high])
            if stop - start + lag >= max(LEAST, TIMES * lag):
                found.append((start, stop - start + lag, lag))
        # longer seeds repeat only where shorter ones do
        places = np.union1d(here, there)
        b *= 2
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 3)


def join_words(w: Words, keep: np.ndarray) -> pa.Array:
    """Every text's kept words, joined by single blanks."""
    kept = np.concatenate(([0], np.cumsum(keep)))[w.first]
    start, size = w.start[keep], (w.end - w.start)[keep] + 1
    ends = np.cumsum(size)
    data = np.append(w.data, np.uint8(0))[np.arange(int(size.sum())) + np.repeat(start - ends + size, size)]
    data[ends - 1] = 32
    last = ends[kept[1:][np.diff(kept) > 0] - 1] - 1
    offsets = np.concatenate(([0], ends))[kept] - np.concatenate(([0], np.cumsum(np.diff(kept) > 0)))
    return pa.Array.from_buffers(pa.large_string(), len(kept) - 1, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.delete(data, last))]).cast(pa.string())


def _collapse(texts: pa.Array) -> pa.Array:
    w = words(texts, NOT_WHITE)
    runs = find_runs(w.hashes(), w.first)
    start, length, period = runs.T
    doc = np.searchsorted(w.first, start, side="right") - 1
    open_runs = np.zeros(len(w.start) + 1, dtype=np.int64)
    np.add.at(open_runs, start + period, 1)
    np.add.at(open_runs, start + length, -1)
    keep = np.cumsum(open_runs)[:-1] == 0
    rows = pa.StructArray.from_arrays([pa.array(start - w.first[doc]), pa.array(length), pa.array(period)],
                                      names=["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32()), rows)
    return pa.StructArray.from_arrays([pa.array(np.diff(w.first)), lists, join_words(w, keep)],
                                      names=["n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """``docs`` with one more column: a struct of ``n_words``, ``runs`` (start and
    length in words, and period; by start, then period) and ``text``, the words
    left when every run keeps its first period only, joined by single blanks.

    Words end at ASCII white space and compare exactly.  Null, empty and blank
    texts have no words, no runs and an empty ``text``.  An input column named
    like ``into`` is replaced; all other columns and all rows are kept.
    """
    @F.arrow_udf(_STRUCT)
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [_collapse(part) for part in slices(batch)]
            yield pa.concat_arrays(done) if done else _collapse(batch)

    return docs.withColumn(into, collapse(F.col(text)))

"""Removes word passages that occur more than once in a corpus.

Every window of ``window`` words is assigned to an anchor, the word run of
half that length inside it with the smallest hash, so equal windows have equal
anchors wherever they stand.  Only anchors that occur twice are followed up.
Neighbouring windows with one anchor form a segment; segments are dealt out by
anchor, each task builds compressed full-text indexes over its segments and
asks them by backward search which windows occur again.  Equal segments are
one entry with a count, so passages that many documents share stay small.

An anchor with very many different segments would fill a task.  The windows of
its segments are counted by content instead, with map-side sums, so that a
notice in every document costs a task one row per content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.columns import unused
from ledgerframe.llm.fm_index import FmIndex
from ledgerframe.llm.skew import join_counted, keep_counted
from ledgerframe.llm.text_arrays import NOT_WHITE, mix, random_words, slices, words
from ledgerframe.session import scratch_path

WINDOW = 50
INDEX_WORDS = 150_000
MANY_SEGMENTS = 20_000

_BASE = int(random_words(1, 11)[0]) | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


class Sequences:
    """Hashes of any run of words of several texts, in constant time each."""

    def __init__(self, h: np.ndarray):
        self.total = np.concatenate(([np.uint64(0)], np.cumsum(h * _powers(_BASE, len(h))[:-1])))
        self.back = _powers(_INVERSE, len(h))

    def run(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[begin]) * self.back[begin])


def segments(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """(text, start, n, anchor, segment) of every run of windows with one
    anchor: ``n`` windows, the first at word ``start`` of the text.  A run ends
    where the anchor moves on, even to an equal one, so a window that repeats
    itself a few words later lies in two runs."""
    w = words(texts, NOT_WHITE)
    count, gram = np.diff(w.first), window // 2
    if not len(count) or count.max() < window:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    sequences = Sequences(w.hashes())
    at = np.arange(len(w.start) - gram + 1)
    low, width, span = sequences.run(at, at + gram), 1, window - gram + 1
    while width < span:
        step = min(width, span - width)
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    n = np.maximum(count - window + 1, 0)
    text = np.repeat(np.arange(len(count)), n)
    start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    begin = w.first[text] + start
    anchor, place = low[begin], at[begin]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1])
    run = np.flatnonzero(new)
    n = np.diff(np.concatenate((run, [len(text)])))
    segment = sequences.run(begin[run], begin[run] + n + window - 1)
    return text[run], start[run], n, anchor[run].view(np.int64), segment.view(np.int64)


def _segment_rows(docs: DataFrame, window: int, full: bool) -> DataFrame:
    """Segments of all documents as rows; only their anchors unless ``full``."""
    schema = "row long, start long, n long, anchor long, segment long" if full else "anchor long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for part in slices(b.column(1)):
                text, start, n, anchor, segment = segments(part, window)
                columns = [anchor]
                if full:
                    columns = [b.column(0).to_numpy()[at + text], start, n, anchor, segment]
                at += len(part)
                yield pa.record_batch([pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")])

    return docs.select("row", "text").mapInArrow(find, schema)


def _cut_out(asked: DataFrame, window: int) -> DataFrame:
    """Asked segments (text, wanted: start, n, anchor, segment, copies, many)
    with their words, placed by anchor.  Segments of crowded anchors leave as
    single windows without words, placed by a hash of their content."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, wanted in zip(b.column(0), b.column(1).to_pylist()):
                line = text.as_py().encode()
                own = words(pa.array([line]), NOT_WHITE)
                if any(s["many"] for s in wanted):
                    begin = np.arange(len(own.start) - window + 1)
                    content = Sequences(own.hashes()).run(begin, begin + window).view(np.int64)
                for s in wanted:
                    first, n, copies = s["start"], s["n"], min(s["copies"], 2)
                    if s["many"]:
                        out += [(content[first + k], s["segment"], k, 1, copies, None) for k in range(n)]
                    else:
                        piece = line[own.start[first] : own.end[first + n + window - 2]]
                        out.append((s["anchor"], s["segment"], 0, n, copies, piece))
            columns = list(zip(*out)) if out else [[]] * 6
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.binary()])],
                                  names=["place", "segment", "offset", "n", "copies", "words"])

    return asked.mapInArrow(cut, "place long, segment long, offset long, n long, copies long, words binary")


def _count_windows(windows: DataFrame, window: int, path: str) -> DataFrame:
    """(segment, from, to): word ranges of the single ``windows`` whose content
    occurs at least twice.  The counts are written to ``path``."""
    counts = windows.groupBy("place").agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"))
    counts.where("copies > 1").select("place", "rows").write.parquet(path)
    again = join_counted(windows.select("place", "segment", "offset"), windows.sparkSession.read.parquet(path), "place", "rows")
    return again.select("segment", F.col("offset").alias("from"), (F.col("offset") + window).alias("to"))


def repeated_windows(pieces: pa.Array, n: np.ndarray, copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For every piece, which of its ``n`` windows occur at least twice among
    all pieces; a piece with ``copies`` of 2 counts twice.

    One search asks for a whole run of windows; a run that does not occur
    again is halved until single windows are left."""
    w = words(pieces, NOT_WHITE)
    number = pd.factorize(w.hashes())[0] + 1
    size = np.diff(w.first)
    begin = np.cumsum(size + 1) - size - 1
    text = np.zeros(int((size + 1).sum()), dtype=np.int64)
    at = np.repeat(begin - w.first[:-1], size) + np.arange(len(number))
    text[at] = number
    twice = np.repeat(copies > 1, size + 1)
    index = FmIndex(np.concatenate((text, text[twice])), int(size.max()))
    first = np.cumsum(n) - n
    marks = np.zeros(int(n.sum()), dtype=bool)
    piece, low, high = np.arange(len(n)), np.zeros(len(n), dtype=np.int64), n.copy()
    while len(piece):
        found = index.repeated(text, begin[piece] + low, begin[piece] + high + window - 1)
        runs = high[found] - low[found]
        marks[np.repeat(first[piece[found]] + low[found], runs) + np.arange(int(runs.sum()))
              - np.repeat(np.cumsum(runs) - runs, runs)] = True
        left = ~found & (high - low > 1)
        piece, low, high = piece[left], low[left], high[left]
        middle = (low + high) // 2
        piece, low, high = np.tile(piece, 2), np.concatenate((low, middle)), np.concatenate((middle, high))
    return np.split(marks, first[1:])


def _search(pieces: DataFrame, window: int) -> DataFrame:
    """(segment, from, to): word ranges of segments covered by repeated windows.
    Rows arrive grouped by place; an index holds whole groups."""
    def answer(rows: pd.DataFrame) -> pa.RecordBatch:
        marks = repeated_windows(pa.array(rows["words"], type=pa.binary()), rows["n"].to_numpy(),
                                 rows["copies"].to_numpy(), window)
        out = []
        for segment, mark in zip(rows["segment"], marks):
            change = np.flatnonzero(np.diff(np.concatenate(([False], mark, [False]))))
            out += [(segment, a, b + window - 1) for a, b in zip(change[::2], change[1::2])]
        columns = list(zip(*out)) if out else [[]] * 3
        return pa.record_batch([pa.array(c, type=pa.int64()) for c in columns], names=["segment", "from", "to"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            rows = b.to_pandas()
            place = rows["place"].to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1, [len(place)]))
            weight = np.concatenate(([0], np.cumsum(rows["n"].to_numpy() + window)))
            last = held[-1]["place"].iloc[-1] if held else None
            done = 0
            for k in bounds[:-1]:
                if place[k] != last and size + weight[k] - weight[done] >= INDEX_WORDS:
                    yield answer(pd.concat([*held, rows.iloc[done:k]]))
                    held, size, done = [], 0, k
                last = place[k]
            held.append(rows.iloc[done:])
            size += weight[-1] - weight[done]
        if held and sum(map(len, held)):
            yield answer(pd.concat(held))

    return pieces.repartition("place").sortWithinPartitions("place").mapInArrow(
        search, "segment long, from long, to long")


def _without(text: Column, cuts: Column) -> Column:
    """(text, n_words, n_removed): each text without the word ranges in ``cuts``."""
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, cuts in batches:
            out, at = [], 0
            for part in slices(texts):
                w = words(part, NOT_WHITE)
                for i in range(len(part)):
                    line, ranges, n = part[i].as_py(), cuts[at + i].as_py(), int(w.first[i + 1] - w.first[i])
                    if ranges:
                        gone = np.zeros(n + 1, dtype=np.int8)
                        for r in ranges:
                            gone[r["from"] : r["to"]] = 1
                        change = np.flatnonzero(np.diff(np.concatenate(([0], gone))))
                        raw = line.encode()
                        start = np.append(w.start[w.first[i] : w.first[i + 1]] - w.offsets[i], len(raw))
                        keep = np.concatenate(([0], start[change], [len(raw)]))
                        line = b"".join(raw[a:b] for a, b in zip(keep[::2], keep[1::2])).decode()
                        out.append({"text": line, "n_words": n, "n_removed": int(gone.sum())})
                    else:
                        out.append({"text": line, "n_words": n, "n_removed": 0})
                at += len(part)
            yield pa.array(out, type=kind)

    return remove(text, cuts)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                             into: str = "passages", many_segments: int = MANY_SEGMENTS) -> DataFrame:
    """``docs`` with one more column, a struct of ``text`` (the document
    without repeated passages), ``n_words`` and ``n_removed``.

    A word goes if any window of ``window`` consecutive words that covers it
    also starts anywhere else in the table, the same document included; every
    occurrence goes, and windows are judged on the input.  Words are split at
    white space and compared unchanged.  White space around kept words stays.
    Texts shorter than a window, empty and null ones are returned unchanged.
    Repeated rows are copies of each other, so they lose what a window covers.
    An input column named like ``into`` is replaced.  Anchors with more than
    ``many_segments`` different segments have their windows counted one by one;
    the result is the same for any number.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "passages")
    source = docs.select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    _segment_rows(source, window, False).groupBy("anchor").count().where("count > 1").write.parquet(f"{path}/anchors")
    met = spark.read.parquet(f"{path}/anchors")
    keep_counted(_segment_rows(source, window, True), met, "anchor", "count").write.parquet(f"{path}/segments")
    found = spark.read.parquet(f"{path}/segments")

    kinds = found.groupBy("segment").agg(F.count("*").alias("copies"),
                                         F.min(F.struct("row", "start", "n", "anchor")).alias("at"))
    kinds.select("segment", "copies", "at.*").write.parquet(f"{path}/kinds")
    kinds = spark.read.parquet(f"{path}/kinds")
    # at most one anchor for every ``many_segments`` segments
    crowded = kinds.groupBy("anchor").count().where(F.col("count") > many_segments).select("anchor", F.lit(True).alias("many"))
    wanted = kinds.join(F.broadcast(crowded), "anchor", "left").groupBy("row").agg(
        F.collect_list(F.struct("start", "n", "anchor", "segment", "copies", "many")).alias("wanted"))
    _cut_out(source.join(wanted, "row").select("text", "wanted"), window).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    ranges = _search(pieces.where("words IS NOT NULL"), window).unionByName(
        _count_windows(pieces.where("words IS NULL"), window, f"{path}/windows"))
    ranges.groupBy("segment").agg(F.collect_list(F.struct("from", "to")).alias("covered")).write.parquet(f"{path}/covered")
    covered = spark.read.parquet(f"{path}/covered").join(kinds.select("segment", "copies"), "segment")

    cuts = join_counted(found.select("segment", "row", "start"), covered, "segment", "copies")
    shifted = F.transform("covered", lambda c: F.struct((c["from"] + F.col("start")).alias("from"),
                                                        (c["to"] + F.col("start")).alias("to")))
    row, gone = unused(docs, "row"), unused(docs, "gone")
    cuts = cuts.select(F.col("row").alias(row), shifted.alias("c")).groupBy(row).agg(F.flatten(F.collect_list("c")).alias(gone))
    return (docs.withColumn(row, F.xxhash64(key, text)).join(cuts, row, "left")
            .withColumn(into, _without(F.col(text), F.col(gone))).select(*[c for c in docs.columns if c != into], into))

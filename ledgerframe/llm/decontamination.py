"""Finds passages of benchmark items in documents.

Items and documents are reduced to lower-case words.  Every window of
``window`` consecutive item words is a pattern (an item with fewer words is
one pattern), and a single Aho-Corasick automaton over all patterns reads
each document once.  The automaton's alphabet is the items' vocabulary: a
word is one symbol, so the automaton stays small and matches start and end at
word boundaries; symbol positions lead back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.columns import unused
from ledgerframe.llm.text_arrays import ALPHANUMERIC, LOWER
from ledgerframe.llm.workers import built_once
from ledgerframe.session import cut_lineage

WINDOW = 10
BLOCK_BYTES = 8_000_000

_WORDS = bytes(int(LOWER[b]) if ALPHANUMERIC[b] else 32 for b in range(256))
_OTHER = "\x00"

SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def normal_words(text: str | None) -> list[bytes]:
    """Lower-case words of digits, letters and characters beyond ASCII."""
    return (text or "").encode().translate(_WORDS).split()


def _symbol(k: int) -> str:
    """The k-th usable character; surrogates are left out."""
    return chr(k + 1 if k + 1 < 0xD800 else k + 0x801)


class ItemMatcher:
    """The automaton over one block of items."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int, shortest: int = 1):
        self.symbol: dict[bytes, str] = {}
        patterns: dict[str, set[str]] = {}
        for item, text in items:
            found = normal_words(text)
            if len(found) < shortest:
                continue
            line = "".join([self.symbol.setdefault(w, _symbol(len(self.symbol))) for w in found])
            for k in range(max(1, len(line) - window + 1) if line else 0):
                patterns.setdefault(line[k : k + window], set()).update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton()
        for line, ids in patterns.items():
            self.automaton.add_word(line, (len(line), tuple(ids)))
        if patterns:
            self.automaton.make_automaton()
        self.empty = not patterns

    def scan(self, found: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Runs of covered words as [first, last + 1], and the items met."""
        runs: list[list[int]] = []
        items: set[str] = set()
        if self.empty or not found:
            return runs, items
        get = self.symbol.get
        for last, (size, ids) in self.automaton.iter("".join([get(w, _OTHER) for w in found])):
            items.update(ids)
            begin, end = last - size + 1, last + 1
            while runs and runs[-1][1] >= begin:
                old = runs.pop()
                begin, end = min(begin, old[0]), max(end, old[1])
            runs.append([begin, end])
        return runs, items


def _spans(text: str, runs: list[list[int]]) -> list[dict[str, int]]:
    """Character offsets in the original text of runs of words."""
    starts, ends, inside = [], [], False
    for k, b in enumerate(text):
        member = ord(b) > 127 or bool(ALPHANUMERIC[ord(b)])
        if member and not inside:
            starts.append(k)
        elif inside and not member:
            ends.append(k)
        inside = member
    if inside:
        ends.append(len(text))
    return [{"start": starts[a], "end": ends[b - 1]} for a, b in runs]


def _scan_column(text: Column, items: Broadcast, window: int, shortest: int) -> Column:
    @F.arrow_udf(SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = built_once(items, f"item matcher {window} {shortest}", lambda block: ItemMatcher(block, window, shortest))
        for batch in batches:
            rows = []
            for value in batch:
                line = value.as_py()
                found = normal_words(line)
                runs, ids = matcher.scan(found)
                rows.append({"n_words": len(found), "n_hit": sum(b - a for a, b in runs),
                             "items": sorted(ids), "spans": _spans(line, runs) if runs else []})
            yield pa.array(rows, type=_TYPE)

    return scan(text)


def _merged(old: Column, new: Column) -> Column:
    """Two scans of one text as one: spans united, items joined.  Hit words
    are counted again from the united spans by the caller."""
    spans = F.array_sort(F.concat(old["spans"], new["spans"]))
    united = F.aggregate(
        spans, F.slice(spans, 1, 0),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
                               F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                                   F.element_at(done, -1)["start"].alias("start"),
                                   F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return F.struct(old["n_words"].alias("n_words"), old["n_hit"].alias("n_hit"),
                    F.array_sort(F.array_union(old["items"], new["items"])).alias("items"), united.alias("spans"))


def _hit_words(text: Column, hits: Column) -> Column:
    """Words inside the spans; spans start and end at word boundaries."""
    inside = F.transform(hits["spans"], lambda s: F.size(F.filter(
        F.split(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")),
                r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda w: w != "")))
    return hits.withField("n_hit", F.aggregate(inside, F.lit(0).cast("long"), lambda a, b: a + b))


def mark_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                       into: str = "contamination", shortest: int = 1) -> DataFrame:
    """``docs`` with one more column: a struct of ``n_words``, ``n_hit`` (words
    inside an occurrence of any window), ``items`` (sorted ids, as strings, of
    the items with an occurring window) and ``spans`` (character ranges of the
    hits in the original text).

    Items travel to the executors in blocks of about ``block_bytes``; each
    block is one pass over the documents, and lineage is cut between passes,
    so a benchmark of any size needs the memory of one block.

    Null and empty texts have no words and no hits.  Null or wordless items
    match nothing, nor do items of fewer than ``shortest`` words; an item without an id marks words but is not listed.
    Repeated item rows count once.  An input column named like ``into`` is
    replaced; all other columns and all rows are kept.
    """
    chosen = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    chosen = chosen.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    found = docs
    for k in range(blocks):
        block = [(r["id"], r["text"]) for r in chosen.where(F.col("block") == k).select("id", "text").collect()]
        scanned = _scan_column(F.col(text), docs.sparkSession.sparkContext.broadcast(block), window, shortest)
        if k == 0:
            found = found.withColumn(into, scanned)
        else:
            more = unused(found, "more")
            found = cut_lineage(found).withColumn(more, scanned)
            found = found.withColumn(into, _merged(F.col(into), F.col(more))).drop(more)
            found = found.withColumn(into, _hit_words(F.col(text), F.col(into)))
    return found

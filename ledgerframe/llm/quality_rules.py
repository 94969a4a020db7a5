"""Quality filtering: plain rules on every text, then the odds that it was drawn
from trusted text.

The second test compares two multinomials over hashed n-grams, single tokens and
neighbouring pairs: one counted over trusted documents, the other over the whole
corpus.  A document's score is its log-likelihood ratio per n-gram.  Weights are
whole numbers, so a score is an exact sum and a document's verdict never depends
on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.text_arrays import ALPHANUMERIC, LOWER, NOT_WHITE, Words, buffers, mix, slices, words

BUCKETS = 1 << 16
#: Weights are in thousandths of a natural logarithm.
SCALE = 1000
#: Uses, seen and expected alike, that every n-gram is given, so that rare ones say little.
PRIOR = 10
#: The least score of a kept document.
LEAST_SCORE = -0.25
#: Words that count as repeated lie in a window of so many words that occurs again.
WINDOW = 8

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$*%&|<>", dtype=np.uint8))
_SIGNS = NOT_WHITE & ~ALPHANUMERIC
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_grams", "log_odds"]


def hashed_ngrams(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every token and of every pair of neighbours, and the document it
    is from.  Tokens are runs of letters and digits and runs of other signs."""
    runs = [words(texts, member) for member in (ALPHANUMERIC, _SIGNS)]
    order = np.argsort(np.concatenate([w.start for w in runs]), kind="stable")
    ids = np.concatenate([w.hashes(LOWER) for w in runs])[order]
    doc = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(w.first)) for w in runs])[order]
    inside = doc[1:] == doc[:-1]
    pairs = mix(ids[:-1] * np.uint64(3) + ids[1:])[inside]
    return (np.concatenate((ids, pairs)) % np.uint64(buckets)).astype(np.int64), np.concatenate((doc, doc[1:][inside]))


def train(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
          buckets: int = BUCKETS) -> np.ndarray:
    """Weight of every bucket: the log of its share among n-grams of ``trusted``
    documents, given by key, over its share in all of ``docs``.

    Every document counts.  Tasks add up their buckets before anything is
    shuffled, and one row per bucket comes to the driver.  Null texts count
    nothing; without trusted documents all weights are zero.
    """
    good = trusted.select(F.col(key).alias("key")).distinct().withColumn("good", F.lit(True))
    # trusted keys grow with the corpus, so they are never broadcast
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(good.hint("merge"), "key", "left").select(
        "text", F.coalesce("good", F.lit(False)).alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, buckets), dtype=np.int64)
        for batch in batches:
            at = 0
            for part in slices(batch.column(0)):
                grams, doc = hashed_ngrams(part, buckets)
                good = batch.column(1).slice(at, len(part)).to_numpy(zero_copy_only=False)[doc]
                at += len(part)
                seen += np.stack((np.bincount(grams, minlength=buckets), np.bincount(grams[good], minlength=buckets)))
        used = np.flatnonzero(seen[0])
        yield pa.record_batch([pa.array(used), *map(pa.array, seen[:, used])], names=["bucket", "n", "n_good"])

    got = rows.mapInArrow(count, "bucket long, n long, n_good long").groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("n_good").alias("n_good")).toArrow()
    seen = np.zeros((2, buckets))
    seen[:, got["bucket"].to_numpy()] = got["n"].to_numpy(), got["n_good"].to_numpy()
    expected = seen[0] * (seen[1].sum() / max(1, seen[0].sum()))
    return np.round(SCALE * np.log((seen[1] + PRIOR) / (expected + PRIOR))).astype(np.int32)


def _lines(w: Words) -> Words:
    """The lines of the texts of ``w`` that hold a word."""
    stops = np.union1d(np.flatnonzero(w.data == 10), w.offsets[1:] - 1)
    stops = stops[stops >= 0]
    end = stops + (w.data[stops] != 10) if len(stops) else stops
    start = np.concatenate(([0], stops + 1))[: len(end)]
    full = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[full], end[full]
    return Words(w.data, start, end, np.searchsorted(start, w.offsets), w.offsets)


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros((2, len(keys)), dtype=bool)
    later[order[1:]] = equal
    shared[order[1:]] = equal
    shared[order[:-1]] |= equal
    return later, shared


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[first])


def measure(texts: pa.Array, weights: np.ndarray) -> pa.StructArray:
    data, _ = buffers(texts)
    w = words(texts, NOT_WHITE)
    doc = np.repeat(np.arange(len(texts)), np.diff(w.first)).astype(np.uint64)
    ids = w.hashes()
    # windows of one document, mixed word by word so that their order counts
    at = np.flatnonzero(doc[: max(0, len(ids) - WINDOW + 1)] == doc[WINDOW - 1 :])
    windows = doc[at]
    for k in range(WINDOW):
        windows = mix(windows * np.uint64(3) + ids[at + k])
    shared = at[_again(windows)[1]]
    cover = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(cover, shared, 1)
    np.add.at(cover, shared + WINDOW, -1)
    lines = _lines(w)
    line_doc = np.repeat(np.arange(len(texts)), np.diff(lines.first)).astype(np.uint64)
    grams, source = hashed_ngrams(texts, len(weights))
    columns = [
        np.diff(w.first), _per_text(NOT_WHITE[data] & ((data & 0xC0) != 0x80), w.offsets), _per_text(_SYMBOLS[data], w.offsets),
        _per_text(_again(mix(lines.hashes() + line_doc))[0], lines.first), _per_text(np.cumsum(cover)[:-1] > 0, w.first),
        np.bincount(source, minlength=len(texts)),
        np.bincount(source, weights[grams], minlength=len(texts)).astype(np.int64)]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=MEASURES)


def judge_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", least_score: float = LEAST_SCORE,
                  into: str = "quality") -> DataFrame:
    """``docs`` with one more column, a struct of

    - ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of
      #$*%&|<>), ``n_dup_lines`` (lines with a word that equal an earlier line) and
      ``n_repeat_words`` (words in windows of eight words found again in the text),
    - ``base_failed``: under 20 words, or over 30 % of them repeated,
    - ``score``: the log-likelihood ratio per n-gram, 0 without any,
    - ``kept``: passed the rules with a score of at least ``least_score``.

    Words end at ASCII white space.  Null texts have no words.  An input column
    named like ``into`` is replaced; all other columns and all rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [measure(part, shared.value) for part in slices(batch)]
            yield pa.concat_arrays(done) if done else measure(batch, shared.value)

    return docs.withColumn(into, measured(F.col(text))).withColumn(into, _verdict(F.col(into), least_score))


def _verdict(found: Column, least_score: float) -> Column:
    failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
    enough = found["log_odds"] >= found["n_grams"] * round(SCALE * least_score)
    score = F.when(found["n_grams"] > 0, found["log_odds"] / found["n_grams"] / SCALE).otherwise(0.0)
    return F.struct(*(found[name].alias(name) for name in MEASURES[:5]), failed.alias("base_failed"),
                    score.alias("score"), (~failed & enough).alias("kept"))

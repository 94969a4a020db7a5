"""Toxicity scores from FTRL-proximal logistic regression on hashed words.

A text's features are the hashes of its distinct words, word pairs, skip
pairs (one word left out) and word stems of four and five bytes.  Training
keeps a learning rate per coordinate; the L1 term holds most weights at zero,
so the weights that travel to the executors are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.text_arrays import LETTERS, LOWER, mix, slices, words
from ledgerframe.llm.workers import built_once

BITS = 20
BIAS = 0
#: States travel as packed stretches of so many coordinates.
_PIECE = 1 << 16
_PACKED = "at long, z binary, n binary"


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner.  ``rows`` bounds the labelled texts used;
    each of ``shards`` parts is learned on its own and the states are averaged
    after every round.  ``positive`` weighs label 1."""

    rows: int = 24_000
    shards: int = 8
    rounds: int = 2
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 1.0
    positive: float = 4.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(slot, first): hashed features of every text, repeats included; text i
    has ``slot[first[i]:first[i + 1]]``.  Slot 0 is left for the bias."""
    w = words(texts, LETTERS)
    full = w.hashes(LOWER)
    text = np.repeat(np.arange(len(texts)), np.diff(w.first))
    one, two = text[1:] == text[:-1], text[2:] == text[:-2]
    spin = np.uint64(0x9E3779B97F4A7C15)
    parts = [
        (full, text),
        (mix(full[:-1] * spin + full[1:])[one], text[1:][one]),
        (mix(full[:-2] * spin + full[2:] + np.uint64(1))[two], text[2:][two]),
        (w.hashes(LOWER, prefix=4, seed=4), text),
        (w.hashes(LOWER, prefix=5, seed=5), text),
    ]
    slot = np.concatenate([p[0] for p in parts]) >> np.uint64(64 - BITS)
    text = np.concatenate([p[1] for p in parts])
    order = np.argsort(text, kind="stable")
    return np.maximum(slot[order].astype(np.int64), 1), np.searchsorted(text[order], np.arange(len(texts) + 1))


def weights_of(z: np.ndarray, n: np.ndarray, s: Ftrl) -> np.ndarray:
    """Closed-form weights of a learner state; coordinates within L1 are 0."""
    return np.where(np.abs(z) <= s.l1, 0.0, -(z - np.sign(z) * s.l1) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))


def learn(z: np.ndarray, n: np.ndarray, texts: pa.Array, labels: np.ndarray, s: Ftrl) -> None:
    """One pass over the texts, changing the state in place."""
    at = 0
    for part in slices(texts):
        slot, first = features(part)
        for i in range(len(part)):
            own = np.unique(slot[first[i] : first[i + 1]])
            own = np.concatenate(([BIAS], own))
            w = weights_of(z[own], n[own], s)
            p = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35)))
            y = labels[at + i]
            g = (p - y) * (s.positive if y else 1.0)
            z[own] += g - (np.sqrt(n[own] + g * g) - np.sqrt(n[own])) / s.alpha * w
            n[own] += g * g
        at += len(part)


def _mean_state(parts: pa.Table) -> pa.Table:
    """The mean of one stretch of the shards' states."""
    mean = [np.mean([np.frombuffer(v, dtype=np.float32) for v in parts[c].to_pylist()], axis=0) for c in ("z", "n")]
    return pa.table({"at": parts["at"][:1], "z": [mean[0].tobytes()], "n": [mean[1].tobytes()]})


def train(labelled: DataFrame, settings: Ftrl = Ftrl()) -> pd.DataFrame:
    """Non-zero weights (slot, weight) learned from rows (text, label).

    Rows are dealt to the shards in turn, so copies of one text spread over
    all of them.  The state that comes back has at most 2 ** BITS coordinates,
    however many rows there are.  No labelled row gives no weight.
    """
    s = settings
    sc = labelled.sparkSession.sparkContext
    dealt = labelled.select("text", F.col("label").cast("double").alias("label")).repartition(s.shards)
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for _ in range(s.rounds):
        used = np.flatnonzero(n).astype(np.int64)
        state = sc.broadcast((used, z[used], n[used]))

        def shard(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            slot, zs, ns = state.value
            z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
            z[slot], n[slot] = zs, ns
            seen = 0
            for b in batches:
                learn(z, n, b.column(0), b.column(1).to_numpy(zero_copy_only=False), s)
                seen += b.num_rows
            for at in range(0, len(z) if seen else 0, _PIECE):
                packed = [pa.array([v[at : at + _PIECE].astype(np.float32).tobytes()]) for v in (z, n)]
                yield pa.record_batch([pa.array([at]), *packed], names=["at", "z", "n"])

        got = dealt.mapInArrow(shard, _PACKED).groupBy("at").applyInArrow(_mean_state, _PACKED).toArrow()
        state.unpersist()
        z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        for row in got.to_pylist():
            for whole, part in ((z, row["z"]), (n, row["n"])):
                whole[row["at"] : row["at"] + _PIECE] = np.frombuffer(part, dtype=np.float32)
    w = weights_of(z, n, s)
    used = np.flatnonzero(w)
    return pd.DataFrame({"slot": used, "weight": w[used]})


def score_texts(texts: pa.Array, dense: np.ndarray) -> np.ndarray:
    """Probability of label 1 per text; each distinct feature counts once."""
    out = np.empty(len(texts))
    at = 0
    for part in slices(texts):
        slot, first = features(part)
        text = np.repeat(np.arange(len(part)), np.diff(first))
        known = dense[slot] != 0
        pairs = np.unique((text[known] << BITS) | slot[known])
        total = np.bincount(pairs >> BITS, dense[pairs & ((1 << BITS) - 1)], minlength=len(part)) + dense[BIAS]
        out[at : at + len(part)] = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
        at += len(part)
    return out


def _dense(weights: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    out = np.zeros(1 << BITS)
    out[weights[0]] = weights[1]
    return out


def toxicity_score(text: Column, weights: pd.DataFrame, df: DataFrame) -> Column:
    """A column with the score (0 to 1) of every text of ``df``.  Null and
    wordless texts get the score of the bias alone; without any weight, as
    after training on no rows, every score is 0."""
    if weights.empty:
        return F.lit(0.0)
    shared = df.sparkSession.sparkContext.broadcast((weights["slot"].to_numpy(), weights["weight"].to_numpy()))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = built_once(shared, "toxicity weights", _dense)
        for texts in batches:
            yield pa.array(score_texts(texts, dense))

    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, label: str = "toxic",
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, label) of about ``rows`` labelled documents, chosen by a hash of
    their key.  A key labelled twice counts as 1 if either label is 1; null
    keys, labels and texts are left out."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).alias("label"))
    total = known.count()
    part = min(1.0, rows / max(1, total))
    chosen = known.where(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1_000_000)) < int(part * 1_000_000))
    chosen = chosen.groupBy("key").agg(F.max("label").alias("label"))
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "key").select("text", "label"))

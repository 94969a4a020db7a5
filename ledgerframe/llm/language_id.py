"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability per piece of a fixed public vocabulary.  The
likelihood of a word is the sum over every way to cut it into pieces, found by
the forward algorithm; a text's score is the sum over its words.  Piece
probabilities are learned by expectation maximisation: forward and backward
sums share each word's count among the pieces of all its segmentations.

Words are handled in groups of equal length, as byte matrices, so every step
of the recurrence is one NumPy operation over many words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.text_arrays import LETTERS, LOWER, Words, random_words, slices, words
from ledgerframe.llm.workers import built_once

LONGEST_PIECE = 8
LONGEST_WORD = 40
ROWS_PER_LANGUAGE = 1_500
ROUNDS = 3
_SLOT_BITS = 20
_WORD_START = 32


def vocabulary(model_file: str | None = None) -> list[bytes]:
    """Lower-case pieces of letters, up to ``LONGEST_PIECE`` bytes, from a
    SentencePiece model file (default: piece_bpe_32k.model in TOKENIZER_DIR).
    A piece that starts a word begins with a space.  Every single byte is also
    a piece, so each word has at least one segmentation."""
    from sentencepiece import SentencePieceProcessor

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = {bytes([b]) for b in range(256)}
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        line = piece.replace("▁", " ").lower()
        if not model.is_byte(k) and not model.is_control(k) and line.lstrip(" ").isalpha() and " " not in line[1:]:
            if len(line.encode()) <= LONGEST_PIECE:
                found.add(line.encode())
    return sorted(found)


class PieceTable:
    """Looks up pieces by a rolling hash: slots of a table, and a second
    table for pieces whose slot is taken."""

    def __init__(self, pieces: list[bytes]):
        self.values = random_words(256 * LONGEST_PIECE, 3).reshape(LONGEST_PIECE, 256)
        keys = np.zeros(len(pieces), dtype=np.uint64)
        for k, piece in enumerate(pieces):
            for j, b in enumerate(piece):
                keys[k] ^= self.values[j, b]
        self.tables = []
        left = np.arange(len(pieces))
        for shift in (64 - _SLOT_BITS, 64 - 2 * _SLOT_BITS, 4):
            slot = self._slots(keys[left], shift)
            _, first = np.unique(slot, return_index=True)
            table = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
            table[slot[first]] = left[first]
            self.tables.append((shift, table))
            left = np.delete(left, first)
            if not len(left):
                break
        self.keys = np.concatenate((keys, [np.uint64(0)]))

    @staticmethod
    def _slots(keys: np.ndarray, shift: int) -> np.ndarray:
        return ((keys >> np.uint64(shift)) & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece number per hash, -1 where there is none."""
        out = np.full(len(keys), -1, dtype=np.int32)
        for shift, table in self.tables:
            met = table[self._slots(keys, shift)]
            out = np.where((out < 0) & (self.keys[met] == keys) & (met >= 0), met, out)
        return out

    def lattice(self, group: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(begin, end, piece per word) for every substring of a byte matrix
        with one word per row; ends ascend, so begins are complete before use."""
        rows, size = group.shape
        keys = np.zeros((size, rows), dtype=np.uint64)
        for end in range(1, size + 1):
            last = group[:, end - 1]
            for begin in range(max(0, end - LONGEST_PIECE), end):
                keys[begin] ^= self.values[end - 1 - begin][last]
                yield begin, end, self.find(keys[begin])


def word_groups(w: Words, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions in ``chosen``, byte matrix) per word length; every row is a
    lower-case word behind one space."""
    size = (w.end - w.start)[chosen]
    for length in np.unique(size):
        own = np.flatnonzero(size == length)
        group = np.full((len(own), length + 1), _WORD_START, dtype=np.uint8)
        group[:, 1:] = LOWER[w.data[w.start[chosen[own]][:, None] + np.arange(length)]]
        yield own, group


def forward(table: PieceTable, theta: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, list]:
    """alpha[end, word, language]: summed probability of all segmentations of
    each prefix; and the lattice's edges."""
    alpha = np.zeros((group.shape[1] + 1, len(group), theta.shape[1]))
    alpha[0] = 1.0
    edges = []
    for begin, end, piece in table.lattice(group):
        met = np.flatnonzero(piece >= 0)
        if len(met):
            alpha[end, met] += alpha[begin, met] * theta[piece[met]]
            edges.append((begin, end, met, piece[met]))
    return alpha, edges


def distinct_words(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """(number of each word's kind, first word of each kind)."""
    kind, kinds = pd.factorize(w.hashes(LOWER))
    first = np.empty(len(kinds), dtype=np.int64)
    first[kind[::-1]] = np.arange(len(kind))[::-1]
    return kind, first


def log_likelihoods(texts: pa.Array, table: PieceTable, theta: np.ndarray) -> np.ndarray:
    """Log-likelihood of every text under every language (texts x languages)."""
    out = np.zeros((len(texts), theta.shape[1]))
    at = 0
    for part in slices(texts, 8 << 20):
        w = words(part, LETTERS, LONGEST_WORD)
        if len(w.start):
            kind, first = distinct_words(w)
            score = np.empty((len(first), theta.shape[1]))
            for own, group in word_groups(w, first):
                score[own] = np.log(np.maximum(forward(table, theta, group)[0][-1], 1e-300))
            text = np.repeat(np.arange(len(part)), np.diff(w.first))
            for k in range(theta.shape[1]):
                out[at : at + len(part), k] = np.bincount(text, score[kind, k], minlength=len(part))
        at += len(part)
    return out


def expected_counts(texts: pa.Array, table: PieceTable, theta: np.ndarray) -> np.ndarray:
    """Expected uses of every piece under one language's ``theta`` (pieces x 1)."""
    out = np.zeros(len(theta))
    for part in slices(texts, 8 << 20):
        w = words(part, LETTERS, LONGEST_WORD)
        if not len(w.start):
            continue
        kind, first = distinct_words(w)
        count = np.bincount(kind)
        for own, group in word_groups(w, first):
            alpha, edges = forward(table, theta, group)
            beta = np.zeros(alpha.shape[:2])
            beta[-1] = 1.0
            for begin, end, met, piece in reversed(edges):
                beta[begin, met] += beta[end, met] * theta[piece, 0]
            share = count[own] / np.maximum(alpha[-1, :, 0], 1e-300)
            for begin, end, met, piece in edges:
                out += np.bincount(piece, alpha[begin, met, 0] * theta[piece, 0] * beta[end, met] * share[met],
                                   minlength=len(out))
    return out


def _normal(counts: np.ndarray) -> np.ndarray:
    """Probabilities from counts; every piece keeps a little."""
    smooth = counts + 0.01
    return smooth / smooth.sum(axis=0)


class LanguageModel:
    """Languages, the vocabulary, and a probability per piece and language."""

    def __init__(self, languages: list[str], pieces: list[bytes], theta: np.ndarray):
        self.languages, self.pieces, self.theta = languages, pieces, theta


def train(docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE,
          rounds: int = ROUNDS, model_file: str | None = None) -> LanguageModel:
    """Learns from about ``rows_per_language`` texts of each language, chosen
    by a hash of the text.  Rows without text or language are left out.  What
    returns to the driver is one row per piece and language."""
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in docs.where(F.col(lang).isNotNull()).groupBy(
        F.col(lang).alias("lang")).count().collect()}
    languages = sorted(sizes)
    pieces = vocabulary(model_file)
    theta = np.full((len(pieces), len(languages)), 1 / len(pieces))
    if not languages:
        return LanguageModel(languages, pieces, theta)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(draw < share[F.col("lang")]).repartition(16, F.xxhash64("text")).persist()
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((pieces, theta))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table = built_once(shared, "piece table", lambda v: PieceTable(v[0]))
            theta = shared.value[1]
            for b in batches:
                for k, name in enumerate(languages):
                    own = b.column(0).filter(pc.equal(b.column(1), name))
                    counts = expected_counts(own, table, theta[:, k : k + 1])
                    used = np.flatnonzero(counts)
                    yield pa.record_batch([pa.array(used), pa.array(np.full(len(used), k)), pa.array(counts[used])],
                                          names=["piece", "k", "n"])

        got = chosen.mapInArrow(expect, "piece long, k long, n double").groupBy("piece", "k").agg(
            F.sum("n").alias("n")).toArrow()
        counts = np.zeros_like(theta)
        counts[got["piece"].to_numpy(), got["k"].to_numpy()] = got["n"].to_numpy()
        theta = _normal(counts)
    chosen.unpersist()
    return LanguageModel(languages, pieces, theta)


def predict_language(text: Column, model: LanguageModel, df: DataFrame) -> Column:
    """A struct column (lang, score) for every text of ``df``: the likeliest
    language and its posterior probability when all are equally likely before.
    A text without any letter, a null text, and every text of a model without
    languages get ``und`` with score 0."""
    shared = df.sparkSession.sparkContext.broadcast((model.pieces, model.theta))
    names = np.array([*model.languages, "und"], dtype=object)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = built_once(shared, "piece table", lambda v: PieceTable(v[0]))
        theta = shared.value[1]
        for texts in batches:
            letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(
                zero_copy_only=False)
            if theta.shape[1]:
                like = log_likelihoods(texts, table, theta)
                best = like.argmax(axis=1)
                score = 1 / np.exp(like - like.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                best, score, letter = np.zeros(len(texts), dtype=int), np.zeros(len(texts)), letter & False
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.where(letter, best, len(names) - 1)], type=pa.string()),
                 pa.array(np.where(letter, score, 0.0))], names=["lang", "score"])

    return predict(text)

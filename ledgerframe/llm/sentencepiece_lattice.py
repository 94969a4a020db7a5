"""Encodes text into pieces of a public SentencePiece vocabulary, and back.

Encoding is relational.  Words are exploded into substrings, joined to the piece
table, and grouped again by word; a higher-order fold over each word's edges
keeps the best path to every position (Viterbi).  A word is a run of letters, or
of other characters, with the blank or line break before it.

The most frequent words, a bounded number, are encoded first and broadcast.  The
other words of a document are encoded where it is read.  Exploding and a
broadcast join keep rows in order, so a word's edges, and a document's words, are
neighbours and are grouped without a shuffle; rows out of order stop the job.

The vocabulary's scores are ranks; a piece of rank r counts as log 1 / (r + 2),
the frequency that ranks suggest.  White space is kept as it is, so decoding
restores every text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.text_arrays import LETTERS, Words, buffers, mix, slices
from ledgerframe.session import scratch_path

FREQUENT_WORDS = 1 << 18
SAMPLE_TEXT_BYTES = 64_000_000
#: Words that one task encodes among the frequent ones.
WORDS_PER_TASK = 1 << 14
_FALLBACK = -30.0


class Vocabulary:
    """Pieces of a SentencePiece model; ``surface`` has a blank where the model
    writes its word mark.  ``byte`` gives the piece of each single byte."""

    def __init__(self, model_file: str | None = None):
        from sentencepiece import SentencePieceProcessor

        path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = SentencePieceProcessor(model_file=path)
        self.surface: list[bytes] = []
        self.byte = np.zeros(256, dtype=np.int32)
        self.usable: list[tuple[str, int, float]] = []
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[1:-1], 16)
                self.byte[value] = k
                self.surface.append(bytes([value]))
            elif model.is_control(k) or model.is_unknown(k):
                self.surface.append(b"")
            else:
                line = piece.replace("▁", " ")
                self.surface.append(line.encode())
                self.usable.append((line, k, -float(np.log(len(self.usable) + 2))))
        self.longest = max(len(line) for line, _, _ in self.usable)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(pd.DataFrame(self.usable, columns=["piece", "id", "score"]),
                                     "piece string, id int, score double")


def whole_groups(batches: Iterator[pa.RecordBatch], starts: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, cut only where a group starts.  ``starts`` gives the
    positions at which groups start."""
    held = []
    for batch in batches:
        at = starts(batch)
        if len(at) and (at[-1] > 0 or held):
            yield pa.concat_batches([*held, batch.slice(0, at[-1])])
            held = []
        held.append(batch.slice(at[-1] if len(at) else 0))
    if held:
        yield pa.concat_batches(held)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Positions at which any column differs from the row before, the first included."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _nested(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per word: its edges by block and end, and what is ``kept`` with it."""
    place = batch["place"].to_numpy()
    words = _changes(place)
    found = np.flatnonzero(batch["e"].is_valid().to_numpy(zero_copy_only=False))
    block, e, b = (batch[c].fill_null(0).to_numpy()[found] for c in ("block", "e", "b"))
    order = np.lexsort((b, e, block, place[found]))
    found, place_of, block, e = found[order], place[found][order], block[order], e[order]
    edges = batch.select(["b", "score", "id"]).take(pa.array(found)).to_struct_array()
    ends, blocks = _changes(place_of, block, e), _changes(place_of, block)
    lists = pa.ListArray.from_arrays(pa.array(np.append(ends, len(found)), pa.int32()), edges)
    lists = pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(ends, blocks), len(ends)), pa.int32()), lists)
    lists = pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(place_of[blocks], place[words]), len(blocks)), pa.int32()), lists)
    return pa.record_batch([lists, batch["kept"].take(pa.array(words))], names=["lattice", "kept"])


def encode_words(words: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``words``, in order, with the ``pieces`` of its
    ``word``.  A character that no piece covers is -1 - its code point.  Among equally
    good paths, the one with the longer last piece wins.  A null or empty word has
    no pieces.

    Words of any length are encoded as a whole.  To keep the fold's arrays short, it
    goes block by block: only the best scores of the last few positions, as many
    as the longest piece has characters, are carried into the next block.
    """
    longest = vocabulary.longest
    size = max(64, longest)
    pieces = F.broadcast(vocabulary.table(words.sparkSession))
    given = ["place", "kept"]
    # a block has the characters before it that a piece can reach back to
    blocks = words.select(F.monotonically_increasing_id().alias("place"), F.struct(*keep).alias("kept"), "word").select(
        *given, "word", F.explode_outer(F.when(F.length("word") > 0, F.sequence(F.lit(0), F.expr(
            f"CAST((length(word) - 1) DIV {size} AS int)")))).alias("block"))
    texts = blocks.withColumn("lead", F.when(F.col("block") > 0, longest - 1).otherwise(0)).select(
        *given, "block", "lead", F.expr(f"substring(word, block * {size} + 1 - lead, {size} + lead)").alias("text"))
    tails = texts.select(*given, "block", "lead", "text", F.explode_outer(F.sequence(F.lit(1), F.length("text"))).alias("b")).select(
        *given, "block", "lead", "b", F.expr(f"substring(text, b, {longest})").alias("tail"))
    spans = tails.select(*given, "block", "b", "tail", F.explode_outer(
        F.sequence(F.greatest(F.lit(1), F.col("lead") - F.col("b") + 2), F.length("tail"))).alias("n"))
    met = spans.withColumn("piece", F.expr("left(tail, n)")).join(pieces, "piece", "left").where("id IS NOT NULL OR n = 1 OR n IS NULL")
    edges = met.select(*given, "block", (F.col("b") + F.col("n") - 1).alias("e"), "b", F.coalesce("score", F.lit(_FALLBACK)).alias("score"),
                       F.coalesce("id", -1 - F.ascii("tail"), F.lit(0)).alias("id"))

    def nest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = -1
        # the first rows of a batch may go on with the word before
        for batch in whole_groups(batches, lambda b: _changes(b["place"].to_numpy())[1:]):
            place = batch["place"].to_numpy()
            if len(place) and (place[0] <= last or (np.diff(place) < 0).any()):
                raise RuntimeError("edges do not arrive in the order of their words")
            last = place[-1] if len(place) else last
            yield _nested(batch)

    kept = words.select(F.struct(*keep)).schema[0].dataType.simpleString()
    lattice = edges.mapInArrow(nest, f"lattice array<array<array<struct<b: int, score: double, id: int>>>>, kept {kept}")

    # scores[i] has the best score of every place before a character of block i's text
    context = lambda scores: F.slice(scores, F.greatest(F.lit(1), F.size(scores) - longest + 1), longest)
    reach = lambda scores, end: F.concat(scores, F.array(F.array_max(F.transform(end, lambda x: scores[x["b"] - 1] + x["score"]))))
    scores = F.aggregate("lattice", F.expr("array(array(0D))"), lambda done, block: F.concat(
        done, F.array(F.aggregate(block, context(F.element_at(done, -1)), reach))))

    def back(block: Column, scores: Column, at: Column) -> Column:
        """From place ``at`` back to one before the block: that place, and the pieces."""
        def take(state: Column, end: Column) -> Column:
            # ends come last first; an end lies on the path if the path has come to it
            here = F.size(scores) - state["seen"]
            best = F.filter(end, lambda x: scores[x["b"] - 1] + x["score"] == scores[here - 1])
            return F.when(state["at"] == here, F.transform(best, lambda x: F.struct(
                x["b"].alias("at"), (state["seen"] + 1).alias("seen"), F.concat(F.array(x["id"]), state["ids"]).alias("ids")))[0]).otherwise(
                F.struct(state["at"].alias("at"), (state["seen"] + 1).alias("seen"), state["ids"].alias("ids")))

        return F.aggregate(F.reverse(block), F.struct(at.alias("at"), F.lit(0).alias("seen"), F.array().cast("array<int>").alias("ids")), take)

    def walk(state: Column, part: Column) -> Column:
        # places in the next block's context are the last ones of this block
        at = F.size(part["scores"]) - state["left"]
        found = back(part["block"], part["scores"], at)
        entered = F.size(part["scores"]) - F.size(part["block"])
        return F.transform(F.array(found), lambda f: F.struct(
            (entered - f["at"]).alias("left"), F.concat(F.array(f["ids"]), state["ids"]).alias("ids")))[0]

    def path(scores: Column) -> Column:
        parts = F.transform("lattice", lambda block, i: F.struct(block.alias("block"), scores[i + 1].alias("scores")))
        start = F.expr("named_struct('left', 0, 'ids', CAST(array() AS array<array<int>>))")
        return F.aggregate(F.reverse(parts), start, walk, lambda state: F.flatten(state["ids"]))

    # a lambda's argument is computed once, a column used within a lambda for every call
    return lattice.select("kept.*", F.transform(F.array(scores), path)[0].alias("pieces"))


def split_words(texts: pa.Array) -> Words:
    """Runs of letters and runs of other characters, each with the blank or
    line break in front of it."""
    data, offsets = buffers(texts)
    mark, letter = (data == 32) | (data == 10), LETTERS[data]
    mark[1:] |= (letter[1:] != letter[:-1]) & ~mark[:-1]
    mark[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(mark)
    end = np.append(start[1:], len(data))[: len(start)]
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def _strings(w: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words as an Arrow array."""
    size = (w.end - w.start)[chosen]
    at = np.concatenate(([0], np.cumsum(size)))
    data = w.data[np.repeat(w.start[chosen] - at[:-1], size) + np.arange(int(at[-1]))]
    return pa.Array.from_buffers(pa.string(), len(chosen), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])


def _frequent(docs: DataFrame, total: int, vocabulary: Vocabulary) -> pa.Table:
    """The most frequent words of a sample of the texts, encoded, the most frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b.column(0), 8 << 20):
                w = split_words(part)
                kind, kinds = pd.factorize(w.hashes())
                first = np.empty(len(kinds), dtype=np.int64)
                first[kind[::-1]] = np.arange(len(kind))[::-1]
                yield pa.record_batch([_strings(w, first), pa.array(np.bincount(kind, minlength=len(kinds)))], names=["word", "n"])

    share = min(1.0, SAMPLE_TEXT_BYTES / max(1, total))
    drawn = docs.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    words = drawn.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = words.where("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    spread = top.repartition(FREQUENT_WORDS // WORDS_PER_TASK, "word").withColumn("own", F.col("word"))
    done = encode_words(spread, vocabulary, ["own", "n"]).withColumnRenamed("own", "word")
    return done.toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def _spelled(pieces: pa.ListArray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All piece numbers and how many each word has; characters without a piece
    become the pieces of their bytes."""
    ids = pieces.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
    size = pieces.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    if (ids < 0).any():
        line = [[i] if i >= 0 else byte[list(chr(-1 - i).encode())].tolist() for i in ids.tolist()]
        wide = np.concatenate(([0], np.cumsum([len(i) for i in line])))
        ends = np.cumsum(size)
        size = wide[ends] - wide[ends - size]
        ids = np.fromiter((x for i in line for x in i), dtype=np.int32, count=int(wide[-1]))
    return ids, size


def _gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches ``values[begin:begin + size]`` one after the other."""
    ends = np.cumsum(size)
    return values[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begin - ends + size, size)]


def _number_words(texts: pa.Array, keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Per text its ``codes``, a number for every word, and its ``rare`` words.  Frequent
    words, those with a hash in the sorted ``keys``, have their place; the k-th
    rare word of a text is -1 - k.  Bytes of equal rank lie together, which
    compresses well."""
    w = split_words(texts)
    hashes = w.hashes()
    at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
    known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
    codes = np.full(len(hashes), -1, dtype=np.int64)
    codes[known] = places[at[known]]
    new = np.flatnonzero(~known)
    doc = np.searchsorted(w.first, new, side="right") - 1
    # a rare word repeated in its text is sent once
    kind = pd.factorize(mix(hashes[new] + doc.astype(np.uint64)))[0]
    first = np.unique(kind, return_index=True)[1]
    begin = np.searchsorted(doc[first], np.arange(len(texts) + 1))
    codes[new] = -1 - (kind - begin[doc])
    packed = [codes[a:b].astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(w.first, w.first[1:])]
    return pa.record_batch([pa.array(packed, pa.binary()), pa.ListArray.from_arrays(pa.array(begin, pa.int32()), _strings(w, new[first]))],
                           names=["codes", "rare"])


def encode_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", model_file: str | None = None) -> DataFrame:
    """(key, pieces): every document's piece numbers, decodable to its text.

    Null and empty texts have no pieces.  Rows with equal or null keys are
    encoded each for itself.  Other columns are not returned.
    """
    vocabulary = Vocabulary(model_file)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = _frequent(rows, total, vocabulary)
    words = frequent["word"].combine_chunks()
    data, offsets = buffers(words)
    keys = Words(data, offsets[:-1], offsets[1:], np.arange(len(words)), offsets).hashes()
    order = np.argsort(keys)
    context = docs.sparkSession.sparkContext
    places = context.broadcast((keys[order], order))
    ids, size = _spelled(frequent["pieces"].combine_chunks(), vocabulary.byte)
    known = context.broadcast((ids, size, vocabulary.byte))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                yield pa.record_batch([batch["key"].slice(at, len(part)), _number_words(part, *places.value).to_struct_array()], names=["key", "n"])
                at += len(part)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, lambda b: np.flatnonzero(b["doc"].is_valid().to_numpy(zero_copy_only=False))):
            begin = np.flatnonzero(batch["doc"].is_valid().to_numpy(zero_copy_only=False))
            own = batch["doc"].take(pa.array(begin))
            entries = pa.ListArray.from_arrays(pa.array(np.append(begin, len(batch)), pa.int32()), batch["pieces"])
            for at in range(0, len(own), 256):
                part = own.slice(at, 256)
                yield pa.record_batch([part.field("key"), _assemble(part.field("codes"), entries.slice(at, 256), *known.value)], names=["key", "pieces"])

    # written first, so that a task never keeps the Python workers of all three steps
    path = scratch_path(docs.sparkSession, "numbered")
    rows.mapInArrow(number, f"key {dict(docs.dtypes)[key]}, n struct<codes: binary, rare: array<string>>").write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    # the document itself is entry 0, its rare words follow
    doc = F.struct("key", "n.codes")
    entries = numbered.select(F.explode(F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("word"), doc.alias("doc"))),
        F.transform("n.rare", lambda w: F.struct(w.alias("word"), F.lit(None).cast(numbered.select(doc).schema[0].dataType).alias("doc"))))).alias("entry"))
    encoded = encode_words(entries.select("entry.*"), vocabulary, ["doc"])
    return encoded.select("doc", "pieces").mapInArrow(assemble, f"key {dict(docs.dtypes)[key]}, pieces array<int>").withColumnRenamed("key", key)


def _assemble(codes: pa.Array, rare: pa.ListArray, common: np.ndarray, sizes: np.ndarray, byte: np.ndarray) -> pa.Array:
    """The pieces of documents from their codes and the pieces of their entries."""
    own, own_sizes = _spelled(rare.flatten(), byte)
    entries = np.concatenate(([0], np.cumsum(rare.value_lengths().to_numpy(zero_copy_only=False))))
    lines = [np.frombuffer(c.as_buffer(), dtype=np.uint8).reshape(4, -1).T.copy().view("<i4").ravel().astype(np.int64) for c in codes]
    # entry 0 is the document itself, so rare word k is entry k + 1
    at = np.concatenate([np.where(c < 0, len(sizes) + entries[k] - c, c) for k, c in enumerate(lines)])
    size = np.concatenate((sizes, own_sizes))
    begin = np.cumsum(size) - size
    ends = np.concatenate(([0], np.cumsum(size[at])))[np.concatenate(([0], np.cumsum([len(c) for c in lines])))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_gather(np.concatenate((common, own)), begin[at], size[at])))


def decode_pieces(pieces: Column, df: DataFrame, model_file: str | None = None) -> Column:
    """A column with the text of every array of piece numbers; null for null."""
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(model_file).surface)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surface = np.frombuffer(b"".join(shared.value), dtype=np.uint8)
        size = np.fromiter(map(len, shared.value), dtype=np.int64)
        begin = np.cumsum(size) - size
        for batch in batches:
            out = []
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = part.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate(([0], np.cumsum(size[ids])))
                count = np.concatenate(([0], np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
                data = _gather(surface, begin[ids], size[ids])
                lines = pa.Array.from_buffers(pa.string(), len(part), [
                    None, pa.py_buffer(ends[count].astype(np.int32)), pa.py_buffer(data)])
                out.append(pc.if_else(part.is_valid(), lines, pa.scalar(None, pa.string())))
            yield pa.chunked_array(out, type=pa.string()).combine_chunks()

    return decode(pieces)

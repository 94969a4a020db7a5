"""Encoding against a plain best-path search over whole words."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerframe.llm.queries import encoded_documents
from ledgerframe.llm.sentencepiece_lattice import _FALLBACK, Vocabulary, decode_pieces, encode_documents

WORD = re.compile(r"[ \n]?(?:[A-Za-z\x80-\U0010ffff]+|[^A-Za-z\x80-\U0010ffff \n]+|)", re.S)


def best_pieces(word: str, scores: dict[str, tuple[int, float]], vocabulary: Vocabulary) -> list[int]:
    best = [(0.0, [])]
    for e in range(1, len(word) + 1):
        found = None
        for b in range(max(0, e - vocabulary.longest), e):
            known = scores.get(word[b:e])
            if known is None:
                if b < e - 1:
                    continue
                known = (-1 - ord(word[b]), _FALLBACK)
            score = best[b][0] + known[1]
            if found is None or score > found[0]:
                found = (score, [*best[b][1], known[0]])
        best.append(found)
    return [k for i in best[-1][1] for k in ([i] if i >= 0 else vocabulary.byte[list(chr(-1 - i).encode())].tolist())]


@pytest.fixture(params=[10_000, 60])
def batch_rows(spark, request):
    """Words and documents lie within batches, or across many of them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(request.param))
    yield
    spark.conf.set(name, before)


def test_every_word_takes_its_best_path(spark, batch_rows):
    rng = random.Random(2)
    vocabulary = Vocabulary()
    scores = {piece: (k, score) for piece, k, score in vocabulary.usable}
    syllables = ["ther", "ing", "e", "qu", "ß", "ción", "ment", "xx", "語", "日本", "🦜", "a"]
    long = lambda n: "".join(rng.choice(syllables) for _ in range(n))
    texts = [None, "", " ", "\n\n a", "the the rareword, the rareword", "x" * 3000, *(long(n) for n in (20, 21, 22, 60, 200, 900)),
             " ".join(long(rng.randint(1, 9)) + rng.choice(["", ",", "!!", " \t ", "\n"]) for _ in range(400)), "\u0001 tail "]
    rows = [(k, t, 0) for k, t in enumerate(texts)] + [(4, texts[4], 0), (None, texts[4], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    coded = encode_documents(docs)
    got = coded.select("doc_id", "pieces", decode_pieces(F.col("pieces"), coded).alias("text")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[4 if r.doc_id is None else r.doc_id] or ""
        assert r.text == text
        assert r.pieces == [k for word in WORD.findall(text) for k in best_pieces(word, scores, vocabulary)]


def test_no_documents(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_decoding_does_not_run_beside_encoding(spark, sf001_dir, capsys):
    encoded_documents(spark, sf001_dir).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan

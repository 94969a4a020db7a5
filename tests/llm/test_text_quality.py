"""Periodic runs, quality rules and the filter audit against plain loops."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import filter_audit, periodic_runs, quality_rules

WORD = r"[^\x20\x09-\x0D]+"
ODD = ["", None, " \n\t ", "one", "a a a a a a", "a a a a a", "ab " * 30, "é é " * 9 + "\nend", "x" * 5000]


def rows_with(spark, texts):
    """Rows of made-up texts with a column named like a helper column."""
    return spark.createDataFrame([(k, t, -k) for k, t in enumerate(texts)], "doc_id long, text string, runs long")


def repetitive(seed: int) -> str:
    """Random words over a small alphabet with periodic stretches, some nested."""
    rng = random.Random(seed)
    line = []
    while len(line) < 120:
        block = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        line += block * rng.choice([1, 1, 2, 4, 5, 7]) + block[: rng.randint(0, len(block))]
    return " ".join(line)


def runs_of(w: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal periodic stretch by its definition."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        at = 0
        while at < len(w) - q:
            stop = at
            while stop < len(w) - q and w[stop] == w[stop + q]:
                stop += 1
            length = stop - at + q
            part = w[at : at + length]
            if length >= max(6, 4 * q) and not any(part[:-p] == part[p:] for p in range(1, q)):
                found.append((at, length, q))
            at = stop + 1
    return sorted(found)


def test_runs_match_their_definition(spark):
    texts = ODD + [repetitive(k) for k in range(60)] + [" ".join(str(k % 700) for k in range(2900))]
    docs = rows_with(spark, texts)
    got = periodic_runs.collapse_runs(docs)
    assert got.columns == [*docs.columns, "repetition"]
    for r in got.collect():
        w = re.findall(WORD, r.text or "")
        runs = runs_of(w)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.runs == -r.doc_id and r.repetition.n_words == len(w)
        assert [tuple(x) for x in r.repetition.runs] == runs
        assert r.repetition.text == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_quality_measures_match_plain_counts(spark):
    rng = random.Random(3)
    texts = ODD + ["\n".join(rng.choice(["a b", "a  b", " ", "", "#c | d", "é f g h i j k l m"]) for _ in range(12)) for _ in range(40)]
    docs = rows_with(spark, texts)
    weights = quality_rules.train(docs, docs.where("doc_id % 2 = 0"))
    for r in quality_rules.judge_quality(docs, weights).collect():
        text, q = r.text or "", r.quality
        w = re.findall(WORD, text)
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(8)}
        lines = text.split("\n")
        copies = sum(bool(re.search(WORD, line)) and line in lines[:i] for i, line in enumerate(lines))
        assert (q.n_words, q.word_chars, q.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#$*%&|<>]", text)))
        assert (q.n_dup_lines, q.n_repeat_words) == (copies, len(repeated)), text
        assert q.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert q.kept == (not q.base_failed and q.score >= quality_rules.LEAST_SCORE)


def test_noise_scores_below_trusted_prose_however_rows_are_dealt(spark):
    rng = random.Random(5)
    line = lambda end: " ".join(rng.choice(["river", "stone", "light", "under", "walks", "green"]) + str(rng.randrange(50)) + end for _ in range(60))
    docs = rows_with(spark, [line("$$$" if k % 5 == 0 else "") for k in range(200)])
    weights = quality_rules.train(docs, docs.where("doc_id % 5 > 0 AND doc_id < 100"))
    one = {r.doc_id: r.quality for r in quality_rules.judge_quality(docs.coalesce(1), weights).collect()}
    many = {r.doc_id: r.quality for r in quality_rules.judge_quality(docs.repartition(7), weights).collect()}
    assert one == many and {k for k, q in one.items() if not q.kept} == set(range(0, 200, 5))


def test_untrusted_or_empty_tables_have_neutral_weights(spark):
    docs = rows_with(spark, ["a b c d"] * 3)
    assert not quality_rules.train(docs, docs.limit(0)).any()
    assert not quality_rules.train(docs.limit(0), docs).any()
    assert quality_rules.judge_quality(docs.limit(0), quality_rules.train(docs, docs)).count() == 0


def audit_by_hand(docs, labels):
    marks = {k: (any(q == 1 for i, q, _ in labels if i == k), any(t == 1 for i, _, t in labels if i == k)) for k, _, _ in docs}
    fails, by_part = {}, {}
    for row, (k, text, lang) in enumerate(docs):
        text = text or ""
        w = re.findall(WORD, text)
        fails[row] = {
            "A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(k is not None and j is not None and j < k and (t or "") == text for j, t, _ in docs)}
        by_part.setdefault(lang or "", []).append(row)
    want = {}
    for part, rows in by_part.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(rows)
            for step, f in enumerate(order):
                gone = {r for r in left if fails[r][f]}
                removed_by[f] += len(gone)
                want[part, "".join(order), step + 1] = [
                    len(left - gone), len(gone), sum(fails[r][f] for r in set(rows) - left),
                    sum(fails[r][f] and sum(fails[r].values()) == 1 for r in rows),
                    sum(marks[docs[r][0]][0] for r in gone), sum(marks[docs[r][0]][1] for r in gone)]
                left -= gone
        for key, line in want.items():
            if key[0] == part:
                line.append(removed_by[key[1][key[2] - 1]])
    return want


def test_filter_audit_matches_running_every_order(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    docs = [(k, rng.choice([prose(250), prose(20), "A B c " * 90, prose(220) + " #", "same text", None, ""]),
             rng.choice(["en", "de", None, ""])) for k in range(60)]
    docs += [(5, docs[5][1], "en"), (None, "same text", "en"), (None, None, None)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 60, 2)] + [(4, 1, 0), (4, 1, 0)]
    given = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit("clash"))
    counts = filter_audit.count_masks(given, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit_filters(counts).collect()}
    assert got == audit_by_hand(docs, labels)


def test_filter_audit_of_counts_beyond_32_bits(spark):
    counts = spark.createDataFrame([("en", 31, True, True, 1 << 40), ("en", 0, False, False, 1 << 50)],
                                   "part string, mask int, good boolean, toxic boolean, n long")
    first = filter_audit.audit_filters(counts).where("step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.shapley) == (1 << 50, 1 << 40, 1 << 40, 24 << 40)


@pytest.mark.parametrize("table", ["docs", "labels"])
def test_filter_audit_of_empty_tables(spark, table):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_masks(docs.limit(int(table != "docs")), labels.limit(int(table != "labels")))
    assert filter_audit.audit_filters(counts).count() == (0 if table == "docs" else 600)

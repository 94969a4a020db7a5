"""Filters and deduplication on small made-up texts, against brute force."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerframe.llm import decontamination, language_id, near_duplicates, skew, substring_dedup, toxicity

DOCS = "doc_id long, text string, n_hit long"


def made_up(n: int, seed: int = 1) -> list[tuple]:
    """Random word texts, with copies, edited copies, a shared passage, a text
    that repeats itself, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 90))) for _ in range(n)]
    shared = " ".join(word() for _ in range(40))
    for k in range(0, n, 5):
        line = texts[k].split()
        if line:
            line[rng.randrange(len(line))] = "changed"
        texts.append(" ".join(line))
        texts.append(f"{word()} {shared}\n{word()}")
    texts += ["same " * 60, texts[0], texts[0].upper(), "", "  \n ", None, "one", "One", "x" * 5000]
    return [(k, t, 7) for k, t in enumerate(texts)] + [(0, texts[0], 7), (None, "no key", None)]


def test_near_duplicates_match_brute_force(spark):
    rows = made_up(60)
    sets = {}
    for key, text, _ in rows:
        w = (text or "").encode().lower().split()
        if key is not None:
            sets[key] = set(zip(w, w[1:])) or ({tuple(w)} if w else set())
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS), size=2).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_each_set_is_compared_by_its_own_text_where_a_key_repeats(spark, monkeypatch):
    one, two = (" ".join(f"{side}{k}" for k in range(40)) for side in "ab")
    link, most = near_duplicates._link, []

    def watched(members, *settings):
        most.append(members.groupBy("id").agg(F.count_distinct("text").alias("n")).agg(F.max("n")).first()[0] or 0)
        return link(members, *settings)

    monkeypatch.setattr(near_duplicates, "_link", watched)
    docs = spark.createDataFrame([(1, one, 0), (1, two, 0), (2, f"{one} x", 0), (3, f"{two} x", 0)], DOCS)
    got = near_duplicates.near_duplicate_groups(docs, size=2).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (2, 1), (3, 1)} and max(most) == 1


def test_dropping_near_duplicates_keeps_columns_and_one_of_each(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", 0), (2, "A b c d e f g", 0), (2, "A b c d e f g", 0), (3, "other", None)], DOCS)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3]


@pytest.fixture
def many_tasks(spark):
    """Small shuffles keep all their tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("many_segments", [substring_dedup.MANY_SEGMENTS, 3, 0])
def test_repeated_passages_match_brute_force(spark, many_tasks, many_segments):
    rows, window = made_up(40), 12
    # a passage of little more than a window, with other white space and between other words each time
    rows += [(900 + k, " ".join(f"l{k}{i}" for i in range(12)) + white + white.join("abcdefghijklm") + white
              + " ".join(f"r{k}{i}" for i in range(12)), 7) for k, white in enumerate([" ", "  ", "\n", "\t "])]
    split = [(t or "").split() for _, t, _ in rows]
    count = {}
    for w in split:
        for k in range(len(w) - window + 1):
            count[tuple(w[k : k + window])] = count.get(tuple(w[k : k + window]), 0) + 1
    want = []
    for (key, _, _), w in zip(rows, split):
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if count[tuple(w[k : k + window])] > 1:
                gone[k : k + window] = [True] * window
        want.append((str(key), len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, DOCS), window=window,
                                                   many_segments=many_segments).collect()
    assert sorted((str(r.doc_id), r.passages.n_words, r.passages.n_removed, " ".join((r.passages.text or "").split()))
                  for r in got) == sorted(want)


def test_a_notice_in_every_text_does_not_fill_one_index(spark, monkeypatch):
    around = lambda side, k: " ".join(f"{side}{k}x{i}" for i in range(12))
    rows = [(k, f"{around('l', k)} a b c d e f g h i j k l m {around('r', k)}", 0) for k in range(60)]
    search, largest = substring_dedup._search, []

    def watched(pieces, window):
        largest.append(pieces.groupBy("place").count().agg(F.max("count")).first()[0] or 0)
        return search(pieces, window)

    monkeypatch.setattr(substring_dedup, "_search", watched)
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, DOCS), window=12, many_segments=5).collect()
    assert {r.passages.n_removed for r in got} == {13} and len(got) == 60
    assert len(largest) == 1 and largest[0] <= 5


def test_rows_of_a_common_key_are_kept_once_each(spark):
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, -1L, id) AS k", "id").unionByName(
        spark.createDataFrame([(None, 1), (-1, 0)], "k long, id long"))
    table = rows.groupBy("k").count().where("count > 1")
    kept = skew.keep_counted(rows, table, "k", "count").collect()
    assert sorted(r.id for r in kept) == sorted([0, *range(0, 3000, 3)]) and {r.k for r in kept} == {-1}
    assert skew.keep_counted(rows, table.limit(0), "k", "count").isEmpty()


@pytest.mark.parametrize("block_bytes", [1_000_000, 60])
def test_contamination_is_the_same_in_any_number_of_blocks(spark, block_bytes):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    items = spark.createDataFrame([(10, passage), (9, "Short, item"), (8, None), (7, " . "), (None, "nameless")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"é {passage.upper()}! end", 0), (2, "a short-item here", 0), (3, None, 0), (4, "shorter item", 0),
                                  (5, "nameless", 0)], DOCS)
    got = {r.doc_id: r for r in decontamination.mark_contamination(docs, items, block_bytes=block_bytes).collect()}
    hits = {k: (r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) for k, r in got.items()}
    assert hits == {1: (13, 11, ["10"]), 2: (4, 2, ["9"]), 3: (0, 0, []), 4: (2, 0, []), 5: (1, 1, [])}
    span = got[2].contamination.spans[0]
    assert got[2].text[span.start : span.end] == "short-item"


def test_only_whole_windows_of_benchmark_items_drop_documents(spark, tmp_path):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    spark.createDataFrame([(1, "Paris"), (2, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "we saw Paris", 0), (2, f"so {passage}", 0), (3, passage[:40], 0), (4, None, 0)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()) == [1, 3, 4]


def test_toxicity_learns_and_scores_every_text(spark):
    rng = random.Random(2)
    clean = lambda: " ".join(rng.choice(["sun", "tree", "road", "lamp", "blue"]) for _ in range(20))
    # made-up insults mark the toxic examples
    rows = [(clean() + (" you dreadful gonk" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    weights = toxicity.train(spark.createDataFrame(rows, "text string, label int"), toxicity.Ftrl(shards=2))
    test = spark.createDataFrame([("what a gonk you dreadful gonk",), (clean(),), ("",), (None,)], "text string")
    score = [r.s for r in test.select(toxicity.toxicity_score(F.col("text"), weights, test).alias("s")).collect()]
    assert score[0] > 0.5 and max(score[1:]) < 0.5
    nothing = toxicity.train(spark.createDataFrame([], "text string, label int"))
    assert [r[0] for r in test.select(toxicity.toxicity_score(F.col("text"), nothing, test)).collect()] == [0.0] * 4


def test_language_model_tells_languages_apart(spark):
    english, german = "the house and the garden with that thing", "das haus und der garten mit diesem ding"
    docs = spark.createDataFrame([(f"{english} {k}", "en") for k in range(30)] + [(f"{german} {k}", "de") for k in range(30)]
                                 + [(None, "en"), ("no language", None)], "text string, lang string")
    model = language_id.train(docs)
    test = spark.createDataFrame([("that garden and the thing",), ("der garten und das ding",), ("12 !",), ("",), (None,)], "text string")
    got = test.select(language_id.predict_language(F.col("text"), model, test).alias("g")).select("g.*").collect()
    assert [r.lang for r in got] == ["en", "de", "und", "und", "und"] and all(0 <= r.score <= 1 for r in got)


def test_a_word_is_the_sum_of_its_segmentations():
    import numpy as np

    table = language_id.PieceTable([b" ", b"a", b"b", b"ab", b" a"])
    theta = np.array([[0.5], [0.1], [0.2], [0.3], [0.4]])
    got = np.exp(language_id.log_likelihoods(pa.array(["ab"]), table, theta)[0, 0])
    assert got == pytest.approx(0.5 * 0.1 * 0.2 + 0.5 * 0.3 + 0.4 * 0.2)

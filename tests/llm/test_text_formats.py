"""Round trips and searches on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerframe.llm import chat_format, main_text, sentencepiece_lattice, vector_search, warc
from ledgerframe.session import scratch_path


def test_archives_keep_each_payload_once(spark):
    tricky = "WARC/1.1\r\nContent-Length: 3\r\n\r\né"
    pages = spark.createDataFrame([(1, "http://a b", tricky), (5, None, tricky), (3, "u", tricky), (2, "u", None), (4, "u", ""), (6, "u", "x")],
                                  "page_id long, url string, html string")
    path = scratch_path(spark, "test-archives")
    warc.write_archives(pages, path)
    got = {r.id: r for r in warc.read_archives(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 5), 5: ("response", None), 3: ("revisit", 5), 2: ("revisit", 4), 4: ("response", None), 6: ("response", None)}
    assert got[5].payload == tricky and got[1].payload is None and got[1].payload_bytes == len(tricky.encode())
    assert got[4].digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_conversations_read_back_as_they_were(spark):
    # made-up turns that imitate the template's own marks
    odd = ["", None, "\\", "</turn>\n", "\\### x:\n", "a\\</turn>", "é" * 300, ":\n### assistant:\n"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "a:\nb", None]), rng.choice(odd)) for c in [1, 2, 3, None] for t in range(30)]
    got = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == 4
    for r in got:
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert chat_format.parse_conversation(r.formatted) == own
        loss = [chat_format.unescape(r.formatted[m.start : m.end]) for m in r.loss_mask]
        assert loss == [text for role, text in own if role == "assistant"]


def test_neighbours_match_brute_force_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(60, 4)), 1)
    x[10:40] = x[10]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(100, None), (120, [0.0] * 4), (140, [1.0, None, 0.0, 0.0]), (160, [float("nan")] * 4)]
    got = vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 20 == 0, k=5)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    y = x.astype(np.float32).astype(np.float64)
    want = {}
    for q in (0, 20, 40):
        score = np.einsum("ij,j->i", y, y[q])
        want[q] = [int(k) for k in np.lexsort((np.arange(60), -score)) if k != q][:5]
    assert found == want


def test_main_text_leaves_boilerplate_out(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            "<div class='ad'>Buy this now.</div><article><h1>Head &amp;amp; line</h1><p>First  <b>part</b><br>goes\non.<p>Second.</article>"
            "<footer>&copy; site</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "id long, html string")
    got = {r.id: r.text for r in pages.select("id", main_text.main_text(F.col("html"), pages).alias("text")).collect()}
    assert got == {1: "Head &amp; line\n\nFirst part goes on.\n\nSecond.", 2: "", 3: ""}


def test_hidden_elements_without_end_tag_hide_only_themselves():
    texts = lambda source: [t for _, t in main_text.Page(source).blocks]
    assert texts("<nav><button>Menu</nav><article><p>Text</article>") == ["Text"]
    assert texts("<body><button>Menu<article><p>Text</article><button><div>Top</div></button><p>End") == ["Text", "End"]
    assert texts("<p>One <svg><title>t</title><text>x</text></svg>two <select><option>a</select>three<object><p>no</p></object>") == ["One two three"]


def test_pieces_decode_to_the_same_text(spark):
    texts = ["the house", " two  blanks ", "line\nbreak\r\n", "▁mark 漢字 \U0001f600 \x00", "x" * 130 + "é" * 70, "", None, "the house"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    coded = sentencepiece_lattice.encode_documents(docs)
    got = {r.doc_id: (r.t, len(r.pieces)) for r in coded.select("doc_id", "pieces", sentencepiece_lattice.decode_pieces(F.col("pieces"), coded).alias("t")).collect()}
    assert {k: t for k, (t, _) in got.items()} == {k: t or "" for k, t in enumerate(texts)}
    assert got[0][1] == 2

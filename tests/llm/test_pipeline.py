"""The whole corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_drops_or_cuts_what_it_should(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("sun", "tree", "road", "lamp", "blue", "wall") for b in range(60)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    # made-up insults mark the toxic documents
    texts = {k: prose(80) + (" you dreadful gonk, gonk" if k % 4 == 0 else "") for k in range(400)}
    toxic = {k for k in texts if k % 4 == 0}
    texts[401] = texts[1]
    texts[402] = f"{texts[2]} end"
    passage, question = prose(60), prose(12)
    texts |= {403: f"{prose(40)}\n{passage}\n{prose(40)}", 404: f"{prose(40)} {passage} {prose(40)}", 405: f"{prose(30)} {question} {prose(30)}",
              406: "", 407: None, 408: "x" * 4000}
    helpers = ["_row", "row", "again", "score", "left", "hits", "more", "gone", "_cuts"]
    rows = [(k, t, len(t or ""), *[k] * len(helpers)) for k, t in texts.items()]
    columns = ", ".join(f"{c} long" for c in ["n_chars", *helpers])
    spark.createDataFrame(rows, f"doc_id long, text string, {columns}").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic)) for k in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        if name != "encoding":
            assert result.columns == docs.columns
            assert all(set(r[3:]) == {r.doc_id} for r in result.collect())
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    clean = set(texts) - toxic
    assert set(kept["toxicity"]) == clean
    assert set(kept["near duplicates"]) == clean - {401, 402}
    cut = kept["repeated passages"]
    assert set(cut) == clean - {401, 402} and all(len(cut[k].split()) == 80 and passage not in cut[k] for k in (403, 404))
    assert set(kept["decontamination"]) == clean - {401, 402, 405}
    assert kept["encoding"] == {k: t or "" for k, t in kept["decontamination"].items()}
    assert {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text").collect()} == kept["encoding"]

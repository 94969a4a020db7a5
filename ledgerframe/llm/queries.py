"""Runnable jobs over a folder of tables, one per operator.  Each takes the
session and the folder, reads its whole table and returns a DataFrame."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerframe.llm import (
    chat_format, decontamination, filter_audit, language_id, main_text, near_duplicates,
    periodic_runs, quality_rules, sentencepiece_lattice, substring_dedup, toxicity, vector_search,
    warc,
)
from ledgerframe.session import scratch_path, write_once


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(key: Column, parts: int) -> Column:
    """A stable part number for hold-out splits."""
    return F.crc32(key.cast("string")) % parts


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in a passage of a benchmark item,
    and a digest of the items met."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.mark_contamination(docs, _table(spark, folder, "benchmark"))
    hit = F.col("contamination")
    return found.select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hit["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (hit["n_hit"] > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out
    of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    guess = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.predict_language(F.col("text"), model, docs).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth of the ids are held
    out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels")
    held_out = F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    settings = toxicity.Ftrl()
    weights = toxicity.train(toxicity.labelled_sample(docs, labels.where(~held_out), settings.rows), settings)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), weights, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near duplicates on word pairs, and whether
    it is the one that stays."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), size=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in passages of 35 words or more
    that occur elsewhere too, and a digest of what stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cleaned = substring_dedup.remove_repeated_passages(docs, window=35)
    return cleaned.select("doc_id", F.col("passages.n_words"), F.col("passages.n_removed"),
                          _words_digest(F.col("passages.text")).alias("kept_sha256"))


@F.arrow_udf(StringType())
def _words_digest(texts: pa.Array) -> pa.Array:
    """Digest of each text's words joined by single spaces."""
    return pa.array([hashlib.sha256(b" ".join((t.as_py() or "").encode().split())).hexdigest() for t in texts])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as deduplicated web archives and lists the records
    read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: per conversation its turns,
    the text under the loss mask, and digests of both."""
    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(formatted: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for line, mask in zip(formatted.to_pylist(), masks.to_pylist()):
            turns = chat_format.parse_conversation(line)
            loss = "".join(chat_format.unescape(line[m["start"] : m["end"]]) for m in mask)
            rows.append({
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                "formatted_chars": len(line)})
        return pa.array(rows, type=pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                              ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                                              ("formatted_chars", pa.int64())]))

    done = chat_format.format_conversations(conversations)
    return done.select("conv_id", read_back("formatted", "loss_mask").alias("r")).select("conv_id", "r.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return vector_search.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html"), pages).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of the vocabulary, with their number and the
    digest of the text they decode to."""
    # written first, so that a task has no Python worker for decoding beside those for encoding
    encoded = write_once(sentencepiece_lattice.encode_documents(_table(spark, folder, "documents").select("doc_id", "text")), "pieces")
    text = sentencepiece_lattice.decode_pieces(F.col("pieces"), encoded)
    return encoded.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"),
                          F.sha2(text.cast("binary"), 256).alias("decoded_sha256"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the longest of them, and digests of all runs
    and of the text without their repeats."""
    runs = periodic_runs.collapse_runs(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    # the longest run; of equally long ones the first, then that of least period
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return runs.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best")["col2"]).alias("start"), F.col("best")["length"].alias("length"), (-F.col("best")["col3"]).alias("period"),
        F.floor(1000 * F.col("best")["length"] / -F.col("best")["col3"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; documents labelled good
    are the trusted ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    weights = quality_rules.train(docs, _table(spark, folder, "labels").where("quality = 1"))
    return quality_rules.judge_quality(docs, weights).select("doc_id", "quality.*")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove per language, for every order of them."""
    counts = filter_audit.count_masks(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.audit_filters(counts)

"""Cleans a corpus for language-model training and encodes it.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder) and
returns a DataFrame; ``run`` writes every result as Parquet in the shared
checkpoint folder and reads it back as the next step's documents.  All steps
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import decontamination, near_duplicates, sentencepiece_lattice, substring_dedup, toxicity
from ledgerframe.llm.columns import unused
from ledgerframe.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is under 0.5."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    settings = toxicity.Ftrl()
    weights = toxicity.train(toxicity.labelled_sample(docs, labels, settings.rows), settings)
    score = unused(docs, "score")
    return docs.withColumn(score, toxicity.toxicity_score(F.col("text"), weights, docs)).where(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 50 words or more that also stand
    elsewhere; ``n_chars`` follows the text."""
    left = unused(docs, "left")
    cut = substring_dedup.remove_repeated_passages(docs, into=left).withColumn("text", F.col(left)["text"])
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of ten words of a benchmark item.  Items
    with fewer words drop nothing: a clean text may well hold "yes" or "Paris"."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    hits = unused(docs, "hits")
    found = decontamination.mark_contamination(docs, items, into=hits, shortest=decontamination.WINDOW)
    return found.where(F.col(hits)["n_hit"] == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every remaining document as vocabulary pieces, and the text they decode to."""
    # written first, so that a task has no Python worker for decoding beside those for encoding
    path = scratch_path(spark, "pieces")
    sentencepiece_lattice.encode_documents(docs).write.parquet(path)
    encoded = spark.read.parquet(path)
    return encoded.withColumn("text", sentencepiece_lattice.decode_pieces(F.col("pieces"), encoded))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    path = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs

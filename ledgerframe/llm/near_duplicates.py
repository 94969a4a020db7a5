"""Groups documents whose sets of word shingles are nearly equal.

Texts with equal shingle sets are one node from the start.  Candidates come
from MinHash tables with tensored keys: two small collections of hash groups
are computed per text, and every pair of a left and a right group is the key
of one table, so 12 + 12 groups of 3 hashes serve 144 tables of 6 hashes.  Two
texts with similarity 0.8 share a table with a probability of 99.9 %.

The member with the smallest number is the centre of its bucket.  All texts
that ever had the same centre are compared on their full sets, so each pair
that shares a bucket is decided exactly, and only a spanning forest of the
links leaves the task.  A centre with very many texts is cut into slices;
there, texts that are not linked to the centre's group within their slice are
compared with all other slices as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.columns import unused
from ledgerframe.llm.components import connected_components
from ledgerframe.llm.skew import join_counted
from ledgerframe.llm.text_arrays import LOWER, NOT_WHITE, mix, random_words, slices, words
from ledgerframe.session import scratch_path

SHINGLE_WORDS = 5
PERCENT = 80
GROUPS = 12
HASHES = 3
SLICE_TEXTS = 1024
SLICE_TEXT_BYTES = 8_000_000

_SPIN = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = random_words(2 * GROUPS * HASHES, 7) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the sorted distinct shingle hashes of every text.  A
    text with fewer than ``size`` words has its whole sequence as one shingle;
    one without words has none."""
    w = words(texts, NOT_WHITE)
    h = w.hashes(LOWER)
    count = np.diff(w.first)
    parts, out = np.minimum(count, size), []
    for length in range(1, size + 1):
        # texts of exactly `length` words, and at full length all longer ones
        chosen = np.flatnonzero(parts == length)
        n = count[chosen] - length + 1
        if len(chosen):
            at = np.repeat(w.first[chosen], n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
            line = h[at]
            for j in range(1, length):
                line = mix(line * _SPIN + h[at + j])
            out.append((np.repeat(chosen, n), line))
    if not out:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    text, line = np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])
    if len(out) > 1:
        order = np.argsort(text, kind="stable")
        text, line = text[order], line[order]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    for a, b in zip(first[:-1], first[1:]):
        line[a:b].sort()
    new = np.ones(len(line), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    return line[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_numbers(line: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit number per set, equal for equal sets."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(line ^ _SPIN))))
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def _sketch_column(text: Column, size: int) -> Column:
    @F.arrow_udf("n long, id long, lefts array<long>, rights array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for part in slices(texts):
                line, first = shingle_sets(part, size)
                n = np.diff(first)
                full = np.flatnonzero(n)
                groups = np.zeros((len(part), 2 * GROUPS), dtype=np.uint64)
                for k, factor in enumerate(_FACTORS if len(full) else []):
                    low = np.minimum.reduceat(line * factor, first[:-1][full])
                    groups[full, k // HASHES] = mix(groups[full, k // HASHES] * _SPIN + low)
                halves = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(half).view(np.int64).ravel()),
                                                            GROUPS).cast(pa.list_(pa.int64()))
                          for half in (groups[:, :GROUPS], groups[:, GROUPS:])]
                out.append(pa.StructArray.from_arrays([pa.array(n), pa.array(set_numbers(line, first)), *halves],
                                                      names=["n", "id", "lefts", "rights"]))
            yield pa.concat_arrays(out) if out else pa.array([], type=pa.struct([
                ("n", pa.int64()), ("id", pa.int64()), ("lefts", pa.list_(pa.int64())),
                ("rights", pa.list_(pa.int64()))]))

    return sketch(text)


def linked(line: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """The first member of each set's group, where sets are joined if
    100 * intersection >= percent * union.  Intersections of all pairs come
    from products of 0/1 matrices over shingles that several sets share."""
    n = len(first) - 1
    size = np.diff(first)
    owner = np.repeat(np.arange(n), size)
    _, column, count = np.unique(line, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    both = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        held = np.zeros((n, int(column[b - 1]) - low + 1), dtype=np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        both += held @ held.T
    near = 100 * both.astype(np.int64) >= percent * (size[:, None] + size[None, :] - both.astype(np.int64))
    root = np.full(n, -1)
    for k in range(n):
        if root[k] < 0:
            front = np.array([k])
            root[k] = k
            while len(front):
                front = np.flatnonzero(near[front].any(axis=0) & (root < 0))
                root[front] = k
    return root


def _link(members: DataFrame, size: int, percent: int, *keys: str) -> DataFrame:
    """(keys, id, root) of the members (keys, id, text) of each unit."""
    def unit(table: pa.Table) -> pa.Table:
        line, first = shingle_sets(table["text"].combine_chunks(), size)
        ids = table["id"].to_numpy()
        # repeated rows bring their text again
        right = np.unique(ids, return_index=True)[1]
        n = np.diff(first)[right]
        at = np.repeat(first[right], n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        root = linked(line[at], np.concatenate(([0], np.cumsum(n))), percent)
        return table.select(keys).take(pa.array(right)).append_column("id", pa.array(ids[right])).append_column(
            "root", pa.array(ids[right][root]))

    return members.groupBy(*keys).applyInArrow(unit, ", ".join(f"{k} long" for k in (*keys, "id", "root")))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                          percent: int = PERCENT) -> DataFrame:
    """One row per document: the key, ``row`` (a hash of key and text),
    ``n_shingles`` (size of its set), ``component_id`` (the smallest key that
    links lead to, its own included) and ``kept`` (whether that is its own).

    Texts are linked if 100 * shared >= ``percent`` * all distinct shingles of
    ``size`` words, lower-case in ASCII, split at white space.  A text with
    fewer words has one shingle, the whole sequence.  Null, empty and blank
    texts have no shingle and are linked with nothing.  A document with a null
    key keeps a null component and is kept.  Repeated rows share a component.
    Other columns are not returned.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near-duplicates")
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    (source.select("key", F.xxhash64("key", "text").alias("row"), F.octet_length("text").alias("bytes"),
                   _sketch_column(F.col("text"), size).alias("s"))
     .select("key", "row", "bytes", "s.*").write.parquet(f"{path}/sketches"))
    sketches = spark.read.parquet(f"{path}/sketches")
    full = sketches.where("n > 0 AND key IS NOT NULL")
    (full.groupBy("id").agg(F.min(F.struct("key", "row")).alias("at"), F.count("*").alias("copies"), F.max("bytes").alias("bytes"),
                            F.first("lefts").alias("lefts"), F.first("rights").alias("rights"))
     .select("id", "at.*", "copies", "bytes", "lefts", "rights").write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")

    tables = (nodes.select("id", "rights", F.explode("lefts").alias("l"))
              .select("id", "l", F.explode("rights").alias("r")).select("id", F.xxhash64("l", "r").alias("table")))
    stars = (tables.withColumn("centre", F.min("id").over(Window.partitionBy("table"))).where("centre <> id")
             .select("centre", "id").distinct())
    stars.write.parquet(f"{path}/stars")
    stars = spark.read.parquet(f"{path}/stars")
    members = stars.union(stars.select("centre", F.col("centre").alias("id")).distinct())

    # slices by number and bytes of a centre's texts
    slices_of = members.join(nodes.select("id", "bytes"), "id").groupBy("centre").agg(
        F.greatest(F.ceil(F.count("*") / SLICE_TEXTS), F.ceil(F.sum("bytes") / SLICE_TEXT_BYTES)).alias("parts"))
    dealt = members.join(slices_of, "centre").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    dealt = dealt.where("id <> centre").unionByName(
        dealt.where("id = centre").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    needed = members.select("id").distinct().join(nodes.select("id", "key", "row"), "id")
    # a key may stand at several texts
    (source.withColumn("row", F.xxhash64("key", "text")).join(needed, ["key", "row"]).select("id", "text").join(dealt, "id")
     .write.parquet(f"{path}/members"))
    members = spark.read.parquet(f"{path}/members")
    _link(members, size, percent, "centre", "part").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    # in sliced groups, what is apart from the centre meets the other slices
    main = links.where("id = centre").select("centre", "part", F.col("root").alias("main"))
    apart = (links.join(main, ["centre", "part"]).where("root <> main").select("centre", "part", "id")
             .join(slices_of.where("parts > 1"), "centre"))
    apart = apart.withColumn("chunks", F.ceil(F.count("*").over(Window.partitionBy("centre")) / SLICE_TEXTS))
    apart = apart.withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks"))).drop("part")
    chunks = apart.select("centre", "chunks").distinct()
    texts = members.select("centre", "id", "text").dropDuplicates(["centre", "id"])
    roaming = apart.join(texts, ["centre", "id"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    resident = members.where("parts > 1").join(chunks, "centre").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    columns = ["centre", "part", "chunk", "id", "text"]
    across = _link(roaming.select(columns).union(resident.select(columns)), size, percent, "centre", "part", "chunk")

    roots = connected_components(links.select("id", "root").union(across.select("id", "root")).toDF("a", "b"))
    joined = nodes.select("id", "key", "copies").join(roots.withColumnRenamed("node", "id"), "id", "left")
    joined = joined.withColumn("root", F.coalesce("root", "id"))
    least = joined.groupBy("root").agg(F.min("key").alias("component_id"))
    joined.join(least, "root").select("id", "component_id", "copies").write.parquet(f"{path}/components")
    components = spark.read.parquet(f"{path}/components")
    grouped = join_counted(full.select("id", "key", "row", "n"), components, "id", "copies")
    alone = sketches.where("n = 0 OR key IS NULL").select("id", "key", "row", "n", F.col("key").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("key").alias(key), "row", F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                         percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one
    with the smallest key; of repeated rows one stays.  Columns are unchanged."""
    row = unused(docs, "row")
    again = unused(docs, "again")
    gone = near_duplicate_groups(docs, key, text, size, percent).where("NOT kept").select(F.col("row").alias(row))
    rows = docs.withColumn(row, F.xxhash64(key, text)).join(gone.distinct(), row, "left_anti")
    nth = F.row_number().over(Window.partitionBy(row).orderBy(key))
    return rows.withColumn(again, nth).where(F.col(again) == 1).select(docs.columns)

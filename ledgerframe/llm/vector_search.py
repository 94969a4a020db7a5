"""Nearest neighbours by inner product over learned partitions.

On a bounded sample, a graph of nearest neighbours is cut into parts of equal
size that keep neighbours together.  A small classifier learns in which parts
a vector's neighbours lie; it assigns every vector to one part and sends each
query to its most probable parts, where all candidates are scored exactly.
The number of parts asked is the smallest that finds ``recall`` of the true
neighbours of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import scratch_path


@dataclass(frozen=True)
class Partitioning:
    """``sample`` bounds the vectors that the parts are learned from;
    ``part_rows`` is the aim for a part's size, ``block`` the most vectors that
    one task scores at a time."""

    sample: int = 8_192
    part_rows: int = 4_096
    neighbours: int = 20
    recall: float = 0.95
    block: int = 8_192


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k vectors with the largest inner product to each vector, itself left out."""
    out = np.empty((len(vectors), min(k, len(vectors) - 1)), dtype=np.int64)
    for at in range(0, len(vectors), 1024):
        score = vectors[at : at + 1024] @ vectors.T
        score[np.arange(len(score)), at + np.arange(len(score))] = -np.inf
        out[at : at + 1024] = np.argpartition(-score, out.shape[1] - 1, axis=1)[:, : out.shape[1]]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, seed: int = 5) -> np.ndarray:
    """Parts of nearly equal size with few graph edges between them: begins
    with balanced cells around random centres, then moves each vector to the
    part that holds most of its neighbours while that part has room."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), parts, replace=False)]
    room = int(np.ceil(1.1 * len(vectors) / parts))
    part = np.full(len(vectors), -1)

    def deal(wish: np.ndarray) -> np.ndarray:
        """The most wanted part with room left, the most decided vectors first."""
        new, left = np.full(len(wish), -1), np.full(parts, room)
        ranked = np.argsort(-wish, axis=1, kind="stable")
        top = np.sort(wish, axis=1)
        for i in np.argsort(top[:, -2] - top[:, -1] if parts > 1 else top[:, -1], kind="stable"):
            new[i] = next(p for p in ranked[i] if left[p])
            left[new[i]] -= 1
        return new

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for _ in range(6):
        part = deal(unit @ (centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)).T)
        centres = np.stack([unit[part == p].mean(axis=0) if (part == p).any() else centres[p] for p in range(parts)])
    for _ in range(6):
        shares = np.zeros((len(vectors), parts))
        np.add.at(shares, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1.0)
        shares[np.arange(len(vectors)), part] += 0.5
        part = deal(shares)
    return part


class Router:
    """Softmax regression from a vector to the parts of its neighbours."""

    def __init__(self, vectors: np.ndarray, target: np.ndarray, steps: int = 300):
        self.scale = np.sqrt((vectors**2).mean()) or 1.0
        x = self._inputs(vectors)
        w, m, v = np.zeros((x.shape[1], target.shape[1])), 0.0, 0.0
        for t in range(1, steps + 1):
            g = x.T @ (self._softmax(x @ w) - target) / len(x) + 1e-5 * w
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w = w - 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        self.weights = w

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack((vectors / self.scale, np.ones((len(vectors), 1))))

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts from the most to the least probable, per vector."""
        return np.argsort(-(self._inputs(vectors) @ self.weights), axis=1, kind="stable")


def learn_router(sample: np.ndarray, parts: int, s: Partitioning) -> tuple[Router, int]:
    """The classifier, and how many parts a query should ask."""
    graph = neighbour_graph(sample, s.neighbours)
    part = balanced_parts(sample, graph, parts)
    target = np.zeros((len(sample), parts))
    np.add.at(target, (np.repeat(np.arange(len(sample)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
    router = Router(sample, target)
    ranked = router.ranked(sample)
    place = np.argsort(ranked, axis=1)
    asked = np.take_along_axis(place, ranked[:, 0][graph], axis=1)
    found = np.array([(asked < p).mean() for p in range(1, parts + 1)])
    return router, min(parts, int(np.searchsorted(found, s.recall)) + 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that take part: not null or empty, no null or
    non-finite component, not all zero, a key, and the table's most common length."""
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", settings: Partitioning = Partitioning()) -> DataFrame:
    """(query_id, rank, key, score): for every row with ``is_query`` (an
    expression over ``id``) its ``k`` best candidates found among all other
    ids, by inner product in double precision, ties to the smaller id.

    Vectors that are null, zero, of an unusual length, or hold null or
    non-finite components take no part.  A query with fewer than ``k``
    candidates in its parts asks further parts, so it gets ``k`` neighbours
    wherever the table has them.  Of equal vectors only the ``k + 1`` smallest
    ids can be among the results, so a vector shared by very many rows adds no
    more candidates than that.  A repeated row counts once.
    """
    spark, s = vectors.sparkSession, settings
    path = scratch_path(spark, "neighbours")
    # one number per distinct vector keeps the sort keys short
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    rows = usable(vectors, key, vector).dropDuplicates(["id", "vector"])
    few = rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).select("id", "vector")
    few.write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates")
    total = candidates.count()
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000))
    drawn = candidates.where(draw < int(1_000_000 * min(1.0, s.sample / max(total, 1))))
    sample = np.array([r[0] for r in drawn.select("vector").collect()], dtype=np.float64)
    parts = int(min(max(1, total // s.part_rows), max(1, len(sample) // 64)))
    router, probes = learn_router(sample, parts, s) if parts > 1 else (None, 1)
    shared = spark.sparkContext.broadcast(router)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = shared.value.ranked(_matrix(b.column(1)))[:, 0] if shared.value else np.zeros(b.num_rows, int)
            yield pa.record_batch([pa.array(found), b.column(0), b.column(1)], names=["part", "id", "vector"])

    schema = "part long, id long, vector array<double>"
    as_double = lambda df: df.select("id", F.col("vector").cast("array<double>").alias("vector"))
    as_double(candidates).mapInArrow(assign, schema).write.parquet(f"{path}/parts")
    placed = spark.read.parquet(f"{path}/parts")
    sizes = np.zeros(parts, dtype=np.int64)
    for r in placed.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            order = shared.value.ranked(_matrix(b.column(1))) if shared.value else np.zeros((b.num_rows, 1), int)
            held = np.cumsum(sizes[order], axis=1)
            asked = (np.arange(parts) < probes) | (held - sizes[order] < k + 1)
            row, place = np.nonzero(asked)
            yield pa.record_batch([pa.array(order[row, place]), b.column(0).take(pa.array(row)),
                                   b.column(1).take(pa.array(row))], names=["part", "id", "vector"])

    queries = as_double(rows.where(is_query)).mapInArrow(route, schema)
    queries.write.parquet(f"{path}/queries")
    queries = spark.read.parquet(f"{path}/queries")
    asks = {r["part"]: r["count"] for r in queries.groupBy("part").count().collect()}
    blocks = lambda n: max(1, -(-int(n) // s.block))
    shape = spark.createDataFrame([(p, blocks(sizes[p]), blocks(asks.get(p, 0))) for p in range(parts)],
                                  "part long, c long, q long")
    # every block of candidates meets every block of queries of its part
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one = placed.join(F.broadcast(shape), "part").withColumn("cb", F.pmod(F.xxhash64("id"), F.col("c"))).withColumn(
        "qb", spread("q")).withColumn("query", F.lit(False))
    two = queries.join(F.broadcast(shape), "part").withColumn("qb", F.pmod(F.xxhash64("id"), F.col("q"))).withColumn(
        "cb", spread("c")).withColumn("query", F.lit(True))

    def best(unit: pa.Table) -> pa.Table:
        unit = unit.combine_chunks()
        asking = unit["query"].to_numpy()
        ids, all_vectors = unit["id"].to_numpy(), _matrix(unit["vector"].combine_chunks())
        order = np.argsort(ids[~asking], kind="stable")
        known, held = ids[~asking][order], all_vectors[~asking][order]
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for at in range(0, int(asking.sum()) if len(known) else 0, 512):
            q, x = ids[asking][at : at + 512], all_vectors[asking][at : at + 512]
            score = x @ held.T
            score[q[:, None] == known[None, :]] = -np.inf
            top = min(k, len(known))
            edge = -np.partition(-score, top - 1, axis=1)[:, top - 1 : top]
            row, column = np.nonzero((score >= edge) & (score > -np.inf))
            exact = np.einsum("ij,ij->i", x[row], held[column])
            # ties at the edge: candidates are in id order, so a stable sort keeps the smaller ids
            rank = np.lexsort((known[column], -exact, row))
            row, column, exact = row[rank], column[rank], exact[rank]
            nth = np.arange(len(row)) - np.searchsorted(row, row)
            out.append((q[row[nth < k]], known[column[nth < k]], exact[nth < k]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    columns = ["part", "cb", "qb", "query", "id", "vector"]
    met = one.select(columns).union(two.select(columns)).groupBy("part", "cb", "qb").applyInArrow(
        best, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")

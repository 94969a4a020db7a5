"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the nodes of a
    component share one root.

    Each turn maps every node to its smallest neighbour or itself and moves
    all edges along; edges that collapse into one node are done.  With node
    numbers that are hashes, the number of turns grows with the logarithm of
    a component's size.  Lineage is cut after each turn.
    """
    left = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct())
    roots = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        step = cut_lineage(both.select("node", F.least("node", "to").alias("to")))
        if roots is None:
            roots = step.select("node", F.col("to").alias("root"))
        else:
            moved = step.select(F.col("node").alias("root"), "to")
            roots = cut_lineage(roots.join(moved, "root", "left").select(
                "node", F.coalesce("to", "root").alias("root")))
        a = step.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        b = step.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        left = cut_lineage(left.join(a, "a").join(b, "b").where("a_to <> b_to").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
    if roots is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots

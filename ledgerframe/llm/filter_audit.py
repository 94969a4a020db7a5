"""How document filters interact: what each removes depends on which filters
ran before it.

Every document fails some of the filters, which makes a mask.  The outcome of a
mask at each step of every order in which the filters can run is written into
the fields of one wide integer.  Adding up such integers adds up all fields at
once, so a part's documents are counted for all orders by one sum; fields of 64
bits hold any count of rows without running into their neighbours.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import cut_lineage

WHITE = r"[ \t-\r]+"
#: What is counted at every step.
OUTCOMES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_filters(text: Column) -> Column:
    """The filters that a text fails by itself, as bits of a number: 1 under 200
    words; 2 fewer than half of its words distinct; 4 over 3 % capital letters
    (A to Z); 8 any of the characters #$%&*|.  A null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
              100 * capitals.cast("long") > 3 * F.length(text).cast("long"), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failed)), F.lit(0)).cast("int")


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic, n): how many documents of each language fail
    which filters.  Bit 16 marks copies: documents whose text a smaller id has too.

    Each text's smallest id is found by its digest and joined back by digest and id,
    so neither texts nor groups of copies ever meet in one task.  A row without
    an id is no copy.
    """
    marks = labels.groupBy("doc_id").agg(F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"),
                                         F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters(text).alias("mask"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")))
    smallest = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (rows.join(smallest, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
            .groupBy("part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask"), "good", "toxic")
            .agg(F.count(F.lit(1)).alias("n")))


def packed_outcomes(mask: int, good: bool, toxic: bool, orders: list[tuple[int, ...]]) -> int:
    """One document's outcomes at all steps of all ``orders``, in 64-bit fields."""
    fields = np.zeros((len(orders), len(orders[0]), len(OUTCOMES)), dtype="<u8")
    for k, order in enumerate(orders):
        there = True
        for step, f in enumerate(order):
            fails = bool(mask >> f & 1)
            removed = there and fails
            fields[k, step] = (there and not fails, removed, fails and not there, mask == 1 << f, removed and good,
                               removed and toxic)
            there = there and not fails
    return int.from_bytes(fields.tobytes(), "little")


def audit_filters(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from counts per mask.

    ``names`` has a letter per filter, the lowest bit's first.  Counts are of
    documents of the part: ``kept`` after the step, ``removed`` by it, failing
    its filter but removed before (``redundant``) or failing no other filter
    (``unique_fails``), and removed here though good (``good_lost``) or while toxic
    (``toxic_lost``); ``shapley`` is what the step's filter removes, summed over all
    orders.  An empty table has no parts and gives no rows.
    """
    orders = list(permutations(range(len(names))))
    filters = np.array(orders)
    labels = np.repeat(["".join(names[f] for f in order) for order in orders], len(names))

    def audit(part: pa.Table) -> pa.Table:
        total = sum(n * packed_outcomes(mask, good, toxic, orders) for mask, good, toxic, n in zip(
            *(part[c].to_pylist() for c in ("mask", "good", "toxic", "n"))))
        fields = np.frombuffer(total.to_bytes(filters.size * len(OUTCOMES) * 8, "little"), dtype="<i8")
        fields = fields.reshape(filters.size, len(OUTCOMES))
        shapley = np.bincount(filters.ravel(), fields[:, OUTCOMES.index("removed")]).astype(np.int64)
        return pa.table({
            "part": pa.array([part["part"][0].as_py()] * filters.size), "filter_order": pa.array(labels),
            "step": pa.array(np.tile(np.arange(1, len(names) + 1), len(orders)), pa.int32()),
            **{name: pa.array(fields[:, k]) for k, name in enumerate(OUTCOMES)}, "shapley": pa.array(shapley[filters.ravel()])})

    columns = ", ".join(f"{name} long" for name in [*OUTCOMES, "shapley"])
    return counts.groupBy("part").applyInArrow(audit, f"part string, filter_order string, step int, {columns}")

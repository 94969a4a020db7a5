"""Order-dependent column helpers that stay parallel under skew.

A running total or a global row number over a whole key or table is one
task's work if written as a plain window.  Both helpers here range-partition
the rows on the full sort order first: every partition then holds a
contiguous, balanced slice of the order, whatever share of the rows one
key, hour or value holds.  The heavy part runs inside each slice, and only
a small table of per-slice totals is ordered across slices.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.session import write_once


def range_slices(df: DataFrame, order: list, parts: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order`` with its slice number ``_slice``.

    The slice boundaries come from a sample, and a sample taken twice may
    differ, so the assignment is written to the shared checkpoint folder
    once and every later use reads that same copy.
    """
    return write_once(_ranged(df, order, parts).withColumn("_slice", F.spark_partition_id()), "slices")


def _ranged(df: DataFrame, order: list, parts: int | None) -> DataFrame:
    """``df`` in the given order: within each partition, and from one to the next."""
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def prior_sum(df: DataFrame, key: str, order: list, value: str, out: str, parts: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same ``key``
    in ``order`` (0 for the first row).

    Rows are range-partitioned on (key, order); the running sum runs within
    each (slice, key) piece, and the totals of earlier pieces of the same key
    (a table with about one row per key plus one per slice boundary) are
    added back.
    """
    return prior_sum_of_slices(range_slices(df, [key] + list(order), parts), key, order, value, out)


def prior_sum_of_slices(sliced: DataFrame, key: str, order: list, value: str | Column, out: str,
                        keep_slice: bool = False) -> DataFrame:
    """``prior_sum`` of rows that are in ``range_slices`` of (key, order) already;
    with ``keep_slice``, their slice number stays.

    The sums within the slices are written once.  A slice goes on with at most one key
    of those before it, so the sums to add are a table of one row per slice at most.
    """
    money = isinstance(sliced.select(value).schema[0].dataType, T.DecimalType)
    zero = F.lit(Decimal(0)) if money else F.lit(0)
    w_in = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = write_once(sliced.where(F.col(key).isNotNull()).withColumn("_within", F.sum(value).over(w_in)), "sums")
    totals = within.groupBy(key, "_slice").agg(F.sum(value).alias("_piece_total"))
    w_off = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = write_once(totals.select(key, "_slice", F.sum("_piece_total").over(w_off).alias("_offset"))
                         .where("_offset IS NOT NULL"), "offsets")
    summed = (
        within.join(F.broadcast(offsets), [key, "_slice"], "left")
        .withColumn(out, F.coalesce(F.col("_offset"), zero) + F.coalesce(F.col("_within"), zero))
        .drop("_within", "_offset")
    )
    return summed if keep_slice else summed.drop("_slice")


def number_rows(df: DataFrame, order: list, out: str, start: int = 1, parts: int | None = None) -> DataFrame:
    """Add ``out``: the row's 1-based position (plus ``start - 1``) in the
    global ``order``, without a single-partition window over all rows.

    Rows are range-partitioned and sorted on ``order``, and numbered as they lie in each
    slice; slice sizes (one row per slice, broadcast) become offsets.
    """
    # the id counts a partition's rows in its lower 33 bits and has the partition's number above them
    placed = write_once(_ranged(df, list(order), parts).withColumn("_place", F.monotonically_increasing_id()), "numbered")
    piece = F.shiftright("_place", 33)
    sizes = placed.groupBy(piece.alias("_slice")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_slice",
        F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (
        placed.withColumn("_slice", piece).join(F.broadcast(offsets), "_slice")
        .withColumn(out, (F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1) + F.lit(start)).cast("long"))
        .drop("_place", "_offset", "_slice")
    )

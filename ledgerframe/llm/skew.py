"""Joins whose left side may hold most of its rows under a few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has one row per key and in
    ``count`` the number of ``rows`` under it.

    Keys with at least a thousandth of all rows, of which there can be no more
    than a thousand, are broadcast, so their rows stay where they are; only
    the rest is shuffled.  Both tables are read twice and should be cheap.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) * HOT_KEYS >= total
    often = F.broadcast(table.where(hot).drop(count))
    seldom = table.where(~hot).drop(count)
    return rows.join(often, key).unionByName(rows.join(often, key, "left_anti").join(seldom, key))


def keep_counted(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """The ``rows`` whose key is in ``table``, which has one row per key and in
    ``count`` the number of ``rows`` under it.

    Rows are computed once.  Those of a key with at least a thousandth of all
    rows are dealt over several tasks by their content, to copies of its entry;
    there can be no more than a thousand such copies.  ``table`` is read
    three times and should be cheap.
    """
    total = table.agg(F.sum(count)).first()[0] or 1
    parts = table.select(key, F.floor(F.col(count) * HOT_KEYS / total).cast("int").alias("_parts"))
    often = F.broadcast(parts.where("_parts > 0"))
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_parts", F.lit(0)) + 1).cast("int")
    entries = parts.select(key, F.explode(F.sequence(F.lit(0), F.col("_parts"))).alias("_part"))
    return (rows.join(often, key, "left").withColumn("_part", part)
            .join(entries, [key, "_part"], "left_semi").select(rows.columns))

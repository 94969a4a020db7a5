"""Writing tables laid out for their usual filters.

A row store speeds these lookups with B-tree indexes; on Parquet the same
access paths come from directory partitioning (pruned by the planner) and
sorted files (row-group min/max statistics let the scan skip data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How each kept ledger table is laid out: partition columns and sort order.
LAYOUTS = {
    "transfers": {"partition_by": ["year"], "sort_by": ["date", "id"],
                  "derive": {"year": lambda: F.year("date")}},
    "accounts": {"partition_by": ["type"], "sort_by": ["balance", "id"]},
    "user_accounts": {"partition_by": [], "sort_by": ["user_id", "account_id"]},
    "users": {"partition_by": [], "sort_by": ["id"]},
    "banks": {"partition_by": [], "sort_by": ["id"]},
    "attachments": {"partition_by": [], "sort_by": ["transaction_id", "id"]},
}


def write_clustered(df: DataFrame, table: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` under ``path`` with the layout registered for ``table``.

    Rows are range-partitioned on the partition and sort columns so each
    output file covers a narrow key range, then sorted within each task.
    """
    layout = LAYOUTS.get(table, {"partition_by": [], "sort_by": []})
    for name, make in layout.get("derive", {}).items():
        df = df.withColumn(name, make())
    parts, order = layout["partition_by"], layout["sort_by"]
    keys = parts + order
    if keys:
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = df.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def layout_report(spark: SparkSession, table: str, path: str) -> DataFrame:
    """What the files that ``write_clustered`` wrote hold: per partition its
    ``rows``, the least and greatest value of the first sort column (``low`` and
    ``high``), and ``ordered``: rows ascend within every file, and the ranges of two
    files share an end value at most.

    Rows are compared in the order in which they lie in their file, so nothing
    but the files themselves is trusted.
    """
    layout = LAYOUTS[table]
    parts, order = layout["partition_by"], layout["sort_by"]
    partition = F.concat_ws("/", *[F.col(c).cast("string") for c in parts]) if parts else F.lit("all")
    rows = spark.read.parquet(path).select(
        partition.alias("partition"), F.struct(*order).alias("value"), "_metadata.file_path", "_metadata.row_index")
    before = F.lag("value").over(Window.partitionBy("file_path").orderBy("row_index"))
    files = rows.withColumn("falls", F.coalesce(F.col("value") < before, F.lit(False))).groupBy("partition", "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("low"), F.max("value").alias("high"), F.max("falls").alias("falls"))
    reached = F.max("high").over(Window.partitionBy("partition").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("falls", F.col("falls") | F.coalesce(F.col("low") < reached, F.lit(False))).groupBy("partition").agg(
        F.sum("rows").alias("rows"), F.min("low")[order[0]].alias("low"), F.max("high")[order[0]].alias("high"),
        (~F.max("falls")).alias("ordered"))

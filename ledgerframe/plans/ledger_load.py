"""Load the raw ledger tables, quarantine rows that break the schema rules,
and write the clean tables laid out for their usual filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.operators import integrity as I
from ledgerframe.session import scratch_path, small_side
from ledgerframe.sources import LedgerTables
from ledgerframe.sources.writers import layout_report, write_clustered


def ledger_tables(db: LedgerTables) -> dict[str, DataFrame]:
    return {name: getattr(db, name) for name in I.LEDGER_TABLES}


def shared_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` that different rows hold.  Exact copies count once; only rows
    whose value is repeated are compared as a whole."""
    repeated = small_side(I.repeated_values(rows, columns).select(*columns))
    return I.repeated_values(rows.join(repeated, columns, "left_semi").dropDuplicates(), columns).select(*columns)


def flag_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """Distinct rows of ``table`` with ``_key`` and ``_rules``, the array of
    every schema rule the row breaks (empty when the row is clean)."""
    rows = tables[table].dropDuplicates()
    local = I.not_null_rules(table) + I.domain_rules(table) + I.bound_rules(table)
    flagged = rows.withColumn("_local", I._tagged(table, local))
    flagged = I.foreign_key_flags(tables, table, flagged)
    fk_cols = [c for child, c, _, _ in I.FOREIGN_KEYS if child == table]
    unique_cols = []
    for t, columns in I.UNIQUE:
        if t != table:
            continue
        name = "_uq_" + "_".join(columns)
        dup = small_side(shared_values(tables[table], columns).withColumn(name, F.lit(True)))
        flagged = flagged.join(dup, columns, "left").fillna(False, subset=[name])
        unique_cols.append((name, "unique:" + ",".join(columns)))
    extra = [F.when(F.col(f"_fk_{c}"), F.lit(f"fk:{c}")) for c in fk_cols]
    extra += [F.when(F.col(name), F.lit(rule)) for name, rule in unique_cols]
    rules = F.concat(F.col("_local"), F.array_compact(F.array(*extra))) if extra else F.col("_local")
    keep = tables[table].columns
    return flagged.select(*keep, I.row_key(table).alias("_key"), rules.alias("_rules"))


def write_clean(tables: dict[str, DataFrame], table: str, out: str) -> DataFrame:
    """Write the distinct rows of ``table`` with their broken rules to ``staged``, and
    those without any, laid out for their usual filters, to ``clean``."""
    flag_rows(tables, table).write.parquet(f"{out}/staged/{table}")
    staged = tables[table].sparkSession.read.parquet(f"{out}/staged/{table}")
    write_clustered(staged.filter(F.size("_rules") == 0).drop("_key", "_rules"), table, f"{out}/clean/{table}.parquet")
    return staged


def load_bank_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and write the six ledger tables; return per-table counts.

    Under ``out_dir`` (a new folder under the shared checkpoint root when not
    given) it writes ``staged/<table>`` (every distinct row with its broken
    rules), ``clean/<table>.parquet`` (the kept rows, clustered) and ``quarantine``
    (table, key, rule of each quarantined row and rule).
    """
    out = (out_dir or scratch_path(spark, "load_bank_tables")).rstrip("/")
    db = LedgerTables(spark, data_dir)
    tables = ledger_tables(db)
    counts = []
    quarantine_parts = []
    for table in I.LEDGER_TABLES:
        staged = write_clean(tables, table, out)
        quarantine_parts.append(
            staged.filter(F.size("_rules") > 0)
            .select(F.lit(table).alias("table"), F.col("_key").alias("key"), F.explode("_rules").alias("rule")))
        read = tables[table].agg(F.count(F.lit(1))).scalar()
        counts.append(staged.agg(
            F.count_if(F.size("_rules") == 0).alias("rows_kept"),
            F.count_if(F.size("_rules") > 0).alias("rows_quarantined"),
        ).select(F.lit(table).alias("table"), read.alias("rows_read"), "rows_kept", "rows_quarantined"))
    reduce(DataFrame.unionByName, quarantine_parts).write.parquet(f"{out}/quarantine")
    summary_schema = T.StructType([
        T.StructField("table", T.StringType()), T.StructField("rows_read", T.LongType()),
        T.StructField("rows_kept", T.LongType()), T.StructField("rows_quarantined", T.LongType())])
    rows = [tuple(r) for r in reduce(DataFrame.unionByName, counts).collect()]
    return spark.createDataFrame(rows, summary_schema)


def write_clustered_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean transfers, accounts, users and ownership rows laid out for
    their usual filters, and report what the written files hold: per partition
    its rows, its range of sort values, and whether the files are in order."""
    out = (out_dir or scratch_path(spark, "write_clustered_tables")).rstrip("/")
    tables = ledger_tables(LedgerTables(spark, data_dir))
    sorted_by = {"transfers": "date", "accounts": "balance", "users": "user", "user_accounts": "user"}
    ends = [("date", "first_date", "last_date", "timestamp_ntz"), ("balance", "lowest_balance", "highest_balance", "decimal(12,2)"),
            ("user", "first_user", "last_user", "long")]
    parts = []
    for table, value in sorted_by.items():
        write_clean(tables, table, out)
        ranges = [(F.col(end) if value == of else F.lit(None)).cast(kind).alias(name)
                  for of, first, last, kind in ends for end, name in (("low", first), ("high", last))]
        parts.append(layout_report(spark, table, f"{out}/clean/{table}.parquet").select(
            F.lit(table).alias("table"), "partition", "rows", *ranges, "ordered"))
    return reduce(DataFrame.unionByName, parts)

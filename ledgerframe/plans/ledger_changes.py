"""Jobs that change the bank tables of a folder and write the changed
tables to a new folder (a new one under the shared checkpoint root when
none is given).  Each returns its report as a DataFrame."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import changes as C
from ledgerframe.operators import posting as P
from ledgerframe.operators.evidence import read_evidence
from ledgerframe.plans.ledger_posting import run_balance_history, screen_requests
from ledgerframe.session import cut_lineage, scratch_path, small_side, write_once
from ledgerframe.sources import LedgerTables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or scratch_path(spark, name)).rstrip("/")


def reset_passwords(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the users table with the winning password changes applied."""
    out = _out(spark, out_dir, "reset_passwords")
    db = LedgerTables(spark, data_dir)
    C.reset_passwords(db.users, db.password_resets).write.parquet(f"{out}/users.parquet")
    return spark.read.parquet(f"{out}/users.parquet")


def open_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accounts and ownership with the opened accounts appended;
    return the decision on every request."""
    out = _out(spark, out_dir, "open_accounts")
    db = LedgerTables(spark, data_dir)
    o = C.open_accounts(db.accounts, db.users, db.banks, db.account_openings)
    o.decisions.write.parquet(f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    opened = decided.filter("accepted").join(
        db.account_openings.select("request_id", "user_id", "type", "bank_id"), "request_id")
    db.accounts.unionByName(opened.select(F.col("account_id").alias("id"), "type", "balance", "bank_id")) \
        .write.parquet(f"{out}/accounts.parquet")
    db.user_accounts.unionByName(opened.select("user_id", "account_id")).write.parquet(f"{out}/user_accounts.parquet")
    return decided


def insert_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert the users rows as a batch into an empty table; write the
    accepted rows and the refused ones with their broken rule."""
    out = _out(spark, out_dir, "insert_users")
    accepted, refused = C.insert_users(LedgerTables(spark, data_dir).users)
    accepted.write.parquet(f"{out}/users.parquet")
    refused.write.parquet(f"{out}/refused")
    return spark.read.parquet(f"{out}/users.parquet")


def ingest_attachments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the attachments with their contents and checked links, and
    quarantine those whose named transfer is unknown."""
    out = _out(spark, out_dir, "ingest_attachments")
    db = LedgerTables(spark, data_dir)
    C.ingest_attachments(db.attachments, db.transfers).write.parquet(f"{out}/attachments.parquet")
    linked = spark.read.parquet(f"{out}/attachments.parquet")
    db.attachments.join(linked.filter(~F.col("linked")).select("id"), "id", "left_semi") \
        .filter(F.col("transaction_id").isNotNull()).write.parquet(f"{out}/quarantine")
    return linked.drop("file")


def load_evidence_files(spark: SparkSession, folder: str, transfers: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load the evidence files below ``folder``; what each belongs to is read from its
    path.  Writes the attachments with their contents, and those whose transfer is
    unknown to a quarantine; returns all with size and SHA-256 checksum."""
    out = _out(spark, out_dir, "load_evidence_files")
    files = write_once(read_evidence(spark, folder), "evidence")
    C.ingest_attachments(files, transfers).write.parquet(f"{out}/attachments.parquet")
    loaded = spark.read.parquet(f"{out}/attachments.parquet")
    files.where("transaction_id IS NOT NULL").join(loaded.where("NOT linked").select("id"), "id", "left_semi") \
        .write.parquet(f"{out}/quarantine")
    return loaded.withColumn("checksum", F.sha2("file", 256)).drop("file")


CASCADE_TABLES = ["accounts", "user_accounts", "transfers", "attachments"]


def _tables(db: LedgerTables) -> dict[str, DataFrame]:
    return {t: getattr(db, t) for t in ("banks", "users", "accounts", "user_accounts", "transfers", "attachments",
                                        "payment_requests", "fund_requests")}


def _write_cascade(c: C.Cascade, out: str, order: list[str]) -> DataFrame:
    for t in order:
        c.remaining[t].write.parquet(f"{out}/{t}.parquet")
    return C.removed_counts(c, order)


def delete_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None, ids=(2,)) -> DataFrame:
    """Delete accounts by id with everything that depends on them."""
    c = C.delete_accounts(_tables(LedgerTables(spark, data_dir)), list(ids))
    return _write_cascade(c, _out(spark, out_dir, "delete_accounts"), CASCADE_TABLES)


def delete_user_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         user_ids=(1,)) -> DataFrame:
    """Delete every account of the users with its dependants; users stay."""
    c = C.delete_user_accounts(_tables(LedgerTables(spark, data_dir)), list(user_ids))
    return _write_cascade(c, _out(spark, out_dir, "delete_user_accounts"), CASCADE_TABLES)


def delete_bank(spark: SparkSession, data_dir: str, out_dir: str | None = None, bank_id: int = 1) -> DataFrame:
    """Delete a bank and cascade to its accounts and their dependants."""
    c = C.delete_bank(_tables(LedgerTables(spark, data_dir)), bank_id)
    return _write_cascade(c, _out(spark, out_dir, "delete_bank"), CASCADE_TABLES + ["banks"])


def erase_user(spark: SparkSession, data_dir: str, out_dir: str | None = None, user_id: int = 1) -> DataFrame:
    """Erase a user with their accounts and all that depends on them, after the
    payment requests are posted; return the rows that each table lost."""
    out = _out(spark, out_dir, "erase_user")
    history = cut_lineage(run_balance_history(spark, data_dir))
    c = C.erase_user(_tables(LedgerTables(spark, data_dir)), history, user_id)
    order = ["users", *CASCADE_TABLES, "balance_history"]
    counts = _write_cascade(c, out, order)
    _check_references(spark, c, out, order)
    return counts


def _check_references(spark: SparkSession, c: C.Cascade, out: str, written: list[str]) -> None:
    """Stop if a written table still refers to a removed row."""
    removed = {parent: small_side(c.removed[parent].select("id").distinct())
               for parent in ("users", "accounts", "transfers", "banks") if parent in written}
    for table, column, parent in (("user_accounts", "user_id", "users"), ("user_accounts", "account_id", "accounts"),
                                  ("transfers", "from_account_id", "accounts"), ("transfers", "to_account_id", "accounts"),
                                  ("attachments", "transaction_id", "transfers"), ("accounts", "bank_id", "banks"),
                                  ("balance_history", "account_id", "accounts")):
        if table not in written or parent not in written:
            continue
        gone = removed[parent].select(F.col("id").alias(column))
        if not spark.read.parquet(f"{out}/{table}.parquet").join(gone, column, "left_semi").isEmpty():
            raise RuntimeError(f"{table}.{column} still refers to removed {parent}")


def close_bank(spark: SparkSession, data_dir: str, out_dir: str | None = None, bank_id: int = 1) -> DataFrame:
    """Close a bank after the payment requests are posted: delete it with its
    accounts and all that depends on them, balance history included.  Returns a
    closing record of every account."""
    out = _out(spark, out_dir, "close_bank")
    tables = _tables(LedgerTables(spark, data_dir))
    legs = screen_requests(spark, data_dir).legs
    c = C.delete_bank(tables | {"balance_history": cut_lineage(P.history_rows(legs))}, bank_id)
    order = ["banks", *CASCADE_TABLES, "balance_history"]
    _write_cascade(c, out, order)
    _check_references(spark, c, out, order)
    C.closing_records(c, P.posted_balances(tables["accounts"], legs)).write.parquet(f"{out}/closing_records")
    return spark.read.parquet(f"{out}/closing_records")


def purge_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       before: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Write transfers and attachments without transfers before a date and the
    files attached to them; return the rows removed and kept."""
    out = _out(spark, out_dir, "purge_transactions")
    db = LedgerTables(spark, data_dir)
    counts = []
    for table, left in C.purge_transactions(db.transfers, db.attachments, before).items():
        left.write.parquet(f"{out}/{table}.parquet")
        kept = spark.read.parquet(f"{out}/{table}.parquet").count()
        counts.append((table, getattr(db, table).count() - kept, kept))
    return spark.createDataFrame(counts, "table string, removed long, kept long")


def add_users(spark: SparkSession, data_dir: str, batch: DataFrame, order: str, out_dir: str | None = None) -> DataFrame:
    """Write the user table with the accepted rows of ``batch`` added, and the
    refused ones with the broken rule; return the new rows."""
    out = _out(spark, out_dir, "add_users")
    users = LedgerTables(spark, data_dir).users
    accepted, refused = C.add_users(users, batch, order)
    accepted.write.parquet(f"{out}/added")
    refused.write.parquet(f"{out}/refused")
    added = spark.read.parquet(f"{out}/added")
    users.unionByName(added).write.parquet(f"{out}/users.parquet")
    return added


def rekey_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   offset: int = C.REKEY_OFFSET) -> DataFrame:
    """Renumber every account id by ``offset``, write every changed table,
    verify that no old id is still referred to, and return the changed
    row counts per column."""
    out = _out(spark, out_dir, "rekey_accounts")
    tables = _tables(LedgerTables(spark, data_dir))
    mapping = tables["accounts"].select(F.col("id").alias("old")).filter(F.col("old").isNotNull()).distinct() \
        .withColumn("new", F.col("old") + F.lit(offset))
    new_tables, counts = C.rekey(tables, mapping)
    for t in ["accounts"] + list(C.ACCOUNT_REFERENCES):
        new_tables[t].write.parquet(f"{out}/{t}.parquet")
    written = {t: spark.read.parquet(f"{out}/{t}.parquet") for t in ["accounts"] + list(C.ACCOUNT_REFERENCES)}
    stale = C.stale_references(written, mapping).limit(1).collect()
    if stale:
        raise RuntimeError(f"re-keyed tables still refer to old account ids: {stale}")
    return counts


def rekey_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 offset: int = C.REKEY_OFFSET) -> DataFrame:
    """Renumber users, banks and transactions by ``offset``, carry the new ids
    into every column that refers to them, write the changed tables, verify
    that no old id is left, and return the changed rows per column."""
    out = _out(spark, out_dir, "rekey_ledger")
    db = LedgerTables(spark, data_dir)
    old = {t: getattr(db, t) for parent, found in C.PARENT_REFERENCES.items() for t in (parent, *(t for t, _ in found))}
    counts = []
    for table, df in C.rekey_parents(old, offset).items():
        flags = [c for c in df.columns if c.startswith("_changed_")]
        changed = Observation()
        df.observe(changed, *[F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in flags]) \
            .select(old[table].columns).write.parquet(f"{out}/{table}.parquet")
        counts += [(table, c.removeprefix("_changed_"), changed.get[c]) for c in flags]
    for parent, references in C.PARENT_REFERENCES.items():
        ids = old[parent].select("id").distinct()
        gone = ids.join(ids.select(F.col("id") + F.lit(offset)).toDF("id"), "id", "left_anti")
        for table, column in [(parent, "id"), *references]:
            left = spark.read.parquet(f"{out}/{table}.parquet").select(F.col(column).alias("id"))
            if not left.join(gone, "id", "left_semi").isEmpty():
                raise RuntimeError(f"{table}.{column} still holds old ids of {parent}")
    return spark.createDataFrame(counts, "table string, column string, changed long")


def renumber_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number users by username, banks by name and transactions by date, from 1 on,
    and carry the new ids into every column that refers to them.

    Writes the changed tables, the old and new ids (``numbers/<table>``) and the
    references that named no row (``lost_references``); returns how many rows hold
    each new value of each referring column.
    """
    out = _out(spark, out_dir, "renumber_ledger")
    db = LedgerTables(spark, data_dir)
    tables = {t: getattr(db, t) for parent, found in C.PARENT_REFERENCES.items() for t in (parent, *(t for t, _ in found))}
    numbers = {}
    for table, order in (("users", "username"), ("banks", "name"), ("transfers", "date")):
        C.natural_numbers(tables[table], order).write.parquet(f"{out}/numbers/{table}")
        numbers[table] = spark.read.parquet(f"{out}/numbers/{table}")
    renumbered, lost = C.renumber(tables, numbers)
    for table, df in renumbered.items():
        df.write.parquet(f"{out}/{table}.parquet")
    lost.write.parquet(f"{out}/lost_references")
    found = [spark.read.parquet(f"{out}/{table}.parquet").where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "rows")
        for references in C.PARENT_REFERENCES.values() for table, column in references]
    return reduce(DataFrame.unionByName, found)

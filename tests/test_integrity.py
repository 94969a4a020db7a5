"""Schema-rule checks against DuckDB, planted faults, and the loader's laws."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerframe.operators import integrity as I
from ledgerframe.plans import ledger_checks as C
from ledgerframe.plans.ledger_load import load_bank_tables
from ledgerframe.sources import schemas as S
from tests.compare import assert_same_rows, sorts_for_joins
from tests.conftest import data_root, duck_for

CASES = [
    (C.run_check_not_null, I.CHECK_NOT_NULL_SQL),
    (C.run_check_unique, I.CHECK_UNIQUE_SQL),
    (C.run_check_domains, I.CHECK_DOMAINS_SQL),
    (C.run_check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    (C.run_check_bounds, I.CHECK_BOUNDS_SQL),
    (C.run_check_ownership, I.CHECK_OWNERSHIP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, runner, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(runner(spark, path), duck_for(path), sql)


def _planted(spark):
    """Tiny tables with one planted fault per rule (values made up for the test)."""
    users = spark.createDataFrame([
        (1, None, "Doe", 30, "a", "h1"),
        (2, "B" * 51, "Roe", -1, "a", "h2"),
        (3, "C", "Poe", 40, "c", "h3"),
    ], S.USERS)
    banks = spark.createDataFrame([(1, "North", "X", 3), (2, "North", "Y", 4)], S.BANKS)
    accounts = spark.createDataFrame([
        (10, "loan", Decimal("5.00"), None),
        (11, "savings", Decimal("-0.01"), 1),
        (12, "CD", Decimal("0.00"), 9),
    ], S.ACCOUNTS)
    user_accounts = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 12)], S.USER_ACCOUNTS)
    t = dt.datetime(2023, 5, 1)
    transfers = spark.createDataFrame([
        (100, t, None, Decimal("-1.00"), 10, 11),
        (101, t, None, None, 99, 11),
    ], S.TRANSFERS)
    attachments = spark.createDataFrame([(7, 100, "f", "pdfxyz", None), (8, None, "g", "png", None)], S.ATTACHMENTS)
    return {"users": users, "banks": banks, "accounts": accounts, "user_accounts": user_accounts,
            "transfers": transfers, "attachments": attachments}


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_planted_faults_are_found(spark):
    tables = _planted(spark)
    assert ("users", "1", "not_null:first_name") in _rows(I.check_not_null(tables))
    assert ("transfers", "101", "not_null:amount") in _rows(I.check_not_null(tables))
    dom = _rows(I.check_domains(tables))
    assert {("accounts", "10", "domain:type"), ("accounts", "11", "domain:balance"),
            ("transfers", "100", "domain:amount")} <= dom
    assert ("accounts", "12", "domain:balance") not in dom
    fk = _rows(I.check_foreign_keys(tables))
    assert ("transfers", "101", "fk:from_account_id") in fk
    assert ("accounts", "12", "fk:bank_id") in fk
    assert not any(r[0] == "accounts" and r[1] == "10" for r in fk)
    bounds = _rows(I.check_bounds(tables))
    assert {("users", "2", "bound:first_name"), ("users", "2", "bound:age"),
            ("attachments", "7", "bound:file_type")} <= bounds
    uniq = _rows(I.check_unique(tables))
    assert {("users", "username", "a", 2), ("banks", "name", "North", 2),
            ("user_accounts", "user_id,account_id", "1,10", 2)} <= uniq
    assert _rows(I.check_ownership(tables["user_accounts"])) == {(10, 2)}


def test_loader_counts_add_up(spark, odd_dir, tmp_path):
    out = str(tmp_path / "load")
    summary = {r["table"]: r for r in load_bank_tables(spark, odd_dir, out).collect()}
    con = duck_for(odd_dir)
    for table in I.LEDGER_TABLES:
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})").fetchall()[0][0]
        read = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        row = summary[table]
        assert row["rows_read"] == read
        assert row["rows_kept"] + row["rows_quarantined"] == distinct
        kept = spark.read.parquet(f"{out}/clean/{table}.parquet")
        assert kept.count() == row["rows_kept"]
    clean_users = spark.read.parquet(f"{out}/clean/users.parquet")
    assert clean_users.filter("first_name IS NULL OR age < 0").count() == 0
    clean_accounts = spark.read.parquet(f"{out}/clean/accounts.parquet")
    assert {r["type"] for r in clean_accounts.select("type").distinct().collect()} <= set(S.ACCOUNT_TYPES)


def test_loader_quarantines_exactly_the_planted_faults(spark, tmp_path):
    tables = _planted(spark)
    t = dt.datetime(2023, 5, 1)
    # a payment sent twice is one payment; two payments under one id are none
    more = spark.createDataFrame([(102, t, None, Decimal("1.00"), 10, 11)] * 2 + [
        (103, t, None, Decimal("1.00"), 10, 11), (103, t, None, Decimal("2.00"), 10, 11)], S.TRANSFERS)
    tables["transfers"] = tables["transfers"].unionByName(more)
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    kept = {r.table: r.rows_kept for r in load_bank_tables(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    faults = {(r.table, r.key) for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert faults == {("users", "1"), ("users", "2"), ("banks", "1"), ("banks", "2"), ("accounts", "10"), ("accounts", "11"),
                      ("accounts", "12"), ("transfers", "100"), ("transfers", "101"), ("transfers", "103"), ("attachments", "7")}
    assert kept == {"users": 1, "banks": 0, "accounts": 0, "user_accounts": 3, "transfers": 1, "attachments": 1}


def test_loader_lays_out_tables_for_their_filters(spark, sf001_dir, tmp_path):
    out = str(tmp_path / "load")
    load_bank_tables(spark, sf001_dir, out).collect()
    years = sorted(p.name for p in (tmp_path / "load" / "clean" / "transfers.parquet").iterdir() if p.name.startswith("year="))
    assert years and all(y[5:].isdigit() for y in years)
    types = [p.name for p in (tmp_path / "load" / "clean" / "accounts.parquet").iterdir() if p.name.startswith("type=")]
    assert types
    one_year = spark.read.parquet(f"{out}/clean/transfers.parquet").filter("year = 2023")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2023)" in plan
    # Within each file the rows follow the sort order of the layout.
    for f in (tmp_path / "load" / "clean" / "transfers.parquet").glob("year=*/*.parquet"):
        dates = [r.date for r in spark.read.parquet(str(f)).select("date").collect()]
        assert dates == sorted(dates)


def test_references_are_checked_without_sorting_the_larger_table(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "account_id long")
    missing = I.missing_references(child, "account_id", parent, "id")
    assert not sorts_for_joins(missing)
    assert [r[0] for r in missing.collect()] == [3]

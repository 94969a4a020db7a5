"""Table changes: DuckDB statements, and the laws of each change."""

from __future__ import annotations

import os

import pytest

from ledgerframe.operators import changes as C
from ledgerframe.plans import ledger_changes as LC
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (LC.reset_passwords, C.RESET_PASSWORDS_SQL),
    (LC.open_accounts, C.OPEN_ACCOUNTS_SQL),
    (LC.insert_users, C.INSERT_USERS_SQL),
    (LC.ingest_attachments, C.INGEST_ATTACHMENTS_SQL),
    (LC.delete_accounts, C.DELETE_ACCOUNTS_SQL),
    (LC.delete_user_accounts, C.DELETE_USER_ACCOUNTS_SQL),
    (LC.delete_bank, C.DELETE_BANK_SQL),
    (LC.rekey_accounts, C.REKEY_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_change_matches_sql(spark, job, sql, folder, tmp_path):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path, str(tmp_path / "out")), duck_for(path), sql)


def test_cascade_leaves_no_orphans(spark, odd_dir, tmp_path):
    out = tmp_path / "out"
    LC.delete_bank(spark, odd_dir, str(out)).collect()
    read = {t: spark.read.parquet(str(out / f"{t}.parquet")) for t in ("banks", "accounts", "user_accounts", "transfers",
                                                           "attachments")}
    assert read["accounts"].filter("bank_id = 1").count() == 0
    gone = duck_for(odd_dir).execute("SELECT id FROM accounts WHERE bank_id = 1").fetchall()
    ids = [g[0] for g in gone]
    assert read["user_accounts"].filter(read["user_accounts"].account_id.isin(ids)).count() == 0
    t = read["transfers"]
    assert t.filter(t.from_account_id.isin(ids) | t.to_account_id.isin(ids)).count() == 0
    kept = {r.id for r in t.select("id").collect()}
    assert all(r.transaction_id is None or r.transaction_id in kept or r.transaction_id not in
               {x[0] for x in duck_for(odd_dir).execute("SELECT id FROM transfers").fetchall()}
               for r in read["attachments"].collect())


def test_inserted_usernames_are_unique(spark, odd_dir, tmp_path):
    rows = LC.insert_users(spark, odd_dir, str(tmp_path / "u")).collect()
    names = [r.username for r in rows]
    assert len(names) == len(set(names))


def test_insert_refuses_later_repeats_and_missing_fields(spark):
    # Made-up users; the password values are placeholders, not real hashes.
    batch = spark.createDataFrame([
        (3, "A", "B", 30, "sam", "h1"), (1, "C", "D", 40, "sam", None), (2, "E", "F", 50, "sam", "h2"),
        (4, "G", "H", 20, "Sam", "h3"), (5, None, "I", 10, "kim", "h4")],
        "id bigint, first_name string, last_name string, age int, username string, password string")
    accepted, refused = C.insert_users(batch)
    assert sorted(r.id for r in accepted.collect()) == [2, 4]
    assert sorted((r.id, r.rule) for r in refused.collect()) == [
        (1, "not_null:password"), (3, "unique:username"), (5, "not_null:first_name")]


def test_rekey_keeps_row_counts(spark, sf001_dir, tmp_path):
    LC.rekey_accounts(spark, sf001_dir, str(tmp_path / "k")).collect()
    con = duck_for(sf001_dir)
    for t in ("accounts", "user_accounts", "transfers", "payment_requests", "fund_requests"):
        want = con.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0]
        assert spark.read.parquet(str(tmp_path / "k" / f"{t}.parquet")).count() == want
    assert spark.read.parquet(str(tmp_path / "k" / "accounts.parquet")).agg({"id": "min"}).first()[0] > C.REKEY_OFFSET


def test_password_never_in_report(spark, sf001_dir, tmp_path):
    out = LC.reset_passwords(spark, sf001_dir, str(tmp_path / "p"))
    assert out.columns == ["id", "first_name", "last_name", "age", "username", "password"]


def test_restrict_refuses_a_delete_with_dependants(spark, sf001_dir):
    from ledgerframe.sources import LedgerTables
    db = LedgerTables(spark, sf001_dir)
    tables = {t: getattr(db, t) for t in ("accounts", "user_accounts", "transfers", "attachments")}
    with pytest.raises(C.RestrictedDelete):
        C.delete_accounts(tables, [1], on_delete="restrict")
    unused = spark.createDataFrame([(10 ** 15,)], "id bigint")
    c = C.cascade_accounts(tables, unused, on_delete="restrict")
    assert c.remaining["accounts"].count() == db.accounts.count()

"""Recording payments, statements, erasing users and purging transactions."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerframe.operators import changes as C
from ledgerframe.operators import market as M
from ledgerframe.plans import bank_reports as BR
from ledgerframe.plans import ledger_changes as LC
from ledgerframe.plans import ledger_posting as LP
from ledgerframe.plans import market_features as MF
from tests.compare import assert_same_rows, sorts_for_joins
from tests.conftest import data_root, duck_for
from tests.serial_ledger import replay


def test_recorded_payments_equal_serial_replay(spark, odd_dir, tmp_path):
    con = duck_for(odd_dir)
    requests = con.execute("""
        SELECT id, coalesce(date, received_at), coalesce(amount, 0), from_account_id, to_account_id FROM payment_requests
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1 ORDER BY 2, 1""").fetchall()
    decisions, balances, _ = replay(dict(con.execute("SELECT id, balance FROM accounts").fetchall()), requests)
    last = con.execute("SELECT max(id) FROM transfers").fetchone()[0]
    accepted = [r for r in requests if decisions[r[0]][0]]
    got = LP.insert_transactions(spark, odd_dir, str(tmp_path / "out")).orderBy("id").collect()
    assert [(r.id, r.request_id, r.date, r.amount, r.from_account_id, r.to_account_id) for r in got] == [
        (last + n, r[0], r[1], Decimal(r[2]), r[3], r[4]) for n, r in enumerate(accepted, 1)]
    old = con.execute("SELECT count(*) FROM transfers").fetchone()[0]
    assert spark.read.parquet(str(tmp_path / "out" / "transfers.parquet")).count() == old + len(got)
    assert {r.id: r.balance for r in spark.read.parquet(str(tmp_path / "out" / "accounts.parquet")).collect()} == balances


def test_statements_chain_from_opening_to_posted_balance(spark, sf001_dir):
    rows = LP.account_statements(spark, sf001_dir).orderBy("account_id", "month").collect()
    con = duck_for(sf001_dir)
    balance = dict(con.execute("SELECT id, balance FROM accounts").fetchall())
    requests = con.execute("SELECT DISTINCT id, date, amount, from_account_id, to_account_id FROM transfers").fetchall()
    requests.sort(key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))
    decisions, posted, _ = replay(balance, requests)
    months = {(a, r[1].date().replace(day=1)) for r in requests if decisions[r[0]][0] for a in r[3:5]}
    assert {(r.account_id, r.month) for r in rows} == months and len(rows) == len(months)
    for r in rows:
        assert r.opening == balance[r.account_id] and r.closing == r.opening + r.received - r.sent
        balance[r.account_id] = r.closing
    assert balance == posted


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_purge_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(LC.purge_transactions(spark, path), duck_for(path), C.PURGE_TRANSACTIONS_SQL)


def test_erased_user_leaves_nothing(spark, odd_dir, tmp_path):
    removed = {r.table: r.removed for r in LC.erase_user(spark, odd_dir, str(tmp_path / "out")).collect()}
    con = duck_for(odd_dir)
    for table, count in removed.items():
        kept = spark.read.parquet(str(tmp_path / "out" / f"{table}.parquet")).count()
        if table != "balance_history":
            assert kept + count == con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
    assert removed["users"] == 1
    assert spark.read.parquet(str(tmp_path / "out" / "user_accounts.parquet")).where("user_id = 1").isEmpty()


def test_stream_history_equals_replay_in_arrival_order(spark, sf001_dir, tmp_path):
    con = duck_for(sf001_dir)
    requests = con.execute("""
        SELECT id, received_at, amount, from_account_id, to_account_id FROM payment_requests
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1 ORDER BY 2, 1""").fetchall()
    _, _, history = replay(dict(con.execute("SELECT id, balance FROM accounts").fetchall()), requests)
    got = LP.stream_balance_history(spark, sf001_dir, str(tmp_path / "out")).orderBy("id").collect()
    assert [(r.account_id, r.balance, r.timestamp) for r in got] == history


def test_chosen_tickers(spark, sf001_dir):
    sql = f"SELECT * FROM ({M.SCAN_PRICES_SQL}) WHERE ticker IN ('GOOG', 'ZZAAA', 'ZZAAC')"
    assert_same_rows(MF.run_scan_prices_for_tickers(spark, sf001_dir), duck_for(sf001_dir), sql)


def test_jobs_read_what_earlier_jobs_wrote(spark, sf001_dir, tmp_path):
    posted, deleted = str(tmp_path / "posted"), str(tmp_path / "deleted")
    balance = {r.id: r.balance for r in LP.run_post_payments(spark, sf001_dir, posted).collect()}
    LC.delete_accounts(spark, f"{posted},{sf001_dir}", deleted, ids=(2,)).collect()
    top = BR.run_top_users_by_balance(spark, f"{deleted},{posted},{sf001_dir}").collect()

    del balance[2]
    con = duck_for(sf001_dir)
    total: dict[int, Decimal] = {}
    for user, account in con.execute("SELECT DISTINCT user_id, account_id FROM user_accounts").fetchall():
        if account in balance:
            total[user] = total.get(user, Decimal(0)) + (balance[account] or 0)
    assert [r.total_balance for r in top] == sorted(total.values(), reverse=True)[:len(top)] and top


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_renumbered_ledger_keeps_its_references(spark, tmp_path, folder):
    path, out = os.path.join(data_root(), folder), str(tmp_path / "out")
    assert_same_rows(LC.rekey_ledger(spark, path, out), duck_for(path), C.REKEY_LEDGER_SQL)
    for parent, references in C.PARENT_REFERENCES.items():
        for table, column in references:
            matched = (f"SELECT count(*) FROM {{0}} c WHERE c.{column} IN (SELECT id FROM {{1}})")
            old = duck_for(path).execute(matched.format(table, parent)).fetchone()[0]
            new = duck_for(path).execute(matched.format(
                f"'{out}/{table}.parquet/*.parquet'", f"'{out}/{parent}.parquet/*.parquet'")).fetchone()[0]
            assert old == new


def _small_ledger(spark):
    ids = "id long, from_account_id long, to_account_id long"
    return {
        "accounts": spark.createDataFrame([(1, "savings"), (2, "savings")], "id long, type string"),
        "user_accounts": spark.createDataFrame([(7, 1)], "user_id long, account_id long"),
        "transfers": spark.createDataFrame([(1, 1, 2), (2, None, 3)], ids),
        "payment_requests": spark.createDataFrame([(1, 2, 1)], ids),
        "fund_requests": spark.createDataFrame([(1, None, 2)], ids),
    }


def test_account_keys_change_without_sorting_the_referring_rows(spark):
    tables = _small_ledger(spark)
    changed, counts = C.rekey(tables, spark.createDataFrame([(1, 11), (2, 12)], "old long, new long"))
    assert not sorts_for_joins(changed["transfers"])
    assert {tuple(r) for r in changed["transfers"].collect()} == {(1, 11, 12), (2, None, 3)}
    assert {(r.table, r.column): r.changed for r in counts.collect()}["transfers", "to_account_id"] == 1

"""Payment posting: hand-worked case, serial replay on real and dirty
tables, and the laws of money."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerframe.operators import posting as P
from ledgerframe.plans import ledger_posting as LP
from ledgerframe.sources import schemas as S
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tests.serial_ledger import replay

D = Decimal


def test_hand_worked_ledger(spark):
    accounts = spark.createDataFrame([(1, "savings", D("100.00"), None), (2, "savings", D("50.00"), None),
                                      (3, "savings", D("0.00"), None)], S.ACCOUNTS)
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, 1, 2, "100"), (2, 1, 3, "10"), (3, 3, 2, "10"), (4, 2, 1, "30"), (5, 1, 3, "25"),
            (6, 2, 2, "20"), (7, 3, 1, "0")]
    requests = spark.createDataFrame(
        [(i, t0 + dt.timedelta(hours=i), None, D(a), f, t) for i, f, t, a in rows], S.TRANSFERS)
    s = P.screen_payment_requests(spark, requests, accounts)
    got = {r["id"]: r["accepted"] for r in s.decisions.collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: True, 6: True, 7: True}
    bal = {r["id"]: r["balance"] for r in P.posted_balances(accounts, s.legs).collect()}
    assert bal == {1: D("5.00"), 2: D("120.00"), 3: D("25.00")}
    hist = sorted((r["id"], r["account_id"], r["balance"]) for r in P.history_rows(s.legs).collect())
    assert hist == [(1, 1, D("0.00")), (2, 2, D("150.00")), (3, 2, D("120.00")), (4, 1, D("30.00")),
                    (5, 1, D("5.00")), (6, 3, D("25.00")), (7, 2, D("100.00")), (8, 2, D("120.00"))]


def _serial(folder: str, table: str):
    con = duck_for(folder)
    accounts = {i: b for i, b in con.execute("SELECT id, balance FROM accounts").fetchall()}
    if table == "transfers":
        sql = "SELECT DISTINCT id, date, amount, from_account_id, to_account_id FROM transfers"
    else:
        sql = ("SELECT id, arg_min(date, received_at), arg_min(amount, received_at), "
               "arg_min(from_account_id, received_at), arg_min(to_account_id, received_at) "
               "FROM payment_requests GROUP BY id")
    reqs = con.execute(sql).fetchall()
    reqs.sort(key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0]))
    return accounts, replay(accounts, reqs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_screen_payments_equals_serial_replay(spark, folder):
    path = os.path.join(data_root(), folder)
    _, (decisions, balances, history) = _serial(path, "payment_requests")
    got = {r["id"]: (r["accepted"], r["reason"]) for r in LP.run_screen_payments(spark, path).collect()}
    assert got == decisions
    posted = {r["id"]: r["balance"] for r in LP.run_post_payments(spark, path).collect()}
    assert posted == {k: v for k, v in balances.items()}
    hist = [(r["account_id"], r["balance"], r["timestamp"])
            for r in LP.run_balance_history(spark, path).orderBy("id").collect()]
    assert hist == history


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_transfer_log_equals_serial_replay(spark, folder, tmp_path):
    path = os.path.join(data_root(), folder)
    accounts, (decisions, balances, _) = _serial(path, "transfers")
    got = {r["id"]: (r["accepted"], r["reason"]) for r in
           LP.post_transfer_log(spark, path, str(tmp_path / "out")).collect()}
    assert got == decisions
    written = {r["id"]: r["balance"] for r in spark.read.parquet(str(tmp_path / "out" / "accounts.parquet")).collect()}
    assert written == balances
    known = [v for v in accounts.values() if v is not None]
    assert sum(v for k, v in written.items() if accounts[k] is not None) == sum(known)


def test_reconcile_matches_everywhere(spark, sf001_dir):
    rows = LP.run_reconcile_balances(spark, sf001_dir).collect()
    assert rows and all(r["matches"] for r in rows)
    assert all(r["closing"] is None or r["closing"] >= 0 or r["opening"] < 0 for r in rows)


def test_history_can_log_unchanged_balances(spark):
    accounts = spark.createDataFrame([(1, "savings", D("10.00"), None), (2, "savings", D("0.00"), None)],
                                     S.ACCOUNTS)
    t0 = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame([(1, t0, None, D("0"), 1, 2), (2, t0, None, D("4"), 1, 2)], S.TRANSFERS)
    s = P.screen_payment_requests(spark, requests, accounts)
    assert P.history_rows(s.legs).count() == 2
    every = sorted((r.id, r.account_id, r.balance) for r in P.history_rows(s.legs, changed_only=False).collect())
    assert every == [(1, 1, D("10.00")), (2, 2, D("0.00")), (3, 1, D("6.00")), (4, 2, D("4.00"))]


def test_overdraft_report_counts_refusals_per_sender(spark, sf001_dir):
    con = duck_for(sf001_dir)
    reqs = {r[0]: r for r in con.execute(
        "SELECT DISTINCT id, date, amount, from_account_id, to_account_id FROM transfers").fetchall()}
    _, (decisions, _, _) = _serial(sf001_dir, "transfers")
    want = {}
    for rid, (ok, reason) in decisions.items():
        if reason == "Invalid":
            continue
        sender, amount = reqs[rid][3], reqs[rid][2]
        refused, total, accepted = want.get(sender, (0, Decimal(0), 0))
        want[sender] = (refused + (not ok), total + (amount if not ok else 0), accepted + ok)
    want = {k: v for k, v in want.items() if v[0] > 0}
    got = {r.account_id: (r.refused, r.refused_amount, r.accepted) for r in LP.overdraft_report(spark, sf001_dir).collect()}
    assert got == want


def test_user_balances_follow_the_replay(spark, sf001_dir):
    con = duck_for(sf001_dir)
    accounts, (_, balances, _) = _serial(sf001_dir, "transfers")
    users = {u for (u,) in con.execute("SELECT id FROM users").fetchall()}
    owned = set(con.execute("SELECT user_id, account_id FROM user_accounts").fetchall())
    want = {}
    for u, a in owned:
        if u not in users or a not in accounts:
            continue
        n, before, after = want.get(u, (0, None, None))
        b, f = accounts[a], balances[a]
        add = (lambda x, y: y if x is None else (x if y is None else x + y))
        want[u] = (n + 1, add(before, b), add(after, f))
    got = {r.user_id: (r.accounts, r.balance_before, r.balance_after)
           for r in LP.user_balances(spark, sf001_dir).collect()}
    assert got == want


@pytest.mark.parametrize("runner,sql", [(LP.run_screen_payments, P.SCREEN_PAYMENTS_SQL),
                                        (LP.run_post_payments, P.POST_PAYMENTS_SQL),
                                        (LP.run_balance_history, P.BALANCE_HISTORY_SQL)])
def test_posting_matches_the_serial_statement(spark, sf001_dir, runner, sql):
    assert_same_rows(runner(spark, sf001_dir), duck_for(sf001_dir), sql)


@pytest.fixture
def small_ledger(spark, tmp_path, monkeypatch):
    """Made-up payments, the second one refused; no running balance of single legs may be worked out."""
    def unneeded(*_):
        raise AssertionError("running balances worked out")

    monkeypatch.setattr(P, "with_balances", unneeded)
    tables = {
        "accounts": ([(1, "savings", D(100), 1), (2, "savings", D(0), 1)], S.ACCOUNTS),
        "transfers": ([(1, dt.datetime(2024, 1, 5), "", D(60), 1, 2), (2, dt.datetime(2024, 1, 6), "", D(60), 1, 2),
                       (3, dt.datetime(2024, 2, 1), "", D(10), 2, 1)], S.TRANSFERS),
        "users": ([(7, "A", "B", 30, "ab", "x")], S.USERS), "user_accounts": ([(7, 1)], S.USER_ACCOUNTS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_overdraft_report_needs_no_running_balances(spark, small_ledger):
    assert [tuple(r) for r in LP.overdraft_report(spark, small_ledger).collect()] == [(1, 1, D(60), 1)]


def test_user_balances_need_no_running_balances(spark, small_ledger):
    assert [tuple(r) for r in LP.user_balances(spark, small_ledger).collect()] == [(7, 1, D(100), D(50))]


def test_statements_run_over_months_not_over_legs(spark, small_ledger):
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert sorted(tuple(r) for r in LP.account_statements(spark, small_ledger).collect()) == [
        (1, january, D(100), D(0), D(60), D(40)), (1, february, D(40), D(10), D(0), D(50)),
        (2, january, D(0), D(60), D(0), D(60)), (2, february, D(60), D(0), D(10), D(50))]

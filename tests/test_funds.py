"""Fund requests against a one-request-at-a-time replay."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ledgerframe.operators import funds as FU
from ledgerframe.plans import ledger_funds as LF
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tests.serial_ledger import replay_funds


def _replay(folder: str, kinds=None):
    con = duck_for(folder)
    accounts = {i: b for i, b in con.execute("SELECT id, balance FROM accounts").fetchall()}
    owners = set(con.execute("SELECT user_id, account_id FROM user_accounts").fetchall())
    where = "" if kinds is None else "WHERE kind IN (" + ", ".join(f"'{k}'" for k in kinds) + ")"
    reqs = con.execute(f"SELECT id, user_id, kind, from_account_id, to_account_id, amount FROM fund_requests {where} "
                       "ORDER BY requested_at, id").fetchall()
    return accounts, replay_funds(accounts, owners, reqs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,kinds", [(LF.apply_fund_requests, None), (LF.withdraw, ("withdraw",)),
                                       (LF.transfer_own, ("transfer",))])
def test_fund_jobs_equal_serial_replay(spark, folder, job, kinds, tmp_path):
    path = os.path.join(data_root(), folder)
    accounts, (decisions, balances) = _replay(path, kinds)
    got = {r["id"]: (r["accepted"], r["reason"]) for r in job(spark, path, str(tmp_path / "out")).collect()}
    assert got == decisions
    written = {r["id"]: r["balance"] for r in spark.read.parquet(str(tmp_path / "out" / "accounts.parquet")).collect()}
    assert written == balances
    assert all(v >= 0 for k, v in written.items() if accounts[k] is not None and accounts[k] >= 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deposits(spark, folder, tmp_path):
    path = os.path.join(data_root(), folder)
    con = duck_for(path)
    want = {a: (d, b) for a, d, b in con.execute("""
        WITH low AS (SELECT user_id, min(account_id) AS a FROM user_accounts GROUP BY user_id),
        r AS (SELECT f.*, coalesce(f.from_account_id, low.a) AS acc FROM fund_requests f
              LEFT JOIN low USING (user_id) WHERE kind = 'deposit'),
        ok AS (SELECT r.acc, r.amount FROM r JOIN accounts a ON a.id = r.acc
               WHERE r.amount >= 0 AND a.balance IS NOT NULL
                 AND EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = r.user_id AND u.account_id = r.acc))
        SELECT acc, sum(amount), any_value(a.balance) + sum(amount) FROM ok JOIN accounts a ON a.id = ok.acc
        GROUP BY acc""").fetchall()}
    got = {r.account_id: (r.deposited, r.balance) for r in LF.deposit(spark, path, str(tmp_path / "d")).collect()}
    assert got == want
    hist = spark.read.parquet(str(tmp_path / "d" / "account_balance_history")).collect()
    last = {}
    for h in sorted(hist, key=lambda h: h.id):
        last[h.account_id] = h.balance
    assert {a: Decimal(b) for a, b in last.items()} == {a: v[1] for a, v in want.items()}
    applied = con.execute("""
        WITH low AS (SELECT user_id, min(account_id) AS a FROM user_accounts GROUP BY user_id),
        r AS (SELECT f.*, coalesce(f.from_account_id, low.a) AS acc FROM fund_requests f
              LEFT JOIN low USING (user_id) WHERE kind = 'deposit')
        SELECT count(*) FROM r JOIN accounts a ON a.id = r.acc
        WHERE r.amount >= 0 AND a.balance IS NOT NULL
          AND EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = r.user_id AND u.account_id = r.acc)""").fetchall()
    assert len(hist) == applied[0][0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(LF.apply_fund_requests, FU.APPLY_FUND_REQUESTS_SQL),
                                     (LF.withdraw, FU.WITHDRAW_SQL), (LF.transfer_own, FU.TRANSFER_OWN_SQL),
                                     (LF.deposit, FU.DEPOSIT_SQL)])
def test_fund_jobs_match_the_serial_statement(spark, folder, job, sql, tmp_path):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path, str(tmp_path / "out")), duck_for(path), sql)

"""Requests settled together, and batches that succeed or fail as a whole,
against one-at-a-time replays."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from ledgerframe.operators import posting as P
from ledgerframe.operators import request_groups as G
from ledgerframe.plans import ledger_requests as LR
from ledgerframe.sources import schemas as S
from tests.conftest import data_root, duck_for
from tests.serial_ledger import bal_open_ok, replay, replay_funds

PAYMENTS = """SELECT id, arg_min(date, received_at), arg_min(amount, received_at), arg_min(from_account_id, received_at),
              arg_min(to_account_id, received_at) FROM payment_requests GROUP BY id"""
T0 = dt.datetime(2024, 1, 1)


def replay_all(opening, owners, payments, funds):
    """Both feeds one at a time; each step starts from the balances left before."""
    steps = [(r[1] or dt.datetime.max, 0, r[0], r) for r in payments] + [(r[6] or dt.datetime.max, 1, r[0], r) for r in funds]
    usable = {a: b for a, b in opening.items() if b is not None and b >= 0}
    bal, decisions = dict(usable), {}
    for _, source, rid, r in sorted(steps, key=lambda s: s[:3]):
        if source == 0:
            got, bal, _ = replay(bal, [r])
        elif r[6] is None:
            got = {rid: (False, "Invalid")}
        else:
            # the lowest account counts even where it is not usable
            src = r[3] if r[2] == "transfer" or r[3] is not None else min((a for u, a in owners if u == r[1]), default=None)
            got, bal = replay_funds(bal, owners, [(r[0], r[1], r[2], src, r[4], r[5])])
        decisions["fund" if source else "payment", rid] = got[rid]
    return decisions, {**opening, **bal}


def replay_batches(opening, payments):
    key = lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0])
    batches = {}
    for r in sorted(payments, key=key):
        batches.setdefault(r[3], []).append(r)
    bal, result, history = dict(opening), {}, []
    for sender, rows in batches.items():
        trial, logged, failed = dict(bal), [], None
        for rid, ts, amount, src, dst in rows:
            if ts is None or amount is None or amount < 0 or not bal_open_ok(opening, src) or not bal_open_ok(opening, dst):
                failed = (rid, "Invalid")
            elif trial[src] < amount:
                failed = (rid, "Insufficient balance")
            if failed:
                break
            for account, delta in ((src, -amount), (dst, amount)):
                trial[account] += delta
                if amount:
                    logged.append((account, trial[account], ts))
        if not failed:
            bal, history = trial, history + logged
        result[sender] = (len(rows), failed is None, *(failed or (None, None)))
    return result, bal, history


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_requests_equal_serial_replay(spark, folder, tmp_path):
    path, out = os.path.join(data_root(), folder), str(tmp_path / "out")
    con = duck_for(path)
    opening = dict(con.execute("SELECT id, balance FROM accounts").fetchall())
    owners = set(con.execute("SELECT user_id, account_id FROM user_accounts").fetchall())
    funds = con.execute("SELECT id, user_id, kind, from_account_id, to_account_id, amount, requested_at FROM fund_requests").fetchall()
    decisions, balances = replay_all(opening, owners, con.execute(PAYMENTS).fetchall(), funds)
    got = {(r.source, r.id): (r.accepted, r.reason) for r in LR.settle_all_requests(spark, path, out).collect()}
    assert got == decisions
    assert {r.id: r.balance for r in spark.read.parquet(f"{out}/accounts.parquet").collect()} == balances
    last = {r.account_id: r.balance for r in spark.read.parquet(f"{out}/account_balance_history").orderBy("id").collect()}
    assert last and all(balances[a] == b for a, b in last.items())
    assert spark.read.parquet(f"{out}/rejected").count() == sum(not ok for ok, _ in decisions.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_equal_serial_replay_with_rollback(spark, folder, tmp_path):
    path, out = os.path.join(data_root(), folder), str(tmp_path / "out")
    con = duck_for(path)
    opening = dict(con.execute("SELECT id, balance FROM accounts").fetchall())
    want, balances, history = replay_batches(opening, con.execute(PAYMENTS).fetchall())
    got = {r.from_account_id: (r.payments, r.accepted, r.failed_id, r.reason) for r in LR.post_payment_batches(spark, path, out).collect()}
    assert got == want
    assert {r.id: r.balance for r in spark.read.parquet(f"{out}/accounts.parquet").collect()} == balances
    logged = spark.read.parquet(f"{out}/account_balance_history").orderBy("id").collect()
    assert [(r.account_id, r.balance, r.timestamp) for r in logged] == history


@pytest.mark.parametrize("seed", [1, 2])
def test_scarce_batches_between_few_accounts(spark, seed):
    """Made-up payments that often lack funds, with self-payments and odd rows."""
    rng = random.Random(seed)
    opening = {a: Decimal(rng.randint(0, 300)) for a in range(1, 30)} | {30: None, 31: Decimal(-5)}
    rows = [(k, rng.choice([None, *[T0 + dt.timedelta(hours=rng.randint(0, 9))] * 60]), None, rng.choice([None, *map(Decimal, [0, 5, 20, 60] * 20)]),
             rng.choice([*range(1, 32), 99]), rng.choice([*range(1, 30)] * 5 + [30, 99])) for k in range(120)]
    accounts = spark.createDataFrame([(a, "savings", b, None) for a, b in opening.items()], S.ACCOUNTS)
    s = G.settle_batches(spark, spark.createDataFrame(rows, S.TRANSFERS), accounts)
    want, balances, _ = replay_batches(opening, [(r[0], r[1], r[3], r[4], r[5]) for r in rows])
    assert {r.from_account_id: (r.payments, r.accepted, r.failed_id, r.reason) for r in s.batches.collect()} == want
    assert {r.id: r.balance for r in P.posted_balances(accounts, s.legs).collect()} == balances


def test_only_contested_accounts_are_scanned_in_bounded_slices(spark):
    """Made-up payments: account 1 can pay everything, account 2 depends on credits."""
    accounts = spark.createDataFrame([(1, "savings", Decimal(10**6), None), (2, "savings", Decimal(0), None),
                                      (3, "savings", Decimal(0), None)], S.ACCOUNTS)
    rows = [(k, T0 + dt.timedelta(seconds=k), None, Decimal(1), *[(1, 3), (1, 2), (2, 3)][k % 3]) for k in range(3000)]
    checked = P.check_payments(spark.createDataFrame(rows, S.TRANSFERS), accounts)
    for slice_rows in (200_000, 100):
        s = P.settle(spark, P.payment_legs(checked, "date"), P.INSUFFICIENT, slice_rows)
        assert s.work.scanned == 2000 and s.work.slices >= 2000 / slice_rows
        assert s.decisions.where("accepted").count() == 3000
    rich = P.settle(spark, P.payment_legs(checked.where("from_account_id = 1"), "date"), P.INSUFFICIENT)
    assert rich.work.scanned == 0 and rich.work.rounds == 0

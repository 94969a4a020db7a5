"""Properties of payment posting on random small ledgers: equal to serial
replay, money conserved, no balance below zero."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerframe.functions.ordered import number_rows, range_slices
from ledgerframe.operators import posting as P
from ledgerframe.sources import schemas as S
from tests.serial_ledger import replay

T0 = dt.datetime(2024, 1, 1)

ledgers = st.fixed_dictionaries({
    "balances": st.lists(st.integers(0, 120), min_size=2, max_size=5),
    "payments": st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(0, 80), st.integers(0, 6)),
                         min_size=1, max_size=25),
})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ledger=ledgers)
def test_random_ledgers_equal_serial_replay(spark, ledger):
    n = len(ledger["balances"])
    opening = {i + 1: Decimal(b) for i, b in enumerate(ledger["balances"])}
    accounts = spark.createDataFrame([(i, "savings", b, None) for i, b in opening.items()], S.ACCOUNTS)
    rows = []
    for k, (f, t, amount, hour) in enumerate(ledger["payments"]):
        # Hours repeat on purpose, so ties in time are broken by id.
        rows.append((k + 1, T0 + dt.timedelta(hours=hour), None, Decimal(amount), f % n + 1, t % n + 1))
    requests = spark.createDataFrame(rows, S.TRANSFERS)
    s = P.screen_payment_requests(spark, requests, accounts)
    got = {r.id: (r.accepted, r.reason) for r in s.decisions.collect()}
    ordered = sorted(((r[0], r[1], r[3], r[4], r[5]) for r in rows), key=lambda r: (r[1], r[0]))
    want, balances, _ = replay(opening, ordered)
    assert got == want
    posted = {r.id: r.balance for r in P.posted_balances(accounts, s.legs).collect()}
    assert posted == balances
    assert sum(posted.values()) == sum(opening.values())
    assert all(v >= 0 for v in posted.values())


def test_hot_sender_short_of_funds(spark):
    """A made-up ledger where one account sends 40% of all payments and is
    often short, so rejections chain across accounts."""
    rnd = random.Random(5)
    opening = {i: Decimal(rnd.randint(0, 500)) for i in range(1, 21)}
    rows = []
    for k in range(1500):
        if rnd.random() < 0.4:
            f, t = 1, rnd.randint(2, 20)
        else:
            f, t = rnd.randint(2, 20), rnd.choice([1, rnd.randint(2, 20)])
        rows.append((k + 1, T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 30)), None, Decimal(rnd.randint(1, 120)),
                     f, t))
    accounts = spark.createDataFrame([(i, "savings", b, None) for i, b in opening.items()], S.ACCOUNTS)
    s = P.screen_payment_requests(spark, spark.createDataFrame(rows, S.TRANSFERS), accounts)
    ordered = sorted(((r[0], r[1], r[3], r[4], r[5]) for r in rows), key=lambda r: (r[1], r[0]))
    want, balances, _ = replay(opening, ordered)
    assert {r.id: (r.accepted, r.reason) for r in s.decisions.collect()} == want
    assert {r.id: r.balance for r in P.posted_balances(accounts, s.legs).collect()} == balances


def test_crowded_hour(spark):
    """Made-up payments all within one hour, between accounts often short."""
    rnd = random.Random(11)
    opening = {i: Decimal(rnd.randint(0, 200)) for i in range(1, 9)}
    rows = [(k + 1, T0 + dt.timedelta(seconds=rnd.randint(0, 3000)), None, Decimal(rnd.randint(1, 90)),
             rnd.randint(1, 8), rnd.randint(1, 8)) for k in range(300)]
    accounts = spark.createDataFrame([(i, "savings", b, None) for i, b in opening.items()], S.ACCOUNTS)
    s = P.screen_payment_requests(spark, spark.createDataFrame(rows, S.TRANSFERS), accounts)
    ordered = sorted(((r[0], r[1], r[3], r[4], r[5]) for r in rows), key=lambda r: (r[1], r[0]))
    want, _, _ = replay(opening, ordered)
    assert {r.id: (r.accepted, r.reason) for r in s.decisions.collect()} == want


def test_numbering_reads_sorted_slices_without_a_window_over_all_rows(spark):
    rows = spark.range(1000).select("id", (F.col("id") * 7 % 10).alias("v"))
    numbered = number_rows(rows, [F.col("v").desc(), "id"], "n", start=5)
    got = [(r.v, r.id, r.n) for r in numbered.orderBy("n").collect()]
    assert got == [(*vi, 5 + k) for k, vi in enumerate(sorted(((i * 7 % 10, i) for i in range(1000)), key=lambda x: (-x[0], x[1])))]
    windows = [line for line in numbered._jdf.queryExecution().optimizedPlan().toString().splitlines() if "- Window" in line]
    assert len(windows) == 1 and "_size" in windows[0]


def test_both_legs_of_a_refused_request_are_marked(spark):
    when = dt.datetime(2024, 1, 1)
    legs = [(k, when, account, leg) for k in range(6) for leg, account in enumerate((1, 2 + k % 2))]
    sliced = range_slices(spark.createDataFrame(legs, "id long, ts timestamp_ntz, account_id long, leg int"), ["account_id", *P.ORDER])
    refused = spark.createDataFrame([(1,), (4,)], "id long")
    got = {(r.id, r.leg): r.accepted for r in P.with_verdicts(sliced, refused).collect()}
    assert got == {(k, leg): k not in (1, 4) for k in range(6) for leg in (0, 1)}

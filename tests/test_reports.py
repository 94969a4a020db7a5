"""Bank reports against their DuckDB statements, on clean and dirty tables."""

from __future__ import annotations

import os

import pytest

from ledgerframe.operators import reports as R
from ledgerframe.plans import bank_reports as B
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (B.run_total_users, R.TOTAL_USERS_SQL),
    (B.run_average_balance, R.AVERAGE_BALANCE_SQL),
    (B.run_fixed_deposit_interest, R.FIXED_DEPOSIT_INTEREST_SQL),
    (B.run_account_type_counts, R.ACCOUNT_TYPE_COUNTS_SQL),
    (B.run_transactions_between, R.TRANSACTIONS_BETWEEN_SQL),
    (B.run_users_with_account_type, R.USERS_WITH_ACCOUNT_TYPE_SQL),
    (B.run_users_with_balance_over, R.USERS_WITH_BALANCE_OVER_SQL),
    (B.run_inactive_users, R.INACTIVE_USERS_SQL),
    (B.run_user_transaction_history, R.USER_TRANSACTION_HISTORY_SQL),
    (B.run_user_account_summary, R.USER_ACCOUNT_SUMMARY_SQL),
    (B.run_debits, R.DEBITS_SQL),
    (B.run_credits, R.CREDITS_SQL),
    (B.run_net_receivers, R.NET_RECEIVERS_SQL),
    (B.run_top_receivers, R.TOP_RECEIVERS_SQL),
    (B.run_top_users_by_balance, R.TOP_USERS_BY_BALANCE_SQL),
    (B.run_most_popular_bank, R.MOST_POPULAR_BANK_SQL),
    (B.run_pair_totals, R.PAIR_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, runner, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(runner(spark, path), duck_for(path), sql)


def test_top_users_plan_is_take_ordered(spark, sf001_dir):
    plan = B.run_top_users_by_balance(spark, sf001_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan


def test_inactive_users_has_no_nested_loop(spark, sf001_dir):
    plan = B.run_inactive_users(spark, sf001_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_top_receivers_ranks_from_one(spark, sf001_dir):
    rows = B.run_top_receivers(spark, sf001_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))

"""Report jobs over a folder of bank tables.  Each returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import reports as R
from ledgerframe.sources import LedgerTables


def run_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.total_users(LedgerTables(spark, data_dir).users)


def run_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.average_balance(LedgerTables(spark, data_dir).accounts)


def run_fixed_deposit_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fixed_deposit_interest(LedgerTables(spark, data_dir).accounts)


def run_account_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.account_type_counts(LedgerTables(spark, data_dir).accounts)


def run_transactions_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transactions_between(LedgerTables(spark, data_dir).transfers)


def run_users_with_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.users_with_account_type(db.users, db.user_accounts, db.accounts)


def run_users_with_balance_over(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.users_with_balance_over(db.users, db.user_accounts, db.accounts)


def run_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.inactive_users(db.users, db.user_accounts, db.accounts, db.transfers)


def run_user_transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.user_transaction_history(db.user_accounts, db.transfers, user_id=2)


def run_user_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.user_account_summary(db.users, db.user_accounts, db.accounts)


def run_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.debits(db.users, db.user_accounts, db.accounts, db.transfers)


def run_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.credits(db.users, db.user_accounts, db.accounts, db.transfers)


def run_net_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.net_receivers(db.users, db.user_accounts, db.accounts, db.transfers)


def run_top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.top_receivers(db.users, db.user_accounts, db.accounts, db.transfers)


def run_top_users_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.top_users_by_balance(db.users, db.user_accounts, db.accounts)


def run_most_popular_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.most_popular_bank(db.accounts, db.banks)


def run_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    db = LedgerTables(spark, data_dir)
    return R.pair_totals(db.users, db.user_accounts, db.transfers)

"""Jobs that apply fund requests (deposits, withdrawals, own-account
transfers) to a folder of bank tables and write the changed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import funds as FU
from ledgerframe.operators import posting as P
from ledgerframe.session import scratch_path
from ledgerframe.sources import LedgerTables


def _write_accounts(db: LedgerTables, legs: DataFrame, out: str, history: bool, changed_only: bool = True) -> None:
    balances = P.posted_balances(db.accounts, legs)
    db.accounts.drop("balance").join(balances, "id").select("id", "type", "balance", "bank_id") \
        .write.parquet(f"{out}/accounts.parquet")
    if history:
        P.history_rows(legs, changed_only=changed_only).write.parquet(f"{out}/account_balance_history")


def _settle_kind(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] | None, out_dir: str | None,
                 name: str, history: bool) -> DataFrame:
    out = (out_dir or scratch_path(spark, name)).rstrip("/")
    db = LedgerTables(spark, data_dir)
    requests = db.fund_requests if kinds is None else db.fund_requests.filter(F.col("kind").isin(*kinds))
    s = FU.settle_fund_requests(spark, requests, db.user_accounts, db.accounts)
    _write_accounts(db, s.legs, out, history)
    s.decisions.write.parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions")


def apply_fund_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every fund request in order; write accounts and balance
    history under ``out_dir``; return each request's decision."""
    return _settle_kind(spark, data_dir, None, out_dir, "apply_fund_requests", history=True)


def withdraw(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the withdrawal requests alone, in order."""
    return _settle_kind(spark, data_dir, ("withdraw",), out_dir, "withdraw", history=False)


def transfer_own(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the own-account transfer requests alone, in order."""
    return _settle_kind(spark, data_dir, ("transfer",), out_dir, "transfer_own", history=False)


def deposit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the deposit requests; write accounts and one history row per
    applied deposit; return the total deposited per account."""
    out = (out_dir or scratch_path(spark, "deposit")).rstrip("/")
    db = LedgerTables(spark, data_dir)
    legs = FU.deposits(db.fund_requests, db.user_accounts, db.accounts)
    # Every applied deposit is logged, a zero one included.
    _write_accounts(db, legs, out, history=True, changed_only=False)
    FU.deposit_totals(legs).write.parquet(f"{out}/deposits")
    return spark.read.parquet(f"{out}/deposits")

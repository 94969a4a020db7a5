"""Jobs that settle requests together: payments with fund requests on one
timeline, and each sender's payments as one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import posting as P
from ledgerframe.operators import request_groups as G
from ledgerframe.plans.ledger_posting import distinct_requests, write_balances
from ledgerframe.session import scratch_path
from ledgerframe.sources import LedgerTables


def settle_all_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle payments, deposits, withdrawals and own-account transfers in time
    order on one set of balances.

    Writes the accounts with their new balances, the balance history and the
    refused requests under ``out_dir``; returns every request's decision.
    """
    out = (out_dir or scratch_path(spark, "settle_all_requests")).rstrip("/")
    db = LedgerTables(spark, data_dir)
    s = G.settle_together(spark, distinct_requests(db.payment_requests), db.fund_requests, db.user_accounts, db.accounts)
    write_balances(db, s.legs, out)
    P.history_rows(s.legs).write.parquet(f"{out}/account_balance_history")
    s.decisions.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    decisions.where("NOT accepted").write.parquet(f"{out}/rejected")
    return decisions


def post_payment_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post each sender's payment requests as one batch that succeeds or fails as
    a whole.

    Writes the accounts with their new balances and the balance history of the
    accepted batches under ``out_dir``; returns every batch's outcome, with the
    payment that failed it.
    """
    out = (out_dir or scratch_path(spark, "post_payment_batches")).rstrip("/")
    db = LedgerTables(spark, data_dir)
    s = G.settle_batches(spark, distinct_requests(db.payment_requests), db.accounts)
    write_balances(db, s.legs, out)
    P.history_rows(s.legs, order=G.BATCH_ORDER).write.parquet(f"{out}/account_balance_history")
    s.batches.write.parquet(f"{out}/batches")
    return spark.read.parquet(f"{out}/batches")

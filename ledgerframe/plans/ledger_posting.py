"""Posting jobs: replay the transfer log, screen and post payment requests
in batch or from a stream, reconcile the result, and report refusals and
per-user balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.ordered import number_rows
from ledgerframe.operators import posting as P
from ledgerframe.operators.reports import distinct_transfers
from ledgerframe.session import scratch_path
from ledgerframe.sources import LedgerTables
from ledgerframe.streaming.payments import posted_decisions, start_posting


def distinct_requests(payment_requests: DataFrame) -> DataFrame:
    """One row per payment request id; re-deliveries differ only in
    ``received_at`` and the first arrival is kept."""
    return (
        payment_requests.groupBy("id")
        .agg(F.min_by(F.struct("date", "description", "amount", "from_account_id", "to_account_id",
                               "received_at"), "received_at").alias("r"))
        .select("id", "r.*")
    )


def screen_requests(spark: SparkSession, data_dir: str) -> P.Settlement:
    db = LedgerTables(spark, data_dir)
    return P.screen_payment_requests(spark, distinct_requests(db.payment_requests), db.accounts, ts="date")


def run_screen_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected, with reason, for every payment request id."""
    return screen_requests(spark, data_dir).decisions


def run_post_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account balances after posting the accepted payment requests; the
    accounts table with the new balances is written under ``out_dir``."""
    out = (out_dir or scratch_path(spark, "post_payments")).rstrip("/")
    db = LedgerTables(spark, data_dir)
    balances = P.posted_balances(db.accounts, screen_requests(spark, data_dir).legs)
    db.accounts.drop("balance").join(balances, "id").select("id", "type", "balance", "bank_id") \
        .write.parquet(f"{out}/accounts.parquet")
    return spark.read.parquet(f"{out}/accounts.parquet").select("id", "balance")


def run_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance history written by posting the accepted payment requests."""
    return P.history_rows(screen_requests(spark, data_dir).legs)


def replay_transfer_log(spark: SparkSession, data_dir: str, balances: bool = True) -> tuple[LedgerTables, P.Settlement]:
    db = LedgerTables(spark, data_dir)
    requests = distinct_transfers(db.transfers).select("id", "date", "amount", "from_account_id", "to_account_id")
    return db, P.screen_payment_requests(spark, requests, db.accounts, ts="date", balances=balances)


def write_balances(db: LedgerTables, legs: DataFrame, out: str) -> None:
    """Write the accounts with the balances that ``legs`` leave under ``out``."""
    balances = P.posted_balances(db.accounts, legs)
    db.accounts.drop("balance").join(balances, "id").select("id", "type", "balance", "bank_id") \
        .write.parquet(f"{out}/accounts.parquet")


def write_posting(db: LedgerTables, s: P.Settlement, out: str) -> None:
    """Write the outputs of one posting run under ``out``: the accounts with
    new balances, the balance history, the rejected requests and every
    decision."""
    write_balances(db, s.legs, out)
    P.history_rows(s.legs).write.parquet(f"{out}/account_balance_history")
    s.decisions.filter(~F.col("accepted")).write.parquet(f"{out}/rejected")
    s.decisions.write.parquet(f"{out}/decisions")


def post_payment_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen and post the payment requests in date order, write accounts,
    history and rejections under ``out_dir``, and return the decisions."""
    out = (out_dir or scratch_path(spark, "post_payment_requests")).rstrip("/")
    write_posting(LedgerTables(spark, data_dir), screen_requests(spark, data_dir), out)
    return spark.read.parquet(f"{out}/decisions")


def post_transfer_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the transfer log against opening balances and write the
    updated accounts, the balance history and the rejected requests under
    ``out_dir``; return the decision of every transfer id."""
    out = (out_dir or scratch_path(spark, "post_transfer_log")).rstrip("/")
    db, s = replay_transfer_log(spark, data_dir)
    write_posting(db, s, out)
    return spark.read.parquet(f"{out}/decisions")


def run_reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening plus accepted flows against closing and last logged balance."""
    db, s = replay_transfer_log(spark, data_dir)
    return P.flows(db.accounts, s.legs, P.history_rows(s.legs))


def insert_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record the payment requests as new transactions.

    A missing amount counts as 0 and a missing date as the arrival time.
    Accepted requests get the ids after the largest in use, in (date, request
    id) order.  Writes the transfers with the new rows, the accounts with their
    new balances, the balance history and the refused requests; returns the new
    rows with the id of their request.
    """
    out = (out_dir or scratch_path(spark, "insert_transactions")).rstrip("/")
    db = LedgerTables(spark, data_dir)
    requests = distinct_requests(db.payment_requests).withColumn("date", F.coalesce("date", "received_at")).fillna(0, ["amount"])
    s = P.screen_payment_requests(spark, requests, db.accounts, ts="date")
    write_posting(db, s, out)
    accepted = requests.join(spark.read.parquet(f"{out}/decisions").where("accepted"), "id", "left_semi")
    last = db.transfers.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    number_rows(accepted, ["date", "id"], "_nth").select(
        (last + F.col("_nth")).alias("id"), F.col("id").alias("request_id"), "date", "description", "amount",
        "from_account_id", "to_account_id").write.parquet(f"{out}/inserted")
    inserted = spark.read.parquet(f"{out}/inserted")
    db.transfers.unionByName(inserted.drop("request_id")).write.parquet(f"{out}/transfers.parquet")
    return inserted


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month with accepted transfers: the balance before the
    first, money received and sent, and the balance after the last."""
    _, s = replay_transfer_log(spark, data_dir, balances=False)
    return P.monthly_statements(s.legs)


def _run_stream(spark: SparkSession, data_dir: str, out: str) -> None:
    start_posting(spark, data_dir, LedgerTables(spark, data_dir).accounts, f"{out}/ledger", f"{out}/checkpoint",
                  file_glob="payment_requests.parquet").awaitTermination()


def stream_balance_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The balance history that the posting stream appends, stamped with each
    payment's arrival time."""
    out = (out_dir or scratch_path(spark, "stream_balance_history")).rstrip("/")
    _run_stream(spark, data_dir, out)
    return spark.read.parquet(f"{out}/ledger/account_balance_history").drop("batch_id")


def stream_post_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post the payment requests of ``data_dir`` as a stream in arrival
    order until every file there is consumed; return the decisions.

    Re-running with the same ``out_dir`` resumes from its checkpoint and
    posts only requests in files that arrived since.
    """
    out = (out_dir or scratch_path(spark, "stream_post_payments")).rstrip("/")
    _run_stream(spark, data_dir, out)
    return posted_decisions(spark, f"{out}/ledger")


def overdraft_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending account with at least one payment refused for lack of
    funds in the replay of the transfer log: how many were refused and for
    how much in total, and how many of its payments went through.  Invalid
    requests are not counted; they never reach the balance check."""
    _, s = replay_transfer_log(spark, data_dir, balances=False)
    debits = s.legs.filter("is_check")
    return (
        debits.groupBy("account_id")
        .agg(F.count_if(~F.col("accepted")).alias("refused"),
             F.sum(F.when(~F.col("accepted"), F.col("amount"))).cast("decimal(22,2)").alias("refused_amount"),
             F.count_if("accepted").alias("accepted"))
        .filter(F.col("refused") > 0)
    )


def user_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user owning at least one known account: the number of accounts
    owned and their total balance before and after replaying the transfer
    log.  Accounts without an opening balance are left out of both totals."""
    db, s = replay_transfer_log(spark, data_dir, balances=False)
    posted = P.posted_balances(db.accounts, s.legs).withColumnRenamed("balance", "after")
    accounts = db.accounts.select("id", F.col("balance").alias("before")).join(posted, "id")
    owned = db.user_accounts.select("user_id", F.col("account_id").alias("id")).dropDuplicates()
    return (
        owned.join(db.users.select(F.col("id").alias("user_id")).dropDuplicates(), "user_id", "left_semi")
        .join(accounts, "id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("accounts"),
             F.sum("before").cast("decimal(22,2)").alias("balance_before"),
             F.sum("after").cast("decimal(23,2)").alias("balance_after"))
    )

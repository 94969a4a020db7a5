"""Settling requests that are not alike, or not alone.

``settle_together`` takes payments and fund requests on one timeline: a deposit
can cover a later payment, and a payment can leave nothing to withdraw.

``settle_batches`` posts all payments of a sender or none of them.  All debits of
such a batch fall on one account, so the batch as a whole needs one opening
balance: the most that any of its payments needs after those before it.  That
makes it a single request for the settlement, with one checked debit and one
credit per receiver.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.ordered import prior_sum_of_slices, range_slices
from ledgerframe.operators import funds as FU
from ledgerframe.operators import posting as P

#: More than any account can hold, in units of money.
_NEVER = Decimal(1 << 62) / 100


def settle_together(spark: SparkSession, payments: DataFrame, requests: DataFrame, user_accounts: DataFrame,
                    accounts: DataFrame) -> P.Settlement:
    """Decisions (source, id, accepted, reason) on ``payments``, each at its date, and
    fund ``requests``, each at ``requested_at``, one row per id in either table.

    They are taken in time order, at equal times payments first, then smaller
    ids.  Each is judged as its own kind is, against the balances that all earlier
    ones left.  In the legs, ids of fund requests are shifted past those of payments.
    """
    last = payments.agg(F.max("id")).first()[0]
    first = requests.agg(F.min("id")).first()[0]
    shift = last - first + 1 if last is not None and first is not None else 0
    border = last if last is not None else (first or 0) - 1
    paid = P.check_payments(payments, accounts)
    asked = FU.resolve(requests.withColumn("id", F.col("id") + F.lit(shift)), user_accounts, accounts).withColumn(
        "_valid", FU.fund_validity())
    legs = P.payment_legs(paid.where("_valid"), "date").unionByName(FU.fund_legs(asked.where("_valid")))
    s = P.settle(spark, legs, P.INSUFFICIENT)
    invalid = paid.where("NOT _valid").select("id").unionByName(asked.where("NOT _valid").select("id"))
    fund = F.col("id") > border
    reason = F.when(fund & (F.col("reason") == P.INSUFFICIENT), P.NEGATIVE).otherwise(F.col("reason"))
    decisions = s.decisions.unionByName(P.invalid_decisions(invalid)).select(
        F.when(fund, "fund").otherwise("payment").alias("source"),
        (F.col("id") - F.when(fund, shift).otherwise(0)).alias("id"), "accepted", reason.alias("reason"))
    return P.Settlement(decisions, s.legs, s.work)


@dataclass
class BatchSettlement:
    """Result of ``settle_batches``."""

    batches: DataFrame  # from_account_id, payments, accepted, failed_id, reason
    legs: DataFrame  # the accepted batches' payments, leg by leg, with balances


#: The order in which the payments of accepted batches are posted.
BATCH_ORDER = ["batch_ts", "batch_id", *P.ORDER]


def settle_batches(spark: SparkSession, requests: DataFrame, accounts: DataFrame) -> BatchSettlement:
    """Post each sender's ``requests`` (one row per id) as one batch.

    Batches run in order of their first payment by (date, id), payments within a
    batch in that order too; rows without a date come last.  The first payment
    that is invalid or not covered fails its batch, which then moves nothing.
    """
    place = F.struct(F.col("date").isNull().alias("undated"), "date", "id")
    asked = P.check_payments(requests, accounts).withColumn("place", place)
    usable = F.coalesce(P.usable_account("from_account_id"), F.lit(False))
    # a sender without a usable account fails at its first payment
    hopeless = asked.where(~usable).groupBy("from_account_id").agg(
        F.count(F.lit(1)).alias("payments"), F.lit(False).alias("accepted"), F.min("place")["id"].alias("failed_id"),
        F.lit(P.INVALID).alias("reason"))

    sliced = range_slices(asked.where(usable).withColumn("moved", F.when(
        F.col("_valid") & (F.col("from_account_id") != F.col("to_account_id")), F.col("amount")).otherwise(Decimal(0))),
        ["from_account_id", "place"])
    needs = prior_sum_of_slices(sliced, "from_account_id", ["place"], "moved", "_spent", keep_slice=True).withColumn(
        "need", F.when(F.col("_valid"), F.col("_spent") + F.col("amount")).otherwise(_NEVER))
    batches = needs.groupBy("from_account_id").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("payments"), F.max("need").alias("least"),
        F.sum("moved").alias("total"), F.first("from_account_id_open").alias("opening"))
    start = [F.col("first")["id"].alias("id"), F.coalesce(F.col("first")["date"], F.lit("9999-12-31").cast("timestamp_ntz")).alias("ts")]
    debits = batches.select(
        *start, F.col("from_account_id").alias("account_id"), F.lit(0).alias("leg"), (-F.col("total")).alias("delta"),
        F.lit(True).alias("is_check"), "opening", "least")
    received = needs.where("moved > 0").groupBy("from_account_id", "to_account_id").agg(
        F.sum("moved").alias("delta"), F.first("to_account_id_open").alias("opening"))
    credits = received.join(batches.where(F.col("least") < _NEVER).select("from_account_id", "first"), "from_account_id").select(
        *start, F.col("to_account_id").alias("account_id"), F.lit(1).alias("leg"), "delta", F.lit(False).alias("is_check"),
        "opening", F.lit(None).cast("decimal(23,2)").alias("least"))
    legs = range_slices(debits.unionByName(credits).withColumn("self_pair", F.lit(False)), ["account_id", *P.ORDER])
    refused = P.decide(spark, legs).refused.withColumn("accepted", F.lit(False))
    tried = P.with_balances(legs.join(refused, "id", "left").withColumn("accepted", F.col("accepted").isNull()), P.ORDER)
    verdicts = tried.where("is_check").select(
        F.col("account_id").alias("from_account_id"), "accepted", F.col("before").alias("available"),
        F.col("ts").alias("batch_ts"), F.col("id").alias("batch_id"))

    # a batch may hold most rows, so its verdict goes to each slice of it
    pieces = needs.select("from_account_id", "_slice").distinct().join(verdicts, "from_account_id")
    judged = needs.join(pieces, ["from_account_id", "_slice"])
    reason = F.when(F.col("_valid"), P.INSUFFICIENT).otherwise(P.INVALID)
    failed = judged.where("NOT accepted AND need > available").groupBy("from_account_id").agg(
        F.min_by(F.struct(F.col("id").alias("failed_id"), reason.alias("reason")), "place").alias("f"))
    result = batches.select("from_account_id", "payments").join(verdicts.select("from_account_id", "accepted"), "from_account_id").join(
        failed, "from_account_id", "left").select("from_account_id", "payments", "accepted", "f.failed_id", "f.reason")
    posted = P.payment_legs(judged.where("accepted"), "date", ("batch_ts", "batch_id"))
    posted = range_slices(posted.withColumn("accepted", F.lit(True)), ["account_id", *BATCH_ORDER])
    return BatchSettlement(result.unionByName(hopeless), P.with_balances(posted, BATCH_ORDER))

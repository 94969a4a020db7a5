"""Deposits, withdrawals and transfers between a user's own accounts.

Requests are taken in (requested_at, id) order.  A deposit or withdrawal
names its account or, when it does not, uses the lowest account id the user
owns.  Every account a request uses must exist, belong to the requesting
user and open with a balance that is present and not negative; otherwise
the request is 'Invalid' and moves nothing.

A deposit is one credit leg; a withdrawal is one checked debit leg; a
transfer is a credit to the target followed by a checked debit of the
source, both or neither.  A checked debit that would leave its account
below zero is refused with 'Negative balance not allowed'.  A refusal
leaves money where it was, which can change later decisions on other
accounts, so the decisions come from the same exact settlement as payment
posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.ordered import prior_sum
from ledgerframe.operators import posting as P

KINDS = ("deposit", "withdraw", "transfer")


def owned_pairs(user_accounts: DataFrame) -> DataFrame:
    return user_accounts.select("user_id", "account_id").dropDuplicates()


def resolve(requests: DataFrame, user_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``src`` (the account debited, or credited by a deposit) and
    ``dst`` (a transfer's target), each with ``_known``, ``_open`` and
    ``_owned`` flags."""
    owned = owned_pairs(user_accounts)
    lowest = owned.groupBy("user_id").agg(F.min("account_id").alias("_lowest"))
    r = (
        requests.join(lowest, "user_id", "left")
        .withColumn("src", F.when(F.col("kind") == "transfer", F.col("from_account_id"))
                    .otherwise(F.coalesce(F.col("from_account_id"), F.col("_lowest"))))
        .withColumn("dst", F.when(F.col("kind") == "transfer", F.col("to_account_id")))
        .drop("_lowest")
    )
    for c in ("src", "dst"):
        flag = owned.select(F.col("user_id"), F.col("account_id").alias(c), F.lit(True).alias(f"{c}_owned"))
        r = r.join(flag, ["user_id", c], "left").fillna(False, subset=[f"{c}_owned"])
    return P.with_openings(r, accounts, ["src", "dst"])


def _usable(c: str) -> Column:
    return P.usable_account(c) & F.col(f"{c}_owned")


def fund_validity() -> Column:
    """A request of a known kind, with a present non-negative amount, whose
    accounts exist, belong to the user and open present and non-negative."""
    is_transfer = F.col("kind") == "transfer"
    ok = (F.col("kind").isin(*KINDS) & F.col("amount").isNotNull() & (F.col("amount") >= 0)
          & F.col("requested_at").isNotNull() & _usable("src")
          & (~is_transfer | _usable("dst")))
    return F.coalesce(ok, F.lit(False))


def fund_legs(valid: DataFrame) -> DataFrame:
    """The legs of valid requests, posted at ``requested_at``."""
    amount = F.col("amount")
    same = F.coalesce(F.col("src") == F.col("dst"), F.lit(False))
    no = F.lit(False)
    deposit = F.array(P.leg_struct(F.col("src"), 0, amount, True, F.col("src_open"), no))
    withdraw = F.array(P.leg_struct(F.col("src"), 0, -amount, True, F.col("src_open"), no))
    transfer = F.array(
        P.leg_struct(F.col("dst"), 0, amount, False, F.col("dst_open"), same),
        P.leg_struct(F.col("src"), 1, -amount, True, F.col("src_open"), same),
    )
    legs = F.when(F.col("kind") == "deposit", deposit).when(F.col("kind") == "withdraw", withdraw) \
        .otherwise(transfer)
    return valid.select("id", F.col("requested_at").alias("ts"), "amount", F.explode(legs).alias("l")).select(
        "id", "ts", "amount", "l.*")


def settle_fund_requests(spark: SparkSession, requests: DataFrame, user_accounts: DataFrame,
                         accounts: DataFrame) -> P.Settlement:
    """Serial-equivalent decisions and legs for ``requests`` (one row per id)."""
    r = resolve(requests, user_accounts, accounts).withColumn("_valid", fund_validity())
    s = P.settle(spark, fund_legs(r.filter("_valid")), P.NEGATIVE)
    return P.Settlement(s.decisions.unionByName(P.invalid_decisions(r.filter(~F.col("_valid")))), s.legs, s.work)


def deposits(requests: DataFrame, user_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs of every applicable deposit with the balance after it.

    A deposit is skipped when its amount is missing or negative, or its
    account is unknown, not the user's, or has no opening balance.
    Deposits never fail, so the balance after each is the opening balance
    plus a running sum, computed over range slices of (account, time).
    """
    r = resolve(requests.filter(F.col("kind") == "deposit"), user_accounts, accounts)
    ok = (F.col("amount").isNotNull() & (F.col("amount") >= 0) & F.col("requested_at").isNotNull()
          & F.col("src").isNotNull() & F.col("src_known") & F.col("src_owned") & F.col("src_open").isNotNull())
    legs = r.filter(F.coalesce(ok, F.lit(False))).select(
        "id", F.col("requested_at").alias("ts"), F.col("src").alias("account_id"), F.lit(0).alias("leg"),
        F.col("amount").alias("delta"), F.col("src_open").alias("opening"))
    with_prior = prior_sum(legs, "account_id", ["ts", "id", "leg"], "delta", "_prior")
    return with_prior.select(
        "id", "ts", "account_id", "leg", "delta", "opening", F.lit(True).alias("accepted"),
        (F.col("opening") + F.col("_prior")).cast(P.BALANCE).alias("before"),
        (F.col("opening") + F.col("_prior") + F.col("delta")).cast(P.BALANCE).alias("after"))


def deposit_totals(legs: DataFrame) -> DataFrame:
    """Per account with an applied deposit: the sum deposited and the new balance."""
    return legs.groupBy("account_id").agg(
        F.sum("delta").cast("decimal(22,2)").alias("deposited"), F.first("opening").alias("_open")).select(
        "account_id", "deposited", (F.col("_open") + F.col("deposited")).cast(P.BALANCE).alias("balance"))



# ---------------------------------------------------------------- the same results in DuckDB SQL
#
# The serial definition: one request per step in (requested_at, id) order,
# every balance carried in a map.  ``kinds`` limits the requests read.


def _serial_funds_sql(kinds: tuple[str, ...] | None) -> str:
    where = "" if kinds is None else "WHERE f.kind IN (" + ", ".join(f"'{k}'" for k in kinds) + ")"
    return f"""
WITH RECURSIVE
owned AS (SELECT DISTINCT user_id, account_id FROM user_accounts),
low AS (SELECT user_id, min(account_id) AS a FROM owned GROUP BY user_id),
r AS (SELECT f.id, f.user_id, f.kind, f.amount::DECIMAL(23,2) AS amount, f.requested_at,
             CASE WHEN f.kind = 'transfer' THEN f.from_account_id ELSE coalesce(f.from_account_id, low.a) END AS src,
             CASE WHEN f.kind = 'transfer' THEN f.to_account_id END AS dst
      FROM fund_requests f LEFT JOIN low USING (user_id) {where}),
chk AS (
  SELECT r.*, (r.kind IN ('deposit', 'withdraw', 'transfer') AND r.amount IS NOT NULL AND r.amount >= 0
               AND r.requested_at IS NOT NULL AND r.src IS NOT NULL AND sa.balance IS NOT NULL AND sa.balance >= 0
               AND EXISTS (SELECT 1 FROM owned o WHERE o.user_id = r.user_id AND o.account_id = r.src)
               AND (r.kind <> 'transfer' OR (r.dst IS NOT NULL AND da.balance IS NOT NULL AND da.balance >= 0
                    AND EXISTS (SELECT 1 FROM owned o WHERE o.user_id = r.user_id AND o.account_id = r.dst)))) AS ok
  FROM r LEFT JOIN accounts sa ON sa.id = r.src LEFT JOIN accounts da ON da.id = r.dst),
ord AS (SELECT id, kind, amount, src, dst, row_number() OVER (ORDER BY requested_at, id) AS rn FROM chk WHERE ok),
steps(rn, bal, id, accepted) AS (
  SELECT 0::BIGINT, (SELECT MAP(list(id), list(balance::DECIMAL(23,2))) FROM accounts
                     WHERE balance IS NOT NULL AND balance >= 0), NULL::BIGINT, NULL::BOOLEAN
  UNION ALL
  SELECT d.rn,
         CASE WHEN NOT d.ok THEN d.bal
              WHEN d.kind = 'deposit' THEN map_concat(d.bal, MAP([d.src], [(d.bal[d.src] + d.amount)::DECIMAL(23,2)]))
              WHEN d.kind = 'withdraw' THEN map_concat(d.bal, MAP([d.src], [(d.bal[d.src] - d.amount)::DECIMAL(23,2)]))
              WHEN d.src = d.dst THEN d.bal
              ELSE map_concat(d.bal, MAP([d.dst, d.src], [(d.bal[d.dst] + d.amount)::DECIMAL(23,2),
                                                          (d.bal[d.src] - d.amount)::DECIMAL(23,2)]))
         END,
         d.id, d.ok
  FROM (SELECT o.*, s.bal,
               CASE WHEN o.kind = 'deposit' THEN true WHEN o.kind = 'withdraw' THEN s.bal[o.src] >= o.amount
                    ELSE o.src = o.dst OR s.bal[o.src] >= o.amount END AS ok
        FROM steps s JOIN ord o ON o.rn = s.rn + 1) d)
SELECT id, accepted, CASE WHEN accepted THEN NULL ELSE 'Negative balance not allowed' END AS reason
FROM steps WHERE rn > 0
UNION ALL
SELECT id, false, 'Invalid' FROM chk WHERE NOT ok
"""


APPLY_FUND_REQUESTS_SQL = _serial_funds_sql(None)
WITHDRAW_SQL = _serial_funds_sql(("withdraw",))
TRANSFER_OWN_SQL = _serial_funds_sql(("transfer",))

DEPOSIT_SQL = """
WITH low AS (SELECT user_id, min(account_id) AS a FROM user_accounts GROUP BY user_id),
r AS (SELECT f.*, coalesce(f.from_account_id, low.a) AS acc FROM fund_requests f
      LEFT JOIN low USING (user_id) WHERE f.kind = 'deposit'),
ok AS (SELECT r.acc, r.amount FROM r JOIN accounts a ON a.id = r.acc
       WHERE r.amount >= 0 AND a.balance IS NOT NULL
         AND EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = r.user_id AND u.account_id = r.acc))
SELECT ok.acc AS account_id, sum(ok.amount)::DECIMAL(22,2) AS deposited,
       (any_value(a.balance) + sum(ok.amount))::DECIMAL(23,2) AS balance
FROM ok JOIN accounts a ON a.id = ok.acc GROUP BY ok.acc
"""

"""Account and payment reports over the bank tables.

Each report is a function of DataFrames.  The transfer log may hold re-sent
rows (exact copies sharing an id), so every report on it first keeps one row
per id.  Aggregates run per account before any join with owners: the
partial (map-side) aggregation collapses the busiest accounts before the
shuffle, and the join then sees one row per account instead of one per
transfer.

Each ``*_SQL`` constant states the same report in DuckDB SQL over views named
after the input tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(22, 2)
DIFF_MONEY = T.DecimalType(23, 2)


# ---------------------------------------------------------------- building blocks


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    """One row per transfer id.  Re-sent rows are exact copies of the first,
    so keeping any row per id equals keeping distinct rows, and hashing on
    the id alone spreads a busy account's rows over every partition."""
    return transfers.dropDuplicates(["id"])


def known_ownership(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (user_id, account_id) pairs whose user and account both exist."""
    return (
        user_accounts.select("user_id", "account_id")
        .dropDuplicates()
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
    )


def _rank_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a take-ordered (per-partition top-k, then
    a merge of k rows per partition); the rank window then sees only k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- simple reports


def total_users(users: DataFrame) -> DataFrame:
    """Number of users."""
    return users.agg(F.count(F.lit(1)).alias("total_users"))


TOTAL_USERS_SQL = "SELECT count(*)::BIGINT AS total_users FROM users"


def average_balance(accounts: DataFrame) -> DataFrame:
    """Mean balance over accounts with a balance, exact decimal (16,6)."""
    return accounts.agg(F.avg("balance").cast(T.DecimalType(16, 6)).alias("avg_balance"))


AVERAGE_BALANCE_SQL = """
WITH s AS (SELECT sum(balance * 100)::HUGEINT AS cents, count(balance)::HUGEINT AS n FROM accounts)
SELECT CASE WHEN n = 0 THEN NULL
            ELSE (sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6)
       END::DECIMAL(16,6) AS avg_balance
FROM s
"""


def fixed_deposit_interest(accounts: DataFrame, rate: Decimal = Decimal("0.04"),
                           account_type: str = "fixed deposit") -> DataFrame:
    """One year of simple interest per account of the type; balances stay as
    they are.  The rate is a decimal literal so the result stays exact."""
    r = F.lit(Decimal(rate))
    return accounts.filter(F.col("type") == account_type).select(
        "id",
        (F.col("balance") * r).cast(T.DecimalType(15, 4)).alias("interest"),
        (F.col("balance") * (F.lit(Decimal(1)) + r)).cast(T.DecimalType(16, 4)).alias("new_balance"),
    )


FIXED_DEPOSIT_INTEREST_SQL = """
SELECT id, (balance * 0.04)::DECIMAL(15,4) AS interest, (balance * 1.04)::DECIMAL(16,4) AS new_balance
FROM accounts WHERE type = 'fixed deposit'
"""


def account_type_counts(accounts: DataFrame) -> DataFrame:
    """Accounts per stored type, rarest first; a null type counts 0."""
    return (
        accounts.groupBy("type")
        .agg(F.count("type").alias("number"))
        .orderBy(F.col("number").asc(), F.col("type").asc_nulls_first())
    )


ACCOUNT_TYPE_COUNTS_SQL = """
SELECT type, count(type)::BIGINT AS number FROM accounts GROUP BY type ORDER BY number, type NULLS FIRST
"""


def transactions_between(transfers: DataFrame, start: dt.date = dt.date(2023, 1, 1),
                         end: dt.date = dt.date(2023, 12, 31), whole_end_day: bool = True) -> DataFrame:
    """Transfers dated from ``start`` to ``end``; with ``whole_end_day`` every
    time on the end day counts, otherwise the range stops at its midnight.

    The range filter is applied before de-duplication so it reaches the
    Parquet scan (and a date-partitioned layout) as a pushed filter.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time()) + (dt.timedelta(days=1) if whole_end_day else dt.timedelta(0))
    # Zone-less literals from text, so no process or session time zone shifts them.
    in_range = transfers.filter((F.col("date") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
                                & (F.col("date") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")))
    return distinct_transfers(in_range.select("id", "from_account_id", "to_account_id", "amount"))


TRANSACTIONS_BETWEEN_SQL = """
SELECT DISTINCT id, from_account_id, to_account_id, amount FROM transfers
WHERE date >= TIMESTAMP '2023-01-01' AND date < TIMESTAMP '2024-01-01'
"""


# ---------------------------------------------------------------- semi and anti joins


def _users_owning(users: DataFrame, user_accounts: DataFrame, wanted_accounts: DataFrame) -> DataFrame:
    owners = user_accounts.join(wanted_accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")
    return users.join(owners.select(F.col("user_id").alias("id")), "id", "left_semi").select(
        "id", "first_name", "last_name")


def users_with_account_type(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame,
                            account_type: str = "fixed deposit") -> DataFrame:
    """Users owning at least one account of the type (exact match), once each."""
    return _users_owning(users, user_accounts, accounts.filter(F.col("type") == account_type))


USERS_WITH_ACCOUNT_TYPE_SQL = """
SELECT id, first_name, last_name FROM users WHERE id IN (
  SELECT user_id FROM user_accounts WHERE account_id IN (SELECT id FROM accounts WHERE type = 'fixed deposit'))
"""


def users_with_balance_over(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame,
                            threshold: Decimal | int = 1_000_000) -> DataFrame:
    """Users owning one account whose own balance is strictly above the threshold."""
    return _users_owning(users, user_accounts, accounts.filter(F.col("balance") > F.lit(Decimal(threshold))))


USERS_WITH_BALANCE_OVER_SQL = """
SELECT id, first_name, last_name FROM users WHERE id IN (
  SELECT user_id FROM user_accounts WHERE account_id IN (SELECT id FROM accounts WHERE balance > 1000000))
"""


def touched_accounts(transfers: DataFrame) -> DataFrame:
    """Distinct account ids appearing on either side of any transfer row.

    Each row becomes two (sender, receiver) and the distinct is partial per
    partition first, so a clearing account that appears on a large share of
    rows is reduced to one row per partition before the shuffle.
    """
    return (
        transfers.select(F.explode(F.array("from_account_id", "to_account_id")).alias("account_id"))
        .filter(F.col("account_id").isNotNull())
        .distinct()
    )


def inactive_users(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame,
                   transfers: DataFrame, via_owner: bool = True) -> DataFrame:
    """Users with no transfer through any account they own.

    An OR join of sender and receiver would plan as a nested loop; here
    both sides of every transfer are unpivoted into one column, reduced to
    distinct accounts, and matched by equi-joins.  ``via_owner=False`` keeps
    the literal comparison of user ids with account ids.
    """
    touched = touched_accounts(transfers)
    if via_owner:
        owned = known_ownership(users, user_accounts, accounts)
        active = owned.join(touched, "account_id", "left_semi").select(F.col("user_id").alias("id"))
    else:
        active = touched.select(F.col("account_id").alias("id"))
    return users.join(active, "id", "left_anti").select("id", "first_name", "last_name")


INACTIVE_USERS_SQL = """
WITH owned AS (
  SELECT DISTINCT ua.user_id, ua.account_id FROM user_accounts ua
  WHERE ua.user_id IN (SELECT id FROM users) AND ua.account_id IN (SELECT id FROM accounts)),
touched AS (
  SELECT from_account_id AS account_id FROM transfers WHERE from_account_id IS NOT NULL
  UNION SELECT to_account_id FROM transfers WHERE to_account_id IS NOT NULL)
SELECT id, first_name, last_name FROM users
WHERE id NOT IN (SELECT user_id FROM owned WHERE account_id IN (SELECT account_id FROM touched))
"""


def user_transaction_history(user_accounts: DataFrame, transfers: DataFrame, user_id: int = 2) -> DataFrame:
    """Transfers sent or received by the user's accounts, newest first.

    Two IN-lists (sender, receiver) become one semi-join on the unpivoted
    sides, so a transfer between two of the user's accounts appears once.
    """
    owned = user_accounts.filter(F.col("user_id") == user_id).select("account_id")
    hits = (
        transfers.select("id", F.explode(F.array("from_account_id", "to_account_id")).alias("account_id"))
        .join(owned, "account_id", "left_semi")
        .select("id")
    )
    return (
        distinct_transfers(transfers.join(hits, "id", "left_semi"))
        .select("id", "date", "from_account_id", "to_account_id", "amount")
        .orderBy(F.col("date").desc_nulls_last(), F.col("id").desc())
    )


USER_TRANSACTION_HISTORY_SQL = """
SELECT DISTINCT id, date, from_account_id, to_account_id, amount FROM transfers
WHERE from_account_id IN (SELECT account_id FROM user_accounts WHERE user_id = 2)
   OR to_account_id IN (SELECT account_id FROM user_accounts WHERE user_id = 2)
ORDER BY date DESC NULLS LAST, id DESC
"""


# ---------------------------------------------------------------- joins with aggregation


def user_account_summary(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every user with each account they own, ordered by user then account."""
    owned = user_accounts.select("user_id", "account_id").dropDuplicates()
    return (
        owned.join(users.select(F.col("id").alias("user_id"), "first_name", "last_name"), "user_id")
        .join(accounts.select(F.col("id").alias("account_id"), "type", "balance"), "account_id")
        .select("user_id", "first_name", "last_name", "account_id", "type", "balance")
        .orderBy("user_id", "account_id")
    )


USER_ACCOUNT_SUMMARY_SQL = """
SELECT u.id AS user_id, u.first_name, u.last_name, a.id AS account_id, a.type, a.balance
FROM (SELECT DISTINCT user_id, account_id FROM user_accounts) ua
JOIN users u ON u.id = ua.user_id JOIN accounts a ON a.id = ua.account_id
ORDER BY user_id, account_id
"""


def _per_user_flows(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame, transfers: DataFrame,
                    side: str, count_name: str, amount_name: str) -> DataFrame:
    per_account = (
        distinct_transfers(transfers)
        .filter(F.col(side).isNotNull())
        .groupBy(F.col(side).alias("account_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    )
    per_user = (
        per_account.join(known_ownership(users, user_accounts, accounts), "account_id")
        .groupBy("user_id")
        .agg(F.sum("n").alias(count_name), F.sum("s").cast(SUM_MONEY).alias(amount_name))
    )
    return per_user.join(users.select(F.col("id").alias("user_id"), "first_name", "last_name"), "user_id").select(
        "user_id", "first_name", "last_name", count_name, amount_name)


def debits(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per user, count and total of transfers sent from accounts they own."""
    return _per_user_flows(users, user_accounts, accounts, transfers, "from_account_id",
                           "total_transactions_sent", "total_amount_sent")


def credits(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per user, count and total of transfers received into accounts they own."""
    return _per_user_flows(users, user_accounts, accounts, transfers, "to_account_id",
                           "total_transactions_received", "total_amount_received")


_OWNED_CTE = """owned AS (
  SELECT DISTINCT user_id, account_id FROM user_accounts
  WHERE user_id IN (SELECT id FROM users) AND account_id IN (SELECT id FROM accounts)),
t AS (SELECT DISTINCT * FROM transfers)"""

DEBITS_SQL = f"""
WITH {_OWNED_CTE}
SELECT o.user_id, u.first_name, u.last_name, count(*)::BIGINT AS total_transactions_sent,
       sum(t.amount)::DECIMAL(22,2) AS total_amount_sent
FROM t JOIN owned o ON o.account_id = t.from_account_id JOIN users u ON u.id = o.user_id
GROUP BY o.user_id, u.first_name, u.last_name
"""

CREDITS_SQL = f"""
WITH {_OWNED_CTE}
SELECT o.user_id, u.first_name, u.last_name, count(*)::BIGINT AS total_transactions_received,
       sum(t.amount)::DECIMAL(22,2) AS total_amount_received
FROM t JOIN owned o ON o.account_id = t.to_account_id JOIN users u ON u.id = o.user_id
GROUP BY o.user_id, u.first_name, u.last_name
"""


def net_receivers(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Users who received more than they sent; users missing either side are absent."""
    d = debits(users, user_accounts, accounts, transfers).select("user_id", "total_amount_sent")
    c = credits(users, user_accounts, accounts, transfers).select("user_id", "total_amount_received")
    return (
        c.join(d, "user_id")
        .withColumn("profit", (F.col("total_amount_received") - F.col("total_amount_sent")).cast(DIFF_MONEY))
        .filter(F.col("profit") > 0)
        .select("user_id", "total_amount_received", "total_amount_sent", "profit")
    )


NET_RECEIVERS_SQL = f"""
WITH d AS ({DEBITS_SQL}), c AS ({CREDITS_SQL})
SELECT c.user_id, c.total_amount_received, d.total_amount_sent,
       (c.total_amount_received - d.total_amount_sent)::DECIMAL(23,2) AS profit
FROM c JOIN d ON c.user_id = d.user_id
WHERE c.total_amount_received - d.total_amount_sent > 0
"""


def top_receivers(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame, transfers: DataFrame,
                  min_count: int = 10_000, min_amount: Decimal | int = 100_000_000, k: int = 5) -> DataFrame:
    """The ``k`` users receiving the most among those strictly above either
    the receipt count or the received amount."""
    c = credits(users, user_accounts, accounts, transfers).filter(
        (F.col("total_transactions_received") > min_count)
        | (F.col("total_amount_received") > F.lit(Decimal(min_amount))))
    ranked = _rank_top(c, [F.col("total_amount_received").desc_nulls_last(), F.col("user_id").asc()], k)
    return ranked.select("user_id", "first_name", "last_name", "rank")


TOP_RECEIVERS_SQL = f"""
WITH c AS ({CREDITS_SQL})
SELECT user_id, first_name, last_name,
       (row_number() OVER (ORDER BY total_amount_received DESC NULLS LAST, user_id))::INTEGER AS rank
FROM c WHERE total_transactions_received > 10000 OR total_amount_received > 100000000
ORDER BY rank LIMIT 5
"""


def top_users_by_balance(users: DataFrame, user_accounts: DataFrame, accounts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest total balance over the accounts they own."""
    per_user = (
        known_ownership(users, user_accounts, accounts)
        .join(accounts.select(F.col("id").alias("account_id"), "balance"), "account_id")
        .groupBy("user_id")
        .agg(F.sum("balance").cast(SUM_MONEY).alias("total_balance"))
        .join(users.select(F.col("id").alias("user_id"), "first_name", "last_name"), "user_id")
        .select(F.col("user_id").alias("id"), "first_name", "last_name", "total_balance")
    )
    return _rank_top(per_user, [F.col("total_balance").desc_nulls_last(), F.col("id").asc()], k)


TOP_USERS_BY_BALANCE_SQL = """
WITH owned AS (
  SELECT DISTINCT user_id, account_id FROM user_accounts
  WHERE user_id IN (SELECT id FROM users) AND account_id IN (SELECT id FROM accounts)),
per_user AS (
  SELECT u.id, u.first_name, u.last_name, sum(a.balance)::DECIMAL(22,2) AS total_balance
  FROM owned o JOIN users u ON u.id = o.user_id JOIN accounts a ON a.id = o.account_id
  GROUP BY u.id, u.first_name, u.last_name)
SELECT id, first_name, last_name, total_balance,
       (row_number() OVER (ORDER BY total_balance DESC NULLS LAST, id))::INTEGER AS rank
FROM per_user ORDER BY rank LIMIT 10
"""


def most_popular_bank(accounts: DataFrame, banks: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` banks holding the most accounts; accounts without a known bank drop out."""
    per_bank = (
        accounts.filter(F.col("bank_id").isNotNull())
        .groupBy("bank_id")
        .agg(F.count(F.lit(1)).alias("num_accounts"))
        .join(banks.select(F.col("id").alias("bank_id"), "name"), "bank_id")
    )
    return per_bank.orderBy(F.col("num_accounts").desc(), F.col("bank_id").asc()).limit(k).select(
        "bank_id", "num_accounts", "name")


MOST_POPULAR_BANK_SQL = """
SELECT a.bank_id, a.num_accounts, b.name
FROM (SELECT bank_id, count(*)::BIGINT AS num_accounts FROM accounts WHERE bank_id IS NOT NULL GROUP BY bank_id) a
JOIN banks b ON b.id = a.bank_id
ORDER BY num_accounts DESC, bank_id LIMIT 1
"""


def pair_totals(users: DataFrame, user_accounts: DataFrame, transfers: DataFrame, via_owner: bool = True) -> DataFrame:
    """Total moved per directed account pair, with both owners' full names.

    The owner of an account is the lowest user id linked to it.  The
    correlated name lookups become two left joins after the
    sum per pair, so each name is looked up once per pair, not per transfer.
    ``via_owner=False`` keeps the literal lookup of account ids as user ids.
    """
    totals = (
        distinct_transfers(transfers)
        .filter(F.col("from_account_id").isNotNull() & F.col("to_account_id").isNotNull())
        .groupBy("from_account_id", "to_account_id")
        .agg(F.sum("amount").cast(SUM_MONEY).alias("total_amount"))
    )
    names = users.select(F.col("id").alias("user_id"),
                         F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"))
    if via_owner:
        owner = user_accounts.groupBy("account_id").agg(F.min("user_id").alias("user_id"))
        account_name = owner.join(names, "user_id", "left").select("account_id", "full_name")
    else:
        account_name = names.select(F.col("user_id").alias("account_id"), "full_name")
    frm = account_name.select(F.col("account_id").alias("from_account_id"), F.col("full_name").alias("from_user"))
    to = account_name.select(F.col("account_id").alias("to_account_id"), F.col("full_name").alias("to_user"))
    return (
        totals.join(frm, "from_account_id", "left")
        .join(to, "to_account_id", "left")
        .select("from_account_id", "to_account_id", "from_user", "to_user", "total_amount")
    )


PAIR_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
owner AS (SELECT account_id, min(user_id) AS user_id FROM user_accounts GROUP BY account_id),
name AS (SELECT o.account_id, u.first_name || ' ' || u.last_name AS full_name
         FROM owner o LEFT JOIN users u ON u.id = o.user_id),
totals AS (SELECT from_account_id, to_account_id, sum(amount)::DECIMAL(22,2) AS total_amount FROM t
           WHERE from_account_id IS NOT NULL AND to_account_id IS NOT NULL GROUP BY 1, 2)
SELECT totals.from_account_id, totals.to_account_id, f.full_name AS from_user, r.full_name AS to_user,
       totals.total_amount
FROM totals LEFT JOIN name f ON f.account_id = totals.from_account_id
LEFT JOIN name r ON r.account_id = totals.to_account_id
"""

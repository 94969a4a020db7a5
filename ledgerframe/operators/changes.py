"""Bulk changes to the bank tables: password resets, new accounts, new
users, evidence files, cascading deletes and key changes.

Parquet tables have no UPDATE or DELETE, so every change is a function
from the current tables to new ones; a job writes them to a new folder and
never over its input.  Keyed updates reduce the requests to one winner per
key before joining (partial aggregation first), and every cascade step is
a semi- or anti-join on one foreign key, parents first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.ordered import number_rows
from ledgerframe.session import small_side
from ledgerframe.sources.schemas import ACCOUNT_TYPES

# ---------------------------------------------------------------- password resets


def reset_passwords(users: DataFrame, resets: DataFrame) -> DataFrame:
    """Users with the winning password change applied.

    Changes with no password or for an unknown user do nothing; per user
    the latest ``changed_at`` wins, and among changes at that instant the
    greatest password string.  Passwords are compared exactly and never
    logged.
    """
    winners = (
        resets.filter(F.col("password").isNotNull())
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.max(F.struct("changed_at", "password")).alias("_w"))
        .select(F.col("user_id").alias("id"), F.col("_w.password").alias("_new"))
    )
    return users.join(winners, "id", "left").select(
        "id", "first_name", "last_name", "age", "username",
        F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("password")).alias("password"))


RESET_PASSWORDS_SQL = """
WITH w AS (SELECT user_id, arg_max(password, (changed_at, password)) AS pw FROM password_resets
           WHERE password IS NOT NULL AND user_id IN (SELECT id FROM users) GROUP BY user_id)
SELECT u.id, u.first_name, u.last_name, u.age, u.username, coalesce(w.pw, u.password) AS password
FROM users u LEFT JOIN w ON w.user_id = u.id
"""

# ---------------------------------------------------------------- opening accounts


@dataclass
class Openings:
    decisions: DataFrame  # request_id, accepted, account_id, balance
    accounts: DataFrame  # the new accounts rows
    ownership: DataFrame  # the new user_accounts rows


def open_accounts(accounts: DataFrame, users: DataFrame, banks: DataFrame, openings: DataFrame) -> Openings:
    """Validate account openings and number the accepted ones.

    A request is accepted when its user exists, its type is one of the
    allowed types exactly, its balance is missing or not negative, and its
    bank is missing or known.  The n-th accepted request in (requested_at,
    request_id) order gets account id max(existing id) + n; a missing
    balance opens at 0.  Numbering runs in range slices of the request order
    and adds the sizes of earlier slices, so no single task orders every
    request.
    """
    known_user = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_u")).dropDuplicates(["user_id"])
    known_bank = banks.select(F.col("id").alias("bank_id"), F.lit(True).alias("_b")).dropDuplicates(["bank_id"])
    r = openings.join(known_user, "user_id", "left").join(known_bank, "bank_id", "left")
    ok = (F.col("_u").isNotNull() & F.col("type").isin(*ACCOUNT_TYPES)
          & (F.col("balance").isNull() | (F.col("balance") >= 0))
          & (F.col("bank_id").isNull() | F.col("_b").isNotNull()) & F.col("requested_at").isNotNull())
    r = r.withColumn("accepted", F.coalesce(ok, F.lit(False)))
    top = accounts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).select("m").scalar()
    accepted = number_rows(r.filter("accepted"), ["requested_at", "request_id"], "_seq").withColumn(
        "account_id", top + F.col("_seq"))
    opened = accepted.select("request_id", "user_id", "type", "bank_id", "account_id",
                             F.coalesce(F.col("balance"), F.lit(Decimal("0.00"))).cast("decimal(12,2)").alias("balance"))
    decisions = r.select("request_id", "accepted").join(
        opened.select("request_id", "account_id", "balance"), "request_id", "left")
    return Openings(
        decisions.select("request_id", "accepted", "account_id", "balance"),
        opened.select(F.col("account_id").alias("id"), "type", "balance", "bank_id"),
        opened.select("user_id", "account_id"),
    )


OPEN_ACCOUNTS_SQL = f"""
WITH r AS (SELECT o.*, (o.user_id IN (SELECT id FROM users)
                        AND o.type IN ({", ".join(f"'{t}'" for t in ACCOUNT_TYPES)})
                        AND (o.balance IS NULL OR o.balance >= 0)
                        AND (o.bank_id IS NULL OR o.bank_id IN (SELECT id FROM banks))) AS accepted
           FROM account_openings o),
n AS (SELECT request_id, row_number() OVER (ORDER BY requested_at, request_id) AS k FROM r WHERE accepted)
SELECT r.request_id, r.accepted, (SELECT coalesce(max(id), 0) FROM accounts) + n.k AS account_id,
       CASE WHEN r.accepted THEN coalesce(r.balance, 0)::DECIMAL(12,2) END AS balance
FROM r LEFT JOIN n USING (request_id)
"""

# ---------------------------------------------------------------- inserting users

REQUIRED_USER_FIELDS = ["first_name", "last_name", "age", "username", "password"]


def insert_users(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert ``batch`` into an empty user table: (accepted rows, refused
    rows as id and broken rule).

    A row missing a required field is refused; among complete rows the
    one with the smallest id takes each username (exact, case-sensitive)
    and later ones are refused.  The first id per username comes from a
    grouped minimum, so a username repeated on many rows is combined
    map-side before the shuffle.
    """
    complete = F.lit(True)
    for c in REQUIRED_USER_FIELDS:
        complete = complete & F.col(c).isNotNull()
    flagged = batch.withColumn("_complete", complete)
    firsts = flagged.filter("_complete").groupBy("username").agg(F.min("id").alias("id"))
    accepted = flagged.filter("_complete").join(firsts, ["username", "id"], "left_semi").drop("_complete")
    missing = flagged.filter(~F.col("_complete")).select(
        "id", F.explode(F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
                                                 for c in REQUIRED_USER_FIELDS]))).alias("rule"))
    repeated = flagged.filter("_complete").join(firsts, ["username", "id"], "left_anti").select(
        "id", F.lit("unique:username").alias("rule"))
    return accepted.select(*batch.columns), missing.unionByName(repeated)


def add_users(users: DataFrame, batch: DataFrame, order: str) -> tuple[DataFrame, DataFrame]:
    """Add ``batch`` to a table that has users: (new rows, refused rows as
    ``order`` and broken rule).

    A row is refused when a required field is missing, or its username is in
    use or taken by an earlier row of the batch, in ``order`` (unique).  New ids
    follow the largest in use.
    """
    missing = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED_USER_FIELDS]
    rows = batch.withColumn("_broken", F.array_compact(F.array(*missing)))
    free = rows.where(F.size("_broken") == 0).join(users.select("username").distinct(), "username", "left_anti")
    firsts = free.groupBy("username").agg(F.min(order).alias(order)).select(order)
    last = users.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    accepted = number_rows(free.join(firsts, order, "left_semi"), [order], "_nth")
    refused = rows.join(firsts, order, "left_anti").select(
        order, F.explode(F.when(F.size("_broken") > 0, F.col("_broken")).otherwise(F.array(F.lit("unique:username")))).alias("rule"))
    return accepted.select((last + F.col("_nth")).alias("id"), *[c for c in users.columns if c != "id"]), refused


INSERT_USERS_SQL = """
WITH c AS (SELECT * FROM users WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND age IS NOT NULL
           AND username IS NOT NULL AND password IS NOT NULL)
SELECT id, first_name, last_name, age, username, password FROM c
WHERE id = (SELECT min(id) FROM c c2 WHERE c2.username = c.username)
"""

# ---------------------------------------------------------------- evidence files


def ingest_attachments(attachments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Each attachment with its link kept only when the transfer exists,
    a ``linked`` flag, and the byte size of its file.

    The distinct links of the attachments (a small set) are matched
    against the transfer ids, so the transfer log is read for its id
    column only and never multiplies attachment rows.
    """
    links = attachments.select("transaction_id").filter(F.col("transaction_id").isNotNull()).distinct()
    known = links.join(transfers.select(F.col("id").alias("transaction_id")), "transaction_id", "left_semi") \
        .withColumn("_known", F.lit(True))
    return attachments.join(known, "transaction_id", "left").select(
        "id", F.when(F.col("_known"), F.col("transaction_id")).alias("transaction_id"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("linked"), "file_name", "file_type",
        F.octet_length("file").cast("long").alias("size"), "file")


INGEST_ATTACHMENTS_SQL = """
SELECT a.id, CASE WHEN a.transaction_id IN (SELECT id FROM transfers) THEN a.transaction_id END AS transaction_id,
       coalesce(a.transaction_id IN (SELECT id FROM transfers), false) AS linked, a.file_name, a.file_type,
       octet_length(a.file)::BIGINT AS size
FROM attachments a
"""

# ---------------------------------------------------------------- cascading deletes


@dataclass
class Cascade:
    remaining: dict[str, DataFrame]
    removed: dict[str, DataFrame]


class RestrictedDelete(Exception):
    """A delete under ``on_delete="restrict"`` found rows that depend on it."""


def cascade_accounts(tables: dict[str, DataFrame], doomed: DataFrame, on_delete: str = "cascade") -> Cascade:
    """Delete the accounts whose ids are in ``doomed`` (column ``id``), their
    ownership rows, every transfer on either side of them, and the
    attachments of those transfers, and their ``balance_history`` where the tables
    include one.  Attachments with no link stay; no balance of a counterparty
    changes.

    ``on_delete="restrict"`` deletes nothing when any ownership row or
    transfer depends on the accounts and raises ``RestrictedDelete``
    naming how many do.
    """
    if on_delete not in ("cascade", "restrict"):
        raise ValueError("on_delete must be 'cascade' or 'restrict'")
    ids = small_side(doomed.select("id").filter(F.col("id").isNotNull()).distinct())
    accounts, user_accounts = tables["accounts"], tables["user_accounts"]
    transfers, attachments = tables["transfers"], tables["attachments"]
    acc_ids = ids.select(F.col("id").alias("account_id"))
    gone_transfers = small_side(
        transfers.select("id", F.explode(F.array("from_account_id", "to_account_id")).alias("account_id"))
        .join(acc_ids, "account_id", "left_semi").select("id").distinct()
    )
    gone_links = gone_transfers.select(F.col("id").alias("transaction_id"))
    removed = {
        "accounts": accounts.join(ids, "id", "left_semi"),
        "user_accounts": user_accounts.join(acc_ids, "account_id", "left_semi"),
        "transfers": transfers.join(gone_transfers, "id", "left_semi"),
        "attachments": attachments.join(gone_links, "transaction_id", "left_semi"),
    }
    if on_delete == "restrict":
        blockers = {t: removed[t].limit(1).count() for t in ("user_accounts", "transfers")}
        if any(blockers.values()):
            raise RestrictedDelete(f"rows depend on the accounts to delete: {blockers}")
    remaining = {
        "accounts": accounts.join(ids, "id", "left_anti"),
        "user_accounts": user_accounts.join(acc_ids, "account_id", "left_anti"),
        "transfers": transfers.join(gone_transfers, "id", "left_anti"),
        "attachments": attachments.join(gone_links, "transaction_id", "left_anti"),
    }
    if "balance_history" in tables:
        removed["balance_history"] = tables["balance_history"].join(acc_ids, "account_id", "left_semi")
        remaining["balance_history"] = tables["balance_history"].join(acc_ids, "account_id", "left_anti")
    return Cascade(remaining, removed)


def delete_accounts(tables: dict[str, DataFrame], ids: list[int], on_delete: str = "cascade") -> Cascade:
    spark = tables["accounts"].sparkSession
    return cascade_accounts(tables, spark.createDataFrame([(i,) for i in ids], "id bigint"), on_delete)


def delete_user_accounts(tables: dict[str, DataFrame], user_ids: list[int]) -> Cascade:
    """Delete every account linked to the users; the users stay."""
    users = tables["accounts"].sparkSession.createDataFrame([(u,) for u in user_ids], "user_id bigint")
    owned = tables["user_accounts"].join(users, "user_id", "left_semi").select(F.col("account_id").alias("id"))
    return cascade_accounts(tables, owned)


def delete_bank(tables: dict[str, DataFrame], bank_id: int) -> Cascade:
    """Delete the bank and every account it holds, with their dependants."""
    doomed = tables["accounts"].filter(F.col("bank_id") == bank_id).select("id")
    c = cascade_accounts(tables, doomed)
    c.removed["banks"] = tables["banks"].filter(F.col("id") == bank_id)
    c.remaining["banks"] = tables["banks"].filter(~(F.col("id") == bank_id) | F.col("id").isNull())
    return c


def closing_records(c: Cascade, balances: DataFrame) -> DataFrame:
    """One row per account that a cascade removed: its balance from ``balances``
    (id, balance) and how many removed rows of each kind belong to it.

    A transfer between two removed accounts, and its attachments, belong to both.
    Attachments are counted per transfer first, so repeated transfers do not
    multiply them.
    """
    accounts = c.removed["accounts"].select("id").distinct()
    of_account = lambda df, name: df.groupBy("account_id").agg(F.count(F.lit(1)).alias(name))
    sides = c.removed["transfers"].select("id", F.explode(F.array_distinct(F.array("from_account_id", "to_account_id"))).alias("account_id"))
    files = c.removed["attachments"].groupBy(F.col("transaction_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    attached = sides.distinct().join(files, "id").groupBy("account_id").agg(F.sum("n").alias("attachments"))
    out = accounts.join(balances.select("id", "balance"), "id", "left").withColumnRenamed("id", "account_id")
    for counts in (of_account(c.removed["user_accounts"], "ownerships"), of_account(sides, "transfers"), attached,
                   of_account(c.removed["balance_history"], "history_rows")):
        out = out.join(counts, "account_id", "left")
    return out.fillna(0, ["ownerships", "transfers", "attachments", "history_rows"])


def erase_user(tables: dict[str, DataFrame], history: DataFrame, user_id: int) -> Cascade:
    """Delete a user, every account linked to them, shared ones too, and all that
    depends on those: ownership, transfers, attachments and balance history."""
    links = tables["user_accounts"].where(F.col("user_id") == user_id).select(F.col("account_id").alias("id"))
    doomed = tables["accounts"].join(links, "id", "left_semi").select("id")
    c = cascade_accounts(tables | {"balance_history": history}, doomed)
    named = F.col("user_id") == user_id
    c.remaining["user_accounts"] = c.remaining["user_accounts"].where(~F.coalesce(named, F.lit(False)))
    c.removed["user_accounts"] = c.removed["user_accounts"].where(~F.coalesce(named, F.lit(False))).unionByName(
        tables["user_accounts"].where(named).select(*c.removed["user_accounts"].columns))
    c.removed["users"] = tables["users"].where(F.col("id") == user_id)
    c.remaining["users"] = tables["users"].where(F.col("id").isNull() | (F.col("id") != user_id))
    return c


def purge_transactions(transfers: DataFrame, attachments: DataFrame, before: dt.date) -> dict[str, DataFrame]:
    """Both tables without the transfers dated before ``before`` and their
    attachments.  Undated transfers and unlinked attachments stay."""
    old = F.coalesce(F.col("date") < F.lit(before).cast("timestamp_ntz"), F.lit(False))
    gone = transfers.where(old).select(F.col("id").alias("transaction_id"))
    return {"transfers": transfers.where(~old),
            "attachments": attachments.join(gone, "transaction_id", "left_anti").select(*attachments.columns)}


PURGE_TRANSACTIONS_SQL = """
WITH gone AS (SELECT id FROM transfers WHERE date < DATE '2023-01-01')
SELECT 'transfers' AS "table", count(*) FILTER (date < DATE '2023-01-01') AS removed,
       count(*) FILTER (date IS NULL OR date >= DATE '2023-01-01') AS kept FROM transfers
UNION ALL
SELECT 'attachments', count(*) FILTER (transaction_id IN (FROM gone)),
       count(*) FILTER (transaction_id IS NULL OR transaction_id NOT IN (FROM gone)) FROM attachments
"""


def removed_counts(c: Cascade, order: list[str]) -> DataFrame:
    """(table, removed) with the rows each table loses, repeats counted each."""
    parts = [c.removed[t].agg(F.count(F.lit(1)).alias("removed")).select(F.lit(t).alias("table"), "removed")
             for t in order]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _cascade_sql(doomed_sql: str, extra: str = "") -> str:
    return f"""
WITH doomed AS ({doomed_sql}),
gone AS (SELECT DISTINCT id FROM transfers WHERE from_account_id IN (SELECT id FROM doomed)
         OR to_account_id IN (SELECT id FROM doomed))
SELECT 'accounts' AS "table", count(*) AS removed FROM accounts WHERE id IN (SELECT id FROM doomed)
UNION ALL SELECT 'user_accounts', count(*) FROM user_accounts WHERE account_id IN (SELECT id FROM doomed)
UNION ALL SELECT 'transfers', count(*) FROM transfers WHERE id IN (SELECT id FROM gone)
UNION ALL SELECT 'attachments', count(*) FROM attachments WHERE transaction_id IN (SELECT id FROM gone)
{extra}"""


DELETE_ACCOUNTS_SQL = _cascade_sql("SELECT 2::BIGINT AS id")
DELETE_USER_ACCOUNTS_SQL = _cascade_sql("SELECT account_id AS id FROM user_accounts WHERE user_id = 1")
DELETE_BANK_SQL = _cascade_sql("SELECT id FROM accounts WHERE bank_id = 1",
                               "UNION ALL SELECT 'banks', count(*) FROM banks WHERE id = 1")

# ---------------------------------------------------------------- changing account keys

# Every column that refers to an account id, by table.
ACCOUNT_REFERENCES = {
    "user_accounts": ["account_id"],
    "transfers": ["from_account_id", "to_account_id"],
    "payment_requests": ["from_account_id", "to_account_id"],
    "fund_requests": ["from_account_id", "to_account_id"],
}


def rekey(tables: dict[str, DataFrame], mapping: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Carry ``mapping`` (old, new) into accounts.id and every referring
    column; values without a mapping, and NULLs, stay.  Returns the new
    tables and (table, column, changed), the rows whose value changed.

    A task holds its share of the mapping and streams the rows past it; sorting
    them for the join would take memory for whole rows of the largest table.
    """
    m = mapping.select("old", "new").dropDuplicates(["old"]).hint("shuffle_hash")
    out: dict[str, DataFrame] = {}
    counts = []

    def remap(df: DataFrame, col: str) -> tuple[DataFrame, Column]:
        tagged = df.join(m.select(F.col("old").alias(col), F.col("new").alias(f"_new_{col}")), col, "left")
        return tagged, F.col(f"_new_{col}").isNotNull()

    acc, hit = remap(tables["accounts"], "id")
    counts.append(acc.agg(F.count_if(hit).alias("changed")).select(
        F.lit("accounts").alias("table"), F.lit("id").alias("column"), "changed"))
    out["accounts"] = acc.withColumn("id", F.coalesce(F.col("_new_id"), F.col("id"))).select(
        *tables["accounts"].columns)
    for table, cols in ACCOUNT_REFERENCES.items():
        df = tables[table]
        for c in cols:
            df, hit = remap(df, c)
            df = df.withColumn(f"_hit_{c}", hit).withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c))) \
                .drop(f"_new_{c}")
        for c in cols:
            counts.append(df.agg(F.count_if(f"_hit_{c}").alias("changed")).select(
                F.lit(table).alias("table"), F.lit(c).alias("column"), "changed"))
        out[table] = df.select(*tables[table].columns)
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return out, result


def stale_references(new_tables: dict[str, DataFrame], mapping: DataFrame) -> DataFrame:
    """Referring values of the new tables that still equal a re-keyed old id
    (and are not themselves a new id); empty when the change is complete."""
    old = mapping.select(F.col("old").alias("v")).join(
        mapping.select(F.col("new").alias("v")).hint("shuffle_hash"), "v", "left_anti").hint("shuffle_hash")
    found = []
    for table, cols in ACCOUNT_REFERENCES.items():
        for c in cols:
            found.append(new_tables[table].select(F.col(c).alias("v")).join(old, "v", "left_semi")
                         .select(F.lit(table).alias("table"), F.lit(c).alias("column"), "v"))
    found.append(new_tables["accounts"].select(F.col("id").alias("v")).join(old, "v", "left_semi")
                 .select(F.lit("accounts").alias("table"), F.lit("id").alias("column"), "v"))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


REKEY_OFFSET = 1_000_000_000_000_000

REKEY_ACCOUNTS_SQL = """
WITH k AS (SELECT DISTINCT id FROM accounts)
SELECT 'accounts' AS "table", 'id' AS "column", count(*) AS changed FROM accounts WHERE id IN (SELECT id FROM k)
UNION ALL SELECT 'user_accounts', 'account_id', count(*) FROM user_accounts WHERE account_id IN (SELECT id FROM k)
UNION ALL SELECT 'transfers', 'from_account_id', count(*) FROM transfers WHERE from_account_id IN (SELECT id FROM k)
UNION ALL SELECT 'transfers', 'to_account_id', count(*) FROM transfers WHERE to_account_id IN (SELECT id FROM k)
UNION ALL SELECT 'payment_requests', 'from_account_id', count(*) FROM payment_requests
          WHERE from_account_id IN (SELECT id FROM k)
UNION ALL SELECT 'payment_requests', 'to_account_id', count(*) FROM payment_requests
          WHERE to_account_id IN (SELECT id FROM k)
UNION ALL SELECT 'fund_requests', 'from_account_id', count(*) FROM fund_requests
          WHERE from_account_id IN (SELECT id FROM k)
UNION ALL SELECT 'fund_requests', 'to_account_id', count(*) FROM fund_requests WHERE to_account_id IN (SELECT id FROM k)
"""


# Columns that refer to users, banks and transactions, by the table they refer to.
PARENT_REFERENCES = {
    "users": [("user_accounts", "user_id"), ("fund_requests", "user_id"), ("password_resets", "user_id"),
              ("account_openings", "user_id")],
    "banks": [("accounts", "bank_id"), ("account_openings", "bank_id")],
    "transfers": [("attachments", "transaction_id")],
}


def rekey_parents(tables: dict[str, DataFrame], offset: int) -> dict[str, DataFrame]:
    """Add ``offset`` to every id of users, banks and transfers, and to the
    values that refer to one.  NULLs and references to no row stay.  Each
    changed column gets a flag ``_changed_<column>``, true on changed rows."""
    out = {t: tables[t].withColumn("_changed_id", F.col("id").isNotNull()).withColumn("id", F.col("id") + F.lit(offset))
           for t in PARENT_REFERENCES}
    for parent, references in PARENT_REFERENCES.items():
        for table, column in references:
            flag = f"_changed_{column}"
            known = tables[parent].select(F.col("id").alias(column)).distinct().withColumn(flag, F.lit(True))
            df = out.get(table, tables[table]).join(known, column, "left")
            out[table] = df.withColumn(column, F.when(F.col(flag), F.col(column) + F.lit(offset)).otherwise(F.col(column)))
    return out


REKEY_LEDGER_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS "table", '{column}' AS "column", count(*) AS changed FROM {table}
WHERE {column} IN (SELECT id FROM {parent})"""
    for parent, references in PARENT_REFERENCES.items() for table, column in [(parent, "id"), *references])


def natural_numbers(df: DataFrame, order: str) -> DataFrame:
    """(old, new): the distinct ids of ``df`` numbered from 1 by ``order``, nulls
    last, ties by id.  An id in several rows takes its least place."""
    ids = df.where("id IS NOT NULL").groupBy("id").agg(F.min(order).alias("place"))
    return number_rows(ids, [F.col("place").asc_nulls_last(), "id"], "new").select(F.col("id").alias("old"), "new")


def renumber(tables: dict[str, DataFrame], numbers: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Give rows new ids by any mapping, and carry them into every column that
    refers to them.

    ``numbers`` has (old, new) per table of ``PARENT_REFERENCES``, for every id of that
    table.  All values are looked up by the old ids at once, so new ids may equal
    other rows' old ones.  References to no row become null; the second result
    lists them as (table, column, value, rows).  Two old ids with one new id, or
    one with two, raise an error, since their references could not be told apart.
    """
    out, lost = {}, []
    for parent, mapping in numbers.items():
        same = mapping.agg(F.count("*"), F.count_distinct("old"), F.count_distinct("new")).first()
        if len(set(same)) > 1:
            raise ValueError(f"ids of {parent} do not map one to one")
        for table, column in [(parent, "id"), *PARENT_REFERENCES[parent]]:
            df = out.get(table, tables[table])
            met = df.join(mapping.select(F.col("old").alias(column), F.col("new").alias("_new")), column, "left")
            if table != parent:
                lost.append(met.where(F.col("_new").isNull() & F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
                    F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "rows"))
            out[table] = met.withColumn(column, F.col("_new")).select(df.columns)
    return out, reduce(DataFrame.unionByName, lost)

"""The bank schema's constraints as data-quality queries.

Parquet tables cannot enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY rules,
so each rule family is a query that returns the offending rows as
``(table, row_key, rule)``.  ``row_key`` is the row's id as decimal text, or
``user_id,account_id`` for the ownership table.  Exact repeated rows report
once.  The same rules, attached to each row as an array of broken-rule
names, drive the quarantine of the table loader.

Row-local rules (required values, domains, bounds) are evaluated in one
projection per table.  A foreign-key check first reduces the child's
references to distinct values (map-side, so a hot account collapses before
the shuffle), finds the few that have no parent, and only then goes back to
the child rows.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import small_side
from ledgerframe.sources.schemas import ACCOUNT_TYPES

LEDGER_TABLES = ("banks", "users", "accounts", "user_accounts", "transfers", "attachments")

# Required columns of each table, from the bank schema.
REQUIRED = {
    "users": ["id", "first_name", "last_name", "age", "username", "password"],
    "banks": ["id", "name", "locations", "branches"],
    "accounts": ["id", "type", "balance"],
    "user_accounts": ["user_id", "account_id"],
    "transfers": ["id", "date", "amount", "from_account_id", "to_account_id"],
    "attachments": ["id", "file_name", "file_type"],
}

# Keys and unique columns, each a list of columns.
UNIQUE = [
    ("users", ["id"]),
    ("users", ["username"]),
    ("banks", ["id"]),
    ("banks", ["name"]),
    ("accounts", ["id"]),
    ("user_accounts", ["user_id", "account_id"]),
    ("transfers", ["id"]),
    ("attachments", ["id"]),
]

# (child table, referring column, parent table, parent key).
FOREIGN_KEYS = [
    ("accounts", "bank_id", "banks", "id"),
    ("user_accounts", "user_id", "users", "id"),
    ("user_accounts", "account_id", "accounts", "id"),
    ("transfers", "from_account_id", "accounts", "id"),
    ("transfers", "to_account_id", "accounts", "id"),
    ("attachments", "transaction_id", "transfers", "id"),
]

# Text limits in characters (code points), from the bank schema's column types.
TEXT_LIMITS = {
    "users": {"first_name": 50, "last_name": 100, "username": 255, "password": 255},
    "banks": {"name": 255},
    "attachments": {"file_name": 100, "file_type": 5},
}

# Unsigned columns: every id and id reference, and age.
NON_NEGATIVE = {
    "users": ["id", "age"],
    "banks": ["id"],
    "accounts": ["id", "bank_id"],
    "transfers": ["id", "from_account_id", "to_account_id"],
    "attachments": ["id", "transaction_id"],
}

# Money columns and the range of DECIMAL(12,2).
MONEY_COLUMNS = {"accounts": ["balance"], "transfers": ["amount"]}
MONEY_LIMIT = Decimal("9999999999.99")


def row_key(table: str) -> Column:
    """The row's key as text: the id, or ``user_id,account_id``."""
    if table == "user_accounts":
        return F.concat(F.col("user_id").cast("string"), F.lit(","), F.col("account_id").cast("string"))
    return F.col("id").cast("string")


def _tagged(table: str, rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the broken rules (a null condition passes)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def not_null_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED.get(table, [])]


def domain_rules(table: str) -> list[tuple[str, Column]]:
    if table == "accounts":
        return [("domain:type", ~F.col("type").isin(*ACCOUNT_TYPES)),
                ("domain:balance", F.col("balance") < 0)]
    if table == "transfers":
        return [("domain:amount", F.col("amount") < 0)]
    return []


def bound_rules(table: str) -> list[tuple[str, Column]]:
    rules = [(f"bound:{c}", F.char_length(F.col(c)) > n) for c, n in TEXT_LIMITS.get(table, {}).items()]
    rules += [(f"bound:{c}", F.col(c) < 0) for c in NON_NEGATIVE.get(table, [])]
    rules += [(f"bound:{c}", (F.col(c) < -MONEY_LIMIT) | (F.col(c) > MONEY_LIMIT))
              for c in MONEY_COLUMNS.get(table, [])]
    return rules


def _local_violations(tables: dict[str, DataFrame], rule_fn) -> DataFrame:
    parts = []
    for table in LEDGER_TABLES:
        rules = rule_fn(table)
        if not rules or table not in tables:
            continue
        parts.append(
            tables[table]
            .select(F.lit(table).alias("table"), row_key(table).alias("row_key"),
                    F.explode(_tagged(table, rules)).alias("rule"))
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows missing a required value; empty strings count as present."""
    return _local_violations(tables, not_null_rules)


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Account types outside the allowed list; negative balances and amounts."""
    return _local_violations(tables, domain_rules)


def check_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its column, negative ids and ages, money out of range."""
    return _local_violations(tables, bound_rules)


def missing_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null values of ``child.column`` that no parent row has.

    The distinct runs before the joins, so a value held by a large share
    of the child rows is one row by the time it is shuffled.  A task holds its
    share of the values and streams the parent's keys past them, so its memory
    does not follow the larger table.
    """
    refs = child.select(F.col(column).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    found = parent.select(F.col(parent_key).alias("_ref")).join(refs.hint("shuffle_hash"), "_ref", "left_semi")
    return refs.join(found.hint("shuffle_hash"), "_ref", "left_anti")


def foreign_key_flags(tables: dict[str, DataFrame], table: str, df: DataFrame) -> DataFrame:
    """``df`` (rows of ``table``) with one boolean ``_fk_<column>`` per
    reference, true when the reference names a missing parent."""
    for child, column, parent, key in FOREIGN_KEYS:
        if child != table:
            continue
        missing = small_side(missing_references(tables[child], column, tables[parent], key).select(
            F.col("_ref").alias(column), F.lit(True).alias(f"_fk_{column}")))
        df = df.join(missing, column, "left").fillna(False, subset=[f"_fk_{column}"])
    return df


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """References to rows that do not exist; a null reference passes."""
    parts = []
    for child, column, parent, key in FOREIGN_KEYS:
        missing = missing_references(tables[child], column, tables[parent], key).select(
            F.col("_ref").alias(column))
        parts.append(
            tables[child].join(missing.hint("shuffle_hash"), column, "left_semi")
            .select(F.lit(child).alias("table"), row_key(child).alias("row_key"),
                    F.lit(f"fk:{column}").alias("rule"))
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def repeated_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` held by more than one row, with their count."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.filter(cond).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys and unique values on each table as given, exact
    repeated rows included; nulls are not values."""
    parts = []
    for table, columns in UNIQUE:
        value = F.concat_ws(",", *[F.col(c).cast("string") for c in columns])
        parts.append(
            repeated_values(tables[table], columns)
            .select(F.lit(table).alias("table"), F.lit(",".join(columns)).alias("key_columns"),
                    value.alias("value"), "copies")
        )
    return reduce(DataFrame.unionByName, parts)


def check_ownership(user_accounts: DataFrame) -> DataFrame:
    """Accounts linked to two or more distinct users."""
    return (
        user_accounts.select("user_id", "account_id").dropDuplicates()
        .groupBy("account_id").agg(F.count("user_id").alias("owners"))
        .filter(F.col("owners") > 1)
    )


# ---------------------------------------------------------------- DuckDB statements

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS "table", id::VARCHAR AS row_key, 'not_null:id' AS rule FROM users WHERE id IS NULL
  UNION ALL SELECT 'users', id::VARCHAR, 'not_null:first_name' FROM users WHERE first_name IS NULL
  UNION ALL SELECT 'users', id::VARCHAR, 'not_null:last_name' FROM users WHERE last_name IS NULL
  UNION ALL SELECT 'users', id::VARCHAR, 'not_null:age' FROM users WHERE age IS NULL
  UNION ALL SELECT 'users', id::VARCHAR, 'not_null:username' FROM users WHERE username IS NULL
  UNION ALL SELECT 'users', id::VARCHAR, 'not_null:password' FROM users WHERE password IS NULL
  UNION ALL SELECT 'banks', id::VARCHAR, 'not_null:id' FROM banks WHERE id IS NULL
  UNION ALL SELECT 'banks', id::VARCHAR, 'not_null:name' FROM banks WHERE name IS NULL
  UNION ALL SELECT 'banks', id::VARCHAR, 'not_null:locations' FROM banks WHERE locations IS NULL
  UNION ALL SELECT 'banks', id::VARCHAR, 'not_null:branches' FROM banks WHERE branches IS NULL
  UNION ALL SELECT 'accounts', id::VARCHAR, 'not_null:id' FROM accounts WHERE id IS NULL
  UNION ALL SELECT 'accounts', id::VARCHAR, 'not_null:type' FROM accounts WHERE type IS NULL
  UNION ALL SELECT 'accounts', id::VARCHAR, 'not_null:balance' FROM accounts WHERE balance IS NULL
  UNION ALL SELECT 'user_accounts', user_id::VARCHAR || ',' || account_id::VARCHAR, 'not_null:user_id'
            FROM user_accounts WHERE user_id IS NULL
  UNION ALL SELECT 'user_accounts', user_id::VARCHAR || ',' || account_id::VARCHAR, 'not_null:account_id'
            FROM user_accounts WHERE account_id IS NULL
  UNION ALL SELECT 'transfers', id::VARCHAR, 'not_null:id' FROM transfers WHERE id IS NULL
  UNION ALL SELECT 'transfers', id::VARCHAR, 'not_null:date' FROM transfers WHERE date IS NULL
  UNION ALL SELECT 'transfers', id::VARCHAR, 'not_null:amount' FROM transfers WHERE amount IS NULL
  UNION ALL SELECT 'transfers', id::VARCHAR, 'not_null:from_account_id' FROM transfers WHERE from_account_id IS NULL
  UNION ALL SELECT 'transfers', id::VARCHAR, 'not_null:to_account_id' FROM transfers WHERE to_account_id IS NULL
  UNION ALL SELECT 'attachments', id::VARCHAR, 'not_null:id' FROM attachments WHERE id IS NULL
  UNION ALL SELECT 'attachments', id::VARCHAR, 'not_null:file_name' FROM attachments WHERE file_name IS NULL
  UNION ALL SELECT 'attachments', id::VARCHAR, 'not_null:file_type' FROM attachments WHERE file_type IS NULL)
"""

CHECK_DOMAINS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS "table", id::VARCHAR AS row_key, 'domain:type' AS rule FROM accounts
  WHERE type NOT IN ('savings', 'current', 'fixed deposit', 'money market', 'CD')
  UNION ALL SELECT 'accounts', id::VARCHAR, 'domain:balance' FROM accounts WHERE balance < 0
  UNION ALL SELECT 'transfers', id::VARCHAR, 'domain:amount' FROM transfers WHERE amount < 0)
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS "table", id::VARCHAR AS row_key, 'fk:bank_id' AS rule FROM accounts
  WHERE bank_id IS NOT NULL AND bank_id NOT IN (SELECT id FROM banks WHERE id IS NOT NULL)
  UNION ALL SELECT 'user_accounts', user_id::VARCHAR || ',' || account_id::VARCHAR, 'fk:user_id' FROM user_accounts
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'user_accounts', user_id::VARCHAR || ',' || account_id::VARCHAR, 'fk:account_id' FROM user_accounts
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
  UNION ALL SELECT 'transfers', id::VARCHAR, 'fk:from_account_id' FROM transfers
  WHERE from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
  UNION ALL SELECT 'transfers', id::VARCHAR, 'fk:to_account_id' FROM transfers
  WHERE to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
  UNION ALL SELECT 'attachments', id::VARCHAR, 'fk:transaction_id' FROM attachments
  WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT id FROM transfers WHERE id IS NOT NULL))
"""

CHECK_BOUNDS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS "table", id::VARCHAR AS row_key, 'bound:first_name' AS rule FROM users
  WHERE length(first_name) > 50
  UNION ALL SELECT 'users', id::VARCHAR, 'bound:last_name' FROM users WHERE length(last_name) > 100
  UNION ALL SELECT 'users', id::VARCHAR, 'bound:username' FROM users WHERE length(username) > 255
  UNION ALL SELECT 'users', id::VARCHAR, 'bound:password' FROM users WHERE length(password) > 255
  UNION ALL SELECT 'users', id::VARCHAR, 'bound:id' FROM users WHERE id < 0
  UNION ALL SELECT 'users', id::VARCHAR, 'bound:age' FROM users WHERE age < 0
  UNION ALL SELECT 'banks', id::VARCHAR, 'bound:name' FROM banks WHERE length(name) > 255
  UNION ALL SELECT 'banks', id::VARCHAR, 'bound:id' FROM banks WHERE id < 0
  UNION ALL SELECT 'attachments', id::VARCHAR, 'bound:file_name' FROM attachments WHERE length(file_name) > 100
  UNION ALL SELECT 'attachments', id::VARCHAR, 'bound:file_type' FROM attachments WHERE length(file_type) > 5
  UNION ALL SELECT 'attachments', id::VARCHAR, 'bound:id' FROM attachments WHERE id < 0
  UNION ALL SELECT 'attachments', id::VARCHAR, 'bound:transaction_id' FROM attachments WHERE transaction_id < 0
  UNION ALL SELECT 'accounts', id::VARCHAR, 'bound:id' FROM accounts WHERE id < 0
  UNION ALL SELECT 'accounts', id::VARCHAR, 'bound:bank_id' FROM accounts WHERE bank_id < 0
  UNION ALL SELECT 'accounts', id::VARCHAR, 'bound:balance' FROM accounts
  WHERE balance < -9999999999.99 OR balance > 9999999999.99
  UNION ALL SELECT 'transfers', id::VARCHAR, 'bound:id' FROM transfers WHERE id < 0
  UNION ALL SELECT 'transfers', id::VARCHAR, 'bound:from_account_id' FROM transfers WHERE from_account_id < 0
  UNION ALL SELECT 'transfers', id::VARCHAR, 'bound:to_account_id' FROM transfers WHERE to_account_id < 0
  UNION ALL SELECT 'transfers', id::VARCHAR, 'bound:amount' FROM transfers
  WHERE amount < -9999999999.99 OR amount > 9999999999.99)
"""

CHECK_UNIQUE_SQL = """
SELECT 'users' AS "table", 'id' AS key_columns, id::VARCHAR AS value, count(*)::BIGINT AS copies
FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', 'username', username, count(*) FROM users WHERE username IS NOT NULL
GROUP BY username HAVING count(*) > 1
UNION ALL SELECT 'banks', 'id', id::VARCHAR, count(*) FROM banks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'banks', 'name', name, count(*) FROM banks WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'accounts', 'id', id::VARCHAR, count(*) FROM accounts WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'user_accounts', 'user_id,account_id', user_id::VARCHAR || ',' || account_id::VARCHAR, count(*)
FROM user_accounts WHERE user_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY user_id, account_id HAVING count(*) > 1
UNION ALL SELECT 'transfers', 'id', id::VARCHAR, count(*) FROM transfers WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'attachments', 'id', id::VARCHAR, count(*) FROM attachments WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""

CHECK_OWNERSHIP_SQL = """
SELECT account_id, count(DISTINCT user_id)::BIGINT AS owners FROM user_accounts
GROUP BY account_id HAVING count(DISTINCT user_id) > 1
"""

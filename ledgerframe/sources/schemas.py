"""Declared schemas of every input table.

Money is DECIMAL(12,2) in one currency, so sums are exact and do not depend
on how rows are partitioned.  Times carry no zone.  Ids are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

BANKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("locations", T.StringType()),
    T.StructField("branches", T.IntegerType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("bank_id", T.LongType()),
])

USER_ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
])

_PAYMENT_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("from_account_id", T.LongType()),
    T.StructField("to_account_id", T.LongType()),
]

TRANSFERS = T.StructType(list(_PAYMENT_FIELDS))

PAYMENT_REQUESTS = T.StructType(list(_PAYMENT_FIELDS) + [T.StructField("received_at", T.TimestampNTZType())])

ATTACHMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_type", T.StringType()),
    T.StructField("file", T.BinaryType()),
])

FUND_REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("from_account_id", T.LongType()),
    T.StructField("to_account_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("requested_at", T.TimestampNTZType()),
])

PASSWORD_RESETS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("password", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

ACCOUNT_OPENINGS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("bank_id", T.LongType()),
    T.StructField("balance", MONEY),
    T.StructField("requested_at", T.TimestampNTZType()),
])

PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("result", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
])

BALANCE_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("balance", T.DecimalType(23, 2)),
    T.StructField("timestamp", T.TimestampNTZType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "banks": BANKS,
    "users": USERS,
    "accounts": ACCOUNTS,
    "user_accounts": USER_ACCOUNTS,
    "transfers": TRANSFERS,
    "attachments": ATTACHMENTS,
    "payment_requests": PAYMENT_REQUESTS,
    "fund_requests": FUND_REQUESTS,
    "password_resets": PASSWORD_RESETS,
    "account_openings": ACCOUNT_OPENINGS,
    "prices": PRICES,
    "model_scores": MODEL_SCORES,
}

# The account types the bank schema allows, compared exactly.
ACCOUNT_TYPES = ("savings", "current", "fixed deposit", "money market", "CD")

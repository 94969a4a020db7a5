"""Shared fixtures: one local session, the test-data folder, and a DuckDB
connection with every table of a scale registered as a view."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerframe.session import local_session

TABLES = ["banks", "users", "accounts", "user_accounts", "transfers", "attachments", "payment_requests",
          "fund_requests", "password_resets", "account_openings", "prices", "model_scores"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="8", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf001_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")

"""Data-quality jobs over a folder of bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import integrity as I
from ledgerframe.plans.ledger_load import ledger_tables
from ledgerframe.sources import LedgerTables


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_not_null(ledger_tables(LedgerTables(spark, data_dir)))


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_unique(ledger_tables(LedgerTables(spark, data_dir)))


def run_check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_domains(ledger_tables(LedgerTables(spark, data_dir)))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_foreign_keys(ledger_tables(LedgerTables(spark, data_dir)))


def run_check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_bounds(ledger_tables(LedgerTables(spark, data_dir)))


def run_check_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.check_ownership(LedgerTables(spark, data_dir).user_accounts)

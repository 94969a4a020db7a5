"""Typed readers and writers for the ledger and market tables."""

from ledgerframe.sources.tables import LedgerTables, read_table

__all__ = ["LedgerTables", "read_table"]

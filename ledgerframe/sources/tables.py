"""Reading the raw tables with their declared types."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerframe.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    ``data_dir`` may list folders, separated by commas: the table comes from the
    first that has it.  So a job that runs after others names their output
    folders, newest first, and then the folder of the tables they left as they
    were.

    Declaring the schema skips inference and pins the types (money stays
    DECIMAL(12,2), times stay zone-less) whatever the writer used; Catalyst
    still prunes columns and pushes filters into the Parquet scan.  Accounts
    keep the type of their file, since posted balances may need more digits.
    """
    schema = None if name == "accounts" else TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    *newer, last = [f"{folder.strip().rstrip('/')}/{name}.parquet" for folder in data_dir.split(",")]
    for path in newer:
        try:
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return reader.parquet(last)


class LedgerTables:
    """The bank tables of one folder, each read lazily once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def banks(self) -> DataFrame:
        return self._read("banks")

    @cached_property
    def users(self) -> DataFrame:
        return self._read("users")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts")

    @cached_property
    def user_accounts(self) -> DataFrame:
        return self._read("user_accounts")

    @cached_property
    def transfers(self) -> DataFrame:
        return self._read("transfers")

    @cached_property
    def attachments(self) -> DataFrame:
        return self._read("attachments")

    @cached_property
    def payment_requests(self) -> DataFrame:
        return self._read("payment_requests")

    @cached_property
    def fund_requests(self) -> DataFrame:
        return self._read("fund_requests")

    @cached_property
    def password_resets(self) -> DataFrame:
        return self._read("password_resets")

    @cached_property
    def account_openings(self) -> DataFrame:
        return self._read("account_openings")

"""Posting payment requests from a stream as they arrive.

Requests are decided in arrival order, (received_at, id), against the
balances left by every earlier micro-batch.  A payment touches two
accounts, so per-key streaming state cannot decide it; each micro-batch is
instead handed to the batch settlement (``foreachBatch``), which is exact
for any batch.  A batch's requests all arrive after the previous batch's,
so deciding batch after batch equals one serial pass in arrival order,
however the stream is cut.

State lives in the output folder, one sub-folder per micro-batch N:
``balances/batch_id=N`` (the new balance of every account batch N
changed), ``account_balance_history/batch_id=N``, ``decisions/batch_id=N``,
``rejected/batch_id=N``, every ``snapshot_every`` batches a full
``snapshot/batch_id=N`` of all balances, and ``commits/batch_id=N``
(written last: the history count and the latest snapshot).  A batch reads
only the accounts its own requests name, from the latest snapshot and the
changes since, and no earlier decision: which ids have arrived before is kept
in the stream's own keyed state.

Batch N reads only state committed before it and overwrites only its own
folders, so a batch that is run again after a failure gives the same
result, and the stream's checkpoint makes a restart resume after the last
committed batch.  An id delivered again is ignored, however late it comes, so
the state has one small row for every id ever seen; late rows post when they
arrive and are never dropped (there is no watermark).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerframe.operators import posting as P
from ledgerframe.session import cut_lineage, scratch_path
from ledgerframe.sources.schemas import PAYMENT_REQUESTS


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet.  Any
    other failure stops the batch, so that state is never taken for missing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def first_arrivals(stream: DataFrame) -> DataFrame:
    """The first arrival of every request id in the life of ``stream``, with what posting needs of it.

    An id's state also holds the times of the first and last micro-batch that
    brought it; they are equal only in the micro-batch in which the id is new.
    The result is for output mode ``update``, which passes on the ids of each batch alone.
    """
    rest = ["received_at", "amount", "from_account_id", "to_account_id"]
    # an arrival without a time comes last
    arrivals = stream.select("id", F.struct(F.col("received_at").isNull().alias("untimed"), *rest).alias("request"),
                             F.current_timestamp().alias("batch_time"))
    return arrivals.groupBy("id").agg(
        F.min("request").alias("request"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"),
    ).where("first_batch = last_batch").select("id", *[F.col(f"request.{c}") for c in rest])


class BatchPoster:
    """The ``foreachBatch`` function: post one micro-batch of new requests."""

    def __init__(self, opening_accounts: DataFrame, out: str, snapshot_every: int = 20):
        self.opening = opening_accounts.select("id", "balance")
        self.out = out.rstrip("/")
        self.snapshot_every = snapshot_every

    def _previous(self, spark: SparkSession, batch_id: int) -> tuple[int, int]:
        """(history rows so far, latest snapshot batch or -1) before ``batch_id``."""
        commits = _read(spark, f"{self.out}/commits")
        if commits is None:
            return 0, -1
        last = commits.filter(F.col("batch_id") < batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not last:
            return 0, -1
        return int(last[0]["history_total"]), int(last[0]["snapshot"])

    def balances(self, spark: SparkSession, batch_id: int, snapshot: int, only: DataFrame | None = None) -> DataFrame:
        """Every account's balance after the batches before ``batch_id`` (or
        only the accounts in ``only``, column ``id``): the snapshot,
        overridden by each account's latest change since."""
        base = self.opening if snapshot < 0 else spark.read.parquet(f"{self.out}/snapshot/batch_id={snapshot}")
        if only is not None:
            base = base.join(only, "id", "left_semi")
        changes = _read(spark, f"{self.out}/balances")
        if changes is None:
            return base
        recent = changes.filter((F.col("batch_id") > snapshot) & (F.col("batch_id") < batch_id))
        if only is not None:
            recent = recent.join(only, "id", "left_semi")
        latest = recent.groupBy("id").agg(F.max_by("balance", "batch_id").alias("_now"))
        return base.join(latest, "id", "left").select(
            "id", F.when(F.col("_now").isNotNull(), F.col("_now")).otherwise(F.col("balance"))
            .cast(P.BALANCE).alias("balance"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # a stream's own session plans without adaptive execution, so the batch is posted in that of the accounts
        spark = self.opening.sparkSession
        history_total, snapshot = self._previous(spark, batch_id)
        arrived = scratch_path(spark, "arrived")
        batch.write.parquet(arrived)
        requests = spark.read.schema(batch.schema).parquet(arrived)
        named = cut_lineage(requests.select(F.explode(F.array("from_account_id", "to_account_id")).alias("id"))
                            .filter(F.col("id").isNotNull()).distinct())
        current = cut_lineage(self.balances(spark, batch_id, snapshot, only=named))
        s = P.screen_payment_requests(spark, requests, current, ts="received_at")
        moved = s.legs.filter("accepted").select(F.col("account_id").alias("id")).distinct()
        changed = P.posted_balances(current.join(moved, "id", "left_semi"), s.legs)
        changed.write.mode("overwrite").parquet(f"{self.out}/balances/batch_id={batch_id}")
        history_path = f"{self.out}/account_balance_history/batch_id={batch_id}"
        P.history_rows(s.legs, start=history_total + 1).write.mode("overwrite").parquet(history_path)
        decisions_path = f"{self.out}/decisions/batch_id={batch_id}"
        s.decisions.write.mode("overwrite").parquet(decisions_path)
        spark.read.parquet(decisions_path).filter(~F.col("accepted")).write.mode("overwrite").parquet(
            f"{self.out}/rejected/batch_id={batch_id}")
        if batch_id - snapshot >= self.snapshot_every:
            self.balances(spark, batch_id + 1, snapshot).write.mode("overwrite").parquet(
                f"{self.out}/snapshot/batch_id={batch_id}")
            snapshot = batch_id
        logged = spark.read.parquet(history_path).count()
        spark.createDataFrame([(history_total + logged, snapshot)], "history_total long, snapshot long") \
            .write.mode("overwrite").parquet(f"{self.out}/commits/batch_id={batch_id}")


def current_balances(spark: SparkSession, out: str, opening_accounts: DataFrame) -> DataFrame:
    """The accounts' balances after every committed batch: (id, balance)."""
    poster = BatchPoster(opening_accounts, out)
    commits = _read(spark, f"{poster.out}/commits")
    if commits is None:
        return poster.opening
    last = commits.orderBy(F.col("batch_id").desc()).limit(1).collect()[0]
    return poster.balances(spark, int(last["batch_id"]) + 1, int(last["snapshot"]))


def start_posting(spark: SparkSession, source_dir: str, opening_accounts: DataFrame, out: str, checkpoint: str,
                  file_glob: str = "payment_requests*.parquet", max_files_per_trigger: int | None = None,
                  available_now: bool = True, snapshot_every: int = 20) -> StreamingQuery:
    """Start the posting stream over the request files of ``source_dir``, each a file
    or a folder of part files that may grow."""
    reader = spark.readStream.schema(PAYMENT_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # in braces it counts as a pattern also without a wildcard; a plain path would have to be a folder
    stream = first_arrivals(reader.parquet(f"{source_dir.rstrip('/')}/{{{file_glob}}}"))
    writer = stream.writeStream.outputMode("update").foreachBatch(BatchPoster(opening_accounts, out, snapshot_every)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def posted_decisions(spark: SparkSession, out: str) -> DataFrame:
    """Every decision the stream has committed: id, accepted, reason."""
    return spark.read.parquet(f"{out.rstrip('/')}/decisions").select("id", "accepted", "reason")

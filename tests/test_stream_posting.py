"""Streaming posting: equal to serial replay in arrival order, whatever
the batches, and a restart posts nothing twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerframe.operators import posting
from ledgerframe.plans.ledger_posting import stream_balance_history, stream_post_payments
from ledgerframe.sources import LedgerTables
from ledgerframe.streaming.payments import current_balances, posted_decisions, start_posting
from tests.conftest import data_root, duck_for
from tests.serial_ledger import replay


def _arrival_replay(folder: str):
    con = duck_for(folder)
    accounts = {i: b for i, b in con.execute("SELECT id, balance FROM accounts").fetchall()}
    reqs = con.execute("""
        SELECT id, arg_min(received_at, received_at), arg_min(amount, received_at),
               arg_min(from_account_id, received_at), arg_min(to_account_id, received_at)
        FROM payment_requests GROUP BY id ORDER BY 2, 1""").fetchall()
    return replay(accounts, reqs)


def _land_in_pieces(spark, folder: str, landing: str, pieces: int) -> list[str]:
    """Write the requests as ``pieces`` files cut at received_at quantiles."""
    reqs = LedgerTables(spark, folder).payment_requests
    times = sorted(r[0] for r in reqs.select("received_at").collect())
    bounds = [times[len(times) * i // pieces] for i in range(1, pieces)] + [dt.datetime.max]
    paths, lo = [], dt.datetime.min
    for i, hi in enumerate(bounds):
        part = reqs.filter((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        path = os.path.join(landing, f"part{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
        lo = hi
    return paths


@pytest.mark.parametrize("folder,snapshot_every", [("sf0.001", 2), ("odd", 20)])
def test_stream_equals_arrival_replay_across_restart(spark, folder, snapshot_every, tmp_path):
    path = os.path.join(data_root(), folder)
    decisions, balances, history = _arrival_replay(path)
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    landing.mkdir()
    pieces = _land_in_pieces(spark, path, str(staged), 4)
    accounts = LedgerTables(spark, path).accounts
    out, ckpt = str(tmp_path / "ledger"), str(tmp_path / "ckpt")
    for i, p in enumerate(pieces):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), landing / f"payment_requests-{i:03d}.parquet")
        if i in (1, 3):
            # Two runs of the same stream: the second resumes from the checkpoint.
            start_posting(spark, str(landing), accounts, out, ckpt, max_files_per_trigger=1,
                          snapshot_every=snapshot_every).awaitTermination()
    got = {r.id: (r.accepted, r.reason) for r in posted_decisions(spark, out).collect()}
    assert got == decisions
    final = {r.id: r.balance for r in current_balances(spark, out, accounts).collect()}
    assert final == balances
    hist = spark.read.parquet(os.path.join(out, "account_balance_history")).orderBy("id").collect()
    assert [h.id for h in hist] == list(range(1, len(hist) + 1))
    assert [(h.account_id, h.balance, h.timestamp) for h in hist] == history


def test_a_batch_that_failed_halfway_is_posted_once(spark, sf001_dir, tmp_path, monkeypatch):
    decisions, balances, _ = _arrival_replay(sf001_dir)
    accounts = LedgerTables(spark, sf001_dir).accounts
    out, ckpt = str(tmp_path / "ledger"), str(tmp_path / "ckpt")
    run = lambda: start_posting(spark, sf001_dir, accounts, out, ckpt, file_glob="payment_requests.parquet").awaitTermination()

    def broken(*_, **__):
        raise OSError("the disk is full")

    with monkeypatch.context() as m:
        # the new balances are written by then, the history is not
        m.setattr(posting, "history_rows", broken)
        with pytest.raises(StreamingQueryException):
            run()
    assert os.path.exists(f"{out}/balances") and not os.path.exists(f"{out}/commits")
    run()
    run()
    assert {r.id: (r.accepted, r.reason) for r in posted_decisions(spark, out).collect()} == decisions
    assert {r.id: r.balance for r in current_balances(spark, out, accounts).collect()} == balances


def test_requests_in_a_folder_of_part_files_are_posted(spark, tmp_path):
    when = [dt.datetime(2024, 1, 1, hour) for hour in range(4)]
    spark.createDataFrame([(1, "a", 10, 1), (2, "b", 0, 1)], "id long, type string, balance long, bank_id long") \
        .withColumn("balance", F.col("balance").cast("decimal(12,2)")).write.parquet(f"{tmp_path}/accounts.parquet")
    requests = spark.createDataFrame([(k, when[k], "made up", amount, 1, 2, when[k]) for k, amount in enumerate((6, 6, 4))], schema="""
        id long, date timestamp_ntz, description string, amount long, from_account_id long, to_account_id long, received_at timestamp_ntz""")
    requests.withColumn("amount", F.col("amount").cast("decimal(12,2)")).repartition(3, "id").write.parquet(f"{tmp_path}/payment_requests.parquet")
    decided = stream_post_payments(spark, str(tmp_path)).collect()
    assert {r.id: r.accepted for r in decided} == {0: True, 1: False, 2: True}
    history = stream_balance_history(spark, str(tmp_path)).orderBy("id").collect()
    assert [(r.account_id, int(r.balance), r.timestamp) for r in history] == [
        (1, 4, when[0]), (2, 6, when[0]), (1, 0, when[2]), (2, 10, when[2])]


def test_only_an_ids_first_arrival_is_posted_whatever_the_batch(spark, tmp_path):
    """An id counts once: its earliest arrival within a batch, and no arrival in a later batch."""
    when = [dt.datetime(2024, 1, 1, hour) for hour in range(4)]
    accounts = spark.createDataFrame([(1, 10), (2, 0)], "id long, balance long").withColumn("balance", F.col("balance").cast("decimal(12,2)"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "ledger")
    for batch in ([(7, when[2], 3), (7, when[1], 3)], [(7, when[0], 3), (8, when[3], 4)]):
        spark.createDataFrame([(k, at, "made up", amount, 1, 2, at) for k, at, amount in batch], """id long, date timestamp_ntz, description string,
            amount long, from_account_id long, to_account_id long, received_at timestamp_ntz""").withColumn(
            "amount", F.col("amount").cast("decimal(12,2)")).coalesce(1).write.mode("append").parquet(f"{landing}/payment_requests.parquet")
        start_posting(spark, landing, accounts, out, str(tmp_path / "ckpt")).awaitTermination()
    history = spark.read.parquet(f"{out}/account_balance_history").orderBy("id").collect()
    assert [(r.account_id, int(r.balance), r.timestamp) for r in history] == [
        (1, 7, when[1]), (2, 3, when[1]), (1, 3, when[3]), (2, 7, when[3])]


def test_a_batch_is_posted_with_the_settings_of_the_callers_session(spark, sf001_dir, tmp_path, monkeypatch):
    used = []
    settle = posting.screen_payment_requests

    def noted(session, *args, **kwargs):
        used.append(session.conf.get("spark.sql.adaptive.enabled"))
        return settle(session, *args, **kwargs)

    monkeypatch.setattr(posting, "screen_payment_requests", noted)
    stream_post_payments(spark, sf001_dir, str(tmp_path / "out"))
    assert used == [spark.conf.get("spark.sql.adaptive.enabled")] == ["true"]

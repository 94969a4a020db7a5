"""Jobs answer from the tables as they are now, and keep values exact."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerframe.operators import trend
from ledgerframe.plans import ledger_posting, market_features
from ledgerframe.session import scratch_path


def test_changed_requests_give_new_decisions(spark, sf001_dir):
    folder = scratch_path(spark, "test-changed").removeprefix("file:")
    for name in ("accounts", "payment_requests"):
        spark.read.parquet(f"{sf001_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = ledger_posting.run_screen_payments(spark, folder).count()
    few = spark.read.parquet(f"{sf001_dir}/payment_requests.parquet").where("id % 2 = 0")
    few.write.mode("overwrite").parquet(f"{folder}/payment_requests.parquet")
    after = ledger_posting.run_screen_payments(spark, folder).count()
    assert after == few.select("id").distinct().count() < before


def test_exact_lines_have_a_standard_error(spark):
    rows = spark.range(6000).select(
        (F.col("id") % 200).cast("string").alias("ticker"),
        F.date_add(F.lit("2024-01-01").cast("date"), F.floor(F.col("id") / 200).cast("int")).alias("date"),
        (F.floor(F.col("id") / 200) * (F.col("id") % 200 + 1) * 0.1 + 0.3).alias("prev_close"))
    for r in trend.linear_trend(rows).collect():
        assert abs(r.r) <= 1 and not math.isnan(r.std_err)


def test_numeric_tickers_stay_text(spark, sf001_dir):
    folder = scratch_path(spark, "test-tickers").removeprefix("file:")
    prices = spark.read.parquet(f"{sf001_dir}/prices.parquet")
    first = prices.agg(F.min("ticker")).first()[0]
    prices.withColumn("ticker", F.when(F.col("ticker") == first, "0005").otherwise("0700")).write.parquet(f"{folder}/prices.parquet")
    built = market_features.build_market_features(spark, folder)
    assert {r.ticker for r in built.select("ticker").distinct().collect()} == {"0005", "0700"}

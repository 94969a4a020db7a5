"""Market features: DuckDB statements, worked examples, row-count laws,
causality and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from ledgerframe.operators import market as M
from ledgerframe.plans import market_features as MF
from ledgerframe.sources import schemas as S
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (MF.run_scan_prices, M.SCAN_PRICES_SQL),
    (MF.run_bar_features, M.BAR_FEATURES_SQL),
    (MF.run_direction_label, M.DIRECTION_LABEL_SQL),
    (MF.run_lag_features, M.LAG_FEATURES_SQL),
    (MF.run_sma, M.SMA_SQL),
    (MF.run_rsi, M.RSI_SQL),
    (MF.run_ema, M.EMA_SQL),
    (MF.run_macd, M.MACD_SQL),
    (MF.run_feature_table, M.FEATURE_TABLE_SQL),
    (MF.run_feature_table_lookahead, M.FEATURE_TABLE_LOOKAHEAD_SQL),
    (MF.run_day_index, M.DAY_INDEX_SQL),
    (MF.run_rsi_zones, M.RSI_ZONES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_market_matches_sql(spark, runner, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(runner(spark, path), duck_for(path), sql)


def _bars(spark, closes, opens=None, ticker="T", start=dt.date(2024, 1, 1)):
    opens = opens or [0.0] * len(closes)
    rows = [(ticker, start + dt.timedelta(days=i), o, max(o, c or 0) + 1, min(o, c or 0) - 1, c, 100, 0.0, 0.0)
            for i, (o, c) in enumerate(zip(opens, closes))]
    return spark.createDataFrame(rows, S.PRICES)


def test_rsi_example(spark):
    # Price changes chosen so prev_price_change runs 2, -1, -1, 0, 0, 3 from the second bar on.
    changes = [2.0, -1.0, -1.0, 0.0, 0.0, 3.0, 0.0]
    df = M.with_lags(M.with_bar_features(M.daily_bars(_bars(spark, changes))))
    got = [r[0] for r in df.select(M.rsi("prev_price_change", 2).alias("r")).orderBy(df.date).collect()]
    # The first bar's x is missing and counts as 0, so its 2-bar window is full from the second bar.
    want = [None, 100.0, 66.666667, 0.0, 0.0, None, 100.0]
    assert [None if v is None else round(v, 6) for v in got] == want


def test_ema_example_both_directions(spark):
    df = M.daily_bars(_bars(spark, [1.0, 2.0, 3.0, 4.0]))
    fwd = [round(r.ema, 6) for r in M.with_ema(df, "close").orderBy("date").collect()]
    assert fwd == [1.0, 1.333333, 1.888889, 2.592593]
    back = [round(r.ema, 6) for r in M.with_ema(df, "close", lookahead=True).orderBy("date").collect()]
    assert back == [2.407407, 3.111111, 3.666667, 4.0]
    sma = [r[0] for r in df.select(M.sma("close", 3, lookahead=True)).orderBy(df.date).collect()]
    assert sma == [2.0, 3.0, None, None]


def test_ema_gap_rule(spark):
    # A missing value repeats the average; the next value is weighted by beta ** 2.
    df = M.daily_bars(_bars(spark, [None, 1.0, None, 4.0]))
    got = [r.ema for r in M.with_ema(df, "close").orderBy("date").collect()]
    a, b = 2 / 6, 4 / 6
    assert got[0] is None and got[1] == 1.0 and got[2] == 1.0
    assert math.isclose(got[3], (b * b * 1.0 + a * 4.0) / (b * b + a), rel_tol=1e-12)


def test_row_count_laws(spark):
    closes = [10 + math.sin(i / 3.0) * 3 + i * 0.01 for i in range(80)]
    opens = [c - math.cos(i / 2.0) for i, c in enumerate(closes)]
    prices = _bars(spark, closes, opens)
    assert M.feature_table(prices).count() == 80 - 30
    assert M.feature_table(prices, lookahead=True).count() == 80 - 39


def test_later_bar_never_changes_earlier_row(spark):
    closes = [10 + math.sin(i / 3.0) * 3 for i in range(70)]
    opens = [c - math.cos(i / 2.0) for i, c in enumerate(closes)]
    base = M.feature_table(_bars(spark, closes, opens)).orderBy("date").collect()
    closes[-1] += 50.0
    moved = M.feature_table(_bars(spark, closes, opens)).orderBy("date").collect()
    assert base[:-1] == moved[:-1]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_features_do_not_depend_on_partitioning(spark, sf001_dir, parts):
    prices = spark.read.schema(S.PRICES).parquet(os.path.join(sf001_dir, "prices.parquet")).repartition(parts)
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = sorted(tuple(r) for r in M.feature_table(prices).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = sorted(tuple(r) for r in MF.run_feature_table(spark, sf001_dir).collect())
    assert got == want


def test_scan_prices_for_chosen_tickers(spark, sf001_dir):
    every = MF.run_scan_prices(spark, sf001_dir)
    one = every.select("ticker").first().ticker
    chosen = MF.run_scan_prices(spark, sf001_dir, tickers=[one])
    assert chosen.count() == every.filter(every.ticker == one).count() > 0
    shorter = MF.run_scan_prices(spark, sf001_dir, months=1)
    assert 0 < shorter.count() < every.count()

"""Market feature jobs over a folder holding the ``prices`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import market as M
from ledgerframe.session import scratch_path
from ledgerframe.sources import read_table


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prices")


def _lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_lags(M.with_bar_features(M.daily_bars(_prices(spark, data_dir))))


def run_scan_prices(spark: SparkSession, data_dir: str, tickers: list[str] | None = None, months: int = 6,
                    as_of=None) -> DataFrame:
    """Clean bars of the tickers (all by default) over the ``months`` up to
    ``as_of`` (by default the latest date in the table)."""
    prices = _prices(spark, data_dir)
    chosen = prices if tickers is None else prices.filter(prices.ticker.isin(*tickers))
    return M.trailing_months(M.daily_bars(chosen), prices, months=months, as_of=as_of) \
        .select("ticker", "date", *M.BAR_COLUMNS)


def run_scan_prices_for_tickers(spark: SparkSession, data_dir: str, tickers: tuple[str, ...] = ("GOOG", "ZZAAA", "ZZAAC"),
                                months: int = 6) -> DataFrame:
    """Clean bars of a chosen list of tickers over the trailing ``months``."""
    return run_scan_prices(spark, data_dir, list(tickers), months)


def run_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = M.with_bar_features(M.daily_bars(_prices(spark, data_dir)))
    return bars.select("ticker", "date", "price_change", "curr_weekday")


def run_direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = M.daily_bars(_prices(spark, data_dir))
    return bars.select("ticker", "date", M.direction_label(bars).alias("result"))


def run_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lagged(spark, data_dir).select("ticker", "date", *M.MODEL_INPUTS[:8])


def run_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _lagged(spark, data_dir)
    return df.select("ticker", "date", *[M.sma("prev_close", p).alias(f"prev_sma{p}") for p in M.PERIODS])


def run_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _lagged(spark, data_dir)
    return df.select("ticker", "date", *[M.rsi("prev_price_change", p).alias(f"prev_rsi{p}") for p in M.PERIODS])


def run_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = M.daily_bars(_prices(spark, data_dir)).select("ticker", "date", "close")
    return M.with_ema(bars, "close").select("ticker", "date", "ema")


def run_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _lagged(spark, data_dir).select("ticker", "date", "prev_close")
    return M.with_macd(df, "prev_close").select("ticker", "date", "macd", "macd_signal")


def run_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_table(_prices(spark, data_dir))


def run_feature_table_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_table(_prices(spark, data_dir), lookahead=True)


def run_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_day_index(run_feature_table(spark, data_dir)).select("ticker", "date", "day_index")


def run_rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rsi_zones(run_feature_table(spark, data_dir))


def build_market_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the causal feature table over all prices and write it
    partitioned by ticker; return the written table."""
    out = (out_dir or scratch_path(spark, "market_features")).rstrip("/")
    features = run_feature_table(spark, data_dir)
    features.write.partitionBy("ticker").parquet(out)
    # a declared schema keeps tickers such as 0005 as they are
    return spark.read.schema(features.schema).parquet(out).select(*M.FEATURE_COLUMNS)

"""Daily bars of many tickers and the features of the up/down model.

Bars are cleaned once: NaN is read as missing and a bar delivered more than
once becomes one row per (ticker, date), each column keeping its greatest
present value (combined map-side, so repeated deliveries never pile up in
one task).  The collapsed bars are then clustered by ticker; every window
(lags, moving averages, RSI) and the exponential averages run inside those
partitions with no further exchange.  A ticker holds at most one bar per
trading day, so a partition's share of one ticker is bounded by the
calendar, not by the size of the table.

Windows are causal by default: each bar sees itself and earlier bars.
``lookahead=True`` orders every moving window and exponential average
newest first, the result of computing them on a frame sorted in descending
date order; such features see later bars and are kept for comparison with
studies built that way.  The lag columns are the same either way.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.ewm import ema

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]

# The model inputs, in the order the model reads them.
MODEL_INPUTS = [
    "prev_price_change", "prev_5d_price_change", "prev_10d_price_change", "prev_open", "prev_high",
    "prev_low", "prev_close", "prev_volume", "curr_weekday", "prev_sma14", "prev_rsi14", "prev_sma30",
    "prev_rsi30", "macd", "macd_signal",
]

# Every column of the feature table, in order.
FEATURE_COLUMNS = ["ticker", "date", "close", "price_change"] + MODEL_INPUTS[:8] + ["curr_weekday"] + \
    MODEL_INPUTS[9:] + ["result"]

PERIODS = (14, 30)


def _missing_nan(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def daily_bars(prices: DataFrame) -> DataFrame:
    """One bar per (ticker, date), clustered by ticker.

    NaN becomes NULL before anything compares it (Spark orders NaN above
    every number, so ``max`` would pick it).  Copies of a bar collapse to
    the greatest present value of each column; the collapse is combined
    map-side before its shuffle, so even a bar delivered a great many times
    reaches one task as a few partial rows.  The collapsed bars are then
    clustered by ticker, which every later window and average reuses.
    """
    doubles = {"open", "high", "low", "close", "dividends", "stock_splits"}
    clean = prices.select(
        "ticker", "date", *[_missing_nan(c) if c in doubles else F.col(c) for c in BAR_COLUMNS])
    return (
        clean.groupBy("ticker", "date")
        .agg(*[F.max(c).alias(c) for c in BAR_COLUMNS])
        .repartition("ticker")
    )


def trailing_months(bars: DataFrame, prices: DataFrame, months: int = 6, as_of: dt.date | None = None,
                    tickers: list[str] | None = None) -> DataFrame:
    """Bars dated after ``as_of`` minus ``months`` calendar months and not
    after ``as_of``, of ``tickers`` (all when None); ``as_of`` defaults to
    the latest date in ``prices``.

    ``add_months`` moves a day the target month lacks to its last day.
    """
    end = F.lit(as_of) if as_of is not None else prices.agg(F.max("date")).scalar()
    out = bars.filter((F.col("date") > F.add_months(end, -months)) & (F.col("date") <= end))
    return out if tickers is None else out.filter(F.col("ticker").isin(*tickers))


def _order(lookahead: bool) -> Window:
    return Window.partitionBy("ticker").orderBy(F.col("date").desc() if lookahead else F.col("date").asc())


def with_bar_features(bars: DataFrame) -> DataFrame:
    """Add price_change (close minus open) and curr_weekday (Monday 0)."""
    return bars.withColumn("price_change", F.col("close") - F.col("open")).withColumn(
        "curr_weekday", F.weekday("date"))


def direction_label(df: DataFrame) -> Column:
    """1 when the bar closed above its open; flat or missing gives 0."""
    return F.when(F.col("close") - F.col("open") > 0, 1).otherwise(0).cast("int")


def with_lags(df: DataFrame) -> DataFrame:
    """The eight previous-bar columns: price change 1, 5 and 10 bars
    earlier, and open, high, low, close and volume one bar earlier."""
    w = _order(False)
    out = df
    for k, name in ((1, "prev_price_change"), (5, "prev_5d_price_change"), (10, "prev_10d_price_change")):
        out = out.withColumn(name, F.lag("price_change", k).over(w))
    for c in ("open", "high", "low", "close", "volume"):
        out = out.withColumn(f"prev_{c}", F.lag(c, 1).over(w))
    return out


def sma(col: str, period: int, lookahead: bool = False) -> Column:
    """Mean of ``col`` over the bar and the ``period - 1`` bars before it
    (after it with ``lookahead``); NULL unless all ``period`` values exist."""
    frame = _order(lookahead).rowsBetween(1 - period, 0)
    return F.when(F.count(col).over(frame) == period, F.avg(col).over(frame))


def rsi(col: str, period: int, lookahead: bool = False) -> Column:
    """Relative strength index of the change ``col`` from simple means.

    A missing change counts as 0.  NULL unless ``period`` rows exist; 100
    when there are only gains, 0 with only losses, NULL when both are 0.
    """
    frame = _order(lookahead).rowsBetween(1 - period, 0)
    x = F.coalesce(F.col(col), F.lit(0.0))
    gain = F.avg(F.greatest(x, F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-x, F.lit(0.0))).over(frame)
    full = F.count(F.lit(1)).over(frame) == period
    value = F.when(loss == 0, F.when(gain > 0, F.lit(100.0))).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
    return F.when(full, value)


def with_indicators(df: DataFrame, periods=PERIODS, lookahead: bool = False) -> DataFrame:
    """prev_sma{p} of prev_close and prev_rsi{p} of prev_price_change."""
    out = df
    for p in periods:
        out = out.withColumn(f"prev_sma{p}", sma("prev_close", p, lookahead))
        out = out.withColumn(f"prev_rsi{p}", rsi("prev_price_change", p, lookahead))
    return out


def _with_averages(df: DataFrame, source: str, lookahead: bool, names: list[str],
                   average: Callable[[list[float]], list[list[float]]]) -> DataFrame:
    """Add columns computed by ``average`` from each ticker's ``source`` in date order.
    A task holds one ticker's rows at a time."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("date", "descending" if lookahead else "ascending")])
        values = rows[source].cast(pa.float64()).fill_null(math.nan).to_pylist()
        for name, column in zip(names, average(values)):
            rows = rows.append_column(name, pa.array(column, pa.float64(), from_pandas=True))
        return rows

    schema = T.StructType(df.schema.fields + [T.StructField(name, T.DoubleType()) for name in names])
    return df.groupBy("ticker").applyInArrow(run, schema)


def with_ema(df: DataFrame, source: str = "close", lookahead: bool = False) -> DataFrame:
    """Add ``ema``: span-5 exponential average of ``source`` per ticker."""
    return _with_averages(df, source, lookahead, ["ema"], lambda x: [ema(x, 5)])


def with_macd(df: DataFrame, source: str = "prev_close", lookahead: bool = False) -> DataFrame:
    """Add ``macd`` (span-12 minus span-26 average of ``source``) and
    ``macd_signal`` (span-9 average of ``macd``) per ticker."""
    def lines(x: list[float]) -> list[list[float]]:
        macd = [short - long for short, long in zip(ema(x, 12), ema(x, 26))]
        return [macd, ema(macd, 9)]

    return _with_averages(df, source, lookahead, ["macd", "macd_signal"], lines)


def feature_table(prices: DataFrame, periods=PERIODS, lookahead: bool = False) -> DataFrame:
    """The model's feature and label table over every ticker.

    Bars, same-day change and weekday, the lag columns, moving averages,
    RSI and MACD, then every row with a missing feature is dropped.
    """
    base = with_lags(with_bar_features(daily_bars(prices)))
    feats = with_macd(with_indicators(base, periods, lookahead), "prev_close", lookahead)
    cols = [c for c in FEATURE_COLUMNS if c not in ("ticker", "date", "result")]
    return (
        feats.withColumn("result", direction_label(feats))
        .na.drop("any", subset=cols)
        .select(*FEATURE_COLUMNS)
    )


def next_day_features(prices: DataFrame) -> DataFrame:
    """The model inputs of every ticker's next trading day, the first weekday after
    its latest bar: ticker, date and the inputs.  They follow from earlier bars
    alone; tickers with any of them missing have no row."""
    bars = daily_bars(prices)
    latest = bars.groupBy("ticker").agg(F.max("date").alias("last"))
    ahead = F.when(F.weekday("last") < 4, 1).otherwise(7 - F.weekday("last"))
    future = latest.select("ticker", F.date_add("last", ahead).alias("date"), F.lit(True).alias("future"))
    base = with_lags(with_bar_features(bars.withColumn("future", F.lit(False)).unionByName(future, allowMissingColumns=True)
                                       .repartition("ticker")))
    feats = with_macd(with_indicators(base), "prev_close")
    return feats.where("future").na.drop("any", subset=MODEL_INPUTS).select("ticker", "date", *MODEL_INPUTS)


def with_day_index(df: DataFrame) -> DataFrame:
    """Add day_index: calendar days since the ticker's earliest row in ``df``."""
    first = F.min("date").over(Window.partitionBy("ticker"))
    return df.withColumn("day_index", F.datediff("date", first).cast("int"))


def rsi_zones(features: DataFrame, low: float = 30.0, high: float = 70.0) -> DataFrame:
    """Tag each row oversold (rsi below ``low``), overbought (above
    ``high``) or neutral, by its 30-bar RSI."""
    return with_day_index(features).select(
        "ticker", "date", "day_index", F.col("prev_rsi30").alias("rsi"),
        F.when(F.col("prev_rsi30") < low, "oversold").when(F.col("prev_rsi30") > high, "overbought")
        .otherwise("neutral").alias("zone"))


def assemble_features(features: DataFrame) -> DataFrame:
    """ticker, date, the fifteen model inputs as one array of doubles, result."""
    return features.select(
        "ticker", "date", F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS]).alias("features"), "result")


# ---------------------------------------------------------------- the same results in DuckDB SQL
#
# Each ``*_SQL`` constant states a result over a view named ``prices``.  The
# exponential averages are a recursive query stepping each ticker's series
# one row at a time, the plain serial form of the recurrence.


def _nan_null(c: str) -> str:
    # DuckDB's isnan misses NaNs with the sign bit set; their text form still says nan.
    return f"max(CASE WHEN isnan({c}) OR lower({c}::VARCHAR) LIKE '%nan%' THEN NULL ELSE {c} END) AS {c}"


BARS_CTE = f"""bars AS (
  SELECT ticker, date, {_nan_null('open')}, {_nan_null('high')}, {_nan_null('low')}, {_nan_null('close')},
         max(volume) AS volume, {_nan_null('dividends')}, {_nan_null('stock_splits')}
  FROM prices GROUP BY ticker, date)"""

LAGGED_CTE = """lagged AS (
  SELECT ticker, date, open, high, low, close, volume, close - open AS price_change,
         (isodow(date) - 1)::INTEGER AS curr_weekday,
         lag(close - open, 1) OVER w AS prev_price_change, lag(close - open, 5) OVER w AS prev_5d_price_change,
         lag(close - open, 10) OVER w AS prev_10d_price_change, lag(open) OVER w AS prev_open,
         lag(high) OVER w AS prev_high, lag(low) OVER w AS prev_low, lag(close) OVER w AS prev_close,
         lag(volume) OVER w AS prev_volume
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date))"""


def _indicator_sql(p: int, direction: str) -> str:
    frame = f"(PARTITION BY ticker ORDER BY date {direction} ROWS BETWEEN {p - 1} PRECEDING AND CURRENT ROW)"
    x = "coalesce(prev_price_change, 0.0)"
    g = f"avg(greatest({x}, 0.0)) OVER {frame}"
    lo = f"avg(greatest(-{x}, 0.0)) OVER {frame}"
    return (f"CASE WHEN count(prev_close) OVER {frame} = {p} THEN avg(prev_close) OVER {frame} END AS prev_sma{p}, "
            f"CASE WHEN count(*) OVER {frame} = {p} THEN CASE WHEN {lo} = 0 THEN CASE WHEN {g} > 0 THEN 100.0 END "
            f"ELSE 100.0 - 100.0 / (1.0 + {g} / {lo}) END END AS prev_rsi{p}")


def _alpha(span: int) -> str:
    return f"(2.0::DOUBLE / {span + 1}.0::DOUBLE)"


def _step(e: str, w: str, x: str, span: int) -> tuple[str, str]:
    """New average and new stored weight for one step of the recurrence."""
    a = _alpha(span)
    b = f"(1.0::DOUBLE - {a})"
    value = (f"CASE WHEN {e} IS NOT NULL AND {x} IS NOT NULL THEN ({w} * {b} * {e} + {a} * {x}) / ({w} * {b} + {a}) "
             f"WHEN {x} IS NOT NULL THEN {x} ELSE {e} END")
    weight = f"CASE WHEN {x} IS NOT NULL THEN 1.0::DOUBLE WHEN {e} IS NOT NULL THEN {w} * {b} ELSE {w} END"
    return value, weight


def _ema_cte(source_cte: str, x: str, direction: str) -> str:
    """Recursive CTE ``ema_steps(ticker, rn, e, w)``: span-5 EMA of ``x``."""
    v, wt = _step("s.e", "s.w", "q.x", 5)
    return f"""seq AS (SELECT ticker, date, {x} AS x, row_number() OVER (PARTITION BY ticker ORDER BY date {direction}) AS rn
              FROM {source_cte}),
ema_steps(ticker, rn, e, w) AS (
  SELECT ticker, rn, x, 1.0::DOUBLE FROM seq WHERE rn = 1
  UNION ALL
  SELECT q.ticker, q.rn, {v}, {wt} FROM ema_steps s JOIN seq q ON q.ticker = s.ticker AND q.rn = s.rn + 1)"""


def _macd_cte(source_cte: str, direction: str) -> str:
    """Recursive CTE ``macd_steps(ticker, rn, e12, w12, e26, w26, sig, wsig)``
    over ``prev_close``; macd = e12 - e26 and macd_signal = sig."""
    v12, w12 = _step("s.e12", "s.w12", "q.x", 12)
    v26, w26 = _step("s.e26", "s.w26", "q.x", 26)
    vs, ws = _step("t.sig", "t.wsig", "(t.e12 - t.e26)", 9)
    return f"""mseq AS (SELECT ticker, date, prev_close AS x,
                     row_number() OVER (PARTITION BY ticker ORDER BY date {direction}) AS rn FROM {source_cte}),
macd_steps(ticker, rn, e12, w12, e26, w26, sig, wsig) AS (
  SELECT ticker, rn, x, 1.0::DOUBLE, x, 1.0::DOUBLE, x - x, 1.0::DOUBLE FROM mseq WHERE rn = 1
  UNION ALL
  SELECT t.ticker, t.rn, t.e12, t.w12, t.e26, t.w26, {vs}, {ws}
  FROM (SELECT q.ticker, q.rn, {v12} AS e12, {w12} AS w12, {v26} AS e26, {w26} AS w26, s.sig, s.wsig
        FROM macd_steps s JOIN mseq q ON q.ticker = s.ticker AND q.rn = s.rn + 1) t)"""


SCAN_PRICES_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits FROM bars
WHERE date > (SELECT max(date) FROM prices) - INTERVAL 6 MONTH AND date <= (SELECT max(date) FROM prices)
"""

BAR_FEATURES_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, date, close - open AS price_change, (isodow(date) - 1)::INTEGER AS curr_weekday FROM bars
"""

DIRECTION_LABEL_SQL = f"""
WITH {BARS_CTE}
SELECT ticker, date, (CASE WHEN close - open > 0 THEN 1 ELSE 0 END)::INTEGER AS result FROM bars
"""

LAG_FEATURES_SQL = f"""
WITH {BARS_CTE}, {LAGGED_CTE}
SELECT ticker, date, prev_price_change, prev_5d_price_change, prev_10d_price_change, prev_open, prev_high,
       prev_low, prev_close, prev_volume FROM lagged
"""

SMA_SQL = f"""
WITH {BARS_CTE}, {LAGGED_CTE},
ind AS (SELECT ticker, date, {_indicator_sql(14, 'ASC')}, {_indicator_sql(30, 'ASC')} FROM lagged)
SELECT ticker, date, prev_sma14, prev_sma30 FROM ind
"""

RSI_SQL = f"""
WITH {BARS_CTE}, {LAGGED_CTE},
ind AS (SELECT ticker, date, {_indicator_sql(14, 'ASC')}, {_indicator_sql(30, 'ASC')} FROM lagged)
SELECT ticker, date, prev_rsi14, prev_rsi30 FROM ind
"""

EMA_SQL = f"""
WITH RECURSIVE {BARS_CTE}, {_ema_cte('bars', 'close', 'ASC')}
SELECT q.ticker, q.date, s.e AS ema FROM seq q JOIN ema_steps s ON s.ticker = q.ticker AND s.rn = q.rn
"""

MACD_SQL = f"""
WITH RECURSIVE {BARS_CTE}, {LAGGED_CTE}, {_macd_cte('lagged', 'ASC')}
SELECT q.ticker, q.date, s.e12 - s.e26 AS macd, s.sig AS macd_signal
FROM mseq q JOIN macd_steps s ON s.ticker = q.ticker AND s.rn = q.rn
"""


def _feature_table_sql(direction: str) -> str:
    return f"""
WITH RECURSIVE {BARS_CTE}, {LAGGED_CTE}, {_macd_cte('lagged', direction)},
lm AS (SELECT l.*, s.e12 - s.e26 AS macd, s.sig AS macd_signal
       FROM lagged l JOIN mseq q ON q.ticker = l.ticker AND q.date = l.date
       JOIN macd_steps s ON s.ticker = q.ticker AND s.rn = q.rn),
ind AS (SELECT *, {_indicator_sql(14, direction)}, {_indicator_sql(30, direction)},
               (CASE WHEN close - open > 0 THEN 1 ELSE 0 END)::INTEGER AS result
        FROM lm)
SELECT ticker, date, close, price_change, prev_price_change, prev_5d_price_change, prev_10d_price_change,
       prev_open, prev_high, prev_low, prev_close, prev_volume, curr_weekday, prev_sma14, prev_rsi14, prev_sma30,
       prev_rsi30, macd, macd_signal, result
FROM ind
WHERE close IS NOT NULL AND price_change IS NOT NULL AND prev_price_change IS NOT NULL
  AND prev_5d_price_change IS NOT NULL AND prev_10d_price_change IS NOT NULL AND prev_open IS NOT NULL
  AND prev_high IS NOT NULL AND prev_low IS NOT NULL AND prev_close IS NOT NULL AND prev_volume IS NOT NULL
  AND prev_sma14 IS NOT NULL AND prev_rsi14 IS NOT NULL AND prev_sma30 IS NOT NULL AND prev_rsi30 IS NOT NULL
  AND macd IS NOT NULL AND macd_signal IS NOT NULL"""


FEATURE_TABLE_SQL = _feature_table_sql("ASC")

FEATURE_TABLE_LOOKAHEAD_SQL = _feature_table_sql("DESC")

DAY_INDEX_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT ticker, date, (date - min(date) OVER (PARTITION BY ticker))::INTEGER AS day_index FROM ft
"""

RSI_ZONES_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT ticker, date, (date - min(date) OVER (PARTITION BY ticker))::INTEGER AS day_index, prev_rsi30 AS rsi,
       CASE WHEN prev_rsi30 < 30 THEN 'oversold' WHEN prev_rsi30 > 70 THEN 'overbought' ELSE 'neutral' END AS zone
FROM ft
"""

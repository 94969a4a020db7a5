"""Per-ticker price statistics over the feature table.

Every statistic is a one-pass aggregate per ticker (Spark's partial
aggregation combines map-side, so only one small row per ticker and task
crosses the shuffle).  Correlations and least-squares lines come from the
centred sums of squares and cross products that ``regr_sxx``, ``regr_syy``
and ``regr_sxy`` keep with a numerically stable update; a constant column
gives a sum of exactly 0 and a NULL correlation rather than a division
error.  Only the t-distribution tail of the p-values and the small normal
equations of a polynomial fit run in Python, on one row per ticker.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.tdist import correlation_p_value
from ledgerframe.operators.market import FEATURE_TABLE_SQL as _FT_SQL
from ledgerframe.operators.market import with_day_index

# The thirteen columns of the correlation study, in report order.
STUDY_COLUMNS = [
    "prev_5d_price_change", "prev_10d_price_change", "prev_sma14", "prev_rsi14", "prev_sma30", "prev_rsi30",
    "macd", "macd_signal", "prev_open", "prev_high", "prev_low", "prev_close", "result",
]


def price_summary(features: DataFrame) -> DataFrame:
    """Per ticker: usable rows, highest and lowest previous close, mean
    previous-day price change."""
    return features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.max("prev_close").alias("max_price"),
        F.min("prev_close").alias("min_price"), F.avg("prev_price_change").alias("avg_price_change"))


def _pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Correlation, kept within [-1, 1] where rounding leads beyond."""
    r = sxy / F.sqrt(sxx * syy)
    return F.when((sxx > 0) & (syy > 0), F.when(F.abs(r) > 1, F.signum(r)).otherwise(r))


def line_fit(df: DataFrame, x: str = "day_index", y: str = "prev_close") -> DataFrame:
    """Per ticker: n, means and centred sums of ``x`` and ``y``."""
    return df.groupBy("ticker").agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_avgx(F.col(y), F.col(x)).alias("mean_x"), F.regr_avgy(F.col(y), F.col(x)).alias("mean_y"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"), F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"))


def linear_trend(features: DataFrame, x: str = "day_index", y: str = "prev_close") -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per ticker with r, the two-sided
    p-value of zero slope, and the slope's standard error."""
    fit = line_fit(with_day_index(features), x, y)
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r = _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"))
    return fit.select(
        "ticker", slope.alias("slope"), (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        r.alias("r"), "n", "sxx", "syy",
    ).select(
        "ticker", "slope", "intercept", "r", correlation_p_value(F.col("r"), F.col("n")).alias("p_value"),
        # a flat series has no r, but a line that fits exactly
        F.when((F.col("n") >= 3) & (F.col("sxx") > 0), F.sqrt((F.lit(1.0) - F.coalesce(F.col("r") * F.col("r"), F.lit(0.0))) * F.col("syy")
                                                              / (F.col("sxx") * (F.col("n") - 2)))).alias("std_err"))


def pearson(features: DataFrame, x: str = "day_index", y: str = "prev_close") -> DataFrame:
    """Correlation of ``x`` and ``y`` per ticker with its two-sided p-value."""
    fit = line_fit(with_day_index(features), x, y)
    r = _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"))
    return fit.select("ticker", r.alias("r"), "n").select(
        "ticker", "r", correlation_p_value(F.col("r"), F.col("n")).alias("p_value"))


def price_report(features: DataFrame) -> DataFrame:
    """Summary figures and the linear trend of each ticker in one row."""
    return price_summary(features).join(linear_trend(features), "ticker").select(
        "ticker", "n", "max_price", "min_price", "avg_price_change", "slope", "intercept", "r", "p_value",
        "std_err")


def polynomial_trend(features: DataFrame, degree: int = 2, x: str = "day_index", y: str = "prev_close") -> DataFrame:
    """Least-squares polynomial of ``y`` on ``x`` per ticker, as (ticker,
    power, coefficient); tickers with at most ``degree`` distinct x are absent.

    x is centred and scaled per ticker before its powers are summed, which
    keeps the normal equations well conditioned; the small system of each
    ticker is solved on one aggregated row and mapped back to powers of x.
    Rows of the feature table have distinct dates per ticker, so distinct x
    equals the row count.
    """
    per_ticker = Window.partitionBy("ticker")
    scaled = (
        with_day_index(features)
        .withColumn("_m", F.avg(x).over(per_ticker)).withColumn("_s", F.stddev_pop(x).over(per_ticker))
        .filter(F.col("_s") > 0)
    )
    u = (F.col(x) - F.col("_m")) / F.col("_s")
    sums = scaled.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.first("_m").alias("m"), F.first("_s").alias("s"),
        *[F.sum(F.pow(u, k)).alias(f"u{k}") for k in range(1, 2 * degree + 1)],
        *[F.sum(F.pow(u, k) * F.col(y)).alias(f"uy{k}") for k in range(degree + 1)],
    ).filter(F.col("n") > degree)

    def solve(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                moment = [float(rec.n)] + [float(getattr(rec, f"u{k}")) for k in range(1, 2 * degree + 1)]
                a = np.array([[moment[i + j] for j in range(degree + 1)] for i in range(degree + 1)])
                rhs = np.array([float(getattr(rec, f"uy{k}")) for k in range(degree + 1)])
                coef_u = np.linalg.solve(a, rhs)
                # p(u) with u = (x - m) / s, expanded into powers of x.
                coef_x = _compose(coef_u, rec.m, rec.s)
                rows += [(rec.ticker, k, float(coef_x[k]) if k < len(coef_x) else 0.0) for k in range(degree + 1)]
            yield pd.DataFrame(rows, columns=["ticker", "power", "coefficient"]).astype(
                {"power": "int32", "coefficient": "float64"})

    return sums.mapInPandas(solve, "ticker string, power int, coefficient double")


def _compose(coef_u: np.ndarray, m: float, s: float) -> np.ndarray:
    """Coefficients in x of sum_k coef_u[k] * ((x - m) / s) ** k."""
    out = np.zeros(len(coef_u))
    base = np.array([1.0])
    step = np.array([-m / s, 1.0 / s])
    for c in coef_u:
        out[: len(base)] += c * base
        base = np.convolve(base, step)
    return out


def trend_curve(features: DataFrame, line: DataFrame, poly: DataFrame, points: int = 100,
                start: float = 1.0, stop: float = 1800.0) -> DataFrame:
    """Points of each ticker's fitted line at its observed day numbers, and
    of its polynomial at ``points`` even steps from ``start`` to ``stop``."""
    linear = (
        with_day_index(features).select("ticker", F.col("day_index").cast("double").alias("x"))
        .join(line.filter(F.col("slope").isNotNull()).select("ticker", "slope", "intercept"), "ticker")
        .select("ticker", F.lit("linear").alias("kind"), "x",
                (F.col("slope") * F.col("x") + F.col("intercept")).alias("fitted")))
    coeffs = poly.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("power", "coefficient"))).alias("c"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    xs = coeffs.select("ticker", "c", grid).withColumn(
        "x", F.lit(start) + F.col("i") * F.lit(stop - start) / F.lit(points - 1))
    horner = F.aggregate(F.reverse(F.col("c.coefficient")), F.lit(0.0), lambda acc, c: acc * F.col("x") + c)
    curve = xs.select("ticker", F.lit("poly").alias("kind"), "x", horner.alias("fitted"))
    return linear.unionByName(curve)


def correlation_matrix(features: DataFrame, columns: list[str] = STUDY_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` per ticker,
    as (ticker, col_a, col_b, r); NULL when either column is constant.

    Each ticker's rows, complete and at most one a day, are one matrix, whose
    product with itself holds all sums of squares and co-moments.
    """
    def correlate(rows: pa.Table) -> pa.Table:
        x = np.column_stack([rows[c].to_numpy().astype(np.float64) for c in columns])
        # from the first row, so that a constant column is exactly zero
        x = x - x[0]
        x = x - x.mean(axis=0)
        moments = x.T @ x
        squares = np.diag(moments)
        known = np.outer(squares, squares) > 0
        r = np.clip(moments / np.sqrt(np.where(known, np.outer(squares, squares), 1.0)), -1.0, 1.0)
        np.fill_diagonal(r, 1.0)
        return pa.table({
            "ticker": pa.array([rows["ticker"][0].as_py()] * r.size), "col_a": pa.array(np.repeat(columns, len(columns))),
            "col_b": pa.array(np.tile(columns, len(columns))), "r": pa.array(r.ravel(), mask=~known.ravel())})

    return features.select("ticker", *columns).groupBy("ticker").applyInArrow(
        correlate, "ticker string, col_a string, col_b string, r double")


# ---------------------------------------------------------------- the same results in DuckDB SQL
#
# Over a view ``ft`` holding the feature table (composed with its statement
# by the callers below).  p-values need the t distribution, which DuckDB
# lacks, so the statements that return one leave it to the tests.


def _over_features(feature_sql: str, body: str) -> str:
    return f"WITH ft AS ({feature_sql}),\nfx AS (SELECT *, (date - min(date) OVER (PARTITION BY ticker))::DOUBLE AS x FROM ft)\n{body}"


PRICE_SUMMARY_BODY = """
SELECT ticker, count(*)::BIGINT AS n, max(prev_close) AS max_price, min(prev_close) AS min_price,
       avg(prev_price_change) AS avg_price_change FROM fx GROUP BY ticker
"""

POLYNOMIAL_TREND_BODY = """
, st AS (SELECT ticker, avg(x) AS m, stddev_pop(x) AS s FROM fx GROUP BY ticker),
mo AS (SELECT f.ticker, count(*)::DOUBLE AS n, any_value(m) AS m, any_value(s) AS s,
              sum((x - m) / s) AS u1, sum(((x - m) / s) ^ 2) AS u2, sum(((x - m) / s) ^ 3) AS u3,
              sum(((x - m) / s) ^ 4) AS u4, sum(prev_close) AS y0, sum((x - m) / s * prev_close) AS y1,
              sum(((x - m) / s) ^ 2 * prev_close) AS y2
       FROM fx f JOIN st USING (ticker) WHERE s > 0 GROUP BY f.ticker HAVING count(*) >= 3),
det AS (SELECT *, n * (u2 * u4 - u3 * u3) - u1 * (u1 * u4 - u3 * u2) + u2 * (u1 * u3 - u2 * u2) AS d FROM mo),
cu AS (SELECT ticker, m, s,
         (y0 * (u2 * u4 - u3 * u3) - u1 * (y1 * u4 - u3 * y2) + u2 * (y1 * u3 - u2 * y2)) / d AS a0,
         (n * (y1 * u4 - y2 * u3) - y0 * (u1 * u4 - u3 * u2) + u2 * (u1 * y2 - y1 * u2)) / d AS a1,
         (n * (u2 * y2 - u3 * y1) - u1 * (u1 * y2 - y1 * u2) + y0 * (u1 * u3 - u2 * u2)) / d AS a2
       FROM det)
SELECT ticker, 0::INTEGER AS power, a0 - a1 * m / s + a2 * m * m / (s * s) AS coefficient FROM cu
UNION ALL SELECT ticker, 1, a1 / s - 2 * a2 * m / (s * s) FROM cu
UNION ALL SELECT ticker, 2, a2 / (s * s) FROM cu
"""


def price_summary_sql(feature_sql: str) -> str:
    return _over_features(feature_sql, PRICE_SUMMARY_BODY)


def polynomial_trend_sql(feature_sql: str) -> str:
    return _over_features(feature_sql, POLYNOMIAL_TREND_BODY)


def correlation_matrix_sql(feature_sql: str) -> str:
    cells = []
    for a in STUDY_COLUMNS:
        for b in STUDY_COLUMNS:
            if a == b:
                r = f"CASE WHEN var_pop({a}::DOUBLE) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN var_pop({a}::DOUBLE) > 0 AND var_pop({b}::DOUBLE) > 0 THEN "
                     f"covar_pop({a}::DOUBLE, {b}::DOUBLE) / sqrt(var_pop({a}::DOUBLE) * var_pop({b}::DOUBLE)) END")
            cells.append(f"SELECT ticker, '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM fx GROUP BY ticker")
    return _over_features(feature_sql, "\nUNION ALL\n".join(cells))


def trend_curve_sql(feature_sql: str, points: int = 100, start: float = 1.0, stop: float = 1800.0) -> str:
    poly = polynomial_trend_sql(feature_sql)
    return f"""
WITH fit AS ({poly}),
ft AS ({feature_sql}),
fx AS (SELECT *, (date - min(date) OVER (PARTITION BY ticker))::DOUBLE AS x FROM ft),
line AS (SELECT ticker, regr_slope(prev_close, x) AS slope, regr_intercept(prev_close, x) AS intercept
         FROM fx GROUP BY ticker HAVING regr_sxx(prev_close, x) > 0),
c AS (SELECT ticker, max(CASE WHEN power = 0 THEN coefficient END) AS c0,
             max(CASE WHEN power = 1 THEN coefficient END) AS c1, max(CASE WHEN power = 2 THEN coefficient END) AS c2
      FROM fit GROUP BY ticker),
g AS (SELECT c.*, {start} + i * ({stop} - {start}) / {points - 1} AS x FROM c, range({points}) t(i))
SELECT fx.ticker, 'linear' AS kind, fx.x, line.slope * fx.x + line.intercept AS fitted
FROM fx JOIN line USING (ticker)
UNION ALL
SELECT ticker, 'poly', x, (c2 * x + c1) * x + c0 FROM g
"""


PRICE_SUMMARY_SQL = price_summary_sql(_FT_SQL)
POLYNOMIAL_TREND_SQL = polynomial_trend_sql(_FT_SQL)
TREND_CURVE_SQL = trend_curve_sql(_FT_SQL)
CORRELATION_MATRIX_SQL = correlation_matrix_sql(_FT_SQL)

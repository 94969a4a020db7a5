"""Price statistics: DuckDB statements, p-values against closed forms, and
line fits against NumPy."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from ledgerframe.functions.tdist import betainc, t_two_sided_from_r
from ledgerframe.operators import trend as TR
from ledgerframe.plans import market_stats as MS
from ledgerframe.plans.market_features import run_feature_table
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = [
    (MS.run_price_summary, TR.PRICE_SUMMARY_SQL),
    (MS.run_polynomial_trend, TR.POLYNOMIAL_TREND_SQL),
    (MS.run_trend_curve, TR.TREND_CURVE_SQL),
    (MS.run_correlation_matrix, TR.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stats_match_sql(spark, runner, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(runner(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("r", [0.0, 0.1, 0.5, -0.7, 0.99])
def test_p_value_closed_forms(r):
    # One degree of freedom: p = 1 - (2 / pi) * atan(|t|).
    t1 = abs(r) * math.sqrt(1 / (1 - r * r))
    assert math.isclose(t_two_sided_from_r(r, 3), 1 - 2 / math.pi * math.atan(t1), rel_tol=1e-10, abs_tol=1e-14)
    # Two degrees of freedom: p = 1 - |t| / sqrt(2 + t^2).
    t2 = abs(r) * math.sqrt(2 / (1 - r * r))
    assert math.isclose(t_two_sided_from_r(r, 4), 1 - t2 / math.sqrt(2 + t2 * t2), rel_tol=1e-10, abs_tol=1e-14)


def test_betainc_symmetry():
    for a, b, x in [(2.5, 0.5, 0.3), (40.0, 0.5, 0.97), (0.5, 0.5, 0.5)]:
        assert math.isclose(betainc(a, b, x), 1 - betainc(b, a, 1 - x), rel_tol=1e-12)


def test_edges_of_p_value():
    assert t_two_sided_from_r(1.0, 10) == 0.0
    assert math.isnan(t_two_sided_from_r(0.3, 2))


def test_linear_trend_matches_numpy(spark, sf001_dir):
    ft = run_feature_table(spark, sf001_dir)
    pts = {}
    for row in TR.with_day_index(ft).select("ticker", "day_index", "prev_close").collect():
        pts.setdefault(row.ticker, []).append((row.day_index, row.prev_close))
    got = {r.ticker: r for r in MS.run_linear_trend(spark, sf001_dir).collect()}
    pear = {r.ticker: r for r in MS.run_pearson(spark, sf001_dir).collect()}
    assert set(got) == set(pts)
    for ticker, xy in pts.items():
        x = np.array([p[0] for p in xy], dtype=float)
        y = np.array([p[1] for p in xy])
        slope, intercept = np.polyfit(x, y, 1)
        r = np.corrcoef(x, y)[0, 1]
        n = len(x)
        sxx, syy = ((x - x.mean()) ** 2).sum(), ((y - y.mean()) ** 2).sum()
        g = got[ticker]
        assert math.isclose(g.slope, slope, rel_tol=1e-9)
        assert math.isclose(g.intercept, intercept, rel_tol=1e-9)
        assert math.isclose(g.r, r, rel_tol=1e-9)
        assert math.isclose(g.std_err, math.sqrt((1 - r * r) * syy / (sxx * (n - 2))), rel_tol=1e-9)
        assert math.isclose(g.p_value, t_two_sided_from_r(r, n), rel_tol=1e-9, abs_tol=1e-300)
        assert pear[ticker].r == g.r and pear[ticker].p_value == g.p_value


def test_price_report_joins_summary_and_trend(spark, sf001_dir):
    report = MS.run_price_report(spark, sf001_dir)
    assert report.columns == ["ticker", "n", "max_price", "min_price", "avg_price_change", "slope", "intercept",
                              "r", "p_value", "std_err"]
    assert report.count() == MS.run_price_summary(spark, sf001_dir).count()


def test_constant_columns_give_null_correlation(spark):
    rows = [("T", i, 5.0, float(i)) for i in range(6)]
    df = spark.createDataFrame(rows, "ticker string, day_index int, a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in TR.correlation_matrix(df, ["a", "b"]).collect()}
    assert got == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


def test_flat_prices_fit_exactly_without_a_correlation(spark):
    rows = [("flat", dt.date(2024, 1, k), 0.1) for k in (1, 2, 5)] + [("once", dt.date(2024, 1, 1), 0.1)]
    got = {r.ticker: r for r in TR.linear_trend(spark.createDataFrame(rows, "ticker string, date date, prev_close double")).collect()}
    assert (got["flat"].slope, got["flat"].r, got["flat"].p_value, got["flat"].std_err) == (0.0, None, None, 0.0)
    assert got["once"].slope is None and got["once"].std_err is None

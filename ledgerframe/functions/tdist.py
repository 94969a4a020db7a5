"""Two-sided p-values of Student's t, for correlation and slope tests.

Spark SQL has no t distribution.  The two-sided tail of t with ``df``
degrees of freedom is the regularised incomplete beta function
I_x(df/2, 1/2) at x = df / (df + t^2); for a correlation r that is
x = 1 - r^2.  It is evaluated by its continued fraction (modified Lentz
method), which converges quickly on the side of the symmetry point where it
is used, and applied per row to one aggregated row per series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_EPS = 1e-16
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((a + m2 - 1.0) * (a + m2)),
                    -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + num / c
            c = c if abs(c) > _TINY else _TINY
            step = c * d
            h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_from_r(r: float, n: float) -> float:
    """Two-sided p-value of a correlation ``r`` over ``n`` points."""
    if r is None or n is None or not np.isfinite(r) or n < 3:
        return np.nan
    if abs(r) >= 1.0:
        return 0.0
    df = n - 2.0
    return min(1.0, max(0.0, betainc(df / 2.0, 0.5, 1.0 - r * r)))


def p_values(r: pd.Series, n: pd.Series) -> pd.Series:
    out = [t_two_sided_from_r(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
           for a, b in zip(r, n)]
    return pd.Series(out, dtype="float64")


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value for the test of zero correlation (equivalently zero
    slope); NULL when ``r`` is NULL or ``n`` < 3, and 0 when |r| = 1.

    The vectorised UDF is built on call, not at import, so executors can
    import this module without a session."""
    udf = F.pandas_udf(p_values, "double")
    return F.when(r.isNotNull() & (n >= 3), udf(r, n.cast("double")))

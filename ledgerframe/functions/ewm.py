"""The exponential moving average of one series.

Each value depends on the one before, so no built-in window aggregate computes
it; a series is stepped through once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def ema(values: Iterable[float], span: float) -> list[float]:
    """Averages of span ``span`` over ``values`` in order (NaN = missing).

    alpha = 2 / (span + 1), beta = 1 - alpha.  The first present value starts the
    average e; each later one, x, gives (w * e + alpha * x) / (w + alpha), where w is
    beta ** (k + 1) after k missing values.  A missing value repeats the average;
    before the first present value it is NaN.
    """
    alpha = 2.0 / (span + 1.0)
    beta = 1.0 - alpha
    e, w = math.nan, 1.0
    out = []
    for x in values:
        started = not math.isnan(e)
        if started:
            w *= beta
        if not math.isnan(x):
            e = (w * e + alpha * x) / (w + alpha) if started else x
            w = 1.0
        out.append(e)
    return out

"""Row-set comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import contextlib
import io
import datetime as dt
import math
from decimal import Decimal


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_con, sql: str, places: int = 6, rel: float = 1e-9):
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    want = normalise(duck_con.execute(sql).fetchall(), places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -places), (g, w)
            else:
                assert a == b, (g, w)


def sorts_for_joins(df) -> bool:
    """Whether ``df`` sorts rows to join them where no side is small enough to broadcast."""
    conf, plan = df.sparkSession.conf, io.StringIO()
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(plan):
            df.select("*").explain()
    finally:
        conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Join" in plan.getvalue()
    return "SortMergeJoin" in plan.getvalue()

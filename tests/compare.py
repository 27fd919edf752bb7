"""Order-insensitive comparison of a Spark result with rows from elsewhere."""

import datetime as dt
import decimal
import math

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(left, right):
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} rows"
    for a, b in zip(left, right):
        assert a == b, f"{a}\n!=\n{b}"


def plan_text(df):
    """The physical plan as printed by ``explain``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()

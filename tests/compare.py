"""Row comparison with float tolerance, for Spark results against SQL."""

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def normalise(rows, ordered=False):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return rows if ordered else sorted(rows, key=_key)


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, want, rel=1e-9, abs_tol=1e-9, ordered=False):
    """``ordered`` compares row by row, else the order does not matter."""
    got, want = normalise(got, ordered), normalise(want, ordered)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(close(x, y, rel, abs_tol) for x, y in zip(g, w)), f"{g} != {w}"

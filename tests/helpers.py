"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import pandas as pd


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], cols: list[str] | None = None, rel=1e-9):
    """Same rows by key; doubles compared with a relative tolerance."""
    cols = cols or list(actual.columns)
    a = {tuple(_norm(r[k]) for k in key): r for r in actual.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in key): r for r in expected.to_dict("records")}
    assert len(a) == len(actual), "duplicate keys in result"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    for k, row in a.items():
        for c in cols:
            x, y = _norm(row[c]), _norm(e[k][c])
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (k, c, x, y)
                elif math.isinf(x) or math.isinf(y):
                    assert x == y, (k, c, x, y)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)

"""Comparing a Spark result with an expected result, order-free and float-tolerant."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in df[cols].to_dict("records")]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Both frames hold the same rows (any order); floats compare with tolerance."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a, e = _rows(actual, cols), _rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ; first: {bad[0]}"

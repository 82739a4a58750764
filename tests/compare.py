"""Comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _norm(s: pd.Series) -> pd.Series:
    if s.dtype.kind == "b" or str(s.dtype) == "boolean":
        s = s.astype(object).where(s.notna(), None)
    if s.dtype == object and s.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
        s = pd.to_datetime(s)
    if s.dtype.kind in "mM":
        return s.astype("datetime64[ns]").dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(s.notna(), None)
    if s.dtype == object:
        return s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    return s


def assert_matches(spark_df, duck_con, sql: str, keys, rel: float = 1e-9, abs_tol: float = 1e-9,
                   columns=None):
    """Same rows (matched by sorting on ``keys``) and values within tolerance."""
    a = spark_df.toPandas()
    b = duck_con.execute(sql).fetchdf()
    cols = list(columns or a.columns)
    assert set(cols) <= set(b.columns), f"reference lacks {set(cols) - set(b.columns)}"
    a = a[cols].sort_values(list(keys)).reset_index(drop=True)
    b = b[cols].sort_values(list(keys)).reset_index(drop=True)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} in the reference"
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiu" and y.dtype.kind in "fiu" and (x.dtype.kind == "f" or y.dtype.kind == "f"):
            xv, yv = x.astype(float), y.astype(float)
            both_null = xv.isna() & yv.isna()
            close = (xv - yv).abs() <= abs_tol + rel * yv.abs()
            bad = ~(both_null | close)
        else:
            xs, ys = _norm(x), _norm(y)
            bad = ~((xs == ys) | (xs.isna() & ys.isna()))
        assert not bad.any(), f"column {c}: {int(bad.sum())} differ, e.g.\n{a[bad].head(3)}\n{b[bad].head(3)}"

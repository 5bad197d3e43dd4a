"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["telemetry", "tariff_tiers", "tariff_prices", "forecast_history", "model_artifacts", "score_history",
          "api_log_docs"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, (list, np.ndarray)):
            out[c] = s.map(lambda v: None if v is None else tuple(v))
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                abs_tol: float = 1e-9) -> None:
    """Same columns, and the same multiset of rows with floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                           list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _norm(actual), _norm(expected)
    keys = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c])
            and not pd.api.types.is_float_dtype(e[c])]
    a = a.sort_values(keys or list(a.columns), na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys or list(e.columns), na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if _missing(x) and _missing(y):
                continue
            if isinstance(x, float) or isinstance(y, float):
                assert not _missing(x) and not _missing(y), (c, i, x, y)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, x, y)
            else:
                assert _eq(x, y), (c, i, x, y, a.iloc[i].to_dict(), e.iloc[i].to_dict())


def _missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _eq(x, y) -> bool:
    if isinstance(x, (pd.Timestamp, np.datetime64)) or isinstance(y, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(x) == pd.Timestamp(y)
    if hasattr(x, "item"):
        x = x.item()
    if hasattr(y, "item"):
        y = y.item()
    if isinstance(x, (int, bool)) and isinstance(y, (int, bool)):
        return int(x) == int(y)
    return x == y

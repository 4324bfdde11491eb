"""Compare a Spark result with the same question asked of DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and any(isinstance(v, dt.date) for v in s.dropna().head(5)):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same(spark_df, sql: str, root: str, key: list[str] | None, rel: float = 1e-9, abs_: float = 1e-6):
    got = _normalise(spark_df.toPandas())
    want = _normalise(duckdb_result(sql, root))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    def scalar(c):
        v = got[c].dropna()
        return not (len(v) and hasattr(v.iloc[0], "__len__") and not isinstance(v.iloc[0], str))

    order = key or [c for c in got.columns if scalar(c)]
    got = got.sort_values(order, na_position="first").reset_index(drop=True)
    want = want.sort_values(order, na_position="first").reset_index(drop=True)
    if key:
        assert not got.duplicated(key).any(), "duplicate keys in result"
    for c in got.columns:
        a, b = got[c], want[c]
        if len(a) and hasattr(a.iloc[0], "__len__") and not isinstance(a.iloc[0], str):
            x = np.array([np.asarray(v, dtype=float) for v in a])
            y = np.array([np.asarray(v, dtype=float) for v in b])
            assert x.shape == y.shape and np.allclose(x, y, rtol=rel, atol=abs_, equal_nan=True), f"arrays differ in {c}"
            continue
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            b = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            assert np.array_equal(np.isnan(a), np.isnan(b)), f"NULLs differ in {c}"
            ok = ~np.isnan(a)
            assert np.allclose(a[ok], b[ok], rtol=rel, atol=abs_), f"values differ in {c}"
        else:
            a = a.astype(object).where(a.notna(), None).tolist()
            b = b.astype(object).where(b.notna(), None).tolist()
            bad = [i for i, (x, y) in enumerate(zip(a, b)) if not (x == y or (x is None and y is None))]
            assert not bad, f"column {c} differs at rows {bad[:5]}: {[a[i] for i in bad[:3]]} vs {[b[i] for i in bad[:3]]}"

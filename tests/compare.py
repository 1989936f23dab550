"""Comparing a Spark result with an expected table, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("text_lines", "measure_lines", "user_lines", "post_lines", "access_lines")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if s.dtype == object:
            s = s.map(lambda v: v.tolist() if isinstance(v, np.ndarray) else v)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and len(s) and s.dropna().map(lambda v: hasattr(v, "isoformat")).all():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        out[c] = s
    return out


def _key(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (int, float, np.integer, np.floating)):
        return (1, float(v))
    return (2, str(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, columns=None) -> None:
    """Rows of both frames match as multisets; doubles compare with a relative tolerance."""
    columns = list(columns or expected.columns)
    a = _normal(actual[columns])
    e = _normal(expected[columns])
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    ra = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    re_ = sorted((tuple(r) for r in e.itertuples(index=False)), key=lambda r: [_key(v) for v in r])
    for x, y in zip(ra, re_):
        for c, u, v in zip(columns, x, y):
            if _key(u)[0] == 0 and _key(v)[0] == 0:
                continue
            if isinstance(u, (float, np.floating)) or isinstance(v, (float, np.floating)):
                assert u is not None and v is not None, f"{c}: {u!r} != {v!r} in {x} vs {y}"
                if math.isnan(float(u)) or math.isnan(float(v)):
                    assert math.isnan(float(u)) and math.isnan(float(v)), f"{c}: {u!r} != {v!r}"
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9), f"{c}: {u!r} != {v!r} in {x} vs {y}"
            else:
                assert u == v or str(u) == str(v), f"{c}: {u!r} != {v!r} in {x} vs {y}"


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()

"""Compare a Spark result with the same statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ticks", "book_snapshots", "tuning_trials", "forecasts", "venues", "instruments", "corporate_events"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(s: pd.Series) -> pd.Series:
    """Dates, timestamps and numbers in one comparable form."""
    if pd.api.types.is_datetime64_any_dtype(s):
        return pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
    if s.dtype == object:
        sample = s.dropna()
        if len(sample) and all(hasattr(v, "year") for v in sample.head(5)):
            return pd.to_datetime(s)
        if len(sample) and isinstance(sample.iloc[0], (dict, list, np.ndarray)):
            return s.map(lambda v: repr(sorted(v.items())) if isinstance(v, dict) else repr(list(v)) if v is not None else None)
    return s


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-7, abs_: float = 1e-9) -> None:
    """Same columns, same keyed rows, values equal within tolerance."""
    cols = list(spark_df.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    got = spark_df.toPandas()
    g = got.apply(_canon)
    e = expected.apply(_canon)
    assert not g.duplicated(key).any(), "duplicate keys in result"
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    g = g.sort_values(key, na_position="first").reset_index(drop=True)
    e = e.sort_values(key, na_position="first").reset_index(drop=True)
    for k in key:
        if pd.api.types.is_numeric_dtype(g[k]) and pd.api.types.is_numeric_dtype(e[k]):
            same = (g[k].astype(float) == e[k].astype(float)) | (g[k].isna() & e[k].isna())
        else:
            same = g[k].astype(str) == e[k].astype(str)
        assert same.all(), f"keys differ in {k}: {g[k][~same].head(3).tolist()} vs {e[k][~same].head(3).tolist()}"
    for c in cols:
        a, b = g[c], e[c]
        if pd.api.types.is_bool_dtype(a) or pd.api.types.is_bool_dtype(b):
            ok = (a.isna() & b.isna()) | (a.astype(object) == b.astype(object))
        elif pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            av, bv = a.to_numpy(float), b.to_numpy(float)
            ok = (np.isnan(av) & np.isnan(bv)) | np.isclose(av, bv, rtol=rel, atol=abs_) | (av == bv)
        else:
            ok = (a.isna() & b.isna()) | (a.astype(str) == b.astype(str))
        ok = np.asarray(ok, dtype=bool)
        assert ok.all(), f"column {c}: {int((~ok).sum())} mismatches, e.g. {list(zip(a[~ok].head(3), b[~ok].head(3)))}"

"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("curtailment_report", "fuel_mix", "system_load", "weather_payloads", "plants",
          "grid_zones", "prices")


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[us]").astype(str)
        elif s.dtype == object and len(s) and any(hasattr(v, "isoformat") for v in s.dropna()[:5]):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                           else str(v)[:26])
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Same columns, same rows by key, floats equal within tolerance, NULLs aligned."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    a = _normal(actual).sort_values(key, na_position="last").reset_index(drop=True)
    e = _normal(expected).sort_values(key, na_position="last").reset_index(drop=True)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) \
                and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            for i, (p, q) in enumerate(zip(xv, yv)):
                if math.isnan(p) or math.isnan(q):
                    assert math.isnan(p) and math.isnan(q), (c, i, p, q, a.iloc[i].to_dict())
                else:
                    assert math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol), (c, i, p, q,
                                                                            a.iloc[i].to_dict())
        else:
            xs = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else str(v)
                  for v in x]
            ys = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else str(v)
                  for v in y]
            assert xs == ys, (c, [(i, p, q) for i, (p, q) in enumerate(zip(xs, ys)) if p != q][:5])

"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("arr_ledger", "contract_lines", "price_intervals", "line_revisions", "legacy_arr", "accounts",
          "ledger_rules", "opportunities", "opportunity_lines", "sku_catalog", "fx_rates", "pathways")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            s = s.map(lambda v: None if v is None else float(v))
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").map(_stamp)
        elif s.dtype == object:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else
                      (str(v) if not isinstance(v, (int, float, bool, np.integer, np.floating)) else v))
        out[c] = s
    return out


def _stamp(v):
    """Dates and timestamps as text: a midnight value prints as a plain date."""
    if pd.isna(v):
        return None
    return v.strftime("%Y-%m-%d") if v == v.normalize() else str(v)


def _isnull(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, (float, np.floating)) and np.isnan(v)


def _key(v):
    if _isnull(v):
        return (0, "")
    if isinstance(v, (bool, np.bool_)):
        return (1, str(bool(v)))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return (2, f"{round(float(v), 4):+.4f}")
    return (3, str(v))


def _rows(df: pd.DataFrame) -> list:
    rows = [tuple(r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _close(a, b) -> bool:
    na, nb = _isnull(a), _isnull(b)
    if na or nb:
        return na and nb
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float, np.integer, np.floating)) and isinstance(b, (int, float, np.integer, np.floating)):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b))) + 1e-6
    return str(a) == str(b)


def compare(spark_df, con, sql: str) -> None:
    got = _norm(spark_df.toPandas())
    want = _norm(con.execute(sql).fetchdf())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = _rows(got), _rows(want)
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"

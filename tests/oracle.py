"""Compare a Spark result with the same computation written in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        v = v.item()
        if isinstance(v, float):
            return round(v, 6)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime().replace(tzinfo=None)
            elif hasattr(v, "isoformat") and not isinstance(v, str):
                v = pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
            row.append(v)
        out.append(tuple(row))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_matches(spark_df, con, sql: str, columns: list[str] | None = None, tol: float = 1e-6):
    """Rows of ``spark_df`` equal the rows of ``sql`` (order ignored, floats to 6 places)."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    columns = columns or list(got.columns)
    assert list(got.columns) == list(want.columns) or set(columns) <= set(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}")
    g = sorted(_rows(got, columns), key=_sort_key)
    w = sorted(_rows(want, columns), key=_sort_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (a, b)
            else:
                assert x == y, (a, b)

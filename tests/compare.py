"""Multiset comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
        return _norm(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return str(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.5g}")))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _rows(df: pd.DataFrame, columns):
    rows = []
    for rec in df[columns].itertuples(index=False):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=_key)


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return str(a) == str(b)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    columns = list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    g, e = _rows(got, columns), _rows(expected, columns)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        for c, a, b in zip(columns, x, y):
            assert same(a, b), f"row {i} column {c}: {a!r} != {b!r}\n got {x}\n exp {y}"

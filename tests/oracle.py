"""Compare a Spark result with DuckDB running the same computation as SQL on the same files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _canon(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if abs(v) >= 1 else f"{v:.6f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False,
                rel: float = 1e-9, abs_: float = 1e-9, con=None) -> int:
    """Assert equal columns and rows (order-insensitive unless ``ordered``)."""
    con = con or duckdb_connection(data_dir)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = [tuple(_canon(v) for v in r) for r in cur.fetchall()]
    got_cols = spark_df.columns
    assert got_cols == expected_cols, (got_cols, expected_cols)
    got = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), (g, e)
    return len(got)

"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import datetime as dt

TABLES = ["stations", "level_records", "flow_records", "temp_records", "lab_results", "flow_surveys",
          "bio_indices", "withdrawals", "fetch_log", "code_lists", "areas"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _close(x, y, rel_tol):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel_tol) for a, b in zip(x, y))
    if isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9)
    return x == y


def assert_same(spark_df, con, sql: str, rel_tol: float = 1e-9):
    """Same columns, same multiset of rows (floats within a relative tolerance)."""
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    g, w = sorted(got, key=repr), sorted(want, key=repr)
    for a, b in zip(g, w):
        assert _close(a, b, rel_tol), (a, b)

"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from taxitrace.plans import reference_sql
from taxitrace.schemas import TABLES


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given."""
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path += "/*.parquet"
        if os.path.exists(path) or path.endswith("/*.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    """Sort key that tolerates float noise and mixes None with values."""
    if isinstance(v, float):
        return (1, round(v, 4))
    if v is None:
        return (0, 0)
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (1, v) if not isinstance(v, str) else (3, v)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    numeric = (int, float)
    if (isinstance(a, float) or isinstance(b, float)) and isinstance(a, numeric) and isinstance(b, numeric):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, base_dir: str, name: str, sql: str | None = None):
    sql = sql or reference_sql.load(name)
    con = duck(base_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert list(df.columns) == cols, f"{name}: columns {df.columns} != {cols}"
    expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, expected {len(expected)}"
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:3]}"

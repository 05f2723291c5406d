"""Comparison of Spark results with DuckDB definitions over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

REL_TOL = 1e-9


def duck_connect(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck_connect(root).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(value):
    """A comparable, hashable form of a Spark or DuckDB value."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dict):
        return tuple(sorted(((k, norm(v)) for k, v in value.items()), key=lambda kv: str(kv[0])))
    if hasattr(value, "asDict"):
        return norm(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "item"):
        return value.item()
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else repr(v)) for v in row)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_result(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(row) for row in df.collect()]


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    """Same columns, and the same multiset of rows (floats within a relative 1e-9)."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, (a_cols, e_cols)
    a = sorted((tuple(norm(v) for v in r) for r in a_rows), key=_sort_key)
    e = sorted((tuple(norm(v) for v in r) for r in e_rows), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert close(x, y), f"row {i} differs:\n  spark:  {x}\n  duckdb: {y}"


def assert_matches_sql(df, root: str, sql: str) -> None:
    """The Spark frame equals the DuckDB query over the tables under ``root``."""
    assert_same_rows(spark_result(df), duck_result(root, sql))

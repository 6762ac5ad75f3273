"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("devices", "polls", "telemetry_records", "plan_files", "xconnect_state", "control_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """Plain, comparable Python values: tuples for rows and lists, naive UTC datetimes."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, tuple(key(x) for x in v))
        return (1, repr(v))
    return tuple(key(v) for v in row)


def same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    left = sorted((normalize(r) for r in spark_rows), key=_sort_key)
    right = sorted((normalize(r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count spark={len(left)} reference={len(right)}")
    for a, b in zip(left, right):
        if not same(a, b):
            problems.append(f"spark={a!r}\n      reference={b!r}")
            if len(problems) >= limit:
                break
    return problems


def run_reference(data_dir: str, sql: str):
    return duck(data_dir).execute(sql).fetchall()

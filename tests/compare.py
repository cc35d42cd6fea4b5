"""Compare a Spark result with a DuckDB oracle as unordered multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from tidemark.schemas import TABLE_SCHEMAS

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, oracle_rows, columns) -> list[str]:
    """Differences between two row lists (empty when they are equal multisets)."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != oracle {len(want)}")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(x, y) for x, y in zip(g, w)):
            problems.append(f"spark {dict(zip(columns, g))}\noracle {dict(zip(columns, w))}")
            if len(problems) > 5:
                break
    return problems

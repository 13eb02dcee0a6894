"""Helpers for checking a job against an independent DuckDB statement."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from cartlens.sources.tables import SCHEMAS


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    """Rows as a multiset of tuples with floats rounded."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(spark_rows, sql_rows, digits: int = 6) -> tuple[bool, str]:
    a = normalise(spark_rows, digits)
    b = normalise(sql_rows, digits)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only in spark {only_a}; only in sql {only_b}")

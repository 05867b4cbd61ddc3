"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["sensor_messages", "cell_snapshot", "query_requests", "topic_filters",
          "declared_families"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((0, "") if v is None else
                 (1, "nan") if isinstance(v, float) and math.isnan(v) else
                 (2, repr(_norm(v))) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    return _norm(a) == _norm(b)


def same_rows(spark_rows, duck_rows, rel=1e-9, key_cols=None):
    """Multiset equality; floats compare within ``rel``.

    Rows are matched by their non-float columns (or ``key_cols``), so float
    noise in the last digits cannot reorder them.
    """
    def key_of(row):
        cols = key_cols if key_cols is not None else [
            i for i, v in enumerate(row) if not isinstance(v, float)]
        return _key([row[i] for i in cols])

    left = sorted((tuple(r) for r in spark_rows), key=key_of)
    right = sorted((tuple(r) for r in duck_rows), key=key_of)
    if len(left) != len(right):
        return False, f"row counts {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: {a} != {b}"
    return True, ""

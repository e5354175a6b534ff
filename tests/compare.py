"""Helpers to compare a Spark result with DuckDB over the same landing tables."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

from climetric.sources.landing import RAW_TABLES


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        return "nan" if math.isnan(f) else f
    if isinstance(value, int):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _split(row):
    """(exact part, float part): integers compare exactly, non-integral floats with tolerance."""
    exact, approx = [], []
    for v in (_norm(x) for x in row):
        if isinstance(v, float) and not v.is_integer():
            exact.append("~")
            approx.append(v)
        else:
            exact.append(v)
    return tuple(exact), approx


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both sides hold the same rows as multisets (floats within 1e-9 relative)."""
    buckets = {}
    for side, rows in ((0, spark_rows), (1, duck_rows)):
        for row in rows:
            exact, approx = _split(row)
            buckets.setdefault(exact, ([], []))[side].append(approx)
    only_spark, only_duck = [], []
    for exact, (a, b) in buckets.items():
        a, b = sorted(a), sorted(b)
        unmatched_b = list(b)
        for values in a:
            match = next((i for i, other in enumerate(unmatched_b) if _close(values, other)), None)
            if match is None:
                only_spark.append((exact, values))
            else:
                unmatched_b.pop(match)
        only_duck += [(exact, values) for values in unmatched_b]
    if not only_spark and not only_duck:
        return ""
    return (f"spark={len(spark_rows)} duckdb={len(duck_rows)}\n only spark: {only_spark[:limit]}\n"
            f" only duckdb: {only_duck[:limit]}")

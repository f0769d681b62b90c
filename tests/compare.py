"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["projects", "csv_files", "csv_lines", "housing_blocks", "saved_profiles", "usage_tags", "audit_log"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two results (empty when equal)."""
    out = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        out.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return out
    a, b = normalise(spark_rows), normalise(duck_rows)
    if len(a) != len(b):
        out.append(f"row counts differ: {len(a)} vs {len(b)}")
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if only_a or only_b:
        out.append(f"only in spark: {only_a}")
        out.append(f"only in sql:   {only_b}")
    return out

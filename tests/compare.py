"""Multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ["shipment_rows", "customer_rows", "product_rows", "carrier_rows", "landing_files"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):  # Decimal
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


def diff(spark_df, folder: str, sql: str, limit: int = 5):
    """Rows only in Spark's result and rows only in DuckDB's, as two short lists."""
    expected, cols = duckdb_rows(folder, sql)
    got = [r.asDict() for r in spark_df.collect()]
    assert set(cols) <= set(spark_df.columns), (cols, spark_df.columns)
    a, b = normalize(got, cols), normalize(expected, cols)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck, sum(a.values()), sum(b.values())

"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("forecasts", "observations", "stations", "published_hours")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def sql_rows(con, sql: str):
    cur = con.execute(sql)
    return [c[0] for c in cur.description], Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def spark_rows(df):
    return df.columns, Counter(tuple(norm(x) for x in r) for r in df.collect())


def differences(a: Counter, b: Counter, n: int = 3):
    return list((a - b).elements())[:n], list((b - a).elements())[:n]

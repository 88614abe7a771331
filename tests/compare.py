"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("shop_info", "user_pay", "user_view", "log_lines", "city_ref", "category_ref")


def duckdb_rows(sql: str, lake_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(lake_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(f"{float(v):.10g}")
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, lake_dir: str, min_rows: int = 0):
    spark_rows = [tuple(r) for r in df.collect()]
    names, duck = duckdb_rows(sql, lake_dir)
    assert list(df.columns) == names, (df.columns, names)
    a, b = multiset(spark_rows), multiset(duck)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(f"{len(spark_rows)} vs {len(duck)} rows; only in Spark: {only_spark}; "
                             f"only in SQL: {only_duck}")
    assert len(spark_rows) >= min_rows

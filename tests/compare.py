"""Helpers that compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("app_users", "app_events", "metric_docs", "briefs", "provider_limits", "segment_factors")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        duck_rows = sorted(duck_rows, key=_key)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for a, b in zip(spark_rows, duck_rows):
        assert a == b, (a, b)

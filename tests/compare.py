"""Helpers that compare a Spark result with expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED_TABLES = [
    "feed_files", "order_rows", "customer_rows", "payment_rows",
    "source_objects", "sink_objects", "feed_columns", "pages",
]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same_rows(spark_df, con, sql: str):
    expected = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected.columns], (
        spark_df.columns, expected.columns)
    got = rows_of(spark_df.collect())
    want = rows_of(expected.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:5]

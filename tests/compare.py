"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None):
    names, expected = duck_rows(con, sql)
    got_df = df.select(*(columns or names))
    got = spark_rows(got_df)
    assert got_df.columns == (columns or names)
    if Counter(got) != Counter(expected):
        missing = list((Counter(expected) - Counter(got)).elements())[:5]
        extra = list((Counter(got) - Counter(expected)).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(expected)}\nmissing: {missing}\nextra: {extra}"
        )
    return len(got)


TABLES = [
    "yellow_trips",
    "green_trips",
    "landed_lines",
    "taxi_zones",
    "payment_types",
    "api_responses",
    "knowledge_docs",
    "chat_prompts",
]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con

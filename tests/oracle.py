"""Comparing a Spark result with a DuckDB statement over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import decimal
import glob
import math
import os

import duckdb


def normalize(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(normalize(x) for x in r) for r in df.collect()]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return [tuple(normalize(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    got = rows_of(df)
    want = duckdb_rows(tables_dir, sql)
    if ordered:
        assert got == want
        return
    g, w = collections.Counter(got), collections.Counter(want)
    only_got = list((g - w).elements())[:5]
    only_want = list((w - g).elements())[:5]
    assert g == w, f"{len(got)} vs {len(want)} rows; only in Spark: {only_got}; only in DuckDB: {only_want}"

"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def normalise(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def sql_rows(folder: str, sql: str):
    return duck(folder).execute(sql).fetchall()


def assert_same_rows(df, folder: str, sql: str, digits: int = 6, ordered: bool = False):
    got = [tuple(r) for r in df.collect()]
    want = sql_rows(folder, sql)
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == \
            [tuple(_norm(v, digits) for v in r) for r in want]
    g, w = normalise(got, digits), normalise(want, digits)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    assert g == w

"""Helpers of the table tests: data folders, comparable rows, DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_root(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, root: str, tables=None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[:-8] for f in os.listdir(root) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in out), key=repr)

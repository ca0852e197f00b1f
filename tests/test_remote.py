"""Parallel remote extract: slice predicates cover every key exactly once."""

from __future__ import annotations

import datetime as dt

import duckdb

from gapwatch.sources.remote import in_force_filter, order_day_filter, slice_predicates


def test_slices_partition_all_keys():
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM (VALUES (-7), (-1), (0), (1), (2), (15), (NULL), (123456789012)) v(k)")
    total = 0
    seen = []
    for p in slice_predicates("k", 4):
        rows = con.execute(f"SELECT k FROM t WHERE {p}").fetchall()
        seen += rows
        total += len(rows)
    assert total == 8 and sorted(seen, key=repr) == sorted(con.execute("SELECT k FROM t").fetchall(), key=repr)


def test_filters_quote_literals():
    f = order_day_filter("O'Brien_%", dt.date(2024, 3, 1))
    assert "'O''Brien_%'" in f and "DATE '2024-03-01'" in f
    assert in_force_filter(dt.date(2024, 3, 1)) == "start_date <= DATE '2024-03-01' AND end_date >= DATE '2024-03-01'"

"""Order hygiene against brute-force versions and hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from table_cases import rows_of, table_root
from edge_tables import ORDER_SCHEMA, order
from pyspark.sql import functions as F

from gapwatch.operators.rows import line_states, merge_line_states
from gapwatch.plans import orders as order_plans
from gapwatch.sources.tables import load_tables


def _brute_serial_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_serial = defaultdict(set)
    for cust, serial in rows:
        if cust is not None and serial is not None:
            by_serial[serial.strip()].add(cust)
    for custs in by_serial.values():
        first = min(custs)
        for c in custs:
            a, b = find(first), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for c in {c for cs in by_serial.values() for c in cs}:
        groups[find(c)].add(c)
    serials = defaultdict(set)
    for s, custs in by_serial.items():
        serials[find(next(iter(custs)))].add(s)
    out = []
    for root, members in groups.items():
        if len(members) >= 2:
            for c in members:
                out.append((c, min(members), len(members), len(serials[root])))
    return sorted(out, key=repr)


def test_serial_groups_match_brute_force(spark):
    so = load_tables(spark, table_root("sf0.01"), ("service_orders",))["service_orders"]
    expected = _brute_serial_groups([tuple(r) for r in so.select("customer_id", "item_serial_no").collect()])
    assert expected
    assert rows_of(order_plans.shared_serial_customer_groups(so)) == expected


def test_line_state_increments_match_full_run(spark):
    so = load_tables(spark, table_root("sf0.01"), ("service_orders",))["service_orders"]
    full = rows_of(line_states(so))
    cuts = ["2023-09-01", "2024-03-01", "2024-09-01"]
    state = line_states(so.where(F.col("loaded_at") < cuts[0]))
    bounds = list(zip(cuts, cuts[1:] + ["2100-01-01"]))
    for lo, hi in bounds:
        inc = so.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi))
        state = merge_line_states(state, inc)
    assert rows_of(state) == full


def test_validation_reasons(spark):
    rows = [
        order(1, call_type="  \t "),                                         # blank call type
        order(2, customer=None, item=None),                                  # both keys missing
        order(3, loaded_at=dt.datetime(2024, 2, 29, 23, 59)),                # loaded the day before
        order(4),                                                            # clean
        order(2, customer=None, item=None),                                  # repeat kept
    ]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = sorted((r.order_id, tuple(r.reasons)) for r in order_plans.order_row_validation(df).collect())
    assert got == [(1, ("null_call_type",)), (2, ("null_customer", "null_item")),
                   (2, ("null_customer", "null_item")), (3, ("loaded_before_created",))]

"""Orders traced by serial number when one number is on a third of all rows. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from gapwatch.plans.appliances import gap_orders_covered_elsewhere

FIRST = dt.date(2024, 1, 1)


def test_a_frequent_serial_number_matches_brute_force(spark):
    rng = random.Random(5)
    orders, contracts = [], []
    for n in range(900):
        serial = " HOT\t" if n % 3 == 0 else rng.choice([None, "", " ", f"S{rng.randrange(80)}"])
        orders.append((n, rng.choice([None, 1, 2]), rng.choice([None, *range(60)]), FIRST + dt.timedelta(rng.randrange(60)), "OP", serial, rng.choice(["via Valmere", "own"])))
    for n in range(240):
        start = FIRST + dt.timedelta(rng.randrange(-30, 60))
        contracts.append((rng.randrange(60), rng.choice([1, 2]), rng.choice([None, n, n]), start, start + dt.timedelta(rng.randrange(20))))
    want = set()
    trim = {o[0]: (o[5] or "").strip() for o in orders}
    for i, item, customer, day, status, _, call in orders:
        in_force = [c for c in contracts if c[3] <= day <= c[4]]
        own = [c for c in in_force if c[:2] == (customer, item)]
        if call == "own" or not trim[i] or (own and all(c[2] is not None for c in own)):
            continue
        others = {(o[2], o[1]) for o in orders if trim[o[0]] == trim[i]} - {(customer, item)}
        want |= {(i, item, customer, day, status, trim[i], *c[:3]) for c in in_force if c[:2] in others and c[2] is not None}
    schema = "order_id long, item_suffix int, customer_id long, created_date date, status_code string, item_serial_no string, call_type string"
    products = spark.createDataFrame(contracts, "customer_id long, item_suffix int, contract_id long, start_date date, end_date date")
    found = gap_orders_covered_elsewhere(spark.createDataFrame(orders, schema), products.unionByName(products), "VALMERE").collect()
    assert len(found) == len(want) > 500 and {tuple(r) for r in found} == want

"""Stored sets of gap customers: portions in any order, repeats, and periods of any days. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from edge_tables import ORDER_SCHEMA, PC_SCHEMA, order

from gapwatch.jobs.gap_customers import add_gap_customers, customers_by_period, read_gap_customers

FIRST = dt.date(2024, 1, 20)


def test_portions_and_periods_match_plain_counts(spark, scratch):
    rng = random.Random(11)
    # One customer holds a third of all rows.
    rows = [order(n, customer=rng.choice([1, None, *range(2, 30)]) if n % 3 else 1, created=FIRST + dt.timedelta(rng.randrange(60)),
                  call_type=rng.choice(["ACME", "x acme bolt", "Bolt", None, "other"])) for n in range(240)]
    contracts = [(c, 1, rng.choice([c, c, None]), FIRST, FIRST + dt.timedelta(rng.randrange(60))) for c in range(2, 30, 2)]
    products = spark.createDataFrame(contracts, PC_SCHEMA)
    partners = spark.createDataFrame([(1, "acme"), (2, "BOLT"), (3, "absent")], "partner_id int, token string")
    for portion in (rows[160:], rows[:90], rows[60:170], rows[:90]):
        add_gap_customers(spark.createDataFrame(portion, ORDER_SCHEMA), products, partners, scratch + "/sets")

    at = {name.split()[0]: i for i, name in enumerate(ORDER_SCHEMA.split(", "))}
    gaps = set()
    for r in rows:
        customer, day, call = r[at["customer_id"]], r[at["created_date"]], (r[at["call_type"]] or "").upper()
        met = [c for c in contracts if c[0] == customer and c[3] <= day <= c[4]]
        if customer is not None and (not met or any(c[2] is None for c in met)):
            gaps |= {(p, day, customer) for p, token in ((1, "ACME"), (2, "BOLT")) if token in call}

    starts = [FIRST + dt.timedelta(d) for d in (3, 4, 11, 30, 52)]
    end = FIRST + dt.timedelta(55)
    sets = read_gap_customers(spark, scratch + "/sets", starts[0], end)
    assert {tuple(r) for r in sets.collect()} == {g for g in gaps if starts[0] <= g[1] <= end}
    ends = [*(s - dt.timedelta(1) for s in starts[1:]), end]
    want = {(p, i, j): len({c for q, d, c in gaps if q == p and starts[i] <= d <= ends[j]})
            for p in (1, 2, 3) for i, j in itertools.combinations_with_replacement(range(5), 2)}
    found = customers_by_period(sets, partners, starts, end).collect()
    assert len(found) == len(want) and {tuple(r[:3]): r[3] for r in found} == want
    assert max(want.values()) > 10

"""Contracts filed by ranges of days and stored in buckets: same answers as the plain table. All rows are made up for the test."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import pathlib
import random
import uuid

from edge_tables import CC_SCHEMA, ORDER_SCHEMA, PC_SCHEMA, order
from table_cases import rows_of

from gapwatch.jobs.contract_index import colocated_gap_report_at, contract_day_index_at, contracts_between, index_contracts, store_in_buckets
from gapwatch.plans.report import coverage_gap_report_for_days

DAY = dt.date(2024, 3, 1)


def _contracts(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for n in range(count):
        start = DAY + dt.timedelta(rng.randrange(-900, 300))
        length = rng.choice([0, 30, 31, 32, 63, 64, 127, 364, 365, 730, 1500])
        rows.append((n % 40, n % 3, rng.choice([n, None]), start, start + dt.timedelta(length)))
    odd = [(1, 1, 5, None, DAY), (1, 1, 6, DAY, None), (1, 1, 7, DAY, DAY - dt.timedelta(1)), (None, None, None, DAY, DAY),
           (2, 1, 8, dt.date(1950, 1, 1), dt.date(9999, 12, 31)), (2, 1, 8, dt.date(1950, 1, 1), dt.date(9999, 12, 31))]
    return rows + odd


def test_lookups_equal_a_filter_of_the_whole_table(spark, scratch):
    rows = _contracts(random.Random(3), 600)
    for name, part, new in (("a", rows[300:], True), ("b", rows[:300], True), ("a", rows[300:], False)):
        assert index_contracts(spark.createDataFrame(part, PC_SCHEMA), scratch + "/index", name) is new
    for first, last in ((0, 0), (1, 1), (-64, -64), (5, 90), (-2000, 2000), (400_000, 400_000)):
        a, b = DAY + dt.timedelta(first), DAY + dt.timedelta(last)
        want = [r for r in rows if r[3] and r[4] and r[3] <= r[4] and r[3] <= b and r[4] >= a]
        assert rows_of(contracts_between(spark, scratch + "/index", a, b)) == sorted(want, key=repr)


def test_a_lookup_opens_only_files_that_can_hold_the_day(spark, scratch):
    index_contracts(spark.createDataFrame(_contracts(random.Random(4), 400), PC_SCHEMA), scratch + "/index", "all")
    before = rows_of(contracts_between(spark, scratch + "/index", DAY, DAY))
    day, spoilt, whole = (DAY - dt.date(1970, 1, 1)).days, 0, 0
    for file in pathlib.Path(scratch, "index").rglob("*.parquet"):
        place, days = (int(folder.name.split("=")[1]) for folder in (file.parent, file.parent.parent))
        if day // days - place in (0, 1):
            whole += 1
        else:
            # Deliberately corrupted: reading this file would fail.
            file.write_bytes(b"not a table")
            spoilt += 1
    assert spoilt > 3 * whole
    assert rows_of(contracts_between(spark, scratch + "/index", DAY, DAY)) == before


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bucketed_contracts_meet_their_joins_unmoved(spark, scratch):
    rng = random.Random(5)
    # One customer holds a third of all orders.
    orders = spark.createDataFrame([order(n, customer=rng.choice([None, *range(40)]) if n % 3 else 7, item=rng.choice([None, 0, 1, 2]),
                                          created=DAY + dt.timedelta(rng.randrange(-40, 40))) for n in range(600)], ORDER_SCHEMA)
    products = spark.createDataFrame(_contracts(rng, 300), PC_SCHEMA)
    agreements = spark.createDataFrame([(rng.choice([None, 7, *range(40)]), rng.choice([None, 1, 2, 3]), DAY + dt.timedelta(n % 50 - 50), DAY + dt.timedelta(n % 37))
                                        for n in range(90)], CC_SCHEMA)
    tag, days = uuid.uuid4().hex, (DAY - dt.timedelta(30), DAY + dt.timedelta(30))
    stored = [store_in_buckets(products, f"products_{tag}", ["customer_id", "item_suffix"], scratch + "/products"),
              store_in_buckets(agreements, f"agreements_{tag}", ["customer_id"], scratch + "/agreements")]
    expected = rows_of(coverage_gap_report_for_days(orders, products, agreements, "acme", *days))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = coverage_gap_report_for_days(orders, *stored, "acme", *days)
        lines = _plan(report).splitlines()
        assert rows_of(report) == expected and len(expected) > 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scans = [i for i, line in enumerate(lines) if "Bucketed: true" in line]
    assert len(scans) == 2
    for at in scans:
        depth, above = len(lines[at]) - len(lines[at].lstrip(" :+-")), []
        for line in reversed(lines[:at]):
            own = len(line) - len(line.lstrip(" :+-"))
            if own < depth:
                depth = own
                above.append(line.lstrip(" :+-"))
        join = next(i for i, line in enumerate(above) if "Join" in line)
        assert not any("Exchange" in line for line in above[:join])

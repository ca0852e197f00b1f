"""Correction of stored reports: late contracts in portions, in any order and repeated. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from table_cases import rows_of, table_root

from gapwatch.jobs.corrections import correct_reports, read_stored_reports, store_reports
from gapwatch.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    t = load_tables(spark, table_root("sf0.001"))
    orders = t["service_orders"].where("created_date < '2023-02-15'")
    return tuple(df.cache() for df in (orders, t["product_contracts"], t["customer_contracts"]))


def day_folders(root: str) -> dict[str, float]:
    return {n: os.stat(f"{root}/{n}").st_ino for n in os.listdir(root) if n.startswith("report_date=")}


def test_portions_in_any_order_end_with_the_same_reports(spark, scratch, tables):
    orders, products, customers = tables
    portion = F.coalesce(F.col("contract_id") % 4, F.lit(1))
    parts = [products.where(portion == i) for i in range(3)]
    known = products.where(portion == 3)
    store_reports(orders, products, customers, f"{scratch}/all")
    want = rows_of(read_stored_reports(spark, f"{scratch}/all"))
    for n, order in enumerate(list(permutations(range(3)))[1::3]):
        root, arrived = f"{scratch}/{n}", known
        store_reports(orders, known, customers, root)
        assert rows_of(read_stored_reports(spark, root)) != want
        for i in order:
            arrived = arrived.unionByName(parts[i])
            assert correct_reports(orders, arrived, customers, parts[i], root).count() > 0
        assert rows_of(read_stored_reports(spark, root)) == want
        before = day_folders(root)
        assert correct_reports(orders, arrived, customers, parts[order[0]], root).count() == 0
        assert day_folders(root) == before


def test_only_touched_days_are_written(spark, scratch, tables):
    orders, products, customers = tables
    store_reports(orders, products, customers, f"{scratch}/r")
    before = day_folders(f"{scratch}/r")
    row = read_stored_reports(spark, f"{scratch}/r").where("customer_id IS NOT NULL AND item_suffix IS NOT NULL AND product_start_date IS NULL").orderBy("created_date", "order_id").first()
    day = row.created_date
    late = spark.createDataFrame([(row.customer_id, row.item_suffix, 1, day, day), (None, None, 2, dt.date(2020, 1, 1), dt.date(2030, 1, 1))], products.schema)
    changes = correct_reports(orders, products.unionByName(late), customers, late, f"{scratch}/r").collect()
    assert changes and {(r.change, r.created_date, r.customer_id) for r in changes} == {("withdrawn", day, row.customer_id)}
    after = day_folders(f"{scratch}/r")
    assert {k for k in before if before[k] != after.get(k)} == {f"report_date={day}"}
    # A contract without id brings the order back, with that contract's dates.
    nameless = spark.createDataFrame([(row.customer_id, row.item_suffix, None, day, day)], products.schema)
    added = correct_reports(orders, products.unionByName(late).unionByName(nameless), customers, nameless, f"{scratch}/r").collect()
    assert {(r.change, r.product_start_date) for r in added} == {("added", day)} and len(added) == len(changes)

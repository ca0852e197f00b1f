"""The coverage-gap report: hand-built edge cases, properties and the DuckDB statement."""

from __future__ import annotations

import datetime as dt

from table_cases import duck_rows, rows_of, table_root
from edge_tables import EXPECTED, frames
from pyspark.sql import functions as F

from gapwatch.plans import report
from gapwatch.plans.sql import reference_sql
from gapwatch.schema import REPORT_COLUMNS

RUN = dt.date(2024, 3, 2)


def _summary(df):
    return sorted(
        (r.order_id, r.contract_customer_id, r.min_agreement_suffix, r.product_start_date, r.product_end_date)
        for r in df.collect()
    )


def test_edge_cases(spark):
    orders, pcs, ccs = frames(spark)
    out = report.coverage_gap_report(orders, pcs, ccs, token="acme", run_date=RUN)
    assert out.columns == REPORT_COLUMNS
    assert sorted(_summary(out), key=repr) == EXPECTED
    assert all(r.product_contract_id is None for r in out.collect())


def test_edge_cases_without_broadcast(spark):
    from gapwatch.operators.coverage import attach_coverage, distinct_order_rows

    orders, pcs, ccs = frames(spark)
    rows = distinct_order_rows(orders.where((F.col("created_date") == "2024-03-01")
                                            & F.upper("call_type").contains("ACME")))
    out = attach_coverage(rows, pcs, ccs, small=False)
    assert sorted(_summary(out), key=repr) == EXPECTED


def test_token_is_literal(spark):
    orders, pcs, ccs = frames(spark)
    assert report.coverage_gap_report(orders, pcs, ccs, token="a%e", run_date=RUN).count() == 0
    assert report.coverage_gap_report(orders, pcs, ccs, token="ac_e", run_date=RUN).count() == 0


def test_duplicated_input_changes_nothing(spark):
    orders, pcs, ccs = frames(spark)
    base = rows_of(report.coverage_gap_report(orders, pcs, ccs, token="acme", run_date=RUN))
    doubled = rows_of(report.coverage_gap_report(orders.union(orders), pcs.union(pcs), ccs.union(ccs),
                                                 token="acme", run_date=RUN))
    assert base == doubled


def test_customer_contracts_never_remove_orders(spark):
    orders, pcs, ccs = frames(spark)
    with_cc = report.coverage_gap_report(orders, pcs, ccs, token="acme", run_date=RUN).select("order_id")
    without = report.coverage_gap_report(orders, pcs, ccs.limit(0), token="acme", run_date=RUN).select("order_id")
    assert sorted(r[0] for r in with_cc.collect()) == sorted(r[0] for r in without.collect())


def test_matches_reference_sql(spark):
    root = table_root("sf0.01")
    got = rows_of(report.coverage_gap_report_at(spark, root))
    assert got == duck_rows(reference_sql("coverage_gap_report"), root)
    assert len(got) > 0


def test_odd_tables_match_reference_sql(spark):
    root = table_root("odd")
    assert rows_of(report.coverage_gap_report_at(spark, root)) == duck_rows(reference_sql("coverage_gap_report"), root)


def test_anti_join_modes_differ_only_on_null_ids(spark):
    from gapwatch.operators.joins import uncovered

    orders, pcs, _ = frames(spark)
    day = orders.where((F.col("created_date") == "2024-03-01") & F.upper("call_type").contains("ACME")) \
        .select("order_id", "customer_id", "item_suffix", "created_date")
    right = pcs.select(F.col("customer_id").alias("c"), F.col("item_suffix").alias("i"),
                       "contract_id", "start_date", "end_date")
    on = [("customer_id", "c"), ("item_suffix", "i")]
    exact = {r.order_id for r in uncovered(day, right, on, "created_date", "start_date", "end_date",
                                           marker="contract_id").collect()}
    anti = {r.order_id for r in uncovered(day, right, on, "created_date", "start_date", "end_date").collect()}
    assert exact - anti == {11}
    assert anti <= exact


def test_previous_day_and_in_force_helpers(spark):
    from gapwatch.functions import active_on, on_previous_day

    orders, pcs, _ = frames(spark)
    ids = {r.order_id for r in orders.where(on_previous_day("created_date", "2024-03-02")).collect()}
    assert 15 not in ids and 16 not in ids and 1 in ids
    in_force = {r.contract_id for r in active_on(pcs, "2024-03-01").collect()}
    assert {103, 104}.issubset(in_force) and 105 not in in_force and 106 not in in_force and 118 not in in_force


def test_shuffled_path_above_the_broadcast_limit(spark):
    orders, pcs, ccs = frames(spark)
    spark.conf.set("gapwatch.broadcastRowLimit", "0")
    try:
        out = report.coverage_gap_report(orders, pcs, ccs, token="acme", run_date=RUN)
        assert sorted(_summary(out), key=repr) == EXPECTED
    finally:
        spark.conf.unset("gapwatch.broadcastRowLimit")

"""Physical plans: filters reach the scans, columns are pruned, no nested loops or Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest
from table_cases import table_root

from gapwatch.plans import contracts, metrics, orders, report


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _scans(plan: str, table: str) -> list[str]:
    """The detail blocks of the formatted plan's scans of ``table``."""
    blocks = plan.split("\n\n")
    return [b for b in blocks if b.lstrip().startswith("(") and "Scan parquet" in b and f"{table}.parquet" in b]


def test_report_pushes_day_and_bounds_to_scans(spark):
    plan = _plan(report.coverage_gap_report_at(spark, table_root("sf0.01")))
    orders_scans = _scans(plan, "service_orders")
    assert orders_scans and all("EqualTo(created_date,2024-03-01)" in s for s in orders_scans)
    assert all("remarks" not in s.split("ReadSchema")[1] for s in orders_scans)
    for table in ("product_contracts", "customer_contracts"):
        scans = _scans(plan, table)
        assert scans and all("LessThanOrEqual(start_date,2024-03-01)" in s and
                             "GreaterThanOrEqual(end_date,2024-03-01)" in s for s in scans)
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("build", [
    report.coverage_gap_report_at,
    metrics.daily_gap_counts_at,
    metrics.partner_daily_gap_counts_at,
    metrics.lapsed_contract_orders_at,
    contracts.coverage_islands_at,
    contracts.overlapping_product_contracts_at,
    contracts.daily_contracts_in_force_at,
    orders.never_contracted_items_at,
])
def test_no_nested_loops_or_python(spark, build):
    plan = _plan(build(spark, table_root("sf0.01")))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_partner_matching_runs_on_distinct_call_types(spark):
    from gapwatch.operators.partners import call_type_partners
    from gapwatch.sources.tables import load_tables

    t = load_tables(spark, table_root("sf0.01"), ("service_orders", "partners"))
    mapping = call_type_partners(t["service_orders"], t["partners"])
    # The map is materialized once; later plans read it instead of re-testing tokens.
    assert "BroadcastNestedLoopJoin" not in _plan(mapping)
    assert mapping.count() == mapping.distinct().count()
    calls = t["service_orders"].where("call_type is not null").select("call_type").distinct().count()
    assert mapping.select("call_type").distinct().count() <= calls

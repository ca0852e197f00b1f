"""The report statement binds its parameters: special characters in tokens stay literal."""

from __future__ import annotations

import datetime as dt

import pytest
from table_cases import rows_of, table_root

from gapwatch.plans import report, sql_source
from gapwatch.sources.tables import register_tables


@pytest.mark.parametrize("token", ["100%CARE", "PA_PLUS", "fjärde", "O'Neil"])
def test_statement_equals_report_for_special_tokens(spark, token):
    root = table_root("sf0.01")
    tables = register_tables(spark, root, ("service_orders", "product_contracts", "customer_contracts"))
    got = rows_of(sql_source.report_from_sql(spark, token, dt.date(2024, 3, 1)))
    expected = rows_of(report.coverage_gap_report(tables["service_orders"], tables["product_contracts"],
                                                  tables["customer_contracts"], token, dt.date(2024, 3, 2)))
    assert got == expected


def test_wildcards_do_not_match_other_text(spark):
    root = table_root("sf0.01")
    register_tables(spark, root, ("service_orders", "product_contracts", "customer_contracts"))
    assert sql_source.report_from_sql(spark, "%", dt.date(2024, 3, 1)).where("call_type not like '%\\\\%%'").count() == 0

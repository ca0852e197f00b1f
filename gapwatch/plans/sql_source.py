"""The coverage-gap report submitted as SQL text with bound parameters.

The statement runs on Spark over the three tables registered as views under
their own names. ``:token`` and ``:day`` are bound values, so a token holding
a quote, ``%`` or ``_`` still matches literally; ``contains`` (not ``LIKE``)
keeps ``%`` and ``_`` ordinary characters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gapwatch.schema import DEFAULT_TOKEN
from gapwatch.sources.query import read_query
from gapwatch.sources.tables import register_tables

REPORT_STATEMENT = """
WITH todays AS (
    SELECT DISTINCT
           customer_id, item_suffix, order_agreement_suffix, service_unit, order_id, plan_code, plan_purchase_date,
           plan_start_date, plan_expiry_date, origin_party_id, combined_party_id, merchandise_code, call_type,
           origin_code, created_date, created_unit, created_by, status_code, status_date, provider_code,
           item_model_no AS model_no, item_serial_no AS serial_no, brand, scheduled_date
    FROM service_orders
    WHERE created_date = :day AND contains(upper(call_type), upper(:token))
),
valid AS (
    SELECT customer_id, item_suffix, contract_id, start_date, end_date
    FROM product_contracts
    WHERE :day BETWEEN start_date AND end_date
),
holders AS (
    SELECT customer_id AS contract_customer_id, min(agreement_suffix) AS min_agreement_suffix
    FROM customer_contracts
    WHERE :day BETWEEN start_date AND end_date
    GROUP BY customer_id
),
uncovered AS (
    SELECT t.*, CAST(NULL AS BIGINT) AS product_contract_id,
           CAST(NULL AS DATE) AS product_start_date, CAST(NULL AS DATE) AS product_end_date
    FROM todays t
    WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.customer_id = t.customer_id AND v.item_suffix = t.item_suffix)
    UNION ALL
    SELECT t.*, v.contract_id, v.start_date, v.end_date
    FROM todays t
    JOIN (SELECT DISTINCT * FROM valid WHERE contract_id IS NULL) v USING (customer_id, item_suffix)
)
SELECT u.*, h.contract_customer_id, h.min_agreement_suffix
FROM uncovered u LEFT JOIN holders h ON h.contract_customer_id = u.customer_id
"""


def report_from_sql(spark: SparkSession, token: str = DEFAULT_TOKEN, day=dt.date(2024, 3, 1)) -> DataFrame:
    """Run :data:`REPORT_STATEMENT` for ``token`` and report day ``day`` over registered views."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return read_query(spark, REPORT_STATEMENT, {"token": token, "day": day})


def sql_report_source_at(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN,
                         day=dt.date(2024, 3, 1)) -> DataFrame:
    """Register the folder's tables under their names and run the report statement."""
    register_tables(spark, root, ("service_orders", "product_contracts", "customer_contracts"))
    return report_from_sql(spark, token, day)

"""The coverage-gap report and the row-level queries around it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.dates import active_on, as_date, day_before, in_force, on_previous_day
from gapwatch.functions.text import contains_ci
from gapwatch.operators.coverage import (
    attach_coverage,
    contracts_in_force_between,
    coverage_flags,
    distinct_order_rows,
    project_orders,
)
from gapwatch.operators.joins import interval_join
from gapwatch.schema import CONTRACT_COLUMNS, DEFAULT_TOKEN, ORDER_COLUMNS, RAW_ORDER_COLUMNS, REPORT_COLUMNS
from gapwatch.sources.tables import load_tables

DEFAULT_RUN_DATE = dt.date(2024, 3, 2)


def partner_orders(orders: DataFrame, token: str) -> DataFrame:
    """Order rows whose call type mentions ``token`` (literal, any case)."""
    return orders.where(contains_ci("call_type", token))


def orders_on_day(orders: DataFrame, day) -> DataFrame:
    """Order rows created on ``day``; an equality filter that reaches the scan."""
    return orders.where(F.col("created_date") == as_date(day))


def previous_day_orders(orders: DataFrame, run_date=None) -> DataFrame:
    """Order rows created on the calendar day before ``run_date`` (today when None)."""
    return orders.where(on_previous_day("created_date", run_date))


def coverage_gap_rows(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                      token: str, run_date, order_columns: list[str]) -> DataFrame:
    """The report rule for orders described by any set of columns.

    ``order_columns`` must include customer_id, item_suffix, created_date and
    call_type; rows equal in them are one candidate. Output: those columns,
    then the five report contract columns.
    """
    day = day_before(run_date)
    todays = partner_orders(orders.where(F.col("created_date") == day), token)
    candidates = todays.select(*order_columns).distinct()
    pc = contracts_in_force_between(product_contracts, day, day)
    cc = contracts_in_force_between(customer_contracts, day, day)
    return attach_coverage(candidates, pc, cc, small=None).select(*order_columns, *CONTRACT_COLUMNS)


def coverage_gap_report(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                        token: str = DEFAULT_TOKEN, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Previous day's partner orders that no product contract covered.

    For run date R and day D = R - 1: the distinct 24-column order rows created
    on D whose call type mentions ``token``, kept when no product contract of
    the same customer and item is in force on D or one in force has no id;
    with the dates of such id-less contracts, and the customer-level agreement
    in force on D (customer and lowest suffix), if any. 29 columns.
    """
    return coverage_gap_rows(project_orders(orders), product_contracts, customer_contracts, token, run_date,
                             ORDER_COLUMNS)


def coverage_gap_report_for_days(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                                 token: str, first_day, last_day) -> DataFrame:
    """The report rule applied to each partner order on its own created day in a range.

    Equal to the union of the daily reports for every day from ``first_day`` to
    ``last_day``, computed in one pass.
    """
    first, last = as_date(first_day), as_date(last_day)
    rows = orders.where((F.col("created_date") >= first) & (F.col("created_date") <= last))
    mentioned = partner_orders(rows, token)
    pc = contracts_in_force_between(product_contracts, first, last)
    cc = contracts_in_force_between(customer_contracts, first, last)
    return attach_coverage(distinct_order_rows(mentioned), pc, cc, keys_from=mentioned).select(*REPORT_COLUMNS)


def no_contract_orders(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                       token: str = DEFAULT_TOKEN, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Report rows whose customer held no customer-level agreement either."""
    report = coverage_gap_report(orders, product_contracts, customer_contracts, token, run_date)
    return report.where(F.col("contract_customer_id").isNull())


def uncovered_orders(orders: DataFrame, product_contracts: DataFrame) -> DataFrame:
    """Distinct raw order rows (all 26 columns) that the report rule treats as gaps, any day."""
    rows = orders.select(*RAW_ORDER_COLUMNS).distinct()
    return coverage_flags(rows, product_contracts, keys_from=orders).where("is_gap").select(*RAW_ORDER_COLUMNS)


def order_plan_conflicts(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame) -> DataFrame:
    """Order rows whose recorded plan dates and the contract tables disagree on whether they are covered.

    ``conflict`` is plan_only if the plan covers the created day but the report
    rule finds a gap (a contract may be missing), contract_only in the opposite
    case (the order record may be outdated). ``agreement_in_force`` tells
    whether the customer agreement named on the order held that day. Rows
    without both plan dates say nothing and are left out.
    """
    dated = orders.where("plan_start_date IS NOT NULL AND plan_expiry_date IS NOT NULL")
    flagged = coverage_flags(distinct_order_rows(dated), product_contracts, keys_from=dated)
    planned = in_force(F.col("created_date"), "plan_start_date", "plan_expiry_date")
    found = flagged.where(planned == F.col("is_gap")).withColumn("conflict", F.when(F.col("is_gap"), "plan_only").otherwise("contract_only"))
    key = ["customer_id", "order_agreement_suffix", "created_date"]
    agreements = customer_contracts.select(
        F.col("customer_id").alias("_cc_cust"), F.col("agreement_suffix").alias("_cc_suffix"),
        F.col("start_date").alias("_cc_start"), F.col("end_date").alias("_cc_end"))
    held = interval_join(found.select(*key).distinct(), agreements, [("customer_id", "_cc_cust"), ("order_agreement_suffix", "_cc_suffix")],
                         "created_date", "_cc_start", "_cc_end", how="left_semi").withColumn("_held", F.lit(True))
    return found.join(held, key, "left").select(
        "order_id", "item_suffix", "customer_id", "created_date", "status_code", "order_agreement_suffix", "plan_code",
        "plan_start_date", "plan_expiry_date", "conflict", F.coalesce("_held", F.lit(False)).alias("agreement_in_force"))


def product_contract_matches(orders: DataFrame, product_contracts: DataFrame) -> DataFrame:
    """Every order row paired with each product contract in force on its created day.

    Repeated rows on either side each count; unmatched order rows are kept
    once with NULL contract columns.
    """
    left = orders.select("order_id", "customer_id", "item_suffix", "created_date", "loaded_at")
    right = product_contracts.select(
        F.col("customer_id").alias("_pc_cust"), F.col("item_suffix").alias("_pc_item"),
        "contract_id", "start_date", "end_date",
    )
    joined = interval_join(left, right, [("customer_id", "_pc_cust"), ("item_suffix", "_pc_item")],
                           "created_date", "start_date", "end_date", how="left")
    return joined.select("order_id", "customer_id", "item_suffix", "created_date", "loaded_at",
                         "contract_id", "start_date", "end_date")


def customer_contract_fallback(orders: DataFrame, product_contracts: DataFrame,
                               customer_contracts: DataFrame) -> DataFrame:
    """Pairings without a product contract id, paired again with in-force customer agreements.

    Rows with a contract id are never paired: they skip the second join, so
    it moves only the others by customer, and stay with NULL agreement columns.
    """
    matches = product_contract_matches(orders, product_contracts)
    right = customer_contracts.select(
        F.col("customer_id").alias("contract_customer_id"), "agreement_suffix",
        F.col("start_date").alias("_cc_start"), F.col("end_date").alias("_cc_end"),
    )
    joined = interval_join(matches.where("contract_id IS NULL"), right, [("customer_id", "contract_customer_id")],
                           "created_date", "_cc_start", "_cc_end", how="left").drop("_cc_start", "_cc_end")
    return joined.unionByName(matches.where("contract_id IS NOT NULL"), allowMissingColumns=True)


def product_contracts_in_force(product_contracts: DataFrame, day=dt.date(2024, 3, 1)) -> DataFrame:
    """Product contract rows in force on ``day``, both ends included."""
    return active_on(product_contracts, day)


def customer_agreement_on_day(customer_contracts: DataFrame, day=dt.date(2024, 3, 1)) -> DataFrame:
    """Per customer with an agreement in force on ``day``: how many, and the lowest suffix."""
    return (
        customer_contracts.where(F.col("customer_id").isNotNull() & in_force(as_date(day), "start_date", "end_date"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("contracts_in_force"), F.min("agreement_suffix").alias("min_agreement_suffix"))
    )


# Entry points over a folder of tables, with the documented defaults.

def _tables(spark: SparkSession, root: str):
    t = load_tables(spark, root)
    return t["service_orders"], t["product_contracts"], t["customer_contracts"]


def coverage_gap_report_at(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN,
                           run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return coverage_gap_report(*_tables(spark, root), token=token, run_date=run_date)


def no_contract_orders_at(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN,
                          run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return no_contract_orders(*_tables(spark, root), token=token, run_date=run_date)


def order_projection_at(spark: SparkSession, root: str) -> DataFrame:
    return project_orders(_tables(spark, root)[0])


def partner_order_filter_at(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    return partner_orders(_tables(spark, root)[0], token)


def previous_day_orders_at(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return previous_day_orders(_tables(spark, root)[0], run_date)


def product_contracts_in_force_at(spark: SparkSession, root: str, day=dt.date(2024, 3, 1)) -> DataFrame:
    return product_contracts_in_force(_tables(spark, root)[1], day)


def customer_agreement_on_day_at(spark: SparkSession, root: str, day=dt.date(2024, 3, 1)) -> DataFrame:
    return customer_agreement_on_day(_tables(spark, root)[2], day)


def product_contract_matches_at(spark: SparkSession, root: str) -> DataFrame:
    orders, pc, _ = _tables(spark, root)
    return product_contract_matches(orders, pc)


def customer_contract_fallback_at(spark: SparkSession, root: str) -> DataFrame:
    return customer_contract_fallback(*_tables(spark, root))


def uncovered_orders_at(spark: SparkSession, root: str) -> DataFrame:
    orders, pc, _ = _tables(spark, root)
    return uncovered_orders(orders, pc)


def distinct_order_rows_at(spark: SparkSession, root: str) -> DataFrame:
    return distinct_order_rows(_tables(spark, root)[0])


def order_plan_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    return order_plan_conflicts(*_tables(spark, root))

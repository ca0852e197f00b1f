"""Appliances followed by serial number, across customers and item numbers.

Contracts and orders name a customer's item; the serial number names the
appliance itself. It leads to contracts filed under an earlier holder or
another item number, and to who holds an appliance now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.dates import active_on, in_force
from gapwatch.functions.text import contains_ci, trimmed
from gapwatch.operators.coverage import CUST, DAY, ITEM, coverage_flags
from gapwatch.schema import DEFAULT_TOKEN
from gapwatch.sources.tables import load_tables


def _serial() -> Column:
    """The serial number without white space around it; NULL if nothing is left."""
    return F.nullif(trimmed("item_serial_no"), F.lit(""))


def gap_orders_covered_elsewhere(orders: DataFrame, product_contracts: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Partner gap orders whose appliance was under contract that day as another customer's item or under another item number.

    One row per gap order and contract found: the order's ``order_id``,
    ``item_suffix``, ``customer_id``, ``created_date``, ``status_code`` and
    ``serial_no``, then ``found_customer_id``, ``found_item_suffix`` and
    ``contract_id``. Any order row can show that an item carries a serial number.

    A serial number's items are joined to their contracts before they meet its
    orders, so a number that many items share costs one row per item and
    contract, and the last join can be split between tasks.
    """
    rows = orders.where(contains_ci("call_type", token)).select(
        "order_id", ITEM, CUST, DAY, "status_code", _serial().alias("serial_no")).where("serial_no IS NOT NULL").distinct()
    gaps = coverage_flags(rows, product_contracts).where("is_gap").drop("is_gap")
    items = orders.where(F.col(CUST).isNotNull() & F.col(ITEM).isNotNull()).select(_serial().alias("serial_no"), CUST, ITEM).distinct()
    items = items.join(gaps.select("serial_no").distinct(), "serial_no", "left_semi")
    found = items.join(product_contracts.where("contract_id IS NOT NULL").distinct(), [CUST, ITEM]).select(
        F.col("serial_no").alias("_serial"), F.col(CUST).alias("found_customer_id"), F.col(ITEM).alias("found_item_suffix"),
        "contract_id", "start_date", "end_date")
    own = F.coalesce((F.col(CUST) == F.col("found_customer_id")) & (F.col(ITEM) == F.col("found_item_suffix")), F.lit(False))
    met = gaps.join(found, (F.col("serial_no") == F.col("_serial")) & in_force(F.col(DAY), "start_date", "end_date") & ~own)
    # Periods of one contract may overlap.
    return met.drop("_serial", "start_date", "end_date").distinct()


def appliance_coverage_register(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                                day=dt.date(2024, 12, 31)) -> DataFrame:
    """Every serviced appliance with its present holder and how it is covered on ``day``.

    The holder is the customer and item of its latest order. ``coverage`` is
    product, customer or none; a product contract without id covers nothing, as
    in the report. ``holders`` counts the customers it was serviced for.
    """
    seen = orders.where(F.col(CUST).isNotNull() & F.col(ITEM).isNotNull()).withColumn("serial_no", _serial()).where("serial_no IS NOT NULL")
    latest = F.max(F.struct(DAY, "loaded_at", "order_id", CUST, ITEM)).alias("last")
    register = seen.groupBy("serial_no").agg(latest, F.countDistinct(CUST).alias("holders")).select(
        "serial_no", f"last.{CUST}", f"last.{ITEM}", F.col(f"last.{DAY}").alias("last_created"), "holders")
    products = active_on(product_contracts, day).groupBy(CUST, ITEM).agg(
        (F.count(F.lit(1)) == F.count("contract_id")).alias("_product"))
    customers = active_on(customer_contracts, day).select(CUST).distinct().withColumn("_customer", F.lit(True))
    coverage = F.when(F.col("_product"), "product").when(F.col("_customer"), "customer").otherwise("none")
    return register.join(products, [CUST, ITEM], "left").join(customers, CUST, "left").select(
        "serial_no", CUST, ITEM, "last_created", "holders", coverage.alias("coverage"))


# Entry points over a folder of tables.

def _t(spark: SparkSession, root: str, *names):
    t = load_tables(spark, root, names)
    return [t[n] for n in names]


def gap_orders_covered_elsewhere_at(spark, root, token=DEFAULT_TOKEN):
    return gap_orders_covered_elsewhere(*_t(spark, root, "service_orders", "product_contracts"), token)


def appliance_coverage_register_at(spark, root, day=dt.date(2024, 12, 31)):
    return appliance_coverage_register(*_t(spark, root, "service_orders", "product_contracts", "customer_contracts"), day)

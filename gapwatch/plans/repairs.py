"""Repairs and contracts over time: repeat visits to an item, and how long ended contracts stay unrenewed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.functions.dates import as_date
from gapwatch.operators.coverage import CUST, DAY, ITEM, coverage_flags
from gapwatch.sources.tables import load_tables

KEY = [CUST, ITEM]


def repair_episodes(orders: DataFrame, product_contracts: DataFrame, days: int = 30) -> DataFrame:
    """Series of an item's orders in which each follows the one before within ``days`` days.

    ``began_covered`` tells whether the item was under contract when the
    episode began, ``later_gap_orders`` how many of its later orders were
    created on days without cover. Episodes are cut on one row per item and day.
    """
    visits = orders.where(F.col(CUST).isNotNull() & F.col(ITEM).isNotNull()).select(*KEY, DAY, "order_id").distinct()
    by_day = Window.partitionBy(*KEY).orderBy(DAY)
    begins = F.coalesce(F.datediff(DAY, F.lag(DAY).over(by_day)) > days, F.lit(True))
    dated = coverage_flags(visits.select(*KEY, DAY).distinct(), product_contracts).withColumn("_first", F.when(begins, F.col(DAY)))
    dated = dated.withColumn("first_created", F.max("_first").over(by_day)).drop("_first")
    later = F.col("is_gap") & (F.col(DAY) > F.col("first_created"))
    per_order = visits.join(dated, [*KEY, DAY]).groupBy(*KEY, "first_created", "order_id").agg(
        F.max(DAY).alias("_last"), F.max(later).alias("_later"),
        F.max(~F.col("is_gap") & (F.col(DAY) == F.col("first_created"))).alias("_covered"))
    return per_order.groupBy(*KEY, "first_created").agg(
        F.max("_last").alias("last_created"), F.count(F.lit(1)).alias("orders"), F.max("_covered").alias("began_covered"),
        F.count_if("_later").alias("later_gap_orders"))


def renewal_survival_curve(product_contracts: DataFrame, orders: DataFrame, day=dt.date(2024, 12, 31)) -> DataFrame:
    """Share of ended contracts still unrenewed after a number of days, for items with and without a repair during the contract.

    A product-limit estimate as of ``day``: contracts not renewed by then count
    as waiting for as long as they could be watched. One row per ``serviced``
    value and wait (``days``) after which a contract was renewed.

    Renewals and repairs are looked up on one row per item and day, so an item
    with very many contracts or orders needs no larger window than others.
    """
    used = product_contracts.select(*KEY, "contract_id", "start_date", "end_date").dropna().where(
        (F.col("start_date") <= F.col("end_date")) & (F.col("start_date") <= as_date(day))).distinct()
    starts = used.select(*KEY, "start_date").distinct().withColumn(
        "_renewal", F.lead("start_date").over(Window.partitionBy(*KEY).orderBy("start_date")))
    ended = used.where(F.col("end_date") < as_date(day))
    repairs = orders.where(F.col(CUST).isNotNull() & F.col(ITEM).isNotNull()).select(*KEY, F.col(DAY).alias("end_date"), F.col(DAY).alias("_repair"))
    marks = ended.select(*KEY, "end_date", F.lit(None).cast("date").alias("_repair")).unionByName(repairs).distinct()
    # Repairs of the last day of a contract are included, as equal days share one frame.
    last = marks.withColumn("_last", F.max("_repair").over(Window.partitionBy(*KEY).orderBy("end_date"))).where("_repair IS NULL").drop("_repair")
    wait = F.when(F.col("_renewal").isNotNull(), F.greatest(F.datediff("_renewal", "end_date") - 1, F.lit(0))).otherwise(
        F.datediff(as_date(day), "end_date") - 1)
    waits = ended.join(starts, [*KEY, "start_date"]).join(last, [*KEY, "end_date"]).groupBy(
        F.coalesce(F.col("_last") >= F.col("start_date"), F.lit(False)).alias("serviced"), wait.alias("days")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("_renewal").alias("renewed"))
    by_wait = Window.partitionBy("serviced")
    at_risk = waits.withColumn("at_risk", F.sum("_n").over(by_wait.orderBy(F.desc("days")))).where("renewed > 0")
    return at_risk.select("serviced", "days", "at_risk", "renewed",
                          F.product(1 - F.col("renewed") / F.col("at_risk")).over(by_wait.orderBy("days")).alias("unrenewed_share"))


# Entry points over a folder of tables.

def repair_episodes_at(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    t = load_tables(spark, root, ("service_orders", "product_contracts"))
    return repair_episodes(t["service_orders"], t["product_contracts"], days)


def renewal_survival_curve_at(spark: SparkSession, root: str, day=dt.date(2024, 12, 31)) -> DataFrame:
    t = load_tables(spark, root, ("service_orders", "product_contracts"))
    return renewal_survival_curve(t["product_contracts"], t["service_orders"], day)

"""Stored daily sets of customers with a coverage gap, and exact distinct counts for any period.

Distinct counts can't be added up over days, so every question about another
period would judge the orders anew. This job keeps who had a gap on which day,
per partner, and answers all periods from that.

The table holds one row per member of a set, in a folder per month. New orders
only add members to the sets of their own days, and a member written twice
still counts once, so a repeated or restarted update changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.functions.dates import month_start
from gapwatch.operators.coverage import CUST, DAY, ITEM, coverage_flags
from gapwatch.operators.partners import call_type_partners
from gapwatch.session import scratch_path
from gapwatch.sources.tables import load_tables

SETS_SCHEMA = "partner_id int, created_date date, customer_id bigint, month date"


def add_gap_customers(orders: DataFrame, product_contracts: DataFrame, partners: DataFrame, root: str) -> None:
    """Add the customers of the gap rows among ``orders`` to the stored sets of their partners and days."""
    known = orders.where(F.col(CUST).isNotNull()).select("call_type", CUST, ITEM, DAY)
    mapping = call_type_partners(known, partners)
    rows = known.join(mapping, "call_type").select("partner_id", CUST, ITEM, DAY).distinct()
    members = coverage_flags(rows, product_contracts).where("is_gap").select("partner_id", DAY, CUST).distinct()
    members.withColumn("month", month_start(DAY)).hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(root)


def read_gap_customers(spark: SparkSession, root: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Members of the sets of a range of days: ``partner_id``, ``created_date``, ``customer_id``; reads the months it touches."""
    sets = spark.read.schema(SETS_SCHEMA).parquet(root)
    months = F.col("month").between(F.lit(first_day.replace(day=1)), F.lit(last_day))
    return sets.where(months & F.col(DAY).between(F.lit(first_day), F.lit(last_day))).drop("month").distinct()


def customers_by_period(sets: DataFrame, partners: DataFrame, starts: list[dt.date], end: dt.date) -> DataFrame:
    """Distinct customers of each partner for every period made of consecutive slices.

    ``starts`` are the first days of the slices, in order; the last slice ends
    on ``end``. Output: ``partner_id``, ``first_slice``, ``last_slice`` (places
    in ``starts``, from 0) and ``customers``, for partners without gaps too.

    A customer counts in a period if their first slice with a gap from the
    period's beginning on lies in it. Knowing the slice before it tells for
    which beginnings it is the first, so one pass over the sets serves all
    periods; what follows works on counts per pair of slices.
    """
    inside = sets.where(F.col(DAY).between(F.lit(starts[0]), F.lit(end)))
    began = F.filter(F.array(*map(F.lit, starts)), lambda day: day <= F.col(DAY))
    slices = inside.select("partner_id", CUST, (F.size(began) - 1).alias("last_slice")).distinct()
    before = F.lag("last_slice", 1, -1).over(Window.partitionBy("partner_id", CUST).orderBy("last_slice"))
    firsts = slices.withColumn("_before", before).groupBy("partner_id", "_before", "last_slice").agg(F.count(F.lit(1)).alias("_n"))
    added = firsts.select("partner_id", F.explode(F.sequence(F.col("_before") + 1, "last_slice")).alias("first_slice"), "last_slice", "_n")
    added = added.groupBy("partner_id", "first_slice", "last_slice").agg(F.sum("_n").alias("_n"))
    last = F.lit(len(starts) - 1)
    periods = partners.select("partner_id", F.explode(F.sequence(F.lit(0), last)).alias("first_slice"))
    periods = periods.select("*", F.explode(F.sequence("first_slice", last)).alias("last_slice"))
    so_far = Window.partitionBy("partner_id", "first_slice").orderBy("last_slice")
    return periods.join(added, ["partner_id", "first_slice", "last_slice"], "left").select(
        "partner_id", "first_slice", "last_slice", F.coalesce(F.sum("_n").over(so_far), F.lit(0)).alias("customers"))


def customers_by_months(sets: DataFrame, partners: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Distinct gap customers per partner for every period of whole months: ``from_month``, ``to_month``, ``customers``."""
    count = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month + 2
    months = [dt.date(first_month.year + m // 12, m % 12 + 1, 1) for m in range(first_month.month - 1, first_month.month - 1 + count)]
    *starts, after = months
    counts = customers_by_period(sets, partners, starts, after - dt.timedelta(days=1))
    return counts.select("partner_id", F.add_months(F.lit(starts[0]), F.col("first_slice")).alias("from_month"),
                         F.add_months(F.lit(starts[0]), F.col("last_slice")).alias("to_month"), "customers")


def gap_customers_any_period_at(spark: SparkSession, root: str, first_month=dt.date(2023, 1, 1), last_month=dt.date(2024, 12, 1)) -> DataFrame:
    """Store the sets of a folder's orders and count customers for all periods between two months."""
    t = load_tables(spark, root, ("service_orders", "product_contracts", "partners"))
    path = scratch_path(spark, "gap-customers")
    add_gap_customers(t["service_orders"], t["product_contracts"], t["partners"], path)
    end = (last_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return customers_by_months(read_gap_customers(spark, path, first_month, end), t["partners"], first_month, last_month)

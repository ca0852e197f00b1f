"""Stored reports that follow product contracts arriving late.

The daily report judges a day by the contracts known then. This job keeps the
reports of all days as one Parquet dataset, a folder ``report_date=<day>`` each,
and corrects them when contracts arrive for days already reported. Only orders
whose customer, item and day a late contract touches are judged again, and only
days whose rows change are written.

Corrected days are swapped in one by one. A run that stops on the way is
repeated with the same contracts: days already corrected give no more changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.dates import in_force
from gapwatch.functions.text import contains_ci
from gapwatch.operators.coverage import CUST, DAY, ITEM, attach_coverage, distinct_order_rows
from gapwatch.schema import DEFAULT_TOKEN, REPORT_COLUMNS, REPORT_SCHEMA
from gapwatch.sinks import files

KEY = [CUST, ITEM, DAY]


def _write(rows: DataFrame, path: str) -> None:
    rows.withColumn("report_date", F.col(DAY)).hint("rebalance", "report_date").write.partitionBy("report_date").parquet(path)


def store_reports(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame, root: str,
                  token: str = DEFAULT_TOKEN) -> None:
    """Store the report of every created day of ``orders`` at the new path ``root``; days without rows get no folder."""
    mentioned = orders.where(contains_ci("call_type", token))
    rows = attach_coverage(distinct_order_rows(mentioned), product_contracts, customer_contracts, keys_from=mentioned)
    _write(rows.select(*REPORT_COLUMNS), root)


def read_stored_reports(spark: SparkSession, root: str, days: list | None = None) -> DataFrame:
    """The stored rows of all days, or of the given ones."""
    stored = spark.read.schema(f"{REPORT_SCHEMA}, report_date date").parquet(root)
    return (stored if days is None else stored.where(F.col("report_date").isin(days))).select(*REPORT_COLUMNS)


def correct_reports(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame, late: DataFrame,
                    root: str, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Correct the reports under ``root`` for the product contracts ``late`` and return the changes.

    ``product_contracts`` holds all contracts that have arrived so far, the late
    ones included. The changes are report rows with ``change`` in front:
    withdrawn, or added (a contract without id replaces an order's row by one
    with its dates, and brings back covered orders). They are kept under
    ``<root>/_corrections``, replaced days under ``<root>/_replaced``. Portions
    may come in any order or again: the stored reports end up the same.
    """
    spark, root, tag = orders.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    mentioned = orders.where(contains_ci("call_type", token))
    touched = late.select(F.col(CUST).alias("_cust"), F.col(ITEM).alias("_item"), "start_date", "end_date").distinct()
    keys = mentioned.select(*KEY).distinct().join(
        touched, (F.col(CUST) == F.col("_cust")) & (F.col(ITEM) == F.col("_item")) & in_force(F.col(DAY), "start_date", "end_date"), "left_semi")
    keys.write.parquet(f"{root}/_corrections/{tag}/keys")
    keys = spark.read.schema(keys.schema).parquet(f"{root}/_corrections/{tag}/keys")

    rows = distinct_order_rows(mentioned.join(keys, KEY, "left_semi"))
    # Contracts of other items can't cover these orders.
    touched = spark.read.schema(keys.schema).parquet(f"{root}/_corrections/{tag}/keys").select(CUST, ITEM).distinct()
    items = product_contracts.join(touched, [CUST, ITEM], "left_semi")
    new = attach_coverage(rows, items, customer_contracts, keys_from=keys).select(*REPORT_COLUMNS)
    # One value per day with a late contract: bounded by the calendar.
    days = [r[0] for r in keys.select(DAY).distinct().collect()]
    old = read_stored_reports(spark, root, days).join(keys, KEY, "left_semi").select(*REPORT_COLUMNS)
    changes = old.subtract(new).select(F.lit("withdrawn").alias("change"), "*").unionByName(
        new.subtract(old).select(F.lit("added").alias("change"), "*"))
    changes.write.parquet(f"{root}/_corrections/{tag}/changes")
    changes = spark.read.schema(changes.schema).parquet(f"{root}/_corrections/{tag}/changes")

    days = [r[0] for r in changes.select(DAY).distinct().collect()]
    if days:
        kept = read_stored_reports(spark, root, days).subtract(changes.where("change = 'withdrawn'").select(*REPORT_COLUMNS))
        staging = f"{root}/_staging/{tag}"
        _write(kept.unionByName(changes.where("change = 'added'").select(*REPORT_COLUMNS)), staging)
        written = set(files.list_dirs(spark, staging))
        for name in sorted(f"report_date={day.isoformat()}" for day in days):
            if name in written:
                files.swap_in(spark, f"{staging}/{name}", f"{root}/{name}", f"{root}/_replaced/{tag}/{name}")
            elif files.exists(spark, f"{root}/{name}"):  # no row is left that day
                files.rename(spark, f"{root}/{name}", f"{root}/_replaced/{tag}/{name}")
    return changes

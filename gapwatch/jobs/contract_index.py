"""Product contracts stored for questions about days: by nested ranges of days, or in buckets by customer and item.

A plain contract table tells nothing about where a day's contracts lie, so each
question about one day reads all of it. The day index files every contract
under a range of days as long as the contract or longer (32 days, 64, 128 and
so on) in which it starts. A contract filed under a range ends in that range or
the next one, so a day's contracts lie in two folders of each length.

The buckets serve reports over long periods, which need most contracts: tables
stored by the keys of the report's joins are joined where they lie.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.dates import as_date
from gapwatch.operators.coverage import contracts_in_force_between
from gapwatch.plans.report import coverage_gap_report_for_days
from gapwatch.schema import DEFAULT_TOKEN
from gapwatch.session import scratch_path
from gapwatch.sinks import files
from gapwatch.sources.tables import load_tables

SHORTEST_RANGE = 32
INDEX_SCHEMA = "customer_id bigint, item_suffix int, contract_id bigint, start_date date, end_date date, delivery string, days int, place int"


def index_contracts(contracts: DataFrame, root: str, delivery: str) -> bool:
    """File one delivery of product contracts in the day index at ``root``; returns whether it was new.

    A delivery is one folder that appears when it is complete, so one that was
    stopped can be sent again, and one sent twice counts once. Repeated rows
    inside a delivery stay. Contracts that are in force on no day (a bound is
    missing, or the end lies before the start) are left out.
    """
    spark, root = contracts.sparkSession, root.rstrip("/")
    target = f"{root}/delivery={delivery}"
    if files.exists(spark, target):
        return False
    length = F.datediff("end_date", "start_date") + 1
    steps = F.greatest(F.ceil(F.log2(length / SHORTEST_RANGE)), F.lit(0))
    filed = contracts.where("start_date <= end_date").withColumn("days", (SHORTEST_RANGE * F.pow(F.lit(2), steps)).cast("int"))
    filed = filed.withColumn("place", F.floor(F.unix_date("start_date") / F.col("days")).cast("int"))
    staged = f"{root}/_staged/{uuid.uuid4().hex}"
    filed.hint("rebalance", "days", "place").write.partitionBy("days", "place").parquet(staged)
    files.rename(spark, staged, target)
    return True


def contracts_between(spark: SparkSession, root: str, first_day, last_day) -> DataFrame:
    """Product contracts of the day index in force on any day from ``first_day`` to ``last_day``; reads the ranges that can hold them."""
    first, last = as_date(first_day), as_date(last_day)
    days, place = F.col("days").cast("long"), F.col("place")
    near = (place * days <= F.unix_date(last)) & ((place + 2) * days > F.unix_date(first))
    index = spark.read.schema(INDEX_SCHEMA).parquet(root).where(near)
    return contracts_in_force_between(index, first, last).drop("delivery", "days", "place")


def store_in_buckets(contracts: DataFrame, table: str, keys: list[str], path: str, buckets: int | None = None) -> DataFrame:
    """Store contracts as the new catalog table ``table`` at ``path``, in buckets by ``keys``, and return it.

    Product contracts belong in buckets by customer and item, agreements in
    buckets by customer. The number of buckets is the session's number of
    shuffle partitions unless given; joins with fewer or more partitions follow
    it. All rows of a key share a bucket, so the largest key sets how small
    buckets can get.
    """
    spark = contracts.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    contracts.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
    return spark.table(table)


def contract_day_index_at(spark: SparkSession, root: str, day=dt.date(2024, 3, 1)) -> DataFrame:
    """File a folder's product contracts in a new day index and look up those in force on ``day``."""
    path = scratch_path(spark, "contract-days")
    index_contracts(load_tables(spark, root, ("product_contracts",))["product_contracts"], path, "all")
    return contracts_between(spark, path, day, day)


def colocated_gap_report_at(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN, first_day=dt.date(2023, 1, 1),
                            last_day=dt.date(2024, 12, 31)) -> DataFrame:
    """The report rows of every day of a period, from contracts stored in buckets."""
    t = load_tables(spark, root, ("service_orders", "product_contracts", "customer_contracts"))
    tag = uuid.uuid4().hex
    products, agreements = (
        store_in_buckets(t[name], f"{name}_{tag}", keys, scratch_path(spark, name))
        for name, keys in (("product_contracts", ["customer_id", "item_suffix"]), ("customer_contracts", ["customer_id"])))
    return coverage_gap_report_for_days(t["service_orders"], products, agreements, token, first_day, last_day)

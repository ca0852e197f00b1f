"""Alerts for orders that no contract covers, while orders and contracts both arrive as streams.

One query reads both streams. Each micro-batch is added to two tables, and the
orders it concerns (new ones, and stored ones that a new contract touches) are
judged from these tables. Judgements are appended with their batch number; the
latest one of an order row counts. Everything a judgement needs is the earliest
arrival among an order's contracts, so repeated deliveries, input out of order
and a batch that runs again after a stop change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.dates import in_force
from gapwatch.operators.coverage import CUST, DAY, ITEM
from gapwatch.sinks import files

KEY = [CUST, ITEM, DAY]
ORDER_SCHEMA = "order_id bigint, item_suffix int, customer_id bigint, created_date date, status_code string, loaded_at timestamp"
CONTRACT_SCHEMA = "customer_id bigint, item_suffix int, contract_id bigint, start_date date, end_date date, arrived_at timestamp"
JUDGED_SCHEMA = f"{ORDER_SCHEMA}, first_contract timestamp, first_without_id timestamp, batch bigint"


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


ORDER, CONTRACT = _columns(ORDER_SCHEMA), _columns(CONTRACT_SCHEMA)


def _matches(orders: DataFrame, contracts: DataFrame, how: str) -> DataFrame:
    """Order rows or key-days with the contracts in force on their created day."""
    theirs = contracts.select(*(F.col(c).alias(f"_{c}") for c in CONTRACT))
    return orders.join(theirs, (F.col(CUST) == F.col(f"_{CUST}")) & (F.col(ITEM) == F.col(f"_{ITEM}"))
                       & in_force(F.col(DAY), "_start_date", "_end_date"), how)


def start_alert_stream(orders_stream: DataFrame, contracts_stream: DataFrame, root: str, checkpoint_path: str, trigger: dict | None = None):
    """Start the query that keeps the alerts under ``root`` up to date.

    ``contracts_stream`` has the product contracts with ``arrived_at``, the time
    each became known. Returns the ``StreamingQuery``.
    """
    root = root.rstrip("/")
    both = orders_stream.select(F.struct(*ORDER).alias("o"), F.lit(None).cast(f"struct<{CONTRACT_SCHEMA.replace(' ', ':').replace(',:', ',')}>").alias("c")).unionByName(
        contracts_stream.select(F.lit(None).cast(f"struct<{ORDER_SCHEMA.replace(' ', ':').replace(',:', ',')}>").alias("o"), F.struct(*CONTRACT).alias("c")))

    def step(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            orders, contracts = batch.where("o IS NOT NULL").select("o.*").distinct(), batch.where("c IS NOT NULL").select("c.*").distinct()
            known = spark.read.schema(ORDER_SCHEMA).parquet(f"{root}/orders") if files.exists(spark, f"{root}/orders") else orders.limit(0)
            concerned = orders.unionByName(_matches(known, contracts, "left_semi")).distinct()
            contracts.write.mode("append").parquet(f"{root}/contracts")
            arrived = spark.read.schema(CONTRACT_SCHEMA).parquet(f"{root}/contracts")
            first = _matches(concerned.select(*KEY).distinct(), arrived, "inner").groupBy(*KEY).agg(
                F.min("_arrived_at").alias("first_contract"), F.min(F.when(F.col("_contract_id").isNull(), F.col("_arrived_at"))).alias("first_without_id"))
            concerned.join(first, KEY, "left").select(*ORDER, "first_contract", "first_without_id", F.lit(number).cast("bigint").alias("batch")) \
                .write.mode("append").parquet(f"{root}/judged")
            # Written last: a batch that stops before this line finds its orders new again.
            orders.write.mode("append").parquet(f"{root}/orders")
        finally:
            batch.unpersist()

    return both.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_path).trigger(**(trigger or {"availableNow": True})).start()


def read_alerts(spark: SparkSession, root: str, wait: dt.timedelta = dt.timedelta(days=7), now: dt.datetime | None = None) -> DataFrame:
    """Alerts due by ``now`` (all by default): order rows that no contract covered ``wait`` after they were loaded.

    An order is covered once a contract in force on its created day has arrived,
    and none without id has. ``resolved_at`` is the first later arrival that
    covered it, NULL if none did.
    """
    judged = spark.read.schema(JUDGED_SCHEMA).parquet(f"{root.rstrip('/')}/judged")
    latest = judged.groupBy(*ORDER).agg(F.max(F.struct("batch", "first_contract", "first_without_id")).alias("last"))
    first, without_id = F.col("last.first_contract"), F.col("last.first_without_id")
    raised: Column = F.col("loaded_at") + F.lit(wait)
    late = F.coalesce(first > raised, F.lit(True))
    alerts = latest.withColumn("raised_at", raised).where(late | F.coalesce(without_id <= raised, F.lit(False)))
    resolved = F.when(late & (without_id.isNull() | (without_id > first)), first)
    due = alerts if now is None else alerts.where(F.col("raised_at") <= F.lit(now))
    return due.select(*ORDER, "raised_at", resolved.alias("resolved_at"))

"""Incremental landing of raw service-order rows into a table partitioned by created day.

Each run takes the source rows loaded after the previous run's high mark, up
to the newest load time present, so rows with equal load times are never
split between runs. A run first records its range in an intent file, then
appends its rows under ``created_date=<day>/landing_run=<n>/landing_attempt=<id>``,
then its validation counts, and finally a commit file naming the attempt. A
run stopped midway is redone with the same recorded range as a new attempt,
so every row lands once; readers only see committed attempts, and nothing
already written is deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.schema import RAW_ORDER_COLUMNS
from gapwatch.sinks import files

RAW_ORDER_SCHEMA = (
    "customer_id bigint, item_suffix int, order_agreement_suffix int, service_unit string, order_id bigint, "
    "plan_code string, plan_purchase_date date, plan_start_date date, plan_expiry_date date, "
    "origin_party_id string, combined_party_id string, merchandise_code string, call_type string, "
    "origin_code string, created_date date, created_unit string, created_by string, status_code string, "
    "status_date date, provider_code string, item_model_no string, item_serial_no string, brand string, "
    "scheduled_date date, loaded_at timestamp, remarks string"
)


LANDED_SCHEMA = RAW_ORDER_SCHEMA + ", landing_run int, landing_attempt string"


def _log(table: str, kind: str, run: int) -> str:
    return f"{table.rstrip('/')}/_landing/{kind}/{run:010d}.json"


def _runs(spark: SparkSession, table: str, kind: str) -> dict[int, dict]:
    out = {}
    for name in files.list_files(spark, f"{table.rstrip('/')}/_landing/{kind}"):
        if name.endswith(".json"):
            run = int(name[:-5])
            out[run] = json.loads(files.read_text(spark, _log(table, kind, run)))
    return out


def _instant(micros: int) -> Column:
    """A load-time bound as a literal, which Parquet scans can use to skip data."""
    return F.timestamp_micros(F.lit(micros))


def land_increment(source: DataFrame, table: str) -> dict | None:
    """Land the next increment of ``source`` into ``table``; returns the run record or None when caught up."""
    spark = source.sparkSession
    intents, commits = _runs(spark, table, "intent"), _runs(spark, table, "commit")
    pending = sorted(set(intents) - set(commits))
    if pending:
        run = pending[0]
        record = intents[run]
    else:
        run = max(commits, default=0) + 1
        low = commits[max(commits)]["high"] if commits else None
        newer = source if low is None else source.where(F.col("loaded_at") > _instant(low))
        high = newer.select(F.unix_micros(F.max("loaded_at"))).first()[0]
        if high is None:
            return None
        record = {"run": run, "low": low, "high": int(high)}
        files.write_text(spark, _log(table, "intent", run), json.dumps(record))
    attempt = uuid.uuid4().hex
    rows = source.where(F.col("loaded_at") <= _instant(record["high"]))
    if record["low"] is not None:
        rows = rows.where(F.col("loaded_at") > _instant(record["low"]))
    # Rebalance by day: adaptive execution splits a heavy day over several
    # tasks and packs light days together, so each day gets few, large files.
    rows = rows.select(*RAW_ORDER_COLUMNS).withColumn("landing_run", F.lit(run)) \
        .withColumn("landing_attempt", F.lit(attempt)).hint("rebalance", "created_date")
    rows.write.mode("append").partitionBy("created_date", "landing_run", "landing_attempt").parquet(table)
    landed = spark.read.schema(LANDED_SCHEMA).parquet(table) \
        .where((F.col("landing_run") == run) & (F.col("landing_attempt") == attempt))
    validation_counts(landed).withColumn("landing_run", F.lit(run)).write \
        .parquet(f"{table.rstrip('/')}/_landing/validation/run={run}/attempt={attempt}")
    committed = dict(record, attempt=attempt)
    files.write_text(spark, _log(table, "commit", run), json.dumps(committed))
    return committed


def land_all(source: DataFrame, table: str) -> int:
    """Run :func:`land_increment` until caught up; returns the number of runs."""
    runs = 0
    while land_increment(source, table) is not None:
        runs += 1
    return runs


def validation_counts(rows: DataFrame) -> DataFrame:
    """Per created day: rows, and rows with a NULL customer, item or call type."""
    return rows.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("null_customer"),
        F.count(F.when(F.col("item_suffix").isNull(), 1)).alias("null_item"),
        F.count(F.when(F.col("call_type").isNull(), 1)).alias("null_call_type"),
    )


def _committed_attempts(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    return sorted((run, rec["attempt"]) for run, rec in _runs(spark, table, "commit").items())


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed rows of committed attempts, in the source's 26 columns."""
    committed = _committed_attempts(spark, table)
    if not committed:
        return spark.createDataFrame([], RAW_ORDER_SCHEMA)
    df = spark.read.schema(LANDED_SCHEMA).parquet(table)
    # Attempt ids are unique, so they alone name the committed partitions.
    return df.where(F.col("landing_attempt").isin([a for _, a in committed])).select(*RAW_ORDER_COLUMNS)


def read_validation(spark: SparkSession, table: str) -> DataFrame:
    """Validation counts per created day, summed over committed attempts."""
    committed = _committed_attempts(spark, table)
    paths = [f"{table.rstrip('/')}/_landing/validation/run={r}/attempt={a}" for r, a in committed]
    df = spark.read.parquet(*paths)
    return df.groupBy("created_date").agg(
        *[F.sum(c).alias(c) for c in ("rows", "null_customer", "null_item", "null_call_type")])


def service_order_landing_at(spark: SparkSession, root: str) -> DataFrame:
    """Land the folder's service orders into a new table under the shared folder and return it."""
    from gapwatch.session import scratch_path
    from gapwatch.sources.tables import read_table

    table = scratch_path(spark, "service_order_landing")
    land_all(read_table(spark, f"{root.rstrip('/')}/service_orders.parquet"), table)
    return read_landed(spark, table)

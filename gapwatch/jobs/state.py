"""Stored tables kept up to date by small recurring jobs.

* The order-line state: the latest delivery of every order line. Each update
  merges newer deliveries into the stored state and writes the result as a
  new version folder ``<root>/v=<n>``; a version counts once its commit file
  exists. Nothing is rewritten in place, so a stopped update leaves the
  previous version current.
* The quarantine: order rows whose coverage cannot be judged, appended with
  their reason codes, one partition per batch; the source rows stay where
  they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.operators.rows import line_states, merge_line_states
from gapwatch.operators.validation import flag_order_rows
from gapwatch.sinks import files


def current_state_version(spark: SparkSession, root: str) -> int | None:
    """Number of the latest committed state version, or None when there is none."""
    done = [int(n[2:-5]) for n in files.list_files(spark, f"{root.rstrip('/')}/_commits")
            if n.startswith("v=") and n.endswith(".done")]
    return max(done) if done else None


def read_line_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The current line state, or None before the first update."""
    version = current_state_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/v={version}")


def update_line_state(increment: DataFrame, root: str) -> int:
    """Merge ``increment`` (newly delivered order rows) into the stored state; returns the new version.

    The merge keeps, per order line, the latest delivery (later load, then
    later status date, then greater status code) and adds up delivery counts,
    so applying the table in increments ends with the same state as one run.
    Increments follow each other in load time: the commit notes the latest load
    time applied, and rows up to it are skipped, so a repeated call adds nothing.
    """
    spark = increment.sparkSession
    root = root.rstrip("/")
    version = current_state_version(spark, root)
    state = read_line_state(spark, root)
    mark = None if version is None else files.read_text(spark, f"{root}/_commits/v={version}.done")
    if mark:
        increment = increment.where(F.col("loaded_at") > F.timestamp_micros(F.lit(int(mark))))
    latest = increment.select(F.unix_micros(F.max("loaded_at"))).first()[0]
    if latest is None and version is not None:
        return version
    merged = line_states(increment) if state is None else merge_line_states(state, increment)
    new = 1 if version is None else version + 1
    path = f"{root}/v={new}"
    if files.exists(spark, path):
        # A stopped update left this folder uncommitted; write beside it instead.
        path = f"{root}/v={new}-{uuid.uuid4().hex}"
    merged.write.parquet(path)
    if path != f"{root}/v={new}":
        files.rename(spark, f"{root}/v={new}", f"{root}/_abandoned/v={new}-{uuid.uuid4().hex}")
        files.rename(spark, path, f"{root}/v={new}")
    files.write_text(spark, f"{root}/_commits/v={new}.done", str(latest or ""))
    return new


def quarantine_order_rows(orders: DataFrame, table: str) -> str:
    """Append the order rows that fail a validation check, with reason codes, to ``table``.

    Rows are flagged, not removed: the source table is only read. Each call
    appends one batch as its own partition ``quarantine_batch=<id>``.
    """
    batch = uuid.uuid4().hex
    flagged = flag_order_rows(orders).withColumn("quarantine_batch", F.lit(batch))
    flagged.write.mode("append").partitionBy("quarantine_batch").parquet(table)
    return batch

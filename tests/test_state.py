"""Stored line state and quarantine table."""

from __future__ import annotations

import os

from table_cases import rows_of, table_root
from pyspark.sql import functions as F

from gapwatch.jobs import state
from gapwatch.operators.rows import line_states
from gapwatch.sources.tables import read_table


def test_stored_state_updates_match_one_run(spark, scratch):
    so = read_table(spark, f"{table_root('sf0.01')}/service_orders.parquet")
    root = os.path.join(scratch, "state")
    cuts = ["2023-06-01", "2024-01-01", "2024-06-01", "2100-01-01"]
    lo = "1900-01-01"
    for hi in cuts:
        state.update_line_state(so.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi)), root)
        lo = hi
    assert state.current_state_version(spark, root) == 4
    assert rows_of(state.read_line_state(spark, root)) == rows_of(line_states(so))


def test_quarantine_keeps_source_and_appends(spark, scratch):
    so = read_table(spark, f"{table_root('sf0.001')}/service_orders.parquet")
    table = os.path.join(scratch, "quarantine")
    first = state.quarantine_order_rows(so, table)
    second = state.quarantine_order_rows(so, table)
    q = spark.read.parquet(table)
    assert q.where(F.col("quarantine_batch") == first).count() == q.where(F.col("quarantine_batch") == second).count()
    assert q.where(F.col("quarantine_batch") == first).count() > 0
    assert so.count() == read_table(spark, f"{table_root('sf0.001')}/service_orders.parquet").count()

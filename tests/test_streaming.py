"""Streaming jobs on a small file stream built by the test; restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os

from table_cases import rows_of
from edge_tables import CC_SCHEMA, ORDER_SCHEMA, PC_SCHEMA, YEAR, order

from gapwatch.jobs.landing import RAW_ORDER_SCHEMA
from gapwatch.operators.coverage import distinct_order_rows
from gapwatch.operators.coverage import attach_coverage
from gapwatch.streaming import gaps

D = dt.date


def _batches():
    # Made-up arrivals: three deliveries in load-time order, with a re-delivery and a late row.
    first = [order(1, loaded_at=dt.datetime(2024, 3, 1, 9)), order(2, loaded_at=dt.datetime(2024, 3, 1, 10))]
    second = [order(1, loaded_at=dt.datetime(2024, 3, 1, 9)),                      # identical re-delivery
              order(3, created=D(2024, 3, 2), loaded_at=dt.datetime(2024, 3, 2, 8))]
    third = [order(4, created=D(2024, 3, 1), loaded_at=dt.datetime(2024, 3, 9)),    # past a 2-day allowance
             order(5, created=D(2024, 3, 5), loaded_at=dt.datetime(2024, 3, 9))]
    return [first, second, third]


def _contracts(spark):
    pcs = spark.createDataFrame([(2, 1, 102, *YEAR)], PC_SCHEMA)   # order 2 is covered
    ccs = spark.createDataFrame([(3, 7, *YEAR)], CC_SCHEMA)
    return pcs, ccs


def _write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    src = os.path.join(folder, f"b{i}")
    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, name), os.path.join(folder, "in", f"{i:03d}-{name}"))


def test_coverage_gap_stream_restart(spark, scratch):
    pcs, ccs = _contracts(spark)
    os.makedirs(os.path.join(scratch, "in"))
    sink, ckpt = os.path.join(scratch, "rows"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(RAW_ORDER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(scratch, "in"))
    batches = _batches()
    _write_batch(spark, scratch, 0, batches[0])
    gaps.start_coverage_gap_stream(stream, pcs, ccs, sink, ckpt, token="acme").awaitTermination()
    assert sorted(r.order_id for r in gaps.read_gap_stream_output(spark, sink).collect()) == [1]
    # Restart from the same checkpoint with more arrivals.
    for i in (1, 2):
        _write_batch(spark, scratch, i, batches[i])
    gaps.start_coverage_gap_stream(stream, pcs, ccs, sink, ckpt, token="acme").awaitTermination()
    out = gaps.read_gap_stream_output(spark, sink)
    everything = spark.createDataFrame([r for b in batches for r in b], ORDER_SCHEMA)
    expected = attach_coverage(distinct_order_rows(everything), pcs, ccs).select(*out.columns)
    assert rows_of(out) == rows_of(expected)
    assert sorted(r.order_id for r in out.collect()) == [1, 3, 4, 5]


def test_daily_counts_stream(spark, scratch):
    pcs, ccs = _contracts(spark)
    os.makedirs(os.path.join(scratch, "in"))
    for i, b in enumerate(_batches()):
        _write_batch(spark, scratch, i, b)
    stream = spark.readStream.schema(RAW_ORDER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(scratch, "in"))
    out = os.path.join(scratch, "daily")
    for query in gaps.start_daily_gap_count_stream(stream, pcs, ccs, out, os.path.join(scratch, "ckpt"),
                                                   token="acme", allowance_days=2):
        query.awaitTermination()
    daily = rows_of(gaps.read_daily_gap_counts(spark, out))
    # 03-01: orders 1 and 2 counted (4 came too late), 1 is a gap; 03-02: order 3, a gap with an agreement.
    # Order 5 (created 03-05) loaded on 03-09, after its allowance ended on 03-08 00:00: set aside.
    assert daily == [(D(2024, 3, 1), 2, 1, 0), (D(2024, 3, 2), 1, 1, 1)]
    late = sorted(r.order_id for r in gaps.read_too_late(spark, out).collect())
    assert late == [4, 5]


def _seen_in_memory(monkeypatch, name):
    """Notes, for each micro-batch that is judged, whether its rows are kept in memory."""
    judge, kept = getattr(gaps, name), []

    def noted(rows, *args, **kwargs):
        kept.append(rows.storageLevel.useMemory)
        return judge(rows, *args, **kwargs)

    monkeypatch.setattr(gaps, name, noted)
    return kept


def test_reported_rows_are_judged_from_memory(spark, scratch, monkeypatch):
    kept = _seen_in_memory(monkeypatch, "attach_coverage")
    os.makedirs(os.path.join(scratch, "in"))
    sink, ckpt = os.path.join(scratch, "rows"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(RAW_ORDER_SCHEMA).parquet(os.path.join(scratch, "in"))
    for i, b in enumerate(_batches()[:2]):
        _write_batch(spark, scratch, i, b)
        gaps.start_coverage_gap_stream(stream, *_contracts(spark), sink, ckpt, token="acme").awaitTermination()
    assert kept == [True, True]
    assert sorted(r.order_id for r in gaps.read_gap_stream_output(spark, sink).collect()) == [1, 3]


def test_counted_rows_are_judged_from_memory(spark, scratch, monkeypatch):
    kept = _seen_in_memory(monkeypatch, "coverage_flags")
    os.makedirs(os.path.join(scratch, "in"))
    out = os.path.join(scratch, "daily")
    stream = spark.readStream.schema(RAW_ORDER_SCHEMA).parquet(os.path.join(scratch, "in"))
    # The last delivery ends both days; then one row comes again and one comes for the first time.
    again = [order(1, loaded_at=dt.datetime(2024, 3, 1, 9)), order(6, loaded_at=dt.datetime(2024, 3, 1, 11))]
    for i, b in enumerate([*_batches(), again]):
        _write_batch(spark, scratch, i, b)
        for query in gaps.start_daily_gap_count_stream(stream, *_contracts(spark), out, os.path.join(scratch, "ckpt"), token="acme"):
            query.awaitTermination()
    assert kept[:2] == [True, True]
    assert rows_of(gaps.read_daily_gap_counts(spark, out)) == [(D(2024, 3, 1), 2, 1, 0), (D(2024, 3, 2), 1, 1, 1)]
    assert [r.order_id for r in gaps.read_after_emission(spark, out).collect()] == [6]

"""Continuous coverage-gap reporting and per-day gap counts over an order stream.

Both jobs read service-order rows as a stream and judge each micro-batch
against the contract tables as they are (a stream-static pattern, inside
``foreachBatch`` because the coverage test uses window functions). Their
de-duplication state is the output table itself, partitioned by created
day: a replayed micro-batch finds its own rows already written and adds
nothing, so a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.dates import utc_instant_before
from gapwatch.functions.text import contains_ci
from gapwatch.operators.coverage import attach_coverage, coverage_flags, project_orders
from gapwatch.operators.joins import prefixed
from gapwatch.schema import DEFAULT_TOKEN, ORDER_COLUMNS, ORDER_RENAMES, REPORT_COLUMNS, REPORT_SCHEMA
from gapwatch.sinks import files


ORDER_SCHEMA = REPORT_SCHEMA.split(", product_contract_id")[0]
FLAGGED_SCHEMA = ORDER_SCHEMA + ", is_gap boolean, has_agreement boolean"
DAILY_SCHEMA = "created_date date, partner_rows bigint, gap_rows bigint, customer_rows bigint"


def _stored(spark: SparkSession, path: str, days: list, schema: str) -> DataFrame | None:
    """Rows of a month-partitioned output table for the given days (None when it does not exist).

    The schema is given, because a folder may hold no data file yet.

    The month filter prunes partitions; the day filter uses Parquet statistics.
    """
    if not files.exists(spark, path):
        return None
    months = sorted({d.replace(day=1) for d in days})
    return spark.read.schema(f"{schema}, created_month date").parquet(path).where(F.col("created_month").isin(months) & F.col("created_date").isin(days))


def _without(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``rows`` whose 24 order columns equal none of the stored rows' (NULLs are equal)."""
    if stored is None:
        return rows
    theirs = prefixed(stored, "_s_", ORDER_COLUMNS)
    return rows.join(theirs, reduce(lambda a, b: a & b, [rows[c].eqNullSafe(theirs[f"_s_{c}"]) for c in ORDER_COLUMNS]), "left_anti")


def _by_month(df: DataFrame) -> DataFrame:
    """Add the partition column of the output tables and rebalance by it."""
    return df.withColumn("created_month", F.trunc("created_date", "month")).hint("rebalance", "created_month")


def _final_day(latest_load: int, allowance_days: int) -> dt.date:
    """The last created day whose allowance has passed at a load time in epoch microseconds."""
    day = dt.datetime.fromtimestamp(latest_load // 1_000_000, dt.timezone.utc).date()
    return day - dt.timedelta(days=1 + allowance_days)


def _batch_days(rows: DataFrame) -> list:
    # One value per created day present in the micro-batch: bounded by the calendar.
    return [r[0] for r in rows.select("created_date").distinct().collect()]


def start_coverage_gap_stream(orders_stream: DataFrame, product_contracts: DataFrame,
                              customer_contracts: DataFrame, sink_path: str, checkpoint_path: str,
                              token: str = DEFAULT_TOKEN, trigger: dict | None = None):
    """Start a query appending coverage-gap report rows as partner order rows arrive.

    Every partner row is judged on its own created day; a row identical to
    one already emitted, including a later re-delivery, is not emitted again;
    late rows are never dropped. The sink is an append-only Parquet table
    partitioned by created month; returns the ``StreamingQuery``.
    """
    # A micro-batch is decoded with every column of its stream: only those of the report are kept.
    partner = project_orders(orders_stream.where(contains_ci("call_type", token)))

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.distinct().persist()
        try:
            if rows.isEmpty():
                return
            days = _batch_days(rows)
            emitted = _stored(spark, sink_path, days, REPORT_SCHEMA)
            # A micro-batch is small next to the contract tables: count its key-days
            # and, below the limit, stream the contracts past a broadcast of them.
            # Judging reads the rows several times, so emitted ones are taken out after it, once.
            report = attach_coverage(rows, product_contracts, customer_contracts, small=None).select(*REPORT_COLUMNS)
            _by_month(_without(report, emitted)).write.mode("append").partitionBy("created_month").parquet(sink_path)
        finally:
            rows.unpersist()

    writer = partner.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_gap_stream_output(spark: SparkSession, sink_path: str) -> DataFrame:
    """The rows emitted so far, in report column order."""
    return spark.read.schema(REPORT_SCHEMA).parquet(sink_path).select(*REPORT_COLUMNS)


def start_daily_gap_count_stream(orders_stream: DataFrame, product_contracts: DataFrame,
                                 customer_contracts: DataFrame, out_root: str, checkpoint_path: str,
                                 token: str = DEFAULT_TOKEN, allowance_days: int = 2,
                                 trigger: dict | None = None):
    """Start the queries producing per-day partner and gap counts, final once a day's allowance passes.

    A partner row counts for its created day D only when loaded before
    D + 1 + ``allowance_days`` days, 00:00 UTC. Later rows go to the side
    output ``<out_root>/too_late``, written by a second query through Spark's
    exactly-once file sink. Rows loaded in time that arrive after their day was
    emitted go to ``<out_root>/after_emission``. Counted rows are kept once per distinct 24-column
    value, with their coverage flags, in ``<out_root>/counted``. A day is
    emitted to ``<out_root>/daily`` once, when the latest load time seen
    passes its allowance. Returns the (counting, side output) queries.
    """
    root = out_root.rstrip("/")
    counted_path, late_path, daily_path = f"{root}/counted", f"{root}/too_late", f"{root}/daily"
    marks_path, missed_path = f"{root}/_load_marks", f"{root}/after_emission"
    on_time = utc_instant_before("loaded_at", "created_date", days=1 + allowance_days)
    partner = orders_stream.where(contains_ci("call_type", token))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(contains_ci("call_type", token) & on_time).select(*ORDER_COLUMNS).distinct().persist()
        days = []
        try:
            if not rows.isEmpty():
                days = _batch_days(rows)
                fresh = rows
                if files.exists(spark, daily_path):
                    # A day is emitted once. Rows that were loaded in time but reach the
                    # stream after that are set aside instead of being lost.
                    done = [r[0] for r in spark.read.schema(DAILY_SCHEMA).parquet(daily_path)
                            .where(F.col("created_date").isin(days)).select("created_date").collect()]
                    if done:
                        missed = rows.where(F.col("created_date").isin(done))
                        for path, schema in ((counted_path, FLAGGED_SCHEMA), (missed_path, ORDER_SCHEMA)):
                            missed = _without(missed, _stored(spark, path, done, schema))
                        _by_month(missed).write.mode("append").partitionBy("created_month").parquet(missed_path)
                        fresh = rows.where(~F.col("created_date").isin(done))
                # Judging reads the rows several times, so counted ones are taken out after it, once.
                flagged = coverage_flags(fresh, product_contracts, customer_contracts, small=None)
                flagged = _without(flagged, _stored(spark, counted_path, days, FLAGGED_SCHEMA))
                _by_month(flagged).write.mode("append").partitionBy("created_month").parquet(counted_path)
        finally:
            rows.unpersist()
        # Progress of time: the latest load seen so far, in epoch microseconds,
        # one small file per micro-batch holding the running maximum.
        mark = batch.select(F.unix_micros(F.max("loaded_at"))).first()[0]
        earlier = sorted(int(n) for n in files.list_files(spark, marks_path) if n.isdigit() and int(n) < batch_id)
        prev = files.read_text(spark, f"{marks_path}/{earlier[-1]}") if earlier else None
        seen = [int(v) for v in (mark, prev) if v is not None]
        if not seen:
            return
        latest = max(seen)
        files.write_text(spark, f"{marks_path}/{batch_id}", str(latest))
        if not files.exists(spark, counted_path):
            return
        # Days that have just become final lie after those final at the last micro-batch,
        # or have rows in this one; the literal bounds keep older months unread.
        ready = spark.read.schema(f"{FLAGGED_SCHEMA}, created_month date").parquet(counted_path) \
            .where(F.col("created_date") <= _final_day(latest, allowance_days))
        if prev is not None:
            first = min([_final_day(int(prev), allowance_days) + dt.timedelta(days=1), *days])
            ready = ready.where((F.col("created_month") >= first.replace(day=1)) & (F.col("created_date") >= first))
        if files.exists(spark, daily_path):
            done = spark.read.schema(DAILY_SCHEMA).parquet(daily_path).select("created_date")
            ready = ready.join(done, "created_date", "left_anti")
        daily = ready.groupBy("created_date").agg(
            F.count(F.lit(1)).alias("partner_rows"),
            F.count(F.when(F.col("is_gap"), 1)).alias("gap_rows"),
            F.count(F.when(F.col("is_gap") & F.col("has_agreement"), 1)).alias("customer_rows"),
        )
        daily.coalesce(1).write.mode("append").parquet(daily_path)

    trig = trigger or {"availableNow": True}
    # Every row's load time counts as progress, so rows of all partners stay.
    timed = orders_stream.withColumnsRenamed(ORDER_RENAMES).select(*ORDER_COLUMNS, "loaded_at")
    counting = timed.writeStream.foreachBatch(step) \
        .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/counts").trigger(**trig).start()
    side = partner.where(~on_time).writeStream.format("parquet") \
        .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/too_late").trigger(**trig).start(late_path)
    return counting, side


def read_daily_gap_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{out_root.rstrip('/')}/daily").select(
        "created_date", "partner_rows", "gap_rows", "customer_rows")


def read_too_late(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows set aside for loading after their day's allowance (committed output only)."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/too_late")


def read_after_emission(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows loaded in time that reached the stream only after their day's counts were emitted."""
    path = f"{out_root.rstrip('/')}/after_emission"
    if not files.exists(spark, path):
        return spark.createDataFrame([], ORDER_SCHEMA)
    return spark.read.schema(ORDER_SCHEMA).parquet(path)

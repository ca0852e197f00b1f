"""A ledger of coverage-gap cases, kept up to date by a nightly run.

A case is a partner's order line that some run reported as a gap. Follow-up
needs to know since when it is open and what became of the order, without going
through all earlier reports.

Each run appends what it learned from the order rows that became due since the
run before: the rows it reports, and the latest status of every order line that
was delivered. The ledger merges them when read, by least dates, latest status
and distinct rows. None of these changes when something is stored twice, so a
run that stopped halfway is simply repeated, and many nights caught up in one
run give the same ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.dates import utc_day
from gapwatch.operators.coverage import CUST, DAY, coverage_flags
from gapwatch.operators.partners import call_type_partners
from gapwatch.operators.rows import LINE
from gapwatch.schema import ORDER_COLUMNS, ORDER_RENAMES
from gapwatch.session import scratch_path
from gapwatch.sinks import files
from gapwatch.sources.tables import load_tables

CASE = ["partner_id", *LINE]


def first_run(hour: int = 6) -> Column:
    """Date of the first nightly run, at ``hour`` UTC, that starts after a row's load and later than its created day."""
    loaded = utc_day(F.col("loaded_at") - F.make_dt_interval(hours=F.lit(hour)))
    return F.date_add(F.greatest(loaded, F.col(DAY)), 1)


def last_run(spark: SparkSession, root: str) -> dt.date | None:
    """Date of the latest finished run of the ledger at ``root``."""
    return max((dt.date.fromisoformat(name[:-5]) for name in files.list_files(spark, f"{root}/_runs") if name.endswith(".done")), default=None)


def update_cases(orders: DataFrame, product_contracts: DataFrame, partners: DataFrame, root: str, run_date: dt.date, hour: int = 6) -> None:
    """Bring the ledger at ``root`` up to the run of ``run_date``, with all runs missed since the last one.

    Contracts are judged as given. A run date already reached changes nothing.
    """
    spark, done = orders.sparkSession, last_run(orders.sparkSession, root)
    if done and done >= run_date:
        return
    # The same as bounds on first_reported, in a form that reaches the scan.
    start = dt.datetime.combine(run_date, dt.time(hour), dt.timezone.utc)
    due = orders.where((F.col("loaded_at") < F.lit(start)) & (F.col(DAY) < F.lit(run_date)))
    if done:
        start = dt.datetime.combine(done, dt.time(hour), dt.timezone.utc)
        due = due.where((F.col("loaded_at") >= F.lit(start)) | (F.col(DAY) >= F.lit(done)))
    due = due.withColumn("first_reported", first_run(hour))
    latest = F.max(F.struct("loaded_at", "status_date", "status_code")).alias("latest")
    due.groupBy(*LINE).agg(latest).write.mode("append").parquet(f"{root}/statuses")

    mapping = call_type_partners(due, partners)
    row = F.sha2(F.to_json(F.struct(*ORDER_COLUMNS)), 256).alias("row")
    rows = due.withColumnsRenamed(ORDER_RENAMES).join(mapping.select("call_type").distinct(), "call_type", "left_semi").groupBy(
        *LINE, CUST, DAY, "call_type", row).agg(F.min("first_reported").alias("first_reported"))
    gaps = coverage_flags(rows, product_contracts).where("is_gap").join(mapping, "call_type")
    gaps.select(*CASE, "row", DAY, "first_reported").write.mode("append").parquet(f"{root}/reported")
    files.write_text(spark, f"{root}/_runs/{run_date.isoformat()}.done", "")


def read_cases(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: one row per partner and order line with a reported gap row.

    ``created_date`` and ``first_reported`` are the earliest of its reported
    rows, ``report_rows`` how many different ones there were; ``status_code``
    and ``status_date`` are those of the line's latest delivery, reported or not.
    """
    rows = spark.read.parquet(f"{root}/reported").groupBy(*CASE, "row").agg(F.min(DAY).alias(DAY), F.min("first_reported").alias("first_reported"))
    cases = rows.groupBy(*CASE).agg(F.min(DAY).alias(DAY), F.min("first_reported").alias("first_reported"), F.count(F.lit(1)).alias("report_rows"))
    latest = spark.read.parquet(f"{root}/statuses").groupBy(*LINE).agg(F.max("latest").alias("latest")).withColumnsRenamed({c: f"_{c}" for c in LINE})
    same_line = (F.col("order_id") == F.col("_order_id")) & F.col("item_suffix").eqNullSafe(F.col("_item_suffix"))
    return cases.join(latest, same_line).select(*CASE, DAY, "first_reported", "report_rows", "latest.status_code", "latest.status_date")


def gap_case_ledger_at(spark: SparkSession, root: str, earlier_run=dt.date(2024, 7, 1)) -> DataFrame:
    """The ledger of a folder's orders after a run on ``earlier_run`` and one that takes all rows delivered since."""
    t = load_tables(spark, root, ("service_orders", "product_contracts", "partners"))
    path = scratch_path(spark, "gap-cases")
    newest = t["service_orders"].select(F.max(first_run())).first()[0] or earlier_run
    for run_date in (earlier_run, newest):
        update_cases(t["service_orders"], t["product_contracts"], t["partners"], path, run_date)
    return read_cases(spark, path)

"""Report jobs: compute the coverage-gap report and store it as dated CSV folders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.dates import as_date, utc_instant_before
from gapwatch.functions.text import contains_ci
from gapwatch.operators.coverage import attach_coverage, contracts_in_force_between, distinct_order_rows
from gapwatch.operators.partners import call_type_partners
from gapwatch.plans.report import coverage_gap_report, coverage_gap_report_for_days
from gapwatch.schema import DEFAULT_TOKEN, ORDER_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA
from gapwatch.session import scratch_path, shared_dir
from gapwatch.sinks import files
from gapwatch.sinks.csv import CSV_OPTIONS, read_csv, write_dated

HEADER = ",".join(REPORT_COLUMNS) + "\n"


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def export_daily_report(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                        out_root: str, token: str = DEFAULT_TOKEN, run_date=None) -> str:
    """Compute the report for ``run_date`` (today when None) and store it under
    ``<out_root>/<report day>``; returns that folder.

    A rerun for the same day replaces the folder, even with an empty result,
    and leaves other days untouched. The write is the job's only action on
    the order data.
    """
    run = _day(run_date) if run_date is not None else dt.date.today()
    report = coverage_gap_report(orders, product_contracts, customer_contracts, token, run)
    return write_dated(report, out_root, (run - dt.timedelta(days=1)).isoformat())


def read_report(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read stored report folders back with the report schema."""
    return read_csv(spark, path, REPORT_SCHEMA)


def backfill_reports(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                     out_root: str, token: str = DEFAULT_TOKEN, first_day=dt.date(2023, 1, 1),
                     last_day=dt.date(2024, 12, 31)) -> list[str]:
    """Store the daily report for every day of a range; returns the day folders.

    Days whose folder already exists are complete and skipped, so a rerun
    after a stop finishes only the missing days. The missing days are
    computed in one pass over the range, written partitioned by day into a
    fresh staging folder under the session's shared folder, and each day's
    folder is then moved into place; a day folder appears only once complete.
    Days without rows get a header-only file.
    """
    spark = orders.sparkSession
    root = out_root.rstrip("/")
    first, last = _day(first_day), _day(last_day)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    done = set(files.list_dirs(spark, root))
    missing = [d for d in days if d.isoformat() not in done]
    if missing:
        rows = coverage_gap_report_for_days(orders, product_contracts, customer_contracts, token,
                                            min(missing), max(missing))
        store_days(rows.where(F.col("created_date").isin(missing)), missing, root)
    return [f"{root}/{d.isoformat()}" for d in days]


def store_days(rows: DataFrame, days: list[dt.date], root: str) -> None:
    """Store computed report rows of ``days``, none of them stored yet, as described for :func:`backfill_reports`."""
    spark = rows.sparkSession
    staging = f"{root}/_staging/backfill-{uuid.uuid4().hex}"
    rows.withColumn("_day", F.date_format("created_date", "yyyy-MM-dd")).hint("rebalance", "_day") \
        .write.partitionBy("_day").options(**CSV_OPTIONS).csv(staging)
    written = {name.split("=", 1)[1] for name in files.list_dirs(spark, staging) if name.startswith("_day=")}
    for day in days:
        name = day.isoformat()
        src = f"{staging}/_day={name}"
        if name not in written:
            files.write_text(spark, f"{src}/part-00000-header.csv", HEADER)
        files.rename(spark, src, f"{root}/{name}")


def partner_reports(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                    partners: DataFrame, run_date=dt.date(2024, 3, 2)) -> DataFrame:
    """The report for every partner of the list at once, ``partner_id`` in front.

    The coverage test runs once per distinct order row of the day, whatever
    the number of partners; rows are tagged with every partner whose token
    their call type mentions.
    """
    run = _day(run_date)
    day = F.lit(run - dt.timedelta(days=1))
    todays = orders.where(F.col("created_date") == day)
    mapping = call_type_partners(todays, partners)
    candidates = distinct_order_rows(todays.join(mapping.select("call_type").distinct(), "call_type", "left_semi"))
    pc = contracts_in_force_between(product_contracts, day, day)
    cc = contracts_in_force_between(customer_contracts, day, day)
    covered = attach_coverage(candidates, pc, cc, small=None)
    # The call-type map grows with the variety of call types, so no broadcast is
    # forced; adaptive execution broadcasts it when its measured size is small.
    return covered.join(mapping, "call_type").select("partner_id", *REPORT_COLUMNS)


def export_partner_reports(orders, product_contracts, customer_contracts, partners, out_root: str,
                           run_date=dt.date(2024, 3, 2)) -> str:
    """Store :func:`partner_reports` as ``<out_root>/<report day>/partner_id=<id>/``, one folder
    per partner (header-only for partners without rows); returns the day folder.

    The day is written to a fresh staging folder and swapped in; a previous
    version of the day is moved to ``<out_root>/_replaced``, not deleted.
    """
    rows = partner_reports(orders, product_contracts, customer_contracts, partners, run_date)
    return store_partner_reports(rows, partners, out_root, run_date)


def store_partner_reports(rows: DataFrame, partners: DataFrame, out_root: str, run_date=dt.date(2024, 3, 2)) -> str:
    """Store computed rows of :func:`partner_reports` as described for :func:`export_partner_reports`."""
    spark = rows.sparkSession
    root = out_root.rstrip("/")
    day = (_day(run_date) - dt.timedelta(days=1)).isoformat()
    tag = uuid.uuid4().hex
    staging = f"{root}/_staging/{day}-{tag}"
    rows.write.partitionBy("partner_id").options(**CSV_OPTIONS).csv(staging)
    present = set(files.list_dirs(spark, staging))
    # One header-only file per partner without rows; the list has as many rows as folders here.
    for (pid,) in partners.select("partner_id").distinct().collect():
        if f"partner_id={pid}" not in present:
            files.write_text(spark, f"{staging}/partner_id={pid}/part-00000-header.csv", HEADER)
    path = f"{root}/{day}"
    files.swap_in(spark, staging, path, f"{root}/_replaced/{day}-{tag}")
    return path


def late_order_rows(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                    token: str = DEFAULT_TOKEN, run_date=dt.date(2025, 1, 10), hour: int = 6) -> DataFrame:
    """Report rows each daily run missed because their order rows arrived after it.

    The run for day D starts at D + 1 day, ``hour``:00 UTC. A report row is
    missed when no copy of its order row had loaded by then: coverage depends
    only on the order row and the (current) contracts, so comparing the
    earliest load of each distinct order row with its day's cut-off decides it
    without computing the on-time report at all.
    """
    last_day = as_date(_day(run_date) - dt.timedelta(days=2))
    partner = orders.where(contains_ci("call_type", token) & (F.col("created_date") <= last_day))
    rows = (
        partner.withColumnsRenamed({"item_model_no": "model_no", "item_serial_no": "serial_no"})
        .groupBy(*ORDER_COLUMNS).agg(F.min("loaded_at").alias("_first_load"))
        .where(~utc_instant_before("_first_load", "created_date", days=1, hours=hour))
        .drop("_first_load")
    )
    return attach_coverage(rows, product_contracts, customer_contracts).select(*REPORT_COLUMNS)


def audit_sample(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                 token: str = DEFAULT_TOKEN, first_day=dt.date(2024, 1, 1), last_day=dt.date(2024, 12, 31),
                 fraction: float = 0.02, seed: int = 17) -> DataFrame:
    """A reproducible sample of report rows over a range of days.

    Each row is kept when a 64-bit hash of its values and the seed falls below
    ``fraction`` of the hash range: independent per row, the same for the same
    inputs and seed however the data is partitioned.
    """
    population = coverage_gap_report_for_days(orders, product_contracts, customer_contracts, token,
                                              first_day, last_day)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in REPORT_COLUMNS])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    return population.where(u < fraction)


# Entry points over a folder of tables. Outputs go under the session's shared folder.

def _tables(spark: SparkSession, root: str, *names):
    from gapwatch.sources.tables import load_tables

    t = load_tables(spark, root, names)
    return [t[n] for n in names]


def _out(spark: SparkSession, job: str) -> str:
    """A new output root for one call of a job, so that no earlier call's days are taken for done."""
    return f"{shared_dir(spark)}/gapwatch-output/{job}/{uuid.uuid4().hex}"


def _kept(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once. CSV can't tell empty text from NULL, so callers get these rows, not those of the CSV copy."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def daily_report_export_at(spark, root, token=DEFAULT_TOKEN, run_date=dt.date(2024, 3, 2)):
    """Store the report for ``run_date`` and return its rows."""
    tables = _tables(spark, root, "service_orders", "product_contracts", "customer_contracts")
    rows = _kept(coverage_gap_report(*tables, token, run_date), "daily-report")
    write_dated(rows, _out(spark, "daily_report_export"), (_day(run_date) - dt.timedelta(days=1)).isoformat())
    return rows


def report_backfill_at(spark, root, token=DEFAULT_TOKEN, first_day=dt.date(2023, 1, 1),
                       last_day=dt.date(2024, 12, 31)):
    """Store every day of the range and return the rows of all days."""
    tables = _tables(spark, root, "service_orders", "product_contracts", "customer_contracts")
    rows = _kept(coverage_gap_report_for_days(*tables, token, first_day, last_day), "backfill")
    first, last = _day(first_day), _day(last_day)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    store_days(rows, days, _out(spark, "report_backfill"))
    return rows


def partner_reports_all_at(spark, root, run_date=dt.date(2024, 3, 2)):
    """Store one report folder per partner for the day and return all rows."""
    *tables, partners = _tables(spark, root, "service_orders", "product_contracts", "customer_contracts", "partners")
    rows = _kept(partner_reports(*tables, partners, run_date), "partner-reports")
    store_partner_reports(rows, partners, _out(spark, "partner_reports_all"), run_date)
    return rows


def late_order_catchup_at(spark, root, token=DEFAULT_TOKEN, run_date=dt.date(2025, 1, 10), hour=6):
    """Store the catch-up rows in one folder for the catch-up run date and return them."""
    tables = _tables(spark, root, "service_orders", "product_contracts", "customer_contracts")
    rows = _kept(late_order_rows(*tables, token=token, run_date=run_date, hour=hour), "late-orders")
    write_dated(rows, _out(spark, "late_order_catchup"), _day(run_date).isoformat())
    return rows


def audit_sample_gap_rows_at(spark, root, token=DEFAULT_TOKEN, fraction=0.02, seed=17):
    return audit_sample(*_tables(spark, root, "service_orders", "product_contracts", "customer_contracts"),
                        token=token, fraction=fraction, seed=seed)

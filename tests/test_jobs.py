"""Stored reports: CSV dialect, dated folders, reruns, empty days, backfill restarts, partners, catch-up."""

from __future__ import annotations

import datetime as dt
import glob
import os

from table_cases import rows_of
from edge_tables import frames, order
from pyspark.sql import functions as F

from gapwatch.jobs import reports as jobs
from gapwatch.sinks.csv import read_csv, write_csv

RUN = dt.date(2024, 3, 2)


def _text(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_csv_dialect(spark, scratch):
    rows = [("a\"b", 3, dt.date(2024, 1, 2)), ("x,y", None, None), ("line\nbreak", 1, None),
            ("  spaced  ", 2, None), (None, 4, None), ("", 5, None)]
    df = spark.createDataFrame(rows, "t string, n int, d date")
    path = write_csv(df, os.path.join(scratch, "out"), single_file=True)
    text = _text(path)
    lines = text.split("\n")
    assert lines[0] == "t,n,d"
    assert '"a""b",3,2024-01-02' in text
    assert '"x,y",,' in text
    assert '"line\nbreak",1,' in text
    assert "  spaced  ,2," in text
    assert "\n,4,\n" in text and "\n,5," in text
    back = read_csv(spark, path, "t string, n int, d date")
    got = sorted((r.t or "", r.n) for r in back.collect())
    assert got == sorted((t or "", n) for t, n, _ in rows)


def test_export_rerun_and_empty_day(spark, scratch):
    orders, pcs, ccs = frames(spark)
    root = os.path.join(scratch, "reports")
    first = jobs.export_daily_report(orders, pcs, ccs, root, token="acme", run_date=RUN)
    assert first.endswith("2024-03-01")
    assert jobs.read_report(spark, first).count() == 11
    other = jobs.export_daily_report(orders, pcs, ccs, root, token="acme", run_date=dt.date(2024, 3, 3))
    assert jobs.read_report(spark, other).count() == 1  # case 15 was created on 03-02
    # Rerun for 03-01 with a token nothing mentions: the folder is replaced by a header-only file.
    again = jobs.export_daily_report(orders, pcs, ccs, root, token="nobody", run_date=RUN)
    assert again == first
    assert jobs.read_report(spark, first).count() == 0
    assert _text(first).strip() == ",".join(jobs.REPORT_COLUMNS)
    assert jobs.read_report(spark, other).count() == 1


def test_export_defaults_to_today(spark, scratch):
    orders, pcs, ccs = frames(spark)
    path = jobs.export_daily_report(orders, pcs, ccs, os.path.join(scratch, "r"), token="acme")
    assert path.endswith((dt.date.today() - dt.timedelta(days=1)).isoformat())


def test_backfill_restart_matches_clean_run(spark, scratch):
    orders, pcs, ccs = frames(spark)
    clean = os.path.join(scratch, "clean")
    paths = jobs.backfill_reports(orders, pcs, ccs, clean, "acme", dt.date(2024, 2, 28), dt.date(2024, 3, 3))
    assert [os.path.basename(p) for p in paths] == ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-02",
                                                     "2024-03-03"]
    restarted = os.path.join(scratch, "restarted")
    jobs.backfill_reports(orders, pcs, ccs, restarted, "acme", dt.date(2024, 2, 28), dt.date(2024, 3, 1))
    jobs.backfill_reports(orders, pcs, ccs, restarted, "acme", dt.date(2024, 2, 28), dt.date(2024, 3, 3))
    for day in ("2024-02-28", "2024-02-29", "2024-03-01", "2024-03-02", "2024-03-03"):
        a = rows_of(jobs.read_report(spark, os.path.join(clean, day)))
        b = rows_of(jobs.read_report(spark, os.path.join(restarted, day)))
        assert a == b
    assert jobs.read_report(spark, os.path.join(clean, "2024-03-01")).count() == 11
    assert jobs.read_report(spark, os.path.join(clean, "2024-02-28")).count() == 0
    assert jobs.read_report(spark, os.path.join(clean, "2024-02-29")).count() == 1  # case 16


def test_backfill_equals_daily_reports(spark):
    orders, pcs, ccs = frames(spark)
    from gapwatch.plans.report import coverage_gap_report, coverage_gap_report_for_days

    days = [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    union = None
    for d in days:
        r = coverage_gap_report(orders, pcs, ccs, "acme", d + dt.timedelta(days=1))
        union = r if union is None else union.unionByName(r)
    ranged = coverage_gap_report_for_days(orders, pcs, ccs, "acme", days[0], days[-1])
    assert rows_of(ranged) == rows_of(union)


def test_partner_reports_tag_every_matching_partner(spark, scratch):
    orders, pcs, ccs = frames(spark)
    partners = spark.createDataFrame([(1, "acme", "Acme", True), (2, "CM", "Cm", False), (3, "zzz", "Z", True)],
                                     "partner_id int, token string, partner_name string, active boolean")
    out = jobs.partner_reports(orders, pcs, ccs, partners, RUN)
    by_partner = {}
    for r in out.collect():
        by_partner.setdefault(r.partner_id, set()).add(r.order_id)
    assert len(by_partner[1]) == 11 and by_partner[1] == by_partner[2]
    assert 3 not in by_partner
    path = jobs.export_partner_reports(orders, pcs, ccs, partners, os.path.join(scratch, "p"), RUN)
    assert sorted(n for n in os.listdir(path) if n.startswith("partner_id=")) == [
        "partner_id=1", "partner_id=2", "partner_id=3"]


def test_late_order_rows(spark):
    D = dt.date(2024, 3, 1)
    late = order(1, loaded_at=dt.datetime(2024, 3, 2, 6, 0))       # exactly at the run start: missed
    on_time = order(2, loaded_at=dt.datetime(2024, 3, 2, 5, 59))   # before the run: seen
    twice = [order(3, loaded_at=dt.datetime(2024, 3, 5)), order(3, loaded_at=dt.datetime(2024, 3, 1, 8))]
    after_run = order(4, loaded_at=dt.datetime(2025, 3, 1))        # later than the catch-up date: included
    from edge_tables import CC_SCHEMA, ORDER_SCHEMA, PC_SCHEMA

    orders = spark.createDataFrame([late, on_time, *twice, after_run], ORDER_SCHEMA)
    pcs = spark.createDataFrame([], PC_SCHEMA)
    ccs = spark.createDataFrame([], CC_SCHEMA)
    out = jobs.late_order_rows(orders, pcs, ccs, token="acme", run_date=dt.date(2025, 1, 10))
    assert sorted(r.order_id for r in out.collect()) == [1, 4]
    assert all(r.created_date == D for r in out.collect())


def test_audit_sample_is_reproducible_subset(spark):
    from table_cases import table_root
    from gapwatch.plans.report import coverage_gap_report_for_days
    from gapwatch.sources.tables import load_tables

    t = load_tables(spark, table_root("sf0.01"))
    args = (t["service_orders"], t["product_contracts"], t["customer_contracts"])
    a = rows_of(jobs.audit_sample(*args, fraction=0.1, seed=5))
    b = rows_of(jobs.audit_sample(*args, fraction=0.1, seed=5).repartition(3))
    assert a == b and len(a) == len(set(a))
    population = coverage_gap_report_for_days(*args, "VALMERE", dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    pop_rows = set(rows_of(population))
    assert set(a) <= pop_rows
    by_month_pop = population.groupBy(F.trunc("created_date", "month").alias("m")).count().collect()
    sample = jobs.audit_sample(*args, fraction=0.1, seed=5)
    by_month_s = {r.m: r["count"] for r in sample.groupBy(F.trunc("created_date", "month").alias("m")).count().collect()}
    for r in by_month_pop:
        n = r["count"]
        sd = (n * 0.1 * 0.9) ** 0.5
        assert abs(by_month_s.get(r.m, 0) - 0.1 * n) <= 4 * sd + 1e-9


def test_backfill_entry_point_keeps_table_folders_apart(spark):
    from table_cases import table_root

    a = jobs.report_backfill_at(spark, table_root("sf0.001"), first_day=dt.date(2024, 2, 28),
                                last_day=dt.date(2024, 3, 2))
    b = jobs.report_backfill_at(spark, table_root("sf0.01"), first_day=dt.date(2024, 2, 28),
                                last_day=dt.date(2024, 3, 2))
    assert a.count() < b.count()

"""Command line for the scheduled jobs.

    python -m gapwatch.jobs.cli daily    --tables DIR --out DIR [--token T] [--run-date YYYY-MM-DD]
    python -m gapwatch.jobs.cli backfill --tables DIR --out DIR --first YYYY-MM-DD --last YYYY-MM-DD
    python -m gapwatch.jobs.cli partners --tables DIR --out DIR [--run-date YYYY-MM-DD]
    python -m gapwatch.jobs.cli catchup  --tables DIR --out DIR [--run-date YYYY-MM-DD] [--hour 6]
    python -m gapwatch.jobs.cli land     --tables DIR --table DIR

Each command prints the folder it wrote. Without ``--run-date`` the run date is
today, read once.
"""

from __future__ import annotations

import argparse
import datetime as dt

from gapwatch.jobs import landing
from gapwatch.jobs import reports as jobs
from gapwatch.schema import DEFAULT_TOKEN
from gapwatch.sinks.csv import write_dated
from gapwatch.sources.tables import load_tables, read_table


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="gapwatch", description="Coverage-gap report jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill", "partners", "catchup"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        s.add_argument("--out", required=True, help="output root")
        s.add_argument("--token", default=DEFAULT_TOKEN)
        if name == "backfill":
            s.add_argument("--first", type=_date, required=True)
            s.add_argument("--last", type=_date, required=True)
        else:
            s.add_argument("--run-date", type=_date, default=None)
        if name == "catchup":
            s.add_argument("--hour", type=int, default=6)
    s = sub.add_parser("land")
    s.add_argument("--tables", required=True)
    s.add_argument("--table", required=True, help="landed table folder")
    return p


def run(argv: list[str], spark=None) -> str:
    """Run one command; returns the folder written."""
    args = parser().parse_args(argv)
    if spark is None:
        from gapwatch.session import build_session

        spark = build_session()
    if args.command == "land":
        landing.land_all(read_table(spark, f"{args.tables.rstrip('/')}/service_orders.parquet"), args.table)
        return args.table
    t = load_tables(spark, args.tables)
    so, pc, cc = t["service_orders"], t["product_contracts"], t["customer_contracts"]
    run_date = getattr(args, "run_date", None) or dt.date.today()
    if args.command == "daily":
        return jobs.export_daily_report(so, pc, cc, args.out, args.token, run_date)
    if args.command == "backfill":
        jobs.backfill_reports(so, pc, cc, args.out, args.token, args.first, args.last)
        return args.out
    if args.command == "partners":
        return jobs.export_partner_reports(so, pc, cc, t["partners"], args.out, run_date)
    rows = jobs.late_order_rows(so, pc, cc, args.token, run_date, args.hour)
    return write_dated(rows, args.out, run_date.isoformat())


if __name__ == "__main__":
    import sys

    print(run(sys.argv[1:]))

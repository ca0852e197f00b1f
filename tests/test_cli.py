"""The command line runs the stored-report jobs."""

from __future__ import annotations

import os

from table_cases import table_root

from gapwatch.jobs import cli
from gapwatch.jobs.reports import read_report


def test_daily_and_catchup_commands(spark, scratch):
    root = table_root("sf0.001")
    out = os.path.join(scratch, "daily")
    path = cli.run(["daily", "--tables", root, "--out", out, "--run-date", "2024-03-02"], spark)
    assert path == os.path.join(out, "2024-03-01")
    assert read_report(spark, path).count() > 0
    path = cli.run(["catchup", "--tables", root, "--out", os.path.join(scratch, "c"), "--run-date", "2025-01-10"],
                   spark)
    assert path.endswith("2025-01-10")


def test_backfill_command(spark, scratch):
    out = os.path.join(scratch, "bf")
    cli.run(["backfill", "--tables", table_root("sf0.001"), "--out", out, "--first", "2024-02-27",
             "--last", "2024-03-02"], spark)
    assert sorted(n for n in os.listdir(out) if not n.startswith("_")) == ["2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01", "2024-03-02"]

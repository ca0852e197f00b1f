"""The case ledger built by many runs, repeated and stopped ones among them, equals that of a single run. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from edge_tables import ORDER_SCHEMA, PC_SCHEMA, order
from table_cases import rows_of

from gapwatch.jobs import cases
from gapwatch.sinks import files

MARCH = dt.date(2024, 3, 1)


def loaded(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_runs_update_the_ledger(spark, scratch):
    rows = [
        order(1, status_code="OP", loaded_at=loaded(2, 5, 59)),                      # in time for the run of March 2
        order(1, status_code="CO", loaded_at=loaded(9, 12)),                         # a later status, reported as another row
        order(1, status_code="CO", loaded_at=loaded(9, 13)),                         # the same row once more
        order(2, loaded_at=loaded(2, 6), status_code="OP"),                          # a run that starts now doesn't see it
        order(2, call_type="other", loaded_at=loaded(20, 1), status_code="CA"),      # only its status counts
        order(3, item=None, customer=None, created=dt.date(2024, 3, 8), loaded_at=loaded(3, 1), status_code="OP"),  # loaded before its day
        order(4, loaded_at=loaded(2, 1)),                                            # covered
    ]
    orders = spark.createDataFrame(rows, ORDER_SCHEMA)
    contracts = spark.createDataFrame([(4, 1, 7, MARCH, MARCH)], PC_SCHEMA)
    partners = spark.createDataFrame([(1, "acme"), (2, "absent")], "partner_id int, token string")
    final = [
        (1, 1, 1, MARCH, dt.date(2024, 3, 2), 2, "CO", None),
        (1, 2, 1, MARCH, dt.date(2024, 3, 3), 1, "CA", None),
        (1, 3, None, dt.date(2024, 3, 8), dt.date(2024, 3, 9), 1, "OP", None),
    ]
    cases.update_cases(orders, contracts, partners, scratch + "/once", dt.date(2024, 3, 31))
    assert rows_of(cases.read_cases(spark, scratch + "/once")) == final

    nightly = scratch + "/nightly"
    for day in (2, 3, 3, 9, 10, 31, 5):
        cases.update_cases(orders, contracts, partners, nightly, dt.date(2024, 3, day))
        if day == 2:
            assert rows_of(cases.read_cases(spark, nightly)) == [(1, 1, 1, MARCH, dt.date(2024, 3, 2), 1, "OP", None)]
            # A run that stopped before it was marked as finished is done again.
            files.rename(spark, nightly + "/_runs/2024-03-02.done", nightly + "/_stopped/2024-03-02.done")
    assert rows_of(cases.read_cases(spark, nightly)) == final
    assert cases.last_run(spark, nightly) == dt.date(2024, 3, 31)

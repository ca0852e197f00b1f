"""Date expressions.

Everything here is independent of the session time zone: instants are turned
into UTC calendar days through their epoch value, never through a local clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date | Column) -> Column:
    """A DATE literal from a ``date``/ISO string, or a column cast to DATE."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(dt.date.fromisoformat(str(value)))


def day_before(run_date: str | dt.date | Column) -> Column:
    """The calendar day before ``run_date`` (a DATE, never a timestamp)."""
    return F.date_sub(as_date(run_date), 1)


def on_previous_day(col: str | Column, run_date=None) -> Column:
    """True for dates equal to the day before ``run_date`` (today, read once, when None)."""
    run = as_date(run_date) if run_date is not None else F.lit(dt.date.today())
    return _col(col) == F.date_sub(run, 1)


def in_force(point: str | Column, start: str | Column, end: str | Column) -> Column:
    """``start <= point <= end`` with both ends included.

    A NULL bound makes the test NULL, which a filter or join treats as false:
    a missing end date never means open-ended.
    """
    p = _col(point)
    return (_col(start) <= p) & (p <= _col(end))


def active_on(df, day, start: str = "start_date", end: str = "end_date"):
    """Rows of ``df`` whose period ``[start, end]`` holds ``day``; NULL bounds never do."""
    return df.where(in_force(as_date(day), start, end))


def month_start(col: str | Column) -> Column:
    """First day of the month of a DATE column."""
    return F.trunc(_col(col), "month")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_instant_before(ts: str | Column, day: str | Column, days: int = 0, hours: int = 0) -> Column:
    """True when ``ts`` is earlier than ``day`` + ``days`` days + ``hours`` hours, 00:00 UTC based."""
    limit = (F.unix_date(_col(day)).cast("long") + days) * _MICROS_PER_DAY + hours * _MICROS_PER_HOUR
    return F.unix_micros(_col(ts)) < limit


def report_label(run_date: str | dt.date) -> str:
    """The report day of a run date as ``yyyy-MM-dd`` (the day before the run)."""
    day = dt.date.fromisoformat(str(run_date)) - dt.timedelta(days=1)
    return day.isoformat()

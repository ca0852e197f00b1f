"""Column expressions used across the library; all are native Spark expressions."""

from gapwatch.functions.dates import (
    active_on,
    as_date,
    day_before,
    in_force,
    month_start,
    on_previous_day,
    report_label,
    utc_day,
    utc_instant_before,
)
from gapwatch.functions.text import contains_ci, normalized_brand

__all__ = [
    "active_on",
    "as_date",
    "contains_ci",
    "day_before",
    "in_force",
    "month_start",
    "normalized_brand",
    "on_previous_day",
    "report_label",
    "utc_day",
    "utc_instant_before",
]

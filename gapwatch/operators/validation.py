"""Reason-coded checks of order rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.dates import utc_day


def reason_codes(*checks: tuple[str, Column]) -> Column:
    """Sorted array of the codes whose condition is true (no repeats)."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(c, F.lit(code)) for code, c in checks]))))


def order_row_reasons(orders: DataFrame) -> Column:
    """Why an order row's coverage cannot be judged."""
    blank = F.regexp_replace(F.col("call_type"), r"^\s+|\s+$", "") == ""
    return reason_codes(
        ("null_customer", F.col("customer_id").isNull()),
        ("null_item", F.col("item_suffix").isNull()),
        ("null_call_type", F.col("call_type").isNull() | blank),
        ("loaded_before_created", utc_day("loaded_at") < F.col("created_date")),
    )


def flag_order_rows(orders: DataFrame) -> DataFrame:
    """Order rows failing at least one check, with their sorted reason codes; repeats kept."""
    flagged = orders.select("order_id", "item_suffix", "customer_id", "created_date", "loaded_at",
                            order_row_reasons(orders).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)

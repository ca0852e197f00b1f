"""Row hygiene: repeated deliveries, latest state per order line, status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.dates import utc_day

LINE = ["order_id", "item_suffix"]


def repeated_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of rows equal in ``columns`` (NULL equal to NULL) that occur more than once,
    with ``copies``. Partial aggregation folds copies before the shuffle."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


# Order of deliveries of one line: later load wins, then later status date, then greater status code.
# Customer and created day only break ties between otherwise equal deliveries.
_STATE_ORDER = ["loaded_at", "status_date", "status_code", "customer_id", "created_date"]


def line_states(rows: DataFrame) -> DataFrame:
    """Latest delivery per order line and the number of deliveries.

    Output: order_id, item_suffix, customer_id, created_date, status_code,
    status_date, loaded_at, deliveries. The latest delivery is a ``max`` over
    a struct, an aggregate that combines partially on each partition.
    """
    latest = F.max(F.struct(*[F.col(c) for c in _STATE_ORDER])).alias("_s")
    agg = rows.groupBy(*LINE).agg(latest, F.count(F.lit(1)).alias("deliveries"))
    return agg.select(*LINE, "_s.customer_id", "_s.created_date", "_s.status_code", "_s.status_date",
                      "_s.loaded_at", "deliveries")


def merge_line_states(state: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge newer deliveries into a stored line state.

    The latest-delivery choice is a maximum and the delivery count a sum, so
    merging the state of each increment gives the same table as one run over
    all rows.
    """
    inc = line_states(increment)
    both = state.unionByName(inc)
    latest = F.max(F.struct(*[F.col(c) for c in _STATE_ORDER])).alias("_s")
    agg = both.groupBy(*LINE).agg(latest, F.sum("deliveries").alias("deliveries"))
    return agg.select(*LINE, "_s.customer_id", "_s.created_date", "_s.status_code", "_s.status_date",
                      "_s.loaded_at", "deliveries")


def status_history(rows: DataFrame) -> DataFrame:
    """Sequence of distinct status values per order line with the previous one.

    Values are ordered by loaded_at, then status_date, then status_code. No
    window spans a whole order line: values are ranked within (line, UTC load
    day); a table with one row per line and load day then supplies each
    bucket's offset (a running count) and the last value of the previous load
    day, so the line-wide window is bounded by the calendar.
    """
    values = rows.select(*LINE, "status_code", "status_date", "loaded_at").distinct() \
        .withColumn("_load_day", utc_day("loaded_at"))
    bucket = LINE + ["_load_day"]
    within = Window.partitionBy(*bucket).orderBy("loaded_at", "status_date", "status_code")
    local = values.select(
        "*",
        F.row_number().over(within).alias("_rank"),
        F.lag(F.struct("status_code", "status_date")).over(within).alias("_prev"),
    )
    # Ascending order puts NULLs first, the same order in which max() over the struct ranks them lowest.
    per_bucket = values.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("loaded_at", "status_date", "status_code")).alias("_last"))
    along = Window.partitionBy(*LINE).orderBy("_load_day")
    carried = per_bucket.select(
        *bucket,
        F.coalesce(F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag(F.struct(F.col("_last.status_code").alias("status_code"),
                       F.col("_last.status_date").alias("status_date"))).over(along).alias("_carry"),
    )
    joined = local.join(carried, [local[c].eqNullSafe(carried[c]) for c in bucket], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.select(
        *[local[c] for c in LINE],
        (F.col("_offset") + F.col("_rank")).cast("int").alias("seq"),
        local["status_code"], local["status_date"], local["loaded_at"],
        prev["status_code"].alias("prev_status_code"),
        prev["status_date"].alias("prev_status_date"),
    )
    return out.withColumn(
        "days_since_prev",
        F.when(F.col("seq") > 1, F.datediff("status_date", "prev_status_date")),
    )

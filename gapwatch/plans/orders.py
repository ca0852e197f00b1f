"""Order-table hygiene: repeats, line states, status history, validation, load delays,
items never contracted, ambiguous call types and customers sharing serial numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.dates import utc_day
from gapwatch.operators.components import connected_components
from gapwatch.operators.partners import call_type_partners
from gapwatch.operators.rows import line_states, repeated_rows, status_history
from gapwatch.operators.validation import flag_order_rows
from gapwatch.schema import RAW_ORDER_COLUMNS
from gapwatch.sources.tables import load_tables


def duplicate_order_rows(orders: DataFrame) -> DataFrame:
    """Order rows delivered more than once (equal in all 26 columns) and how many copies."""
    groups = repeated_rows(orders.select(*RAW_ORDER_COLUMNS), RAW_ORDER_COLUMNS)
    return groups.select("order_id", "item_suffix", "customer_id", "created_date", "status_code", "loaded_at",
                         "copies")


def latest_order_line_state(orders: DataFrame) -> DataFrame:
    """Latest delivered row of each order line, with the number of deliveries."""
    return line_states(orders)


def order_status_history(orders: DataFrame) -> DataFrame:
    """Each order line's sequence of status values with the previous one and the days between."""
    return status_history(orders)


def order_row_validation(orders: DataFrame) -> DataFrame:
    """Order rows whose coverage cannot be judged, with reason codes; rows are flagged, not removed."""
    return flag_order_rows(orders)


def load_delay_profile(orders: DataFrame) -> DataFrame:
    """Per created day: rows, rows loaded the same day (or before), the next day, later, and the largest delay."""
    delay = F.datediff(utc_day("loaded_at"), F.col("created_date"))
    return orders.select("created_date", delay.alias("_d")).groupBy("created_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_d") <= 0, 1)).alias("same_day"),
        F.count(F.when(F.col("_d") == 1, 1)).alias("next_day"),
        F.count(F.when(F.col("_d") >= 2, 1)).alias("late"),
        F.max("_d").alias("max_delay_days"),
    )


def never_contracted_items(orders: DataFrame, product_contracts: DataFrame) -> DataFrame:
    """Customer items with service orders but no product contract row at all.

    Orders are folded to one row per item before the anti-join, so the join
    sees items, not order rows.
    """
    keys = ["customer_id", "item_suffix"]
    items = (
        orders.where(F.col("customer_id").isNotNull() & F.col("item_suffix").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("order_rows"), F.min("created_date").alias("first_created"),
             F.max("created_date").alias("last_created"))
    )
    contracted = product_contracts.select(*keys).where(
        F.col("customer_id").isNotNull() & F.col("item_suffix").isNotNull()).distinct()
    return items.join(contracted, keys, "left_anti")


def partner_token_ambiguity(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Call-type values matching two or more partner tokens, with the partners and order rows."""
    mapping = call_type_partners(orders, partners)
    # The partner list per call type is bounded by the (small) partner table.
    multi = mapping.groupBy("call_type").agg(F.array_sort(F.collect_set("partner_id")).alias("partner_ids")) \
        .where(F.size("partner_ids") >= 2)
    counts = orders.where(F.col("call_type").isNotNull()).groupBy("call_type").agg(
        F.count(F.lit(1)).alias("order_rows"))
    return multi.join(counts, "call_type").select("call_type", "partner_ids", "order_rows")


def shared_serial_customer_groups(orders: DataFrame) -> DataFrame:
    """Customers linked, transitively, by servicing the same item serial number.

    Serial numbers are compared after trimming white space. Each serial links
    its customers as a star around the least of them, so a serial seen by many
    customers adds one edge per customer rather than one per pair; groups are
    the connected components of those edges.
    """
    pairs = orders.select(
        "customer_id", F.regexp_replace("item_serial_no", r"^\s+|\s+$", "").alias("serial")
    ).where(F.col("customer_id").isNotNull() & F.col("item_serial_no").isNotNull()).distinct()
    hubs = pairs.groupBy("serial").agg(F.min("customer_id").alias("hub"))
    # Only serials seen by two or more customers link anyone.
    edges = pairs.join(hubs, "serial").where(F.col("hub") != F.col("customer_id")) \
        .select(F.col("hub").alias("src"), F.col("customer_id").alias("dst"))
    labels = connected_components(edges)
    members = labels.select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    serials = pairs.join(members, "customer_id").groupBy("group_id").agg(
        F.countDistinct("serial").alias("serials"))
    return members.join(sizes, "group_id").join(serials, "group_id").select(
        "customer_id", "group_id", "group_size", "serials")


# Entry points over a folder of tables.

def _t(spark: SparkSession, root: str, *names):
    t = load_tables(spark, root, names)
    return [t[n] for n in names]


def duplicate_order_rows_at(spark, root):
    return duplicate_order_rows(*_t(spark, root, "service_orders"))


def latest_order_line_state_at(spark, root):
    """Upsert the folder's order rows into a new stored line state and return that state."""
    from gapwatch.jobs.state import read_line_state, update_line_state
    from gapwatch.session import scratch_path

    state_root = scratch_path(spark, "line_state")
    update_line_state(*_t(spark, root, "service_orders"), state_root)
    return read_line_state(spark, state_root)


def order_status_history_at(spark, root):
    return order_status_history(*_t(spark, root, "service_orders"))


def order_row_validation_at(spark, root):
    """Write the flagged rows to a new quarantine table and return that batch."""
    from gapwatch.jobs.state import quarantine_order_rows
    from gapwatch.session import scratch_path

    table = scratch_path(spark, "quarantine")
    batch = quarantine_order_rows(*_t(spark, root, "service_orders"), table)
    stored = spark.read.parquet(table).where(F.col("quarantine_batch") == batch)
    return stored.select("order_id", "item_suffix", "customer_id", "created_date", "loaded_at", "reasons")


def load_delay_profile_at(spark, root):
    return load_delay_profile(*_t(spark, root, "service_orders"))


def never_contracted_items_at(spark, root):
    return never_contracted_items(*_t(spark, root, "service_orders", "product_contracts"))


def partner_token_ambiguity_at(spark, root):
    return partner_token_ambiguity(*_t(spark, root, "service_orders", "partners"))


def shared_serial_customer_groups_at(spark, root):
    return shared_serial_customer_groups(*_t(spark, root, "service_orders"))

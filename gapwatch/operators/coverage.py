"""Coverage tests of order rows against product and customer contracts.

An order row is a *gap row* for its created day when no product contract with
the same customer and item is in force that day, or when one that is in force
has no contract id. Customer-level agreements never remove a row; they only
fill in who held an agreement and its lowest suffix.

Every test depends on an order row only through (customer_id, item_suffix,
created_date). The operators therefore work on the distinct key-days of the
orders and join the answer back once: a hot customer or item is folded to one
row per day before any contract join, so no join sees its full row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.functions.dates import in_force
from gapwatch.operators.joins import fits_broadcast
from gapwatch.schema import ORDER_COLUMNS, ORDER_RENAMES

CUST, ITEM, DAY = "customer_id", "item_suffix", "created_date"


def project_orders(orders: DataFrame) -> DataFrame:
    """The report's 24 order columns in fixed order, model and serial renamed."""
    return orders.withColumnsRenamed(ORDER_RENAMES).select(*ORDER_COLUMNS)


def distinct_order_rows(orders: DataFrame) -> DataFrame:
    """One row per distinct value of the 24 order columns (NULLs group together)."""
    return project_orders(orders).distinct()


def contracts_in_force_between(contracts: DataFrame, first_day, last_day) -> DataFrame:
    """Contracts in force on at least one day of ``[first_day, last_day]``.

    A pure pruning filter for contract scans: on Parquet it reaches the scan as
    pushed filters on both date bounds.
    """
    return contracts.where((F.col("start_date") <= last_day) & (F.col("end_date") >= first_day))


def key_days(rows: DataFrame) -> DataFrame:
    """Distinct (customer_id, item_suffix, created_date) of rows with a customer."""
    return rows.where(F.col(CUST).isNotNull()).select(CUST, ITEM, DAY).distinct()


def _probe(kd: DataFrame, small: bool | None) -> DataFrame:
    """The probe side of a contract join, hinted for broadcast when known (or counted) to be small."""
    if small is None:
        small = fits_broadcast(kd)
    return F.broadcast(kd) if small else kd


def key_day_events(kd: DataFrame, product_contracts: DataFrame, small: bool | None = False) -> DataFrame:
    """Everything the report rule needs about each key-day, in one sorted pass.

    The key-days and the product contracts in force on them are stacked as rows
    of two kinds and summarised with one window over (customer_id, item_suffix,
    created_date). Every row carries:

    * ``_kind``: 0 product contract, 2 the key-day itself;
    * ``_pc_id``, ``product_start_date``, ``product_end_date`` for product rows;
    * ``_products``: product contracts in force on the key-day;
    * ``_null_ids``: how many of them have no contract id.

    ``small=True`` broadcasts the key-days, ``None`` counts them first and
    broadcasts below the row limit, so the contract table streams past them
    without a shuffle; otherwise both sides are shuffled on the keys, except a
    contract table that is already stored in buckets by them.
    """
    probe = _probe(kd, small)
    pc = product_contracts.select(
        F.col("customer_id").alias("_pc_cust"), F.col("item_suffix").alias("_pc_item"),
        F.col("contract_id").alias("_pc_id"), F.col("start_date").alias("_pc_start"),
        F.col("end_date").alias("_pc_end"),
    )
    products = pc.join(
        probe,
        (pc["_pc_cust"] == probe[CUST]) & (pc["_pc_item"] == probe[ITEM])
        & in_force(probe[DAY], pc["_pc_start"], pc["_pc_end"]),
        "inner",
    ).select(probe[CUST], probe[ITEM], probe[DAY], F.lit(0).alias("_kind"), "_pc_id",
             F.col("_pc_start").alias("product_start_date"), F.col("_pc_end").alias("product_end_date"))
    none_long, none_date = (F.lit(None).cast(t) for t in ("bigint", "date"))
    stacked = products.unionByName(kd.select(
        CUST, ITEM, DAY, F.lit(2).alias("_kind"), none_long.alias("_pc_id"),
        none_date.alias("product_start_date"), none_date.alias("product_end_date")))
    w = Window.partitionBy(CUST, ITEM, DAY)
    is_product = F.col("_kind") == 0
    return stacked.select(
        "*",
        F.count(F.when(is_product, 1)).over(w).alias("_products"),
        F.count(F.when(is_product & F.col("_pc_id").isNull(), 1)).over(w).alias("_null_ids"),
    )


def with_agreements(info: DataFrame, customer: str, day: str, kd: DataFrame, customer_contracts: DataFrame,
                    small: bool = False) -> DataFrame:
    """``info`` with ``_held`` and ``min_agreement_suffix`` of its customer's agreements in force on its day.

    Only customer and day matter to an agreement, so agreements meet the
    distinct customer-days of the key-days ``kd``: a customer's items do not
    multiply with the customer's agreements. With ``small`` the key-days are
    known to fit a broadcast, and so does one row for each customer-day.
    """
    days = kd.select(CUST, DAY).distinct()
    probe = F.broadcast(days) if small else days
    cc = customer_contracts.select(
        F.col("customer_id").alias("_cc_cust"), "agreement_suffix", F.col("start_date").alias("_cc_start"), F.col("end_date").alias("_cc_end"))
    held = cc.join(probe, (cc["_cc_cust"] == probe[CUST]) & in_force(probe[DAY], cc["_cc_start"], cc["_cc_end"])).groupBy(
        probe[CUST].alias("_h_cust"), probe[DAY].alias("_h_day"),
    ).agg(F.min("agreement_suffix").alias("min_agreement_suffix")).withColumn("_held", F.lit(True))
    held = F.broadcast(held) if small else held
    return info.join(held, (info[customer] == held["_h_cust"]) & (info[day] == held["_h_day"]), "left").drop("_h_cust", "_h_day")


def product_gaps(kd: DataFrame, product_contracts: DataFrame, small: bool | None = False) -> DataFrame:
    """Gap key-days with the dates the report shows for them.

    Output columns customer_id, item_suffix, created_date,
    product_start_date, product_end_date: one row per distinct date pair of an
    in-force contract without id, or one row with NULL dates when no contract
    is in force at all. Key-days covered only by contracts with ids give no row.
    """
    events = key_day_events(kd, product_contracts, small)
    keep = ((F.col("_kind") == 2) & (F.col("_products") == 0)) | ((F.col("_kind") == 0) & F.col("_pc_id").isNull())
    return events.where(keep).select(CUST, ITEM, DAY, "product_start_date", "product_end_date").distinct()


def gap_flags(kd: DataFrame, product_contracts: DataFrame, small: bool | None = False) -> DataFrame:
    """One row per gap key-day: customer_id, item_suffix, created_date."""
    events = key_day_events(kd, product_contracts, small)
    return events.where((F.col("_kind") == 2) & ((F.col("_products") == 0) | (F.col("_null_ids") > 0))) \
        .select(CUST, ITEM, DAY)


def attach_coverage(rows: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame,
                    small: bool | None = False, keys_from: DataFrame | None = None) -> DataFrame:
    """Keep the gap rows of ``rows`` and add the five report contract columns.

    ``rows`` carries at least customer_id, item_suffix and created_date; each
    row is judged on its own created_date. A row with several in-force
    contracts without id appears once per distinct date pair. Rows without a
    customer are always gaps and never get a customer-level fill; rows without
    an item are gaps that can still get one. ``keys_from`` is as in
    :func:`coverage_flags`.
    """
    kd = key_days(rows if keys_from is None else keys_from)
    if small is None:
        small = fits_broadcast(kd)
    events = key_day_events(kd, product_contracts, small)
    keep = ((F.col("_kind") == 2) & (F.col("_products") == 0)) | ((F.col("_kind") == 0) & F.col("_pc_id").isNull())
    info = events.where(keep).select(
        F.col(CUST).alias("_g_cust"), F.col(ITEM).alias("_g_item"), F.col(DAY).alias("_g_day"),
        "product_start_date", "product_end_date",
    ).distinct().withColumn("_gap", F.lit(True))
    info = with_agreements(info, "_g_cust", "_g_day", kd, customer_contracts, small)
    info = info.withColumn("contract_customer_id", F.when(F.col("_held"), F.col("_g_cust"))).drop("_held")
    joined = rows.join(
        info,
        (rows[CUST] == info["_g_cust"]) & (rows[DAY] == info["_g_day"]) & rows[ITEM].eqNullSafe(info["_g_item"]),
        "left",
    )
    kept = joined.where(rows[CUST].isNull() | F.col("_gap").isNotNull())
    return kept.drop("_g_cust", "_g_item", "_g_day", "_gap").withColumn(
        "product_contract_id", F.lit(None).cast("bigint")
    )


def coverage_flags(rows: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame | None = None,
                   small: bool | None = False, keys_from: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``is_gap`` and, given customer contracts, ``has_agreement``; all rows kept.

    ``is_gap`` follows the report rule on each row's own created day;
    ``has_agreement`` is true when a customer-level agreement of the row's
    customer is in force that day. Both are computed once per key-day and
    joined back in a single join. ``keys_from`` holds the same key-days as
    ``rows``, such as the order rows before repeated ones were removed; finding
    the key-days then reads three narrow columns instead of whole rows.
    """
    kd = key_days(rows if keys_from is None else keys_from)
    if small is None:
        small = fits_broadcast(kd)
    events = key_day_events(kd, product_contracts, small)
    info = events.where(F.col("_kind") == 2).select(
        F.col(CUST).alias("_i_cust"), F.col(ITEM).alias("_i_item"), F.col(DAY).alias("_i_day"),
        ((F.col("_products") == 0) | (F.col("_null_ids") > 0)).alias("_is_gap"),
    )
    if customer_contracts is not None:
        info = with_agreements(info, "_i_cust", "_i_day", kd, customer_contracts, small)
    joined = rows.join(
        info,
        (rows[CUST] == info["_i_cust"]) & (rows[DAY] == info["_i_day"]) & rows[ITEM].eqNullSafe(info["_i_item"]),
        "left",
    )
    out = joined.withColumn("is_gap", F.coalesce(F.col("_is_gap"), F.lit(True)))
    if customer_contracts is not None:
        out = out.withColumn("has_agreement", F.coalesce(F.col("_held"), F.lit(False)))
    return out.drop("_i_cust", "_i_item", "_i_day", "_is_gap", "_held", "min_agreement_suffix")

"""Contract analytics: coverage islands and holes, overlaps, renewals, daily counts, anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.operators.components import connected_components
from gapwatch.operators.validation import reason_codes
from gapwatch.operators.intervals import (
    daily_distinct_in_force,
    holes_between,
    island_numbers,
    merge_periods,
    overlapping_pairs,
    valid_periods,
)
from gapwatch.schema import PRODUCT_CONTRACT_COLUMNS
from gapwatch.sources.tables import load_tables

KEYS = ["customer_id", "item_suffix"]


def _valid_product(product_contracts: DataFrame) -> DataFrame:
    """Product contract rows usable as periods, repeated rows folded (map-side) before any sweep."""
    return valid_periods(product_contracts.select(*PRODUCT_CONTRACT_COLUMNS), PRODUCT_CONTRACT_COLUMNS).distinct()


def coverage_islands(product_contracts: DataFrame) -> DataFrame:
    """Maximal continuous coverage periods per customer item (touching periods merge)."""
    return merge_periods(_valid_product(product_contracts), KEYS, tolerance=1, id_col="contract_id")


def coverage_holes(product_contracts: DataFrame) -> DataFrame:
    """Uncovered stretches between consecutive coverage islands of each customer item."""
    return holes_between(coverage_islands(product_contracts), KEYS)


def overlapping_product_contracts(product_contracts: DataFrame, bucket_days: int = 64) -> DataFrame:
    """Pairs of distinct product contract rows of one item whose periods share a day."""
    rows = _valid_product(product_contracts)
    pairs = overlapping_pairs(rows, KEYS, "contract_id", bucket_days=bucket_days)
    return pairs.select(
        *KEYS, F.col("id_a").alias("contract_id_a"), F.col("id_b").alias("contract_id_b"),
        "overlap_start", "overlap_end", (F.datediff("overlap_end", "overlap_start") + 1).alias("overlap_days"),
    )


def renewal_lag(product_contracts: DataFrame) -> DataFrame:
    """Days between each product contract and the previous one of its item (negative: overlap).

    Rows are ordered by start date, then contract id, then end date. The
    predecessor is found in two bounded steps instead of one window over all
    rows of an item: within each (item, start day) the rows are ordered by id
    and end; the first row of a day takes the last row of the item's previous
    start day from a per-day table holding one row per item and day.
    """
    rows = _valid_product(product_contracts)
    same_day = Window.partitionBy(*KEYS, "start_date").orderBy("contract_id", "end_date")
    local = rows.withColumn("_prev", F.lag(F.struct("contract_id", "end_date")).over(same_day))
    last_of_day = rows.groupBy(*KEYS, "start_date").agg(F.max(F.struct("contract_id", "end_date")).alias("_last"))
    by_day = Window.partitionBy(*KEYS).orderBy("start_date")
    carried = last_of_day.select(*KEYS, "start_date", F.lag("_last").over(by_day).alias("_carry"))
    joined = local.join(carried, KEYS + ["start_date"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (
        joined.withColumn("_p", prev)
        .where(F.col("_p").isNotNull())
        .select(*KEYS, "contract_id", "start_date", F.col("_p.contract_id").alias("prev_contract_id"),
                F.col("_p.end_date").alias("prev_end_date"),
                (F.datediff("start_date", F.col("_p.end_date")) - 1).alias("lag_days"))
    )


def contract_renewal_chains(product_contracts: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """Renewal chains per customer item: contracts linked when the next starts at most
    ``max_gap_days`` after the earlier one ends, transitively.

    Periods are first swept into runs per item (each period joins the run when
    it starts within the gap of the latest end so far). A contract id with
    periods in several runs of the same item connects those runs; such runs
    are merged by connected components over (item, run) nodes.
    """
    rows = _valid_product(product_contracts)
    runs = island_numbers(rows, KEYS, tolerance=max_gap_days, name="run")
    node = F.struct(*[F.col(k) for k in KEYS], F.col("run"))
    members = runs.select(*KEYS, "contract_id", "start_date", "end_date", node.alias("node"))
    # Runs sharing a contract id: a star from the least run of that id to each other run.
    per_id = members.groupBy(*KEYS, "contract_id").agg(F.min("node").alias("hub"))
    edges = members.join(per_id, KEYS + ["contract_id"]).select(F.col("hub").alias("src"), F.col("node").alias("dst")) \
        .where(F.col("src") != F.col("dst"))
    if edges.isEmpty():
        # No contract id spans two runs: every run is a chain of its own.
        chained = members.withColumn("component", F.col("node"))
    else:
        labels = connected_components(edges)
        chained = members.join(labels, members["node"] == labels["node"], "left").select(
            members["*"], F.coalesce(labels["component"], members["node"]).alias("component"))
    chains = chained.groupBy("component").agg(
        F.min("contract_id").alias("chain_id"),
        F.countDistinct("contract_id").alias("chain_length"),
        F.min("start_date").alias("chain_start"),
        F.max("end_date").alias("chain_end"),
    )
    ids = chained.select(*KEYS, "contract_id", "component").distinct()
    return ids.join(chains, "component").select(*KEYS, "contract_id", "chain_id", "chain_length", "chain_start",
                                                "chain_end")


def daily_contracts_in_force(product_contracts: DataFrame, customer_contracts: DataFrame,
                             first_day=dt.date(2023, 1, 1), last_day=dt.date(2024, 12, 31)) -> DataFrame:
    """Per day of the range: distinct product contract ids and distinct customers with an agreement in force."""
    products = daily_distinct_in_force(product_contracts, "contract_id", first_day, last_day, "product_contracts")
    customers = daily_distinct_in_force(customer_contracts, "customer_id", first_day, last_day,
                                        "customers_with_agreement")
    return products.join(customers, "day")


def contract_interval_anomalies(product_contracts: DataFrame, customer_contracts: DataFrame) -> DataFrame:
    """Contract rows that can never cover an order or break id rules, with reason codes."""
    s, e = F.col("start_date"), F.col("end_date")
    common = [("null_start", s.isNull()), ("null_end", e.isNull()),
              ("end_before_start", s.isNotNull() & e.isNotNull() & (e < s)),
              ("null_customer", F.col("customer_id").isNull())]
    product = product_contracts.select(
        F.lit("product").alias("source"), "customer_id", "item_suffix", "contract_id",
        F.lit(None).cast("int").alias("agreement_suffix"), "start_date", "end_date",
        reason_codes(*common, ("null_item", F.col("item_suffix").isNull()),
                 ("null_contract_id", F.col("contract_id").isNull())).alias("reasons"),
    )
    customer = customer_contracts.select(
        F.lit("customer").alias("source"), "customer_id", F.lit(None).cast("int").alias("item_suffix"),
        F.lit(None).cast("bigint").alias("contract_id"), "agreement_suffix", "start_date", "end_date",
        reason_codes(*common, ("null_suffix", F.col("agreement_suffix").isNull())).alias("reasons"),
    )
    return product.unionByName(customer).where(F.size("reasons") > 0)


# Entry points over a folder of tables.

def _t(spark: SparkSession, root: str, *names):
    t = load_tables(spark, root, names)
    return [t[n] for n in names]


def coverage_islands_at(spark, root):
    return coverage_islands(*_t(spark, root, "product_contracts"))


def coverage_holes_at(spark, root):
    return coverage_holes(*_t(spark, root, "product_contracts"))


def overlapping_product_contracts_at(spark, root):
    return overlapping_product_contracts(*_t(spark, root, "product_contracts"))


def renewal_lag_at(spark, root):
    return renewal_lag(*_t(spark, root, "product_contracts"))


def contract_renewal_chains_at(spark, root):
    return contract_renewal_chains(*_t(spark, root, "product_contracts"))


def daily_contracts_in_force_at(spark, root, first_day=dt.date(2023, 1, 1), last_day=dt.date(2024, 12, 31)):
    return daily_contracts_in_force(*_t(spark, root, "product_contracts", "customer_contracts"), first_day, last_day)


def contract_interval_anomalies_at(spark, root):
    return contract_interval_anomalies(*_t(spark, root, "product_contracts", "customer_contracts"))

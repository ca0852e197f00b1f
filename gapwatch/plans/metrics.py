"""Gap metrics over whole periods: daily counts, rates, rankings and rollups.

Every metric counts a partner's order rows once per distinct value of the 24
report order columns and judges each on its own created day by the report
rule. The distinct rows are computed once, the coverage test runs on their
distinct key-days, and the metrics are aggregations over the flagged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.functions.dates import month_start
from gapwatch.functions.text import normalized_brand
from gapwatch.operators.asof import earliest_started_after, latest_ended_before
from gapwatch.operators.coverage import coverage_flags, distinct_order_rows
from gapwatch.operators.partners import call_type_partners, near_call_types
from gapwatch.plans.report import partner_orders
from gapwatch.schema import DEFAULT_TOKEN
from gapwatch.sources.tables import load_tables


def flagged_partner_rows(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame | None,
                         token: str) -> DataFrame:
    """Distinct partner order rows with ``is_gap`` (and ``has_agreement`` given agreements)."""
    mentioned = partner_orders(orders, token)
    return coverage_flags(distinct_order_rows(mentioned), product_contracts, customer_contracts, keys_from=mentioned)


def _counts():
    gap = F.col("is_gap")
    return [
        F.count(F.lit(1)).alias("partner_rows"),
        F.count(F.when(gap, 1)).alias("gap_rows"),
    ]


def daily_gap_counts(orders, product_contracts, customer_contracts, token=DEFAULT_TOKEN) -> DataFrame:
    """Per created day: partner rows, gap rows, gap rows with an agreement, and the gap rate."""
    flagged = flagged_partner_rows(orders, product_contracts, customer_contracts, token)
    return flagged.groupBy("created_date").agg(
        *_counts(), F.count(F.when(F.col("is_gap") & F.col("has_agreement"), 1)).alias("customer_rows"),
    ).withColumn("gap_rate", F.col("gap_rows") / F.col("partner_rows"))


def partner_daily_gap_counts(orders, product_contracts, customer_contracts, partners) -> DataFrame:
    """Per partner and created day: partner rows, gap rows and gap rows with an agreement.

    An order row belongs to every partner whose token its call type mentions.
    The coverage test runs once per distinct row, whatever the number of
    partners; the partner tag is joined on afterwards by call type.
    """
    mapping = call_type_partners(orders, partners)
    mentioned = orders.join(mapping.select("call_type").distinct(), "call_type", "left_semi")
    flagged = coverage_flags(distinct_order_rows(mentioned), product_contracts, customer_contracts, keys_from=mentioned)
    tagged = flagged.join(mapping, "call_type", "inner")
    return tagged.groupBy("partner_id", "created_date").agg(
        *_counts(), F.count(F.when(F.col("is_gap") & F.col("has_agreement"), 1)).alias("customer_rows"),
    )


def misspelt_partner_orders(orders, product_contracts, partners) -> DataFrame:
    """Order rows that partner reports miss because one letter of the partner's name is wrong in the call type.

    One row per partner and distinct ``order_id``, ``item_suffix``,
    ``customer_id``, ``created_date`` and ``call_type``; ``gap`` tells whether
    the report would have listed it.
    """
    near = near_call_types(orders, partners)
    rows = orders.join(near, "call_type").select("partner_id", "order_id", "item_suffix", "customer_id", "created_date", "call_type").distinct()
    return coverage_flags(rows, product_contracts).withColumnRenamed("is_gap", "gap")


def gap_rate_by_brand_month(orders, product_contracts) -> DataFrame:
    """Monthly gap share of all order rows per normalized brand (any call type)."""
    flagged = coverage_flags(distinct_order_rows(orders), product_contracts, keys_from=orders)
    return (
        flagged.groupBy(month_start("created_date").alias("month"), normalized_brand("brand").alias("brand"))
        .agg(F.count(F.lit(1)).alias("order_rows"), F.count(F.when(F.col("is_gap"), 1)).alias("gap_rows"))
        .withColumn("gap_rate", F.col("gap_rows") / F.col("order_rows"))
    )


def gap_rollup_by_plan_provider(orders, product_contracts, token=DEFAULT_TOKEN) -> DataFrame:
    """Partner and gap rows per (plan, provider), per plan, and overall, in one rollup."""
    flagged = flagged_partner_rows(orders, product_contracts, None, token)
    rolled = flagged.rollup("plan_code", "provider_code").agg(*_counts(), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.alias("level"), "plan_code", "provider_code", "partner_rows", "gap_rows")


def _customer_counts(orders, product_contracts, token) -> DataFrame:
    flagged = flagged_partner_rows(orders, product_contracts, None, token)
    return flagged.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*_counts())


def top_uncovered_customers(orders, product_contracts, token=DEFAULT_TOKEN, k: int = 20) -> DataFrame:
    """The k customers with the most gap rows (ties: smaller customer id first).

    The top-k is taken per partition and merged, so only k rows per
    partition move; the rank is numbered over those k rows.
    """
    per_customer = _customer_counts(orders, product_contracts, token).where(F.col("gap_rows") > 0)
    top = per_customer.orderBy(F.col("gap_rows").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("gap_rows").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "gap_rows", "partner_rows")


def provider_gap_rank(orders, product_contracts, token=DEFAULT_TOKEN) -> DataFrame:
    """Dense rank of providers within each month by gap rows handled."""
    flagged = flagged_partner_rows(orders, product_contracts, None, token)
    counts = (
        flagged.where(F.col("is_gap") & F.col("provider_code").isNotNull())
        .groupBy(month_start("created_date").alias("month"), "provider_code")
        .agg(F.count(F.lit(1)).alias("gap_rows"))
    )
    w = Window.partitionBy("month").orderBy(F.col("gap_rows").desc())
    return counts.withColumn("rank", F.dense_rank().over(w))


def rolling_gap_rate(orders, product_contracts, token=DEFAULT_TOKEN, days: int = 7) -> DataFrame:
    """Trailing ``days``-day totals of partner rows and gap rows, for each day with rows.

    Each day's counts are added to the next ``days - 1`` days by exploding a
    small offset list and re-aggregating, which keeps the work distributed
    instead of sorting all days in one window partition.
    """
    flagged = flagged_partner_rows(orders, product_contracts, None, token)
    daily = flagged.groupBy("created_date").agg(*_counts())
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "created_date", "partner_rows", "gap_rows"
    ).select(F.date_add("created_date", F.col("_k")).alias("day"), "partner_rows", "gap_rows")
    totals = spread.groupBy("day").agg(F.sum("partner_rows").alias("rows_7d"), F.sum("gap_rows").alias("gaps_7d"))
    present = daily.select(F.col("created_date").alias("day"))
    return totals.join(present, "day", "inner").withColumn("rate_7d", F.col("gaps_7d") / F.col("rows_7d"))


def customer_gap_running_total(orders, product_contracts, token=DEFAULT_TOKEN) -> DataFrame:
    """Per customer and day with gap rows: that day's gap rows and the running total."""
    flagged = flagged_partner_rows(orders, product_contracts, None, token)
    daily = (
        flagged.where(F.col("is_gap") & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "created_date").agg(F.count(F.lit(1)).alias("gap_rows"))
    )
    w = Window.partitionBy("customer_id").orderBy("created_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_gap_rows", F.sum("gap_rows").over(w))


def approx_gap_customers_monthly(orders, product_contracts, token=DEFAULT_TOKEN, rsd: float = 0.01) -> DataFrame:
    """Per month, a HyperLogLog++ estimate of distinct customers with a gap row."""
    flagged = flagged_partner_rows(orders, product_contracts, None, token)
    return (
        flagged.where("is_gap")
        .groupBy(month_start("created_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def heavy_gap_customers(orders, product_contracts, token=DEFAULT_TOKEN, s: float = 0.01) -> DataFrame:
    """Customers holding at least a share ``s`` of all gap rows.

    Counts per customer are exact (a partial-then-final aggregation, one row
    per customer); the total is a scalar subquery, so no row is paired with
    another. Exact shares are within any error bound asked of an estimate.
    """
    flagged = flagged_partner_rows(orders, product_contracts, None, token).where("is_gap")
    # Per-customer counts include the NULL customer, so the total is their sum
    # and the scalar subquery reuses the same aggregation.
    per = flagged.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per.select(F.sum("_n")).scalar()
    return per.where(F.col("customer_id").isNotNull()).select(
        "customer_id", (F.col("_n") / total).alias("est_share")).where(F.col("est_share") >= s)


def _gap_probes(orders, product_contracts, token) -> DataFrame:
    flagged = flagged_partner_rows(orders, product_contracts, None, token).where("is_gap")
    return flagged.select("order_id", "item_suffix", "customer_id", "created_date", "status_code")


def lapsed_contract_orders(orders, product_contracts, token=DEFAULT_TOKEN) -> DataFrame:
    """Gap rows with the latest earlier-ended product contract of the same item and the lapse in days."""
    gaps = _gap_probes(orders, product_contracts, token)
    keys = ["customer_id", "item_suffix"]
    kd = gaps.where(F.col("customer_id").isNotNull() & F.col("item_suffix").isNotNull()) \
        .select(*keys, "created_date").distinct()
    hits = latest_ended_before(kd, product_contracts, keys, "created_date").where(F.col("_hit_id").isNotNull())
    return (
        gaps.join(hits, keys + ["created_date"], "inner")
        .select("order_id", "item_suffix", "customer_id", "created_date", "status_code",
                F.col("_hit_id").alias("last_contract_id"), F.col("_hit_date").alias("last_end_date"),
                F.datediff("created_date", "_hit_date").alias("lapse_days"))
        .distinct()
    )


def pending_contract_orders(orders, product_contracts, token=DEFAULT_TOKEN) -> DataFrame:
    """Gap rows with the next later-starting product contract of the same item and the wait in days."""
    gaps = _gap_probes(orders, product_contracts, token)
    keys = ["customer_id", "item_suffix"]
    kd = gaps.where(F.col("customer_id").isNotNull() & F.col("item_suffix").isNotNull()) \
        .select(*keys, "created_date").distinct()
    hits = earliest_started_after(kd, product_contracts, keys, "created_date").where(F.col("_hit_id").isNotNull())
    return (
        gaps.join(hits, keys + ["created_date"], "inner")
        .select("order_id", "item_suffix", "customer_id", "created_date", "status_code",
                F.col("_hit_id").alias("next_contract_id"), F.col("_hit_date").alias("next_start_date"),
                F.datediff("_hit_date", "created_date").alias("wait_days"))
        .distinct()
    )


def approx_lapse_quantiles(orders, product_contracts, token=DEFAULT_TOKEN, accuracy: int = 10_000) -> DataFrame:
    """Per month of the lapsed gap rows: row count and approximate p50, p90, p99 of the lapse.

    ``percentile_approx`` returns values taken from the data whose rank error
    is at most 1/``accuracy`` of the month's rows.
    """
    lapsed = lapsed_contract_orders(orders, product_contracts, token)
    q = F.percentile_approx("lapse_days", [0.5, 0.9, 0.99], accuracy)
    return (
        lapsed.groupBy(month_start("created_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("month", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def gap_reasons(orders, product_contracts, token=DEFAULT_TOKEN) -> DataFrame:
    """Per created day, the partner's gap rows by the reason they lack coverage.

    Reasons, first match wins: ``missing_key`` (no customer or item),
    ``contract_without_id`` (a contract in force that day has no id),
    ``never_contracted`` (the item has no product contract row at all),
    ``between_contracts`` (one contract ended before the day and another starts
    after it), ``lapsed`` (the latest contract ended before the day),
    ``not_yet_started`` (the first contract starts after the day), and
    ``unusable_contract_rows`` (contract rows exist but none with an id and
    valid dates around the day). Everything is decided per customer item and
    day, then counted over distinct partner rows.
    """
    keys = ["customer_id", "item_suffix"]
    gaps = flagged_partner_rows(orders, product_contracts, None, token).where("is_gap") \
        .select(*keys, "created_date")
    kd = gaps.where(F.col("customer_id").isNotNull() & F.col("item_suffix").isNotNull()).distinct()
    from gapwatch.operators.coverage import key_day_events

    null_ids = key_day_events(kd, product_contracts).where((F.col("_kind") == 2) & (F.col("_null_ids") > 0)) \
        .select(*keys, "created_date", F.lit(True).alias("_null_id"))
    contracted = product_contracts.where(F.col("customer_id").isNotNull() & F.col("item_suffix").isNotNull()) \
        .select(*keys).distinct().withColumn("_contracted", F.lit(True))
    before = latest_ended_before(kd, product_contracts, keys, "created_date").select(
        *keys, "created_date", F.col("_hit_id").isNotNull().alias("_before"))
    after = earliest_started_after(kd, product_contracts, keys, "created_date").select(
        *keys, "created_date", F.col("_hit_id").isNotNull().alias("_after"))
    info = kd.join(null_ids, keys + ["created_date"], "left").join(contracted, keys, "left") \
        .join(before, keys + ["created_date"], "left").join(after, keys + ["created_date"], "left")
    reason = (
        F.when(F.col("_null_id"), "contract_without_id")
        .when(F.col("_contracted").isNull(), "never_contracted")
        .when(F.col("_before") & F.col("_after"), "between_contracts")
        .when(F.col("_before"), "lapsed")
        .when(F.col("_after"), "not_yet_started")
        .otherwise("unusable_contract_rows")
    )
    info = info.select(
        F.col("customer_id").alias("_r_cust"), F.col("item_suffix").alias("_r_item"),
        F.col("created_date").alias("_r_day"), reason.alias("_reason"))
    joined = gaps.join(info, (gaps["customer_id"] == info["_r_cust"]) & (gaps["item_suffix"] == info["_r_item"])
                       & (gaps["created_date"] == info["_r_day"]), "left")
    final = F.when(F.col("customer_id").isNull() | F.col("item_suffix").isNull(), "missing_key") \
        .otherwise(F.col("_reason"))
    return joined.groupBy("created_date", final.alias("reason")).agg(F.count(F.lit(1)).alias("gap_rows"))


# Entry points over a folder of tables.

def _t(spark: SparkSession, root: str, *names):
    t = load_tables(spark, root, names)
    return [t[n] for n in names]


def daily_gap_counts_at(spark, root, token=DEFAULT_TOKEN):
    return daily_gap_counts(*_t(spark, root, "service_orders", "product_contracts", "customer_contracts"), token)


def partner_daily_gap_counts_at(spark, root):
    return partner_daily_gap_counts(
        *_t(spark, root, "service_orders", "product_contracts", "customer_contracts", "partners"))


def gap_rate_by_brand_month_at(spark, root):
    return gap_rate_by_brand_month(*_t(spark, root, "service_orders", "product_contracts"))


def gap_rollup_by_plan_provider_at(spark, root, token=DEFAULT_TOKEN):
    return gap_rollup_by_plan_provider(*_t(spark, root, "service_orders", "product_contracts"), token)


def top_uncovered_customers_at(spark, root, token=DEFAULT_TOKEN, k=20):
    return top_uncovered_customers(*_t(spark, root, "service_orders", "product_contracts"), token, k)


def provider_gap_rank_at(spark, root, token=DEFAULT_TOKEN):
    return provider_gap_rank(*_t(spark, root, "service_orders", "product_contracts"), token)


def rolling_gap_rate_at(spark, root, token=DEFAULT_TOKEN):
    return rolling_gap_rate(*_t(spark, root, "service_orders", "product_contracts"), token)


def customer_gap_running_total_at(spark, root, token=DEFAULT_TOKEN):
    return customer_gap_running_total(*_t(spark, root, "service_orders", "product_contracts"), token)


def approx_gap_customers_monthly_at(spark, root, token=DEFAULT_TOKEN):
    return approx_gap_customers_monthly(*_t(spark, root, "service_orders", "product_contracts"), token)


def heavy_gap_customers_at(spark, root, token=DEFAULT_TOKEN, s=0.01):
    return heavy_gap_customers(*_t(spark, root, "service_orders", "product_contracts"), token, s)


def lapsed_contract_orders_at(spark, root, token=DEFAULT_TOKEN):
    return lapsed_contract_orders(*_t(spark, root, "service_orders", "product_contracts"), token)


def pending_contract_orders_at(spark, root, token=DEFAULT_TOKEN):
    return pending_contract_orders(*_t(spark, root, "service_orders", "product_contracts"), token)


def gap_reasons_at(spark, root, token=DEFAULT_TOKEN):
    return gap_reasons(*_t(spark, root, "service_orders", "product_contracts"), token)


def approx_lapse_quantiles_at(spark, root, token=DEFAULT_TOKEN):
    return approx_lapse_quantiles(*_t(spark, root, "service_orders", "product_contracts"), token)

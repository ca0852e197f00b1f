"""Where and since when coverage gaps are frequent: attribute combinations and changes of a provider's gap rate."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.text import normalized_brand
from gapwatch.operators.coverage import DAY, coverage_flags, distinct_order_rows
from gapwatch.plans.metrics import flagged_partner_rows
from gapwatch.schema import DEFAULT_TOKEN
from gapwatch.session import shared_dir
from gapwatch.sources.tables import load_tables

ATTRIBUTES = ["brand", "plan_code", "provider_code", "merchandise_code", "service_unit", "origin_code"]


def gap_attribute_patterns(orders: DataFrame, product_contracts: DataFrame, token: str = DEFAULT_TOKEN, one_in: int = 200) -> DataFrame:
    """Every combination of order attributes held by at least one in ``one_in`` of a partner's gap rows.

    A combination gives a value to one or more of brand, plan, provider,
    merchandise, unit and origin; the others are NULL. ``lift`` is its gap rate
    over that of all the partner's rows.

    Values too rare on their own can't be part of a frequent combination. They
    are blanked first, which leaves at most ``one_in`` values per attribute to
    combine, whatever the number of units or providers.
    """
    flagged = flagged_partner_rows(orders, product_contracts, None, token).withColumn("brand", normalized_brand("brand"))
    cells = flagged.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("partner_rows"), F.count_if("is_gap").alias("gap_rows"))
    shared_dir(orders.sparkSession)
    cells = cells.checkpoint()
    all_gaps, all_rows = cells.agg(F.sum("gap_rows"), F.sum("partner_rows")).first()
    held = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES))).alias("h")
    # At most one_in values for each attribute.
    frequent = cells.where("gap_rows > 0").select(held, "gap_rows").groupBy("h").agg(F.sum("gap_rows").alias("n")).where(
        F.col("h.value").isNotNull() & (F.col("n") * one_in >= F.lit(all_gaps))).select("h.*").collect()
    kept = {a: [value for attribute, value in frequent if attribute == a] for a in ATTRIBUTES}
    combined = cells.select(*(F.when(F.col(a).isin(kept[a]), F.col(a)).alias(a) for a in ATTRIBUTES), "gap_rows", "partner_rows").cube(
        *ATTRIBUTES).agg(F.sum("gap_rows").alias("gap_rows"), F.sum("partner_rows").alias("partner_rows"),
                         *(F.grouping(a).alias(f"_no_{a}") for a in ATTRIBUTES))
    for a in ATTRIBUTES:
        combined = combined.where((F.col(f"_no_{a}") == 1) | F.col(a).isNotNull())
    lift = F.col("gap_rows") / F.col("partner_rows") / (F.lit(all_gaps) / F.lit(all_rows))
    return combined.where(F.coalesce(*ATTRIBUTES).isNotNull() & (F.col("gap_rows") * one_in >= F.lit(all_gaps))).select(
        *ATTRIBUTES, "gap_rows", "partner_rows", lift.alias("lift"))


def level_starts(rows: Iterable[int], gaps: Iterable[int], penalty: float) -> list[int]:
    """Places at which the gap rate of a series of days moves to a new level, 0 included.

    A level with n rows and g gaps costs ``g * (n - g) / n``, each further
    level ``penalty``; the cut with the least total is found exactly. Of cuts
    equal within 1e-9, fewer levels win, then the earlier first difference.
    """
    n, g = (np.concatenate([[0], np.cumsum(np.asarray(x, dtype=float))]) for x in (rows, gaps))
    days = len(n) - 1
    # Least cost, levels and next start of the days from each place on.
    rest, levels, following = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.zeros(days + 1, dtype=int)
    for i in range(days - 1, -1, -1):
        held, missed = n[i + 1:] - n[i], g[i + 1:] - g[i]
        total = missed * (held - missed) / held + rest[i + 1:]
        total[:-1] += penalty
        least = total <= total.min() + 1e-9
        fewest = levels[i + 1:][least].min()
        j = int(np.argmax(least & (levels[i + 1:] == fewest)))
        rest[i], levels[i], following[i] = total[j], fewest + 1, i + 1 + j
    found, at = [], 0
    while at < days:
        found.append(at)
        at = int(following[at])
    return found


def gap_rate_change_points(orders: DataFrame, product_contracts: DataFrame, penalty: float = 4.0) -> DataFrame:
    """Per service provider, the stretches of days with a steady gap rate and how much each differs from the one before.

    Order rows are counted per provider and day first, so the search for levels
    gets one row per calendar day however many orders a provider has.
    """
    served = orders.where("provider_code IS NOT NULL")
    flagged = coverage_flags(distinct_order_rows(served), product_contracts, keys_from=served)
    daily = flagged.groupBy("provider_code", DAY).agg(F.count(F.lit(1)).alias("order_rows"), F.count_if("is_gap").alias("gap_rows"))

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values(DAY, ignore_index=True)
        level = np.zeros(len(days), dtype=int)
        level[level_starts(days["order_rows"], days["gap_rows"], penalty)[1:]] = 1
        found = days.groupby(level.cumsum()).agg(
            provider_code=("provider_code", "first"), level_start=(DAY, "first"), level_end=(DAY, "last"),
            order_rows=("order_rows", "sum"), gap_rows=("gap_rows", "sum"))
        found["gap_rate"] = found["gap_rows"] / found["order_rows"]
        return found

    found = daily.groupBy("provider_code").applyInPandas(
        levels, "provider_code string, level_start date, level_end date, order_rows long, gap_rows long, gap_rate double")
    before = F.expr("lag(gap_rate) OVER (PARTITION BY provider_code ORDER BY level_start)")
    return found.withColumn("rate_change", F.col("gap_rate") - before)


# Entry points over a folder of tables.

def _t(spark: SparkSession, root: str):
    t = load_tables(spark, root, ("service_orders", "product_contracts"))
    return t["service_orders"], t["product_contracts"]


def gap_attribute_patterns_at(spark, root, token=DEFAULT_TOKEN):
    return gap_attribute_patterns(*_t(spark, root), token)


def gap_rate_change_points_at(spark, root, penalty=4.0):
    return gap_rate_change_points(*_t(spark, root), penalty)

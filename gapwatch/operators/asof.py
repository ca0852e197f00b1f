"""As-of lookups: the nearest contract before or after each probe day.

Contracts are first reduced to one candidate per key and day (the smallest id
ending, or starting, that day) by a partial aggregation. Probes and those
candidates of one key are then merged into a single sorted stream and the
answer is carried along it with a running window: the sweep is bounded by the
key's calendar span, and no probe is paired with every contract of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_keys(contracts: DataFrame, keys: list[str]) -> DataFrame:
    """Contracts whose keys are all set: a NULL key never equals a probe's key."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return contracts.where(cond)


def latest_ended_before(probes: DataFrame, contracts: DataFrame, keys: list[str], day: str) -> DataFrame:
    """For each probe row, the contract with the latest ``end_date`` strictly before ``day``.

    Ties on the end date go to the smallest ``contract_id``. Contracts need a
    non-NULL id and end date. Output: probe columns plus ``_hit_id`` and
    ``_hit_date`` (NULL when no contract qualifies).
    """
    c = _with_keys(contracts, keys).where(F.col("contract_id").isNotNull() & F.col("end_date").isNotNull()) \
        .groupBy(*keys, F.col("end_date").alias("_t")).agg(F.min("contract_id").alias("_cid")).select(
            *keys, "_t", F.lit(0).alias("_kind"), "_cid", F.lit(None).cast("date").alias(day))
    p = probes.select(*keys, F.col(day).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("bigint").alias("_cid"), F.col(day))
    # At equal dates probes sort first, so a contract ending on the probe day is
    # not "before" it; among equal end dates the smallest id sorts last and wins.
    w = Window.partitionBy(*keys).orderBy(F.col("_t"), F.col("_kind").desc(), F.col("_cid").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = F.last(F.when(F.col("_kind") == 0, F.struct(F.col("_cid").alias("id"), F.col("_t").alias("d"))),
                 ignorenulls=True).over(w)
    out = c.unionByName(p).withColumn("_hit", hit).where(F.col("_kind") == 1)
    return out.select(*keys, day, F.col("_hit.id").alias("_hit_id"), F.col("_hit.d").alias("_hit_date"))


def earliest_started_after(probes: DataFrame, contracts: DataFrame, keys: list[str], day: str) -> DataFrame:
    """For each probe row, the contract with the earliest ``start_date`` strictly after ``day``.

    Ties on the start date go to the smallest ``contract_id``. Output as in
    :func:`latest_ended_before`.
    """
    c = _with_keys(contracts, keys).where(F.col("contract_id").isNotNull() & F.col("start_date").isNotNull()) \
        .groupBy(*keys, F.col("start_date").alias("_t")).agg(F.min("contract_id").alias("_cid")).select(
            *keys, "_t", F.lit(0).alias("_kind"), "_cid", F.lit(None).cast("date").alias(day))
    p = probes.select(*keys, F.col(day).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("bigint").alias("_cid"), F.col(day))
    # At equal dates contracts sort first, so a contract starting on the probe
    # day is not "after" it; among equal starts the smallest id comes first.
    w = Window.partitionBy(*keys).orderBy(F.col("_t"), F.col("_kind"), F.col("_cid")) \
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    hit = F.first(F.when(F.col("_kind") == 0, F.struct(F.col("_cid").alias("id"), F.col("_t").alias("d"))),
                  ignorenulls=True).over(w)
    out = c.unionByName(p).withColumn("_hit", hit).where(F.col("_kind") == 1)
    return out.select(*keys, day, F.col("_hit.id").alias("_hit_id"), F.col("_hit.d").alias("_hit_date"))

"""Forecast of a partner's daily coverage-gap rows for the coming weeks, and its back-test.

The forecast for a future day is the weighted mean of the same weekday over
the whole history of daily gap rows: a day's weight halves every
``HALF_LIFE`` days, and one day counts at most as ``SURGE`` times the
weekday's 90th percentile, so a single surge doesn't drag the forecast along.
All steps after the daily counts work on one short series per partner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.plans.metrics import flagged_partner_rows, partner_daily_gap_counts
from gapwatch.schema import DEFAULT_TOKEN
from gapwatch.session import shared_dir

HALF_LIFE, SURGE = 56.0, 1.5


def daily_gap_history(orders: DataFrame, product_contracts: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Gap rows per created day from the first to the last day with partner rows, zeros filled."""
    flagged = flagged_partner_rows(orders, product_contracts, None, token)
    daily = flagged.groupBy("created_date").agg(F.count(F.when(F.col("is_gap"), 1)).alias("gap_rows"))
    bounds = daily.select(F.min("created_date").alias("lo"), F.max("created_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("created_date"))
    return calendar.join(daily, "created_date", "left").fillna(0, ["gap_rows"])


def weekday_profile(history: DataFrame, last: Column, keys: list[str]) -> DataFrame:
    """Forecast and 10th to 90th percentile of ``gap_rows`` per ``keys`` and weekday, as seen after day ``last``."""
    day = history.withColumns({
        "weekday": F.dayofweek("created_date"), "_weight": F.pow(F.lit(0.5), F.datediff(last, "created_date") / HALF_LIFE)})
    # Percentiles take whole frequencies.
    often = F.ceil(F.col("_weight") * 1000)
    bands = day.groupBy(*keys, "weekday").agg(
        F.percentile("gap_rows", F.array(F.lit(0.1), F.lit(0.9)), often).alias("_band"), F.count(F.lit(1)).alias("history_days"))
    limited = F.least(F.col("gap_rows"), SURGE * F.col("_band")[1] + 1)
    return day.join(bands, [*keys, "weekday"]).groupBy(*keys, "weekday").agg(
        (F.sum(F.col("_weight") * limited) / F.sum("_weight")).alias("forecast"),
        F.first("_band")[0].alias("lower"), F.first("_band")[1].alias("upper"), F.first("history_days").alias("history_days"))


def forecast_daily_gaps(history: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast ``horizon_days`` days after the last history day.

    Output: day, weekday (1 = Sunday), forecast_gap_rows, lower, upper,
    history_days (days the weekday's estimate rests on).
    """
    last = history.select(F.max("created_date")).scalar()
    future = history.sparkSession.range(1, horizon_days + 1).select(F.date_add(last, F.col("id").cast("int")).alias("day"))
    return future.withColumn("weekday", F.dayofweek("day")).join(weekday_profile(history, last, []), "weekday", "left").select(
        "day", "weekday", F.col("forecast").alias("forecast_gap_rows"), "lower", "upper", "history_days")


def gap_forecast_accuracy(orders: DataFrame, product_contracts: DataFrame, customer_contracts: DataFrame, partners: DataFrame,
                          first_cutoff=dt.date(2024, 7, 15), cutoffs: int = 6, horizon_days: int = 28) -> DataFrame:
    """How far forecasts made at earlier cut-off days missed the gap counts of the weeks held out.

    Cut-offs lie ``horizon_days`` apart; each forecast uses only orders created
    before its cut-off. One row per partner and cut-off: ``actual`` and
    ``forecast`` daily values, the root mean squared error ``rmse``, and
    ``flat_rmse`` of a constant forecast, the mean of the history.
    """
    counts = partner_daily_gap_counts(orders, product_contracts, customer_contracts, partners).select("partner_id", "created_date", "gap_rows")
    begin = orders.select(F.min("created_date")).first()[0] or first_cutoff
    days = [first_cutoff + dt.timedelta(days=horizon_days * n) for n in range(cutoffs + 1)]
    begin = min(begin, days[0])
    calendar = F.explode(F.sequence(F.lit(begin), F.lit(days[-1] - dt.timedelta(days=1)))).alias("created_date")
    series = partners.select("partner_id").distinct().select("partner_id", calendar).join(counts, ["partner_id", "created_date"], "left") \
        .fillna(0, ["gap_rows"]).select("*", F.explode(F.array(*map(F.lit, days[:-1]))).alias("cutoff"))
    # A partner's series has a row per calendar day and cut-off, whatever the number of orders.
    series = series.where(F.col("created_date") < F.date_add("cutoff", horizon_days)).checkpoint()
    keys = ["partner_id", "cutoff"]
    before = series.where("created_date < cutoff")
    flat = before.groupBy(*keys).agg(F.avg("gap_rows").alias("_flat"))
    profile = weekday_profile(before, F.date_sub("cutoff", 1), keys).select(*keys, "weekday", "forecast")
    held = series.where("created_date >= cutoff").withColumn("weekday", F.dayofweek("created_date")) \
        .join(profile, [*keys, "weekday"], "left").join(flat, keys, "left").fillna(0.0, ["forecast", "_flat"])
    values = F.array_sort(F.collect_list(F.struct("created_date", "gap_rows", "forecast")))
    return held.groupBy(*keys).agg(
        values.alias("_days"), F.sqrt(F.avg(F.pow(F.col("gap_rows") - F.col("forecast"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("gap_rows") - F.col("_flat"), 2))).alias("flat_rmse"),
    ).select(*keys, F.col("_days.gap_rows").alias("actual"), F.col("_days.forecast").alias("forecast"), "rmse", "flat_rmse")


def daily_gap_forecast_at(spark: SparkSession, root: str, token: str = DEFAULT_TOKEN, horizon_days: int = 28) -> DataFrame:
    from gapwatch.sources.tables import load_tables

    t = load_tables(spark, root, ("service_orders", "product_contracts"))
    return forecast_daily_gaps(daily_gap_history(t["service_orders"], t["product_contracts"], token), horizon_days)



def gap_forecast_accuracy_at(spark: SparkSession, root: str) -> DataFrame:
    from gapwatch.sources.tables import load_tables

    t = load_tables(spark, root, ("service_orders", "product_contracts", "customer_contracts", "partners"))
    shared_dir(spark)
    return gap_forecast_accuracy(*t.values())

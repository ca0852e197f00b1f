"""Learned models: held-out accuracy of the risk score, back-test of the forecast."""

from __future__ import annotations

import datetime as dt

from table_cases import table_root
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from gapwatch.models import forecast, gap_risk
from gapwatch.plans.metrics import flagged_partner_rows
from gapwatch.sources.tables import load_tables


def test_risk_scores_separate_gaps_on_later_orders(spark, scratch):
    t = load_tables(spark, table_root("sf0.01"), ("service_orders", "product_contracts"))
    model_path = f"{scratch}/model"
    gap_risk.train_gap_risk(t["service_orders"], t["product_contracts"], model_path)
    scores = gap_risk.score_gap_risk(t["service_orders"], model_path)
    assert scores.where("risk < 0 or risk > 1").count() == 0
    truth = flagged_partner_rows(t["service_orders"], t["product_contracts"], None, "VALMERE") \
        .where(F.col("created_date") >= "2024-07-01")
    keys = ["order_id", "item_suffix", "customer_id", "created_date", "status_code"]
    labels = truth.groupBy(*keys).agg(F.max(F.col("is_gap").cast("double")).alias("label"))
    joined = scores.join(labels, [scores[k].eqNullSafe(labels[k]) for k in keys]).select("risk", "label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(joined)
    assert auc >= 0.6
    assert scores.where(F.col("created_date") < "2024-07-01").count() == 0


def test_training_rates_leave_out_the_rows_own_label(spark):
    # Made up: every order has a customer of its own, so other orders tell nothing about it.
    keys = ["item_suffix", "brand_key", "plan_code", "provider_code", "merchandise_code", "service_unit"]
    rows = spark.range(40).select(F.col("id").alias("order_id"), F.col("id").alias("customer_id"), (F.col("id") % 4 == 0).cast("double").alias("label"),
                                  *(F.lit("same").alias(k) for k in keys))
    encoded = gap_risk.encode_from_other_orders(rows).collect()
    assert len(encoded) == 40 and all(abs(r.te_customer - 0.25) < 1e-9 for r in encoded)
    parts = {r.te_brand for r in encoded}
    assert 1 < len(parts) <= gap_risk.FOLDS


def test_forecast_beats_flat_mean_on_held_out_weeks(spark):
    t = load_tables(spark, table_root("sf0.1"), ("service_orders", "product_contracts"))
    history = forecast.daily_gap_history(t["service_orders"], t["product_contracts"]).cache()
    cut = dt.date(2024, 11, 30)
    fitted = forecast.forecast_daily_gaps(history.where(F.col("created_date") <= cut), horizon_days=28)
    actual = history.where((F.col("created_date") > cut) & (F.col("created_date") <= cut + dt.timedelta(days=28)))
    joined = fitted.join(actual, fitted["day"] == actual["created_date"])
    mae = joined.select(F.avg(F.abs(F.col("forecast_gap_rows") - F.col("gap_rows")))).first()[0]
    mean = history.where(F.col("created_date") <= cut).select(F.avg("gap_rows")).first()[0]
    flat = actual.select(F.avg(F.abs(F.col("gap_rows") - F.lit(mean)))).first()[0]
    assert joined.count() == 28
    assert mae < flat


def test_back_test_beats_flat_forecasts_and_ignores_later_orders(spark):
    t = load_tables(spark, table_root("sf0.1"), ("service_orders", "product_contracts", "customer_contracts", "partners"))
    found = forecast.gap_forecast_accuracy(*t.values()).collect()
    assert len(found) == 6 * t["partners"].count()
    busy = [r for r in found if sum(r.actual) >= 28]
    assert busy and sum(r.rmse ** 2 for r in busy) < sum(r.flat_rmse ** 2 for r in busy)
    assert all(len(r.actual) == len(r.forecast) == 28 and min(r.forecast) >= 0 for r in found)
    orders = t["service_orders"].where(F.col("created_date") < "2024-07-15")
    earlier = forecast.gap_forecast_accuracy(orders, *list(t.values())[1:], cutoffs=1).collect()
    assert {r.partner_id: r.forecast for r in earlier} == {r.partner_id: r.forecast for r in found if r.cutoff == dt.date(2024, 7, 15)}

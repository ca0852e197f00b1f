"""Chance that a new partner order lacks product coverage, learned from past orders.

Labels come from the report rule on the training period. Features use only
the order row itself (never the contract tables), so a new order can be
scored the moment it arrives:

* smoothed gap rates of the row's customer item, customer, brand, plan,
  provider, merchandise code and servicing unit in the training period
  (target encoding, computed with grouped aggregations and joined back); a
  training row gets the rates of other orders, never its own label;
* plan timing: days from plan start and purchase to the order, days to plan
  expiry, and whether plan dates or keys are missing.

A logistic regression from Spark ML combines them. The encodings and the
fitted pipeline are stored together under one folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.functions.text import normalized_brand
from gapwatch.plans.metrics import flagged_partner_rows
from gapwatch.schema import DEFAULT_TOKEN

# Keys whose training gap rate becomes a feature; each entry is (name, key columns).
ENCODED_KEYS = [
    ("item", ["customer_id", "item_suffix"]),
    ("customer", ["customer_id"]),
    ("brand", ["brand_key"]),
    ("plan", ["plan_code"]),
    ("provider", ["provider_code"]),
    ("merchandise", ["merchandise_code"]),
    ("unit", ["service_unit"]),
]
PRIOR_WEIGHT = 5.0
FOLDS = 5


def _base_features(rows: DataFrame) -> DataFrame:
    def days(a, b):
        return F.coalesce(F.datediff(a, b).cast("double"), F.lit(0.0))

    return rows.withColumn("brand_key", normalized_brand("brand")).select(
        "*",
        days("created_date", "plan_start_date").alias("f_plan_age"),
        days("created_date", "plan_purchase_date").alias("f_purchase_age"),
        days("plan_expiry_date", "created_date").alias("f_to_expiry"),
        F.coalesce((F.datediff("plan_expiry_date", "created_date") < 0).cast("double"), F.lit(0.0)).alias("f_expired"),
        F.col("plan_expiry_date").isNull().cast("double").alias("f_no_plan_dates"),
        F.col("customer_id").isNull().cast("double").alias("f_no_customer"),
        F.col("item_suffix").isNull().cast("double").alias("f_no_item"),
    )


def fit_encodings(train: DataFrame) -> dict[str, DataFrame]:
    """Smoothed training gap rate per key value: (sum + prior * mean) / (count + prior)."""
    mean = train.select(F.avg("label")).scalar()
    out = {}
    for name, keys in ENCODED_KEYS:
        grouped = train.dropna(subset=list(keys)).groupBy(*keys).agg(
            ((F.sum("label") + PRIOR_WEIGHT * mean) / (F.count(F.lit(1)) + PRIOR_WEIGHT)).alias(f"te_{name}"))
        out[name] = grouped
    out["_prior"] = train.sparkSession.range(1).select(mean.alias("prior"))
    return out


def apply_encodings(rows: DataFrame, encodings: dict[str, DataFrame]) -> DataFrame:
    prior = encodings["_prior"].select(F.col("prior")).scalar()
    out = rows
    for name, keys in ENCODED_KEYS:
        out = out.join(encodings[name], keys, "left").withColumn(
            f"te_{name}", F.coalesce(F.col(f"te_{name}"), prior))
    return out


def encode_from_other_orders(train: DataFrame) -> DataFrame:
    """``train`` with the gap rates of its keys, each taken from the parts of the orders that the row isn't in."""
    mean = train.select(F.avg("label")).scalar()
    out = train.withColumn("_fold", F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)))
    parts = out
    for name, keys in ENCODED_KEYS:
        sums = parts.dropna(subset=list(keys)).groupBy(*keys, "_fold").agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
        # At most one row per part for each key.
        whole = Window.partitionBy(*keys)
        others = (F.sum("_s").over(whole) - F.col("_s") + PRIOR_WEIGHT * mean) / (F.sum("_n").over(whole) - F.col("_n") + PRIOR_WEIGHT)
        out = out.join(sums.select(*keys, "_fold", others.alias(f"te_{name}")), [*keys, "_fold"], "left").withColumn(
            f"te_{name}", F.coalesce(F.col(f"te_{name}"), mean))
    return out.drop("_fold")


FEATURES = ["f_plan_age", "f_purchase_age", "f_to_expiry", "f_expired", "f_no_plan_dates", "f_no_customer",
            "f_no_item"] + [f"te_{name}" for name, _ in ENCODED_KEYS]


def labelled_rows(orders, product_contracts, token=DEFAULT_TOKEN) -> DataFrame:
    """Distinct partner rows with label 1 for a gap row, else 0."""
    flagged = flagged_partner_rows(orders, product_contracts, None, token)
    return _base_features(flagged.withColumn("label", F.col("is_gap").cast("double")))


def train_gap_risk(orders, product_contracts, model_path: str, token=DEFAULT_TOKEN,
                   split_day=dt.date(2024, 7, 1)) -> PipelineModel:
    """Fit on partner rows created before ``split_day`` and store encodings and pipeline
    under ``model_path``, which must not exist yet."""
    rows = labelled_rows(orders, product_contracts, token)
    # The training rows feed seven encodings and every optimizer pass: keep them
    # rather than re-running the coverage test each time.
    train = rows.where(F.col("created_date") < F.lit(split_day)).persist()
    try:
        encodings = fit_encodings(train)
        for name, df in encodings.items():
            df.write.parquet(f"{model_path}/encodings/{name}")
        features = encode_from_other_orders(train).select("label", *FEATURES).persist()
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ])
        model = pipeline.fit(features)
        features.unpersist()
    finally:
        train.unpersist()
    model.write().save(f"{model_path}/pipeline")
    return model


def _load_encodings(spark: SparkSession, model_path: str) -> dict[str, DataFrame]:
    names = [n for n, _ in ENCODED_KEYS] + ["_prior"]
    return {n: spark.read.parquet(f"{model_path}/encodings/{n}") for n in names}


def score_gap_risk(orders: DataFrame, model_path: str, token=DEFAULT_TOKEN, from_day=dt.date(2024, 7, 1)) -> DataFrame:
    """Score distinct partner rows created on or after ``from_day`` with the stored model.

    Reads no contract table. Output: order_id, item_suffix, customer_id,
    created_date, status_code, risk.
    """
    from gapwatch.operators.coverage import distinct_order_rows
    from gapwatch.plans.report import partner_orders

    spark = orders.sparkSession
    rows = distinct_order_rows(partner_orders(orders.where(F.col("created_date") >= F.lit(from_day)), token))
    features = apply_encodings(_base_features(rows), _load_encodings(spark, model_path))
    model = PipelineModel.load(f"{model_path}/pipeline")
    scored = model.transform(features)
    return scored.select("order_id", "item_suffix", "customer_id", "created_date", "status_code",
                         vector_to_array("probability")[1].alias("risk"))


def gap_risk_model_at(spark: SparkSession, root: str, token=DEFAULT_TOKEN) -> DataFrame:
    """Train on the folder's tables, store model and scores under the shared folder, return the scores."""
    from gapwatch.session import scratch_path
    from gapwatch.sources.tables import load_tables

    t = load_tables(spark, root, ("service_orders", "product_contracts"))
    model_path = scratch_path(spark, "gap_risk_model")
    train_gap_risk(t["service_orders"], t["product_contracts"], model_path, token)
    scores_path = f"{model_path}/scores"
    score_gap_risk(t["service_orders"], model_path, token).write.parquet(scores_path)
    return spark.read.parquet(scores_path)

"""Incremental landing: increments, restarts after a stop, validation counts."""

from __future__ import annotations

import json
import os

from table_cases import rows_of, table_root
from pyspark.sql import functions as F

from gapwatch.jobs import landing
from gapwatch.sources.tables import read_table


def _source(spark):
    return read_table(spark, f"{table_root('sf0.001')}/service_orders.parquet")


def test_increments_land_every_row_once(spark, scratch):
    src = _source(spark)
    table = os.path.join(scratch, "landed")
    cut = "2024-01-01"
    assert landing.land_all(src.where(F.col("loaded_at") < cut), table) == 1
    assert landing.land_increment(src.where(F.col("loaded_at") < cut), table) is None
    assert landing.land_all(src, table) == 1
    assert rows_of(landing.read_landed(spark, table)) == rows_of(src)
    counts = landing.read_validation(spark, table)
    total = counts.agg(F.sum("rows"), F.sum("null_customer")).first()
    assert total[0] == src.count()
    assert total[1] == src.where(F.col("customer_id").isNull()).count()


def test_stopped_run_is_redone_with_its_recorded_range(spark, scratch):
    src = _source(spark)
    table = os.path.join(scratch, "landed")
    landing.land_increment(src.where(F.col("loaded_at") < "2023-07-01"), table)
    # Simulate a run that recorded its intent and wrote part of its rows, then stopped.
    high = src.select(F.unix_micros(F.max("loaded_at"))).first()[0]
    low = json.loads(open(os.path.join(table, "_landing", "commit", f"{1:010d}.json")).read())["high"]
    intent = {"run": 2, "low": low, "high": high}
    os.makedirs(os.path.join(table, "_landing", "intent"), exist_ok=True)
    with open(os.path.join(table, "_landing", "intent", f"{2:010d}.json"), "w") as f:
        json.dump(intent, f)
    partial = src.where((F.unix_micros("loaded_at") > low) & (F.col("created_date") < "2024-01-01")) \
        .withColumn("landing_run", F.lit(2)).withColumn("landing_attempt", F.lit("stopped"))
    partial.write.mode("append").partitionBy("created_date", "landing_run", "landing_attempt").parquet(table)
    assert landing.read_landed(spark, table).count() < src.count()  # uncommitted rows are not visible
    landing.land_all(src, table)
    assert rows_of(landing.read_landed(spark, table)) == rows_of(src)


def test_equal_load_times_stay_in_one_run(spark, scratch):
    src = _source(spark)
    t = src.select(F.max("loaded_at")).first()[0]
    dup = src.where(F.col("loaded_at") == t).limit(1)
    both = src.unionByName(dup)
    table = os.path.join(scratch, "landed")
    landing.land_all(both.where(F.col("loaded_at") < t), table)
    landing.land_all(both, table)
    assert rows_of(landing.read_landed(spark, table)) == rows_of(both)

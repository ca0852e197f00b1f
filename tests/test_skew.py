"""Results stay exact when one customer holds a third of all rows and skewed partitions are split."""

from __future__ import annotations

import datetime as dt
import os
import random

from table_cases import duck_rows, rows_of
from edge_tables import CC_SCHEMA, ORDER_SCHEMA, PC_SCHEMA, order

from gapwatch.plans import metrics
from gapwatch.plans.sql import reference_sql

D0 = dt.date(2024, 1, 1)


def _tables(seed: int = 7):
    # Made-up data: customer 1 is a fleet customer with a third of the rows over many items and days.
    rnd = random.Random(seed)
    orders, pcs, ccs = [], [], []
    n = 3000
    for i in range(n):
        cust = 1 if i % 3 == 0 else rnd.randint(2, 400)
        item = rnd.randint(1, 60) if cust == 1 else rnd.randint(1, 3)
        day = D0 + dt.timedelta(days=rnd.randint(0, 90))
        orders.append(order(i, customer=cust, item=item, created=day, call_type=rnd.choice(["VALMERE x", "other"]),
                            status_code=rnd.choice(["OP", "CL"])))
    for cust in range(1, 401):
        for item in range(1, 61 if cust == 1 else 4):
            if rnd.random() < 0.6:
                start = D0 + dt.timedelta(days=rnd.randint(-30, 60))
                cid = None if rnd.random() < 0.02 else cust * 100 + item
                pcs.append((cust, item, cid, start, start + dt.timedelta(days=rnd.randint(5, 60))))
        if rnd.random() < 0.4:
            start = D0 + dt.timedelta(days=rnd.randint(-30, 60))
            ccs.append((cust, rnd.randint(1, 5), start, start + dt.timedelta(days=40)))
    return orders, pcs, ccs


def test_counts_exact_under_split_skewed_partitions(spark, scratch):
    orders, pcs, ccs = _tables()
    root = os.path.join(scratch, "tables")
    for name, rows, schema in (("service_orders", orders, ORDER_SCHEMA), ("product_contracts", pcs, PC_SCHEMA),
                               ("customer_contracts", ccs, CC_SCHEMA)):
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(os.path.join(root, f"{name}.parquet"))
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = rows_of(metrics.daily_gap_counts_at(spark, root))
        gaps = rows_of(metrics.gap_reasons_at(spark, root))
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert got == duck_rows(reference_sql("daily_gap_counts"), root)
    assert gaps == duck_rows(reference_sql("gap_reasons"), root)
    assert sum(r[2] for r in got) > 0

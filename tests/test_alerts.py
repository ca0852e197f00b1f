"""Alerts over two streams: late and repeated contracts, input out of order, and a restart. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from gapwatch.streaming.alerts import CONTRACT_SCHEMA, ORDER_SCHEMA, read_alerts, start_alert_stream

UTC = dt.timezone.utc


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, tzinfo=UTC)


DAY, YEAR_END = dt.date(2024, 1, 2), dt.date(2024, 12, 31)
ORDERS = [(i, 1, i, DAY, "OP", at(2)) for i in range(1, 7)] + [(9, 1, None, DAY, "OP", at(2)), (8, None, 2, DAY, None, at(2))]
# Customer 1 is covered in time, 2 late, 3 never; 4 late, but a contract without id was there before; 5 by one that another without id undoes later; 6 by one without id alone.
CONTRACTS = [(1, 1, 11, at(9)), (2, 1, 12, at(20)), (2, 1, 13, at(25)), (4, 1, 14, at(20)), (4, 1, None, at(15)), (5, 1, 15, at(20)), (5, 1, None, at(21)), (6, 1, None, at(3)), (3, 2, 16, at(1))]
RESOLVED = {2: at(20), 3: None, 4: None, 5: at(20), 6: None, 8: None, 9: None}


def test_alerts_do_not_depend_on_order_repeats_or_restarts(spark, scratch):
    contracts = [(c, i, n, dt.date(2024, 1, 1), YEAR_END, a) for c, i, n, a in CONTRACTS]
    portions = [(ORDERS[:4], contracts[5:]), (ORDERS[3:], contracts[:6]), (ORDERS[:1], contracts[:2])]
    for n, order in enumerate(([0, 1, 2], [2, 1, 0])):
        base = f"{scratch}/{n}"
        for i in order:  # each round starts the query anew from its checkpoint
            spark.createDataFrame(portions[i][0], ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/orders")
            spark.createDataFrame(portions[i][1], CONTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/contracts")
            streams = [spark.readStream.schema(s).parquet(f"{base}/{name}") for s, name in ((ORDER_SCHEMA, "orders"), (CONTRACT_SCHEMA, "contracts"))]
            start_alert_stream(*streams, root=f"{base}/out", checkpoint_path=f"{base}/checkpoint").awaitTermination()
        rows = read_alerts(spark, f"{base}/out").selectExpr("order_id", "unix_seconds(raised_at) r", "unix_seconds(resolved_at) s").collect()
        assert len(rows) == len(RESOLVED) and {r.r for r in rows} == {int(at(9).timestamp())}
        assert {r.order_id: r.s for r in rows} == {k: v and int(v.timestamp()) for k, v in RESOLVED.items()}
        assert read_alerts(spark, f"{base}/out", now=at(8)).count() == 0

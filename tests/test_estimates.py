"""Estimating queries stay within their error bounds of the exact answers."""

from __future__ import annotations

from collections import defaultdict

from table_cases import duck_rows, rows_of, table_root

from gapwatch.plans import metrics
from gapwatch.plans.sql import reference_sql


def test_distinct_customer_estimates_within_five_percent(spark):
    root = table_root("sf0.01")
    exact = dict(duck_rows(reference_sql("approx_gap_customers_monthly_exact"), root))
    got = dict(rows_of(metrics.approx_gap_customers_monthly_at(spark, root)))
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_lapse_quantiles_within_one_percent_rank(spark):
    root = table_root("sf0.01")
    lapsed = metrics.lapsed_contract_orders_at(spark, root)
    values = defaultdict(list)
    for r in lapsed.select("created_date", "lapse_days").collect():
        values[r.created_date.replace(day=1)].append(r.lapse_days)
    got = rows_of(metrics.approx_lapse_quantiles_at(spark, root))
    assert {r[0] for r in got} == set(values)
    for month, rows, p50, p90, p99 in got:
        vs = sorted(values[month])
        assert rows == len(vs)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            exact_rank = next(i for i, x in enumerate(vs, 1) if i >= q * len(vs))
            lo = vs.index(v) + 1
            hi = len(vs) - vs[::-1].index(v)
            tol = 0.01 * len(vs)
            assert lo - tol <= exact_rank <= hi + tol


def test_heavy_customers_bounds(spark):
    root = table_root("sf0.01")
    s = 0.002
    flagged = metrics.flagged_partner_rows(*[spark.read.parquet(f"{root}/{t}.parquet")
                                             for t in ("service_orders", "product_contracts")], None, "VALMERE")
    gaps = [r.customer_id for r in flagged.where("is_gap").select("customer_id").collect()]
    counts = defaultdict(int)
    for c in gaps:
        counts[c] += 1
    share = {c: n / len(gaps) for c, n in counts.items() if c is not None}
    got = dict(rows_of(metrics.heavy_gap_customers_at(spark, root, s=s)))
    assert {c for c, v in share.items() if v >= s} <= set(got)
    for c, est in got.items():
        assert share[c] >= 0.9 * s
        assert abs(est - share[c]) <= 0.001


def test_top_customers_ranked_with_ties_by_id(spark):
    root = table_root("sf0.01")
    got = rows_of(metrics.top_uncovered_customers_at(spark, root, k=5))
    assert [r[0] for r in got] == [1, 2, 3, 4, 5]
    keys = [(-r[2], r[1]) for r in got]
    assert keys == sorted(keys)

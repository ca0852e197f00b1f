"""Interval operators against brute-force versions and hand-built periods."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from table_cases import rows_of, table_root

from gapwatch.plans import contracts
from gapwatch.sources.tables import load_tables

D = dt.date
PC = "customer_id bigint, item_suffix int, contract_id bigint, start_date date, end_date date"


def _valid(rows):
    return [r for r in rows if all(v is not None for v in r) and r[3] <= r[4]]


def test_islands_and_holes_on_hand_built_periods(spark):
    rows = [
        (1, 1, 10, D(2024, 1, 1), D(2024, 1, 31)),
        (1, 1, 11, D(2024, 2, 1), D(2024, 2, 10)),   # touches the first: same island
        (1, 1, 11, D(2024, 2, 1), D(2024, 2, 10)),   # repeated row changes nothing
        (1, 1, 12, D(2024, 2, 5), D(2024, 3, 1)),    # overlaps
        (1, 1, 13, D(2024, 3, 3), D(2024, 3, 9)),    # one uncovered day before it
        (1, 1, 14, D(2024, 5, 1), D(2024, 4, 1)),    # inverted: ignored
        (1, 1, None, D(2024, 6, 1), D(2024, 6, 2)),  # no id: ignored
        (2, None, 20, D(2024, 1, 1), D(2024, 1, 2)),  # no item: ignored
    ]
    pc = spark.createDataFrame(rows, PC)
    islands = rows_of(contracts.coverage_islands(pc))
    assert islands == [(1, 1, D(2024, 1, 1), D(2024, 3, 1), 3), (1, 1, D(2024, 3, 3), D(2024, 3, 9), 1)]
    holes = rows_of(contracts.coverage_holes(pc))
    assert holes == [(1, 1, D(2024, 3, 2), D(2024, 3, 2), 1)]


def _brute_overlaps(rows):
    out = []
    by_key = defaultdict(list)
    for r in set(_valid(rows)):
        by_key[(r[0], r[1])].append(r)
    for (c, i), rs in by_key.items():
        for a in rs:
            for b in rs:
                if a[2] < b[2]:
                    s, e = max(a[3], b[3]), min(a[4], b[4])
                    if s <= e:
                        out.append((c, i, a[2], b[2], s, e, (e - s).days + 1))
    return sorted(out, key=repr)


def test_overlapping_pairs_match_brute_force(spark):
    pc = load_tables(spark, table_root("sf0.01"), ("product_contracts",))["product_contracts"]
    expected = _brute_overlaps([tuple(r) for r in pc.collect()])
    assert expected
    for bucket in (7, 64, 400):
        assert rows_of(contracts.overlapping_product_contracts(pc, bucket_days=bucket)) == expected


def test_overlaps_of_contracts_without_a_real_end(spark):
    day, never = dt.date(2024, 1, 1), dt.date(9999, 12, 31)
    rows = [(1, 1, i, day + dt.timedelta(days=40 * i), never if i % 3 == 0 else day + dt.timedelta(days=40 * i + 50)) for i in range(12)]
    pc = spark.createDataFrame(rows, "customer_id long, item_suffix int, contract_id long, start_date date, end_date date")
    assert rows_of(contracts.overlapping_product_contracts(pc)) == _brute_overlaps(rows)


def _brute_chains(rows, gap=31):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for r in _valid(rows):
        by_key[(r[0], r[1])].append(r)
    out = []
    for key, rs in by_key.items():
        for a in rs:
            find((key, a[2]))
            for b in rs:
                first, second = (a, b) if (a[3], a[4]) <= (b[3], b[4]) else (b, a)
                if (second[3] - first[4]).days <= gap:
                    union((key, a[2]), (key, b[2]))
        groups = defaultdict(list)
        for r in rs:
            groups[find((key, r[2]))].append(r)
        for members in groups.values():
            ids = {m[2] for m in members}
            for cid in ids:
                out.append((key[0], key[1], cid, min(ids), len(ids), min(m[3] for m in members),
                            max(m[4] for m in members)))
    return sorted(out, key=repr)


def test_renewal_chains_match_brute_force(spark):
    pc = load_tables(spark, table_root("sf0.01"), ("product_contracts",))["product_contracts"]
    got = rows_of(contracts.contract_renewal_chains(pc))
    assert got == _brute_chains([tuple(r) for r in pc.collect()])


def test_chain_bridged_by_a_repeated_contract_id(spark):
    rows = [
        (1, 1, 5, D(2020, 1, 1), D(2020, 2, 1)),
        (1, 1, 6, D(2020, 2, 15), D(2020, 3, 1)),
        (1, 1, 5, D(2022, 1, 1), D(2022, 2, 1)),   # the same id two years later links both runs
        (1, 1, 7, D(2022, 3, 1), D(2022, 4, 1)),
        (1, 1, 8, D(2025, 1, 1), D(2025, 2, 1)),   # far away: its own chain
    ]
    got = rows_of(contracts.contract_renewal_chains(spark.createDataFrame(rows, PC)))
    assert got == [
        (1, 1, 5, 5, 3, D(2020, 1, 1), D(2022, 4, 1)),
        (1, 1, 6, 5, 3, D(2020, 1, 1), D(2022, 4, 1)),
        (1, 1, 7, 5, 3, D(2020, 1, 1), D(2022, 4, 1)),
        (1, 1, 8, 8, 1, D(2025, 1, 1), D(2025, 2, 1)),
    ]


def test_daily_in_force_counts_ids_once(spark):
    pc = spark.createDataFrame([
        (1, 1, 10, D(2024, 1, 1), D(2024, 1, 3)),
        (2, 1, 10, D(2024, 1, 2), D(2024, 1, 5)),    # same id elsewhere, overlapping
        (1, 1, 11, D(2023, 12, 1), D(2024, 1, 1)),   # starts before the range
        (1, 1, 12, None, D(2024, 1, 4)),             # NULL bound: never in force
        (1, 1, None, D(2024, 1, 1), D(2024, 1, 9)),  # NULL id: not counted
    ], PC)
    cc = spark.createDataFrame([(7, 1, D(2024, 1, 4), D(2024, 1, 4)), (7, 2, D(2024, 1, 4), D(2024, 1, 6))],
                               "customer_id bigint, agreement_suffix int, start_date date, end_date date")
    got = rows_of(contracts.daily_contracts_in_force(pc, cc, D(2024, 1, 1), D(2024, 1, 6)))
    assert got == [
        (D(2024, 1, 1), 2, 0), (D(2024, 1, 2), 1, 0), (D(2024, 1, 3), 1, 0),
        (D(2024, 1, 4), 1, 1), (D(2024, 1, 5), 1, 1), (D(2024, 1, 6), 0, 1),
    ]


def test_renewal_lag_orders_by_start_then_id_then_end(spark):
    rows = [
        (1, 1, 30, D(2024, 1, 1), D(2024, 1, 31)),
        (1, 1, 20, D(2024, 2, 1), D(2024, 2, 10)),   # same start day as the next two: ordered by id, then end
        (1, 1, 25, D(2024, 2, 1), D(2024, 2, 5)),
        (1, 1, 25, D(2024, 2, 1), D(2024, 2, 20)),
        (1, 1, 10, D(2024, 3, 1), D(2024, 3, 31)),   # takes the last row of the previous start day
        (1, 1, 10, D(2024, 3, 1), D(2024, 3, 31)),   # repeated row: counted once
        (2, 1, 5, D(2024, 1, 1), D(2023, 1, 1)),     # inverted: ignored
    ]
    got = rows_of(contracts.renewal_lag(spark.createDataFrame(rows, PC)))
    assert got == sorted([
        (1, 1, 20, D(2024, 2, 1), 30, D(2024, 1, 31), 0),
        (1, 1, 25, D(2024, 2, 1), 20, D(2024, 2, 10), -10),
        (1, 1, 25, D(2024, 2, 1), 25, D(2024, 2, 5), -5),
        (1, 1, 10, D(2024, 3, 1), 25, D(2024, 2, 20), 9),
    ], key=repr)

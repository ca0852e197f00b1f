"""Changes of a provider's gap rate, against every possible cut and on planted changes. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from edge_tables import ORDER_SCHEMA, PC_SCHEMA, order

from gapwatch.plans.causes import gap_rate_change_points, level_starts


def best_cut(rows, gaps, penalty):
    """The cut with the least cost among all, by its definition."""
    found = []
    for size in range(len(rows)):
        for inner in itertools.combinations(range(1, len(rows)), size):
            starts = [0, *inner]
            cost = penalty * size
            for a, b in zip(starts, [*inner, len(rows)]):
                n, g = sum(rows[a:b]), sum(gaps[a:b])
                cost += g * (n - g) / n
            found.append((round(cost, 9), size, starts))
    return min(found)[2]


def test_levels_match_every_cut_tried():
    rng = random.Random(3)
    lengths = set()
    for _ in range(300):
        rows = [rng.randint(1, 9) for _ in range(rng.randint(1, 9))]
        gaps = [rng.choice([0, n, rng.randint(0, n)]) for n in rows]
        penalty = rng.choice([0, 0.5, 1, 4])
        found = level_starts(rows, gaps, penalty)
        assert found == best_cut(rows, gaps, penalty), (rows, gaps, penalty)
        lengths.add(len(found))
    assert {1, 2, 3} <= lengths


def test_planted_change_is_found_once(spark):
    first = dt.date(2024, 1, 1)
    rows, covered = [], []
    # Provider "A" loses its contracts on day 40; "B" has gaps at random throughout.
    rng = random.Random(1)
    for n in range(1600):
        day, provider = n % 80, "AB"[n // 80 % 2]
        rows.append(order(n, created=first + dt.timedelta(day), provider_code=provider))
        if (rng.random() < (0.9 if day < 40 else 0.2)) if provider == "A" else rng.random() < 0.5:
            covered.append((n, 1, n, first, first + dt.timedelta(90)))
    orders = spark.createDataFrame([*rows, *rows[:50], order(9999, provider_code=None)], ORDER_SCHEMA)
    found = gap_rate_change_points(orders, spark.createDataFrame(covered, PC_SCHEMA)).orderBy("provider_code", "level_start").collect()
    assert [r.provider_code for r in found] == ["A", "A", "B"]
    assert abs((found[1].level_start - first).days - 40) <= 2
    assert found[0].rate_change is None and abs(found[1].rate_change - (found[1].gap_rate - found[0].gap_rate)) < 1e-12
    assert sum(r.order_rows for r in found) == 1600 and sum(r.gap_rows for r in found) == 1600 - len(covered)

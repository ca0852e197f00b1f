"""Approximate nearest neighbours by largest inner product, with a vantage-point tree in every shard."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.vectors import Best, search_shards, usable


def fixed_order(queries: np.ndarray, rows: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Inner products of the marked pairs, minus infinity elsewhere.

    Coordinates are added one after another, so that equal vectors get equal
    scores wherever they stand; a matrix product doesn't promise that.
    """
    found = np.full(pairs.shape, -np.inf)
    if 8 * np.count_nonzero(pairs) > pairs.size:
        total = np.zeros(pairs.shape)
        for a, b in zip(queries.T, rows.T):
            total += a[:, None] * b
        found[pairs] = total[pairs]
    else:
        q, r = np.nonzero(pairs)
        total = np.zeros(len(q))
        for a, b in zip(queries.T, rows.T):
            total += a[q] * b[r]
        found[q, r] = total
    return found


class VantageTree:
    """Splits points by their distance from a vantage point, again and again.

    One more coordinate gives all rows the same length, so the nearest row by
    Euclidean distance has the largest inner product with a query.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray, leaf: int):
        self.ids, self.rows, self.leaf = ids, rows, leaf
        squares = np.einsum("ij,ij->i", rows, rows)
        self.length2 = squares.max()
        self.points = np.hstack([rows, np.sqrt(np.maximum(0, self.length2 - squares))[:, None]])
        self.root = self._build(np.arange(len(rows)))

    def _build(self, members: np.ndarray):
        if len(members) <= self.leaf:
            return members
        points = self.points[members]
        vantage = points[np.argmax(((points - points.mean(0)) ** 2).sum(1))]
        away = np.sqrt(((points - vantage) ** 2).sum(1))
        order = np.argsort(away, kind="stable")
        half = len(order) // 2
        near, far = away[order[half - 1]], away[order[half]]
        return vantage, near, far, self._build(members[order[:half]]), self._build(members[order[half:]])

    def search(self, best: Best, queries: np.ndarray, factor: float) -> None:
        """Offer rows to all queries, skipping subtrees that the triangle inequality rules out.

        A subtree is skipped when ``factor`` times its least possible distance
        exceeds the distance of the ``k``-th best row so far: 1 is exact.
        """
        squares = np.einsum("ij,ij->i", queries, queries)
        lengths = self.length2 + squares

        def wanted(which: np.ndarray, bound: np.ndarray) -> np.ndarray:
            reach = np.sqrt(np.maximum(0, lengths[which] - 2 * best.least[which]))
            return which[factor * bound <= reach + 1e-7 * np.sqrt(self.length2)]

        def visit(node, which: np.ndarray) -> None:
            if not len(which):
                return
            if isinstance(node, np.ndarray):
                own, rows = queries[which], self.rows[node]
                slack = 1e-12 * np.sqrt(self.length2 * squares[which])
                possible = own @ rows.T >= (best.least[which] - slack)[:, None]
                best.add(which, self.ids[node], fixed_order(own, rows, possible))
                return
            vantage, near, far, inner, outer = node
            away2 = squares[which] + self.length2 - 2 * queries[which] @ vantage[:-1]
            away = np.sqrt(np.maximum(0, away2))
            inside = away <= (near + far) / 2
            visit(inner, which[inside])
            visit(outer, wanted(which[inside], far - away[inside]))
            visit(outer, which[~inside])
            visit(inner, wanted(which[~inside], away[~inside] - near))

        visit(self.root, np.arange(len(queries)))


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.5, leaf: int = 128,
) -> DataFrame:
    """The rows with the largest inner products for each query, nearest first: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` and ``vector``. Scores are exact inner products of
    the original vectors; with ``factor`` above 1 a few of the nearest may be
    missed. Rows without id, and vectors that are NULL, empty, zero or hold NULL
    or non-finite numbers, take no part. Ties go to the smaller id.
    """
    def kept(df: DataFrame) -> DataFrame:
        nonzero = F.exists("vector", lambda x: x != 0)
        return df.select(F.col("id").cast("long").alias("id"), "vector").where(F.col("id").isNotNull() & usable("vector") & nonzero)

    def prepare(ids: np.ndarray, vectors: np.ndarray) -> Callable[[Best, np.ndarray], None]:
        tree = VantageTree(ids, vectors, leaf)
        return lambda best, wanted: tree.search(best, wanted, factor)

    return search_shards(kept(rows), kept(queries), prepare, k)

"""Exact search for the largest inner products, in buckets of rows of similar length."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.vectors import Best, search_shards, usable


def _in_range(directions: np.ndarray, wanted: np.ndarray, cosine: np.ndarray, focus: int) -> np.ndarray:
    """Pairs that may reach the cosine, judged by the queries' ``focus`` largest coordinates.

    A unit vector within an angle of a query has each coordinate within a
    range around the query's own.
    """
    possible = np.ones((len(wanted), len(directions)), bool)
    for f in np.argsort(-np.abs(wanted), axis=1)[:, :focus].T:
        own = np.take_along_axis(wanted, f[:, None], 1)[:, 0]
        width = np.sqrt(np.maximum(0, (1 - cosine ** 2) * (1 - own ** 2)))
        high = np.where(own >= cosine, 1, cosine * own + width) + 1e-9
        low = np.where(own <= -cosine, -1, cosine * own - width) - 1e-9
        coordinate = directions[:, f].T
        possible &= (coordinate <= high[:, None]) & (coordinate >= low[:, None])
    return possible


def bucketed(ids: np.ndarray, rows: np.ndarray, best: Best, queries: np.ndarray, bucket: int, steep: float, focus: int) -> None:
    """Offer every row that can still enter a query's list.

    Rows go by falling length. In each bucket a query's score to beat gives a
    local cosine threshold: above 1 nothing there can enter; from ``steep`` on
    coordinates rule out most rows; below it only the rows' lengths are used.
    """
    lengths, sizes = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, rows, lengths = ids[order], rows[order], lengths[order]
    unit = queries / np.where(sizes > 0, sizes, 1)[:, None]
    for at in range(0, len(rows), bucket):
        some, length = rows[at:at + bucket], lengths[at:at + bucket]
        reach = sizes * length[0]
        cosine = np.where(best.least <= 0, -1.0, best.least / np.where(reach > 0, reach, 1e-300)) * (1 - 1e-12)
        by_length = np.flatnonzero(cosine < steep)
        if len(by_length):
            needed = (best.least[by_length] * (1 - 1e-12) / np.maximum(sizes[by_length], 1e-300)).min()
            n = int(np.searchsorted(-length, -needed, side="right")) if needed > 0 else len(length)
            best.add(by_length, ids[at:at + n], queries[by_length] @ some[:n].T)
        by_coordinate = np.flatnonzero((cosine >= steep) & (cosine <= 1))
        if len(by_coordinate):
            directions = some / np.where(length > 0, length, 1)[:, None]
            q, r = np.nonzero(_in_range(directions, unit[by_coordinate], cosine[by_coordinate], focus))
            scores = np.full((len(by_coordinate), len(some)), -np.inf)
            scores[q, r] = np.einsum("ij,ij->i", queries[by_coordinate[q]], some[r])
            best.add(by_coordinate, ids[at:at + bucket], scores)


def largest_products(
    rows: DataFrame, queries: DataFrame, k: int = 20, bucket: int = 256, steep: float = 0.8, focus: int = 3,
) -> DataFrame:
    """The exact ``k`` largest inner products of every query: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` and ``vector``. Products of whole numbers are exact
    while they stay below 2**53. Rows without id, and vectors that are NULL,
    empty or hold NULL or non-finite numbers, take no part; zero vectors do.
    Ties go to the smaller id.
    """
    def kept(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").cast("long").alias("id"), "vector").where(F.col("id").isNotNull() & usable("vector"))

    def prepare(ids: np.ndarray, vectors: np.ndarray) -> Callable[[Best, np.ndarray], None]:
        return lambda best, wanted: bucketed(ids, vectors, best, wanted, bucket, steep, focus)

    return search_shards(kept(rows), kept(queries), prepare, k)

"""Searching all vectors of a table for a stated set of queries, shard by shard."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Best:
    """The ``k`` highest scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.own = queries
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    @property
    def least(self) -> np.ndarray:
        """The score that a row must reach to enter each query's list."""
        return self.scores[:, -1]

    def add(self, which: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer rows ``ids`` to the queries ``which``; minus infinity marks pairs left out."""
        scores = np.where(ids[None, :] == self.own[which, None], -np.inf, scores)
        better = scores.max(axis=1, initial=-np.inf) >= self.least[which]
        which, scores = which[better], scores[better]
        if not len(which):
            return
        scores = np.hstack([self.scores[which], scores])
        ids = np.hstack([self.ids[which], np.broadcast_to(ids, (len(which), len(ids)))])
        ids = np.where(np.isneginf(scores), np.iinfo(np.int64).max, ids)
        order = np.lexsort((ids, -scores), axis=-1)[:, :self.scores.shape[1]]
        self.scores[which] = np.take_along_axis(scores, order, 1)
        self.ids[which] = np.take_along_axis(ids, order, 1)


def usable(vector: str) -> Column:
    """True for vectors that are not NULL or empty and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def search_shards(
    rows: DataFrame, queries: DataFrame, prepare: Callable[[np.ndarray, np.ndarray], Callable[[Best, np.ndarray], None]],
    k: int, values: int = 1 << 23, at_once: int = 4096,
) -> DataFrame:
    """The ``k`` best rows of every query: ``query_id``, ``rank``, ``id``, ``score`` (double).

    Both tables have ``id`` (long, not NULL) and ``vector``; a query meets the
    rows with vectors of its own length, except the row with its own id.
    ``prepare`` takes one shard's ids and rows and returns a function that
    offers them to some queries, ``at_once`` at a time.

    Each task holds one shard of rows and one block of queries, of about
    ``values`` numbers each (64 MB), however many of either there are. Every
    row is copied to each block and every query to each shard, so larger ones
    move less. Small tables are cut finer, into two shards for each core.
    """
    def pieces(df: DataFrame) -> int:
        count, widest = df.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
        return -(-count * (widest or 0) // values)

    shards = max(pieces(rows), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, pieces(queries))

    def one(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(name)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    width = F.size("vector").alias("width")
    left = rows.select("id", "vector", width, one("shard", shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("id", "vector", width, one("block", blocks).alias("block"), every(shards).alias("shard"))

    def shard(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if rows.num_rows and queries.num_rows:
            offer = prepare(rows.column("id").to_numpy(), _matrix(rows.column("vector")))
            for at in range(0, queries.num_rows, at_once):
                some = queries.slice(at, at_once)
                own = some.column("id").to_numpy()
                best = Best(own, k)
                offer(best, _matrix(some.column("vector")))
                listed = ~np.isneginf(best.scores)
                found.append(pa.table({"query_id": np.repeat(own, listed.sum(1)), "id": best.ids[listed], "score": best.scores[listed]}))
        return pa.concat_tables(found)

    keys = ["width", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(shard, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

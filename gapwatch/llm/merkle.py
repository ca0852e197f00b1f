"""A Merkle manifest of a table: one hash for all rows, with a proof for each.

A level of a tree is one string of hexadecimal digests. Aligned blocks of 256
nodes grow their levels independently, each from fixed-width substrings of the
one below; the blocks' tops are the nodes of the next round. Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm.tables import stored

RUN, LEVELS, HEX = 2, 8, 64  # nodes under a parent, levels that a block grows, digits of a digest
BLOCK = RUN ** LEVELS
MANIFEST = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 of values written as byte count, colon and value each, NULL as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _part(level: Column, start: Column, nodes: Column) -> Column:
    return F.substring(level, (start * HEX + 1).cast("int"), (nodes * HEX).cast("int"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (HEX * RUN)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda r: F.sha2(_part(level, r * RUN, F.lit(RUN)), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    """The digests left and right of a node in its run."""
    start = at - at % RUN
    return F.struct(_part(level, start, at - start).alias("left"), _part(level, at + 1, start + RUN - at - 1).alias("right"))


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``at``, the place from 0 of each row in its group, and ``of``, the group's size.

    Rows are sorted in ranges over many tasks; a count per task and group
    then tells where each task's rows begin.
    """
    keys = [group, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("task", F.shiftright("at", 33)), "sorted-leaves")
    runs = placed.groupBy(group, "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(group, "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("of"))
    return placed.join(runs, [group, "task"]).withColumn("at", F.col("at") + F.col("shift")).drop("task", "shift")


def grow(nodes: DataFrame, *carry: str) -> tuple[list[DataFrame], DataFrame]:
    """Grow one tree per ``group`` from nodes with ``group``, ``at``, ``of`` and ``node``.

    Returns the blocks of every round, lowest first, and each group's top.
    ``carry`` names columns that stay with the nodes.
    """
    rounds = []

    def last(levels: Column | str) -> Column:
        return F.element_at(levels, -1)

    while True:
        members = F.array_sort(F.collect_list(F.struct("at", "node", *carry)))
        blocks = nodes.groupBy("group", F.floor(F.col("at") / BLOCK).alias("block"), "of").agg(members.alias("members"))
        # Parts of a larger tree grow by all levels, a whole tree until one node is left.
        levels = F.aggregate(
            F.sequence(F.lit(1), F.lit(LEVELS)), F.array(F.array_join("members.node", "")),
            lambda done, _: F.when((F.col("of") > BLOCK) | (F.length(last(done)) > HEX), F.concat(done, F.array(_parents(last(done))))).otherwise(done))
        blocks = stored(blocks.withColumn("levels", levels), "tree-blocks")
        rounds.append(blocks)
        nodes = blocks.select("group", F.col("block").alias("at"), F.ceil(F.col("of") / BLOCK).alias("of"), last("levels").alias("node"))
        carry = ()
        if nodes.where("of > 1").isEmpty():
            return rounds, nodes


def descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes from which trees were grown, each with its ``path``: the siblings at every level up to the root.

    ``tops`` has ``group``, ``path`` (above the group's top) and columns that all of the group's nodes get.
    """
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        one = blocks.drop("of").join(above.drop("node"), ["group", "block"]).select("*", F.posexplode("members").alias("place", "member"))
        own = F.transform(
            F.slice("levels", 1, F.size("levels") - 1),
            lambda level, j: _siblings(level, F.floor(F.col("place") / F.pow(F.lit(RUN), j)).cast("int")))
        above = one.withColumn("path", F.concat(own, "path")).drop("levels", "members", "place", "block").select(
            "*", "member.*").drop("member").withColumnRenamed("at", "block")
    return above.drop("block")


def fold(node: Column, path: Column) -> Column:
    """The root that a node and its siblings lead to."""
    return F.aggregate(path, node, lambda at, s: F.sha2(F.concat(s["left"], at, s["right"]), 256))


def manifest(leaves: DataFrame, *carry: str) -> DataFrame:
    """One tree per ``part`` over leaves in order of ``doc_id``, and one over the parts' roots in order of ``part``.

    ``leaves`` has ``doc_id``, ``part``, ``leaf`` and the columns ``carry``.
    Returns these with ``subroot``, ``root`` and ``path``, the siblings from the
    leaf to the root. A NULL part is one of its own and comes first; rows with
    equal ``doc_id`` are ordered by their leaves. An empty table gives no rows.
    """
    carry = ("doc_id", *carry)
    # An order-preserving name for each part that is never NULL.
    group = F.coalesce(F.concat(F.lit(":"), F.col("part")), F.lit(""))
    own = leaves.select(group.alias("group"), F.col("leaf").alias("node"), *carry)
    rounds, subroots = grow(ranked(own, "group", "doc_id", "node"), *carry)
    parts = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "node")
    upper, root = grow(ranked(parts, "group", "name"), "name")
    none = F.array().cast("array<struct<left:string,right:string>>")
    tops = descend(upper, root.select("group", F.col("node").alias("root"), none.alias("path")))
    tops = tops.select(F.col("name").alias("group"), F.col("node").alias("subroot"), "root", "path")
    name = F.when(F.col("group") != "", F.substring("group", 2, 1 << 30)).alias("part")
    return descend(rounds, tops).select(*carry, name, F.col("node").alias("leaf"), "subroot", "root", "path")

"""Interval sweeps over validity periods, per key.

Merging and chaining run on per-day event sums, so a key's sorted sweep is
bounded by its calendar span rather than by how many periods it holds, and
no period is paired with every other period of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_periods(df: DataFrame, columns: list[str], start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Rows with every listed column set and ``start <= end``."""
    cond = F.col(start) <= F.col(end)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _island_bounds(df: DataFrame, keys: list[str], start: str, end: str, tolerance: int) -> DataFrame:
    """Islands per key from summed day events: ``keys``, ``island_start``, ``island_end``.

    Each period adds +1 on its first day and -1 ``tolerance`` days after its
    last day. Events are summed per key and day before anything is sorted
    (a partial aggregation), so a key's sweep sees at most one row per
    calendar day however many periods it has. An island opens where the
    running count leaves zero and closes where it returns to zero.
    """
    events = df.select(*keys, F.col(start).alias("_d"), F.lit(1).alias("_delta")).unionByName(
        df.select(*keys, F.date_add(F.col(end), tolerance).alias("_d"), F.lit(-1).alias("_delta")))
    per_day = events.groupBy(*keys, "_d").agg(F.sum("_delta").alias("_delta"))
    order = Window.partitionBy(*keys).orderBy("_d")
    running = per_day.withColumn("_open", F.sum("_delta").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("_before", F.coalesce(F.lag("_open").over(order), F.lit(0)))
    bounds = running.where(((F.col("_before") == 0) & (F.col("_open") > 0)) | ((F.col("_before") > 0) & (F.col("_open") == 0)))
    # Openings and closings alternate along a key: each opening's next boundary closes it.
    paired = bounds.withColumn("_close", F.lead("_d").over(order)).where(F.col("_open") > 0)
    return paired.select(*keys, F.col("_d").alias("island_start"),
                         F.date_sub(F.col("_close"), tolerance).alias("island_end"))


def island_numbers(df: DataFrame, keys: list[str], start: str = "start_date", end: str = "end_date",
                   tolerance: int = 1, name: str = "island") -> DataFrame:
    """Tag each period with the island of its key it belongs to.

    Periods join when the next start is at most ``tolerance`` days after the
    latest end so far (1 merges touching periods). Adds the column ``name``
    holding the island's first day, which identifies the island within its
    key. Periods meet their islands in a range join on the key, which adaptive
    execution can split when one key holds many periods.
    """
    islands = _island_bounds(df, keys, start, end, tolerance)
    isl = islands.select(*[F.col(k).alias(f"_i_{k}") for k in keys], "island_start", "island_end")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (df[k] == isl[f"_i_{k}"])
    cond = cond & (df[start] >= isl["island_start"]) & (df[start] <= isl["island_end"])
    return df.join(isl, cond, "inner").select(df["*"], F.col("island_start").alias(name))


def merge_periods(df: DataFrame, keys: list[str], start: str = "start_date", end: str = "end_date",
                  tolerance: int = 1, id_col: str | None = None) -> DataFrame:
    """Maximal islands per key: ``keys``, ``island_start``, ``island_end`` and, given
    ``id_col``, the number of distinct ids whose periods lie in the island."""
    if not id_col:
        return _island_bounds(df, keys, start, end, tolerance)
    tagged = island_numbers(df, keys, start, end, tolerance, "_island")
    return tagged.groupBy(*keys, "_island").agg(
        F.min(start).alias("island_start"), F.max(end).alias("island_end"), F.countDistinct(id_col).alias("contracts"),
    ).drop("_island")


def holes_between(islands: DataFrame, keys: list[str]) -> DataFrame:
    """Uncovered stretches between consecutive islands of each key."""
    w = Window.partitionBy(*keys).orderBy("island_start")
    nxt = islands.withColumn("_next", F.lead("island_start").over(w)).where(F.col("_next").isNotNull())
    return nxt.select(
        *keys,
        F.date_add("island_end", 1).alias("hole_start"),
        F.date_sub("_next", 1).alias("hole_end"),
        (F.datediff("_next", "island_end") - 1).alias("hole_days"),
    )


def overlapping_pairs(df: DataFrame, keys: list[str], id_col: str, start: str = "start_date", end: str = "end_date",
                      bucket_days: int = 64) -> DataFrame:
    """Pairs of periods of one key that share a day, smaller id first.

    A bucketed band join with buckets of ``bucket_days``, 8 times that and so
    on. Each period is listed in buckets at least as wide as itself, of which it
    touches two at most, however long it is, and looks for partners there and in
    the wider ones. A pair is kept only in the bucket
    holding its overlap start, which makes each pair appear once.
    Output: keys, ``id_a``, ``id_b``, ``overlap_start``, ``overlap_end``.
    """
    widths = [bucket_days * 8 ** i for i in range(8)]  # the last one exceeds all periods

    def bucket(day: Column, level: Column) -> Column:
        return F.floor(F.unix_date(day) / F.element_at(F.array(*map(F.lit, widths)), level + 1)).cast("long")

    days = F.datediff(end, start) + 1
    own = df.select(*keys, id_col, start, end, sum((days > w).cast("int") for w in widths[:-1]).alias("_own"))

    def listed(periods: DataFrame, side: str) -> DataFrame:
        touched = F.sequence(bucket(F.col(start), F.col("_level")), bucket(F.col(end), F.col("_level")))
        return periods.select(*keys, "_level", F.explode(touched).alias("_bucket"),
                              *[F.col(c).alias(f"_{side}_{c}") for c in (id_col, start, end, "_own")])

    wide = listed(own.withColumn("_level", F.col("_own")), "a")
    narrow = listed(own.withColumn("_level", F.explode(F.sequence("_own", F.lit(len(widths) - 1)))), "b")
    a, b = F.col(f"_a_{id_col}"), F.col(f"_b_{id_col}")
    pairs = wide.join(narrow, [*keys, "_level", "_bucket"]).where((a < b) | ((a > b) & (F.col("_a__own") > F.col("_b__own"))))
    o_start = F.greatest(f"_a_{start}", f"_b_{start}")
    o_end = F.least(f"_a_{end}", f"_b_{end}")
    pairs = pairs.where((o_start <= o_end) & (bucket(o_start, F.col("_level")) == F.col("_bucket")))
    return pairs.select(
        *keys, F.least(a, b).alias("id_a"), F.greatest(a, b).alias("id_b"), o_start.alias("overlap_start"), o_end.alias("overlap_end"))


def daily_distinct_in_force(periods: DataFrame, id_col: str, first_day, last_day, name: str) -> DataFrame:
    """For each day of ``[first_day, last_day]``, distinct ``id_col`` values with a period in force.

    Periods are clipped to the range and merged per id, so repeated or
    overlapping periods of one id count once. Each merged period becomes a +1
    event on its first day and a -1 event the day after its last; events are
    summed per day and accumulated over the calendar. Work grows with the
    number of periods, not with periods times days.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    # greatest/least skip NULLs, so NULL bounds are dropped before clipping.
    clipped = valid_periods(periods, [id_col, "start_date", "end_date"]).select(
        id_col, F.greatest("start_date", first).alias("start_date"), F.least("end_date", last).alias("end_date")
    ).where(F.col("start_date") <= F.col("end_date")).distinct()
    merged = merge_periods(clipped, [id_col], tolerance=1)
    events = merged.select(F.explode(F.array(
        F.struct(F.col("island_start").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add("island_end", 1).alias("day"), F.lit(-1).alias("delta")),
    )).alias("e")).select("e.*")
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"))
    calendar = periods.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    daily = calendar.join(per_day, "day", "left").fillna(0, ["delta"])
    # One row per calendar day: the running sum is over the length of the range, not the data.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", F.sum("delta").over(w).cast("long").alias(name))

"""Keyed interval joins and the size-checked broadcast they use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.dates import in_force

# Row limit under which a probe side is broadcast after counting it. A million
# narrow key rows is a few tens of megabytes per executor. The session setting
# ``gapwatch.broadcastRowLimit`` overrides it.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` is small enough to broadcast, decided by counting it.

    Callers hint the broadcast only when this holds; above the limit the
    join is left to the planner, which shuffles both sides.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get("gapwatch.broadcastRowLimit", str(BROADCAST_ROW_LIMIT)))
    return df.count() <= max_rows


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: list[tuple[str, str]],
    point: str,
    start: str,
    end: str,
    how: str = "left",
    guard: Column | None = None,
) -> DataFrame:
    """Join ``left`` to every ``right`` row with equal keys whose period holds ``point``.

    ``on`` pairs a left key with a right key; NULL keys never match. ``point``
    is a left column, ``start``/``end`` right columns, both ends included and
    a NULL bound never matching. ``guard`` is an extra condition kept inside
    the join, so left rows failing it are padded instead of dropped (for a left
    join). The two frames must not share column names.
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"rename shared columns before joining: {sorted(clash)}")
    conds = [left[lk] == right[rk] for lk, rk in on]
    conds.append(in_force(left[point], right[start], right[end]))
    if guard is not None:
        conds.append(guard)
    return left.join(right, reduce(lambda a, b: a & b, conds), how)


def prefixed(df: DataFrame, prefix: str, columns: list[str] | None = None) -> DataFrame:
    """Select ``columns`` (all by default) renamed with ``prefix``."""
    cols = columns or df.columns
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def uncovered(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], point: str, start: str, end: str,
              marker: str | None = None) -> DataFrame:
    """Left rows that no right row covers (interval anti-join).

    With ``marker`` (a right column, such as a contract id) the test is the
    exact one of a left join followed by a NULL test on that column: a left row
    is kept when nothing matches, and also once per matching right row whose
    marker is NULL, with that row's columns. Without ``marker`` it is a
    ``left_anti`` join, which keeps only left rows with no match at all; the two
    agree only when the marker is never NULL.
    """
    if marker is None:
        clash = set(left.columns) & set(right.columns)
        if clash:
            raise ValueError(f"rename shared columns before joining: {sorted(clash)}")
        conds = [left[lk] == right[rk] for lk, rk in on] + [in_force(left[point], right[start], right[end])]
        return left.join(right, reduce(lambda a, b: a & b, conds), "left_anti")
    joined = interval_join(left, right, on, point, start, end, how="left")
    return joined.where(F.col(marker).isNull())

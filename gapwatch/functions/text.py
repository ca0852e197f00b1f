"""Text predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(col: str | Column, token: str | Column) -> Column:
    """True when ``col`` contains ``token`` anywhere, ignoring letter case.

    The token is matched literally: ``%`` and ``_`` are ordinary characters,
    unlike in ``LIKE``. A NULL text never matches. Both sides are upper-cased
    with Spark's Unicode-aware ``upper``.
    """
    tok = F.lit(token) if isinstance(token, str) else token
    return F.coalesce(F.upper(_col(col)).contains(F.upper(tok)), F.lit(False))


def trimmed(col: str | Column) -> Column:
    """Text without white space at its ends, tabs and line breaks included."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")


def normalized_brand(col: str | Column = "brand") -> Column:
    """Brand compared after trimming white space and upper-casing; NULL stays NULL."""
    return F.upper(trimmed(col))

"""SQL statements as a source: the statement runs on Spark over registered views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, sql: str, args: dict | None = None, jdbc: dict | None = None) -> DataFrame:
    """Run ``sql`` with named parameters (``:name``) bound, not spliced into the text.

    A bound string is a value, so quotes, ``%`` and ``_`` inside it stay
    literal. The result is a lazy DataFrame; Catalyst optimizes the statement
    like any other plan.

    With ``jdbc`` (connection options such as ``url``, ``user``, ``driver``)
    the statement is sent to that database instead and its result read as a
    table; JDBC offers no parameter binding here, so ``args`` must be empty.
    """
    if jdbc is not None:
        if args:
            raise ValueError("bound parameters are not supported for a JDBC statement")
        return spark.read.format("jdbc").options(**jdbc).option("query", sql).load()
    return spark.sql(sql, args=args or {})

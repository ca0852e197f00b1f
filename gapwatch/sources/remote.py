"""Parallel extracts from a remote SQL warehouse over JDBC.

One day's partner orders and both contract tables are read with several
concurrent connections, each fetching one slice, instead of one connection
fetching everything. The day, partner and in-force filters are sent to the
warehouse inside each slice's WHERE clause, so only the rows the report
needs cross the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def slice_predicates(column: str, slices: int) -> list[str]:
    """WHERE clauses splitting a table into ``slices`` disjoint parts by a numeric column.

    Uses the remainder of the absolute value so that any integer key spreads
    evenly; NULL keys go to the first slice. Together the clauses cover every
    row exactly once.
    """
    if slices < 1:
        raise ValueError("slices must be positive")
    preds = [f"MOD(ABS({column}), {slices}) = {i}" for i in range(slices)]
    preds[0] = f"({preds[0]} OR {column} IS NULL)"
    return preds


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def order_day_filter(token: str, day: dt.date) -> str:
    """Warehouse-side filter for one day's partner orders (literal, case-insensitive token)."""
    return f"created_date = DATE {_quote(day.isoformat())} AND POSITION(UPPER({_quote(token)}) IN UPPER(call_type)) > 0"


def in_force_filter(day: dt.date) -> str:
    """Warehouse-side filter for contracts in force on ``day``."""
    d = f"DATE {_quote(day.isoformat())}"
    return f"start_date <= {d} AND end_date >= {d}"


def read_sliced(spark: SparkSession, url: str, table: str, where: str, key: str, slices: int,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` rows matching ``where`` over ``slices`` parallel connections."""
    preds = [f"({where}) AND {p}" for p in slice_predicates(key, slices)]
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


def remote_order_extract(spark: SparkSession, url: str, tables: dict[str, str], token: str,
                         run_date: dt.date, slices: int = 16, properties: dict | None = None
                         ) -> dict[str, DataFrame]:
    """The three report inputs for one run date, read from the warehouse in parallel.

    ``tables`` maps service_orders, product_contracts and customer_contracts
    to warehouse table names. The result feeds the report functions unchanged.
    """
    day = run_date - dt.timedelta(days=1)
    return {
        "service_orders": read_sliced(spark, url, tables["service_orders"], order_day_filter(token, day),
                                      "order_id", slices, properties),
        "product_contracts": read_sliced(spark, url, tables["product_contracts"], in_force_filter(day),
                                         "customer_id", slices, properties),
        "customer_contracts": read_sliced(spark, url, tables["customer_contracts"], in_force_filter(day),
                                          "customer_id", slices, properties),
    }

"""Table scans by name, path or format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("service_orders", "product_contracts", "customer_contracts", "partners")


def read_table(spark: SparkSession, source: str, format: str | None = None, **options: str) -> DataFrame:
    """Read one table.

    ``source`` is a catalog table name when ``format`` is None and it contains
    no path separator; otherwise a path read with ``format`` (Parquet by
    default). Filters and projections applied later reach the scan.
    """
    if format is None and "/" not in source and not source.endswith(".parquet"):
        return spark.read.options(**options).table(source)
    return spark.read.format(format or "parquet").options(**options).load(source)


def load_tables(spark: SparkSession, root: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Read ``<root>/<name>.parquet`` for each name."""
    root = root.rstrip("/")
    return {name: read_table(spark, f"{root}/{name}.parquet") for name in names}


def register_tables(spark: SparkSession, root: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Load the tables and register each as a temporary view under its own name."""
    tables = load_tables(spark, root, names)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables

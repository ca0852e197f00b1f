"""Reading the order and contract tables."""

from gapwatch.sources.tables import TABLE_NAMES, load_tables, read_table, register_tables
from gapwatch.sources.query import read_query

__all__ = ["TABLE_NAMES", "load_tables", "read_query", "read_table", "register_tables"]

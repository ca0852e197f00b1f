"""Writing reports: a conventional CSV dialect and one folder per report day."""

from gapwatch.sinks.csv import CSV_OPTIONS, read_csv, write_csv, write_dated

__all__ = ["CSV_OPTIONS", "read_csv", "write_csv", "write_dated"]

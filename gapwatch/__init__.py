"""Coverage-gap analytics on Spark.

The library answers one operational question and the questions around it:
which service orders had no product-level contract in force on the day they
were created, and did the customer hold a customer-level agreement that day?
Every job is a lazy DataFrame plan; Spark plans, shuffles and runs the work.
"""

from gapwatch.schema import ORDER_COLUMNS, RAW_ORDER_COLUMNS, REPORT_COLUMNS

__all__ = ["ORDER_COLUMNS", "RAW_ORDER_COLUMNS", "REPORT_COLUMNS"]

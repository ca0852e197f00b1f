"""CSV datasets in the conventional dialect.

Comma separated, a header line, quotes doubled inside quoted fields, fields
with a comma, quote or line break quoted, leading and trailing spaces kept,
NULL and empty text both written as an empty field, dates as yyyy-MM-dd.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapwatch.sinks import files

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    """Write ``df`` as a CSV dataset at a new ``path``; an empty frame still gets a header-only file.

    ``single_file`` coalesces to one part file; meant for small outputs only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a dataset written by :func:`write_csv` back with its schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_dated(df: DataFrame, root: str, day: str, single_file: bool = False) -> str:
    """Write ``df`` as ``<root>/<day>``, replacing that folder as a whole.

    The dataset is written to a fresh folder under ``<root>/_staging`` and
    then swapped in; a previous ``<root>/<day>`` is moved to
    ``<root>/_replaced`` rather than deleted. Other days are untouched. An
    empty ``df`` still replaces the day with a header-only file, so a rerun
    never keeps stale rows.
    """
    root = root.rstrip("/")
    tag = uuid.uuid4().hex
    staging = f"{root}/_staging/{day}-{tag}"
    write_csv(df, staging, single_file=single_file)
    target = f"{root}/{day}"
    files.swap_in(df.sparkSession, staging, target, f"{root}/_replaced/{day}-{tag}")
    return target

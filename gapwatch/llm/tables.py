"""Reading the tables of a folder, and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there, so that lost executors cost no recomputation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked(rows: DataFrame, ids: DataFrame, column: str, name: str, bits: int = 27) -> DataFrame:
    """Add ``name``: false where ``column`` is surely not among ``ids``, true where it may be.

    The ids' hashes are marked in a bitmap of ``2 ** bits`` bits, which goes to
    all executors: 16 MB, however many ids there are. So rows without a match
    needn't move to find that out; the more ids, the more others look like them.
    """
    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(1 << bits))

    spot = place(F.col(column))
    bitmap = ids.select(place(F.col(column)).alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits"))
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(spot)).join(F.broadcast(bitmap), "_bucket", "left")
    bit = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return found.withColumn(name, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_bits")

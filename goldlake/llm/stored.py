"""Intermediate tables in the folder that all executors share, so a lost executor never costs earlier steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the session's shared folder, and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the filter in ``likely_rows``: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def likely_rows(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among ``keys``, and a few others that share a hash with one of them.

    Meant to run before a join on ``column``, so that wide rows without a partner
    are not shuffled.  The keys' hashes are marked in a bitmap of fixed size, which
    is broadcast in pieces of 4 KB.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    marks = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("marks"))
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2.0), position % 8)) % 2 == 1
    return rows.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(marks), "bucket").where(marked).select(*rows.columns)

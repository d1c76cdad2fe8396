"""Sorting a table over many tasks and numbering its rows in that order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldlake.session import new_run_dir

#: Bits of ``monotonically_increasing_id`` that count rows within a partition.
ROW_BITS = 33


def number_rows(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """``df`` with the exact place (from 1) of each row in the given order, which should leave no ties.

    The rows are sorted into ranges and written with their place in their range.
    Only the number of rows per range meets in one task.
    """
    path = new_run_dir(df.sparkSession, "sorted_rows")
    df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_id", ROW_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    # One row per range of the sort.
    return rows.join(F.broadcast(sizes), "_range").select(*df.columns, place.alias(name))

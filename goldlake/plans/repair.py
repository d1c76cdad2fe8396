"""Bringing the incrementally loaded fact tables in line with a full rebuild.

The strict mark of the incremental load leaves out late rows and revisions.  A
repair compares every stored row with its counterpart in freshly staged tables
and rewrites a table only if some row differs; rows that agree are carried over
as they are.  A repaired table becomes visible as a whole, so after a stop some
tables are repaired and the others untouched, and a rerun does the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake.plans.market_frame import Staged
from goldlake.plans.warehouse import FACT_DATES, STORED_TYPES, conform, read_stored
from goldlake.session import new_run_dir
from goldlake.sources.committed import replace_table

ASSET_FACTS = ("daily_prices", "etf_flows")


def compare_tables(stored: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: ``old`` and ``new`` row (NULL where absent) and ``change``, NULL where they agree.

    Keys are unique on both sides and not null; values are compared with NULL equal to NULL.
    """
    old, new = (df.select(*key, F.struct(*df.columns).alias(side)) for df, side in ((stored, "old"), (target, "new")))
    values = [c for c in stored.columns if c not in key]
    same = reduce(Column.__and__, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values])
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~same, "update")
    return old.join(new, key, "full").withColumn("change", change)


def repair_table(spark: SparkSession, warehouse: str, table: str, target: DataFrame) -> DataFrame:
    """Make one stored fact table equal to ``target`` and return the changes: key columns and ``change``."""
    key = [c for c in ("asset_id", FACT_DATES[table]) if c in target.columns]
    compared_path = new_run_dir(spark, f"repair_{table}")
    compare_tables(read_stored(spark, warehouse, table), target, key).write.parquet(compared_path)
    compared = spark.read.parquet(compared_path)
    changes = compared.filter(F.col("change").isNotNull()).select(*key, "change")
    if not changes.isEmpty():
        # The new row where it differs or was missing, else the stored one; deleted rows have neither.
        kept = compared.select(F.when(F.col("change").isNull(), F.col("old")).otherwise(F.col("new")).alias("row")).filter("row IS NOT NULL")
        replace_table(kept.select(*[F.col(f"row.{c}").alias(c) for c, _ in STORED_TYPES[table]]), f"{warehouse}/{table}")
    return changes


def repair_warehouse(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Bring all stored fact tables in line with a rebuild from landed rows; one row per stored row changed.

    Symbols that have no stored asset stay out, as in every load.
    """
    st = Staged(spark, source_dir).materialize(new_run_dir(spark, "repair_market"))
    assets = read_stored(spark, warehouse, "assets").select("asset_id", "symbol")
    out = None
    for table, day in FACT_DATES.items():
        target = getattr(st, table)
        if table in ASSET_FACTS:
            target = target.join(assets, "symbol")
        changes = repair_table(spark, warehouse, table, conform(target, table))
        if table in ASSET_FACTS:
            changes = changes.join(assets, "asset_id", "left")
        else:
            changes = changes.withColumn("symbol", F.lit(None).cast("string"))
        part = changes.select(F.lit(table).alias("table_name"), F.col(day).alias("row_date"), "symbol", "change")
        out = part if out is None else out.unionByName(part)
    return out

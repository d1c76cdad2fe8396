"""Every landed value with the time span in which it was the current one.

The scans answer with the latest landing of each key.  The history keeps what
they would have answered before, so that a past report can be made again from
the values known at its time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake.operators.timeseries import ordered
from goldlake.plans.market_frame import output_base
from goldlake.sources import landed
from goldlake.sources.committed import replace_table
from goldlake.sources.scans import landed_macro, landed_quotes

KEY = ("source", "name", "value_date")


def value_spans(landings: DataFrame) -> DataFrame:
    """Spans ``known_from`` to ``known_to`` of each value, from rows of ``source, name, value_date, value, landed_at``.

    At equal landing time the greatest value counts.  NULLs and repeats of the
    current value start no span; a value that comes back later starts a new one.
    """
    each = landings.filter(F.col("value").isNotNull()).groupBy(*KEY, "landed_at").agg(F.max("value").alias("value"))
    w = ordered(KEY, "landed_at")
    changes = each.withColumn("_before", F.lag("value").over(w)).filter(~F.col("value").eqNullSafe(F.col("_before")))
    return changes.select(*KEY, "value", F.col("landed_at").alias("known_from"), F.lead("landed_at").over(w).alias("known_to"))


def values_known_at(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """The current value of every key at a past time."""
    at = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    known = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.filter(known).select(*KEY, "value")


def value_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of all daily closes and macro values, written and read back."""
    quotes = landed_quotes(landed.quote_bars(spark, source_dir)).select(
        F.lit("quote").alias("source"), F.col("symbol").alias("name"), F.col("price_date").alias("value_date"),
        F.col("close").alias("value"), "landed_at")
    macro = landed_macro(landed.macro_obs(spark, source_dir)).select(
        F.lit("macro").alias("source"), F.col("series").alias("name"), F.col("obs_date").alias("value_date"), "value", "landed_at")
    return replace_table(value_spans(quotes.unionByName(macro)), f"{output_base(spark, 'value_history', out_dir)}/value_history")


# Reference SQL (DuckDB).
VALUE_HISTORY_SQL = """
with landings as (
  select 'quote' as source, trim(symbol, chr(32) || chr(9) || chr(13) || chr(10)) as name, cast(bar_ts as date) as value_date,
    close as value, landed_at from quote_bars
  union all select 'macro', series, obs_date, value, landed_at from macro_obs
), each_time as (
  select source, name, value_date, landed_at, max(value) as value from landings
  where value is not null and not isnan(value) group by all
), changes as (
  select * from each_time
  qualify value is distinct from lag(value) over (partition by source, name, value_date order by landed_at)
)
select source, name, value_date, value, landed_at as known_from,
  lead(landed_at) over (partition by source, name, value_date order by landed_at) as known_to
from changes
"""

"""Loading hand-entered market events: each event once, however often it was typed in.

Entries describe the same event when all six descriptive columns are equal, NULL
equal to NULL and text compared exactly.  The stored table holds one row per
event; a second table links every entry to its event.  Events are written before
links, and only entries without a link are looked at, so a stopped load is
completed by the next one and a repeated load adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldlake.plans.market_frame import output_base
from goldlake.plans.warehouse import append_stored, conform, read_stored
from goldlake.sources import landed
from goldlake.sources.committed import append_rows, read_appended

EVENT_KEY = ["event_start", "event_end", "event_type", "event_name", "region", "impact_on_gold"]
LINK_TABLE = "market_event_entries"
LINK_SCHEMA = T.StructType([T.StructField("entry_id", T.LongType()), T.StructField("event_id", T.LongType())])


def read_entry_links(spark: SparkSession, warehouse: str) -> DataFrame:
    """(entry_id, event_id) for every loaded entry."""
    return read_appended(spark, f"{warehouse}/{LINK_TABLE}", LINK_SCHEMA)


def _same_event(left: DataFrame, right: DataFrame) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in EVENT_KEY])


def load_market_events(spark: SparkSession, warehouse: str, entries: DataFrame) -> None:
    """Add events not stored yet and link all new entries.

    A new event takes the id of its earliest entry, of equally early ones the
    smallest.  A stored event keeps its id for good, also when an entry with an
    earlier time arrives later.
    """
    known = read_entry_links(spark, warehouse).select(F.col("entry_id").alias("event_id"))
    fresh = entries.select("event_id", "entered_at", *EVENT_KEY).join(known, "event_id", "left_anti")
    described = fresh.groupBy(*EVENT_KEY).agg(F.min_by("event_id", F.struct("entered_at", "event_id")).alias("event_id"))
    stored = read_stored(spark, warehouse, "market_events")
    append_stored(conform(described.join(stored, _same_event(described, stored), "left_anti"), "market_events"), warehouse, "market_events")

    stored = read_stored(spark, warehouse, "market_events")
    links = fresh.join(stored, _same_event(fresh, stored)).select(fresh["event_id"].alias("entry_id"), stored["event_id"]).distinct()
    append_rows(links, f"{warehouse}/{LINK_TABLE}")


def events_with_entries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every stored event with the ids of all its entries, ascending."""
    entries = read_entry_links(spark, warehouse).groupBy("event_id").agg(F.sort_array(F.collect_list("entry_id")).alias("entry_ids"))
    return read_stored(spark, warehouse, "market_events").join(entries, "event_id").select("event_id", *EVENT_KEY, "entry_ids")


def market_events_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load all hand-entered events into the stored table and return it with each event's entries."""
    warehouse = output_base(spark, "market_events_load", warehouse_dir)
    load_market_events(spark, warehouse, landed.event_entries(spark, source_dir))
    return events_with_entries(spark, warehouse)


# Reference SQL (DuckDB).
MARKET_EVENTS_LOAD_SQL = """
select arg_min(event_id, (entered_at, event_id)) as event_id, event_start, event_end, event_type, event_name, region,
       impact_on_gold, list(distinct event_id order by event_id) as entry_ids
from event_entries
group by event_start, event_end, event_type, event_name, region, impact_on_gold
"""

"""Sorted extracts of the five views, read from the stored warehouse alone."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake import config as C
from goldlake.operators.ordering import number_rows
from goldlake.plans.events import load_market_events
from goldlake.plans.market_frame import output_base, write_table
from goldlake.plans.views import all_views
from goldlake.plans.warehouse import nightly_refresh, read_stored, stored_market
from goldlake.sources import landed

#: View, its date column and the order of its extract.
EXTRACTS = [
    ("gold_dxy_fed", "price_date", ["price_date"]),
    ("gold_during_events", "price_date", ["event_name", "price_date", "event_id"]),
    ("macro_predictors", "indicator_date", ["indicator_date"]),
    ("asset_panel", "price_date", ["price_date"]),
    ("energy_mining_crisis", "record_date", ["record_date", "event_id"]),
]


@dataclass
class StoredMarket:
    """Wide market rows for the views, read from stored tables."""

    market: DataFrame


def stored_views(spark: SparkSession, warehouse: str, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """The five views over the stored tables; nothing is derived again from landed rows.

    Open events last until ``as_of``, by default the latest stored gold date.
    """
    st = StoredMarket(stored_market(spark, warehouse))
    if as_of is None:
        as_of = st.market.filter("gold_price IS NOT NULL").agg(F.max("date")).first()[0] or C.DEFAULT_START
    return all_views(st, read_stored(spark, warehouse, "market_events"), as_of)


def write_view_extracts(spark: SparkSession, warehouse: str, out_dir: str) -> dict[str, DataFrame]:
    """Write every view over the stored tables as a table sorted and numbered by its order; returns them by name."""
    views = stored_views(spark, warehouse)
    return {name: write_table(number_rows(views[name], order).orderBy("position"), f"{out_dir}/{name}") for name, _, order in EXTRACTS}


def stored_view_extracts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the warehouse with its market events, then write and list the five sorted extracts."""
    base = output_base(spark, "stored_view_extracts", out_dir)
    nightly_refresh(spark, source_dir, base)
    load_market_events(spark, f"{base}/warehouse", landed.event_entries(spark, source_dir))
    written = write_view_extracts(spark, f"{base}/warehouse", f"{base}/extracts")
    out = None
    for name, date, _ in EXTRACTS:
        rows = written[name]
        event = F.col("event_id") if "event_id" in rows.columns else F.lit(None)
        part = rows.select(F.lit(name).alias("view_name"), "position", F.col(date).alias("row_date"), event.cast("long").alias("event_id"),
                           F.col("gold_price").cast("decimal(15,4)").alias("gold_price"))
        out = part if out is None else out.unionByName(part)
    return out

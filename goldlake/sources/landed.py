"""Readers for the landed input tables, each with an explicit schema.

A table is a Parquet file or folder named ``<table>.parquet`` under a source
folder.  Reading with a declared schema avoids inference, keeps column pruning
and filter pushdown intact, and turns a drifting file into an error instead of
a silent type change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

QUOTE_BARS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", NTZ),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("landed_at", NTZ),
])

MACRO_OBS_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("landed_at", NTZ),
])

ASSET_LISTING_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("listed_at", NTZ),
])

EVENT_ENTRIES_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_start", T.DateType()),
    T.StructField("event_end", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("impact_on_gold", T.StringType()),
    T.StructField("entered_at", NTZ),
])

COLLECTION_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("started_at", NTZ),
    T.StructField("finished_at", NTZ),
    T.StructField("status", T.StringType()),
])

CHAT_LOG_SCHEMA = T.StructType([
    T.StructField("chat_id", T.StringType()),
    T.StructField("received_at", NTZ),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "quote_bars": QUOTE_BARS_SCHEMA,
    "macro_obs": MACRO_OBS_SCHEMA,
    "asset_listing": ASSET_LISTING_SCHEMA,
    "event_entries": EVENT_ENTRIES_SCHEMA,
    "collection_runs": COLLECTION_RUNS_SCHEMA,
    "chat_log": CHAT_LOG_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def quote_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "quote_bars")


def macro_obs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "macro_obs")


def asset_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "asset_listing")


def event_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "event_entries")


def collection_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "collection_runs")


def chat_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "chat_log")

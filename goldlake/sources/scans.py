"""Scans that turn dirty landed rows into one clean value per key.

Landed quotes repeat: resume windows re-fetch their first day, late bars
arrive weeks later, revised closes come again and whole runs can be landed
twice.  The resolution rule is the same everywhere: among a key's rows with a
usable value, the latest landing wins and, at equal landing time, the greater
value.  It is two hash aggregates with map-side partial aggregation (see
``resolve_latest``), so a key re-fetched by many runs (gold holds about a
tenth of all rows) is combined before each shuffle and never gathered whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake.config import TICKER_COLUMN
from goldlake.functions.columns import clean_text, nan_to_null
from goldlake.sources import landed


def _ntz_midnight(d: dt.date) -> Column:
    return F.lit(d).cast("timestamp_ntz")


def landed_quotes(bars: DataFrame) -> DataFrame:
    """Landed bars with the clean ticker, trading date and NaN-free close."""
    return bars.select(
        "run_id",
        clean_text("symbol").alias("symbol"),
        F.to_date("bar_ts").alias("price_date"),
        nan_to_null("close").alias("close"),
        "landed_at",
    )


def bound_quotes(bars: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Keep bars whose trading date lies in [start, end).

    The bound is written on ``bar_ts`` itself (midnight of each day), which is
    equivalent for a date-of-timestamp test and reaches the Parquet scan as a
    pushed filter.
    """
    if start is not None:
        bars = bars.filter(F.col("bar_ts") >= _ntz_midnight(start))
    if end is not None:
        bars = bars.filter(F.col("bar_ts") < _ntz_midnight(end))
    return bars


def resolve_latest(rows: DataFrame, keys: list[str], value: str, stamp: str = "landed_at",
                   extra: list[Column] | None = None) -> DataFrame:
    """One row per key: the value of the latest landing with a non-NULL value.

    At equal landing time the greater value wins; a key with no usable value
    keeps its row with a NULL value.  Written as two hash aggregations with
    fixed-width buffers (the greatest value per key and landing time, then
    the value at the latest landing time that has one), so both combine on
    the map side instead of sorting the input.
    """
    per_landing = rows.groupBy(*keys, stamp).agg(F.max(value).alias(value), *list(extra or []))
    usable = F.when(F.col(value).isNotNull(), F.col(stamp))
    aggs = [F.max_by(value, usable).alias(value), F.max(usable).alias(stamp)]
    aggs += [F.max(c).alias(c) for c in per_landing.columns if c not in (*keys, stamp, value)]
    return per_landing.groupBy(*keys).agg(*aggs)


def resolve_quotes(quotes: DataFrame) -> DataFrame:
    """(symbol, price_date, close, landed_at) from landed quote rows."""
    return resolve_latest(quotes, ["symbol", "price_date"], "close")


def daily_quote_frame(bars: DataFrame, symbols: Iterable[str] | None = None,
                      start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    quotes = landed_quotes(bound_quotes(bars, start, end))
    if symbols is not None:
        quotes = quotes.filter(F.col("symbol").isin(list(symbols)))
    return resolve_quotes(quotes).select("symbol", "price_date", "close")


def daily_quote_scan(spark: SparkSession, source_dir: str, symbols: Iterable[str] | None = None,
                     start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One close per clean symbol and trading date, resolving repeated, late and revised landings."""
    return daily_quote_frame(landed.quote_bars(spark, source_dir), symbols, start, end)


def daily_closes(spark: SparkSession, source_dir: str, symbols: Iterable[str] | None = None) -> DataFrame:
    """The daily quote scan restricted to rows that carry a close."""
    return daily_quote_scan(spark, source_dir, symbols).filter(F.col("close").isNotNull())


def landed_macro(obs: DataFrame) -> DataFrame:
    return obs.select("series", "area", "obs_date", nan_to_null("value").alias("value"), "run_id", "landed_at")


def macro_series_frame(obs: DataFrame, series: Iterable[str] | None = None,
                       start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    if series is not None:
        obs = obs.filter(F.col("series").isin(list(series)))
    if start is not None:
        obs = obs.filter(F.col("obs_date") >= F.lit(start))
    if end is not None:
        obs = obs.filter(F.col("obs_date") <= F.lit(end))
    rows = landed_macro(obs)
    out = resolve_latest(rows, ["series", "obs_date"], "value", extra=[F.max("area").alias("area")])
    return out.select("series", "area", "obs_date", "value")


def macro_series_scan(spark: SparkSession, source_dir: str, series: Iterable[str] | None = None,
                      start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One value per series and observation date, taking the latest landed vintage."""
    return macro_series_frame(landed.macro_obs(spark, source_dir), series, start, end)


def ticker_column(symbol: str | Column) -> Column:
    """Wide-frame column name of a seeded ticker, NULL for any other symbol."""
    pairs = []
    for sym, name in TICKER_COLUMN.items():
        pairs += [F.lit(sym), F.lit(name)]
    sym_col = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.try_element_at(F.create_map(*pairs), sym_col)


def symbol_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw ticker string of the landed quotes with its clean form and column name."""
    raw = landed.quote_bars(spark, source_dir).select(F.col("symbol").alias("raw_symbol")).distinct()
    return raw.select(
        "raw_symbol",
        clean_text("raw_symbol").alias("symbol"),
        ticker_column(clean_text("raw_symbol")).alias("column_name"),
    )


# Reference SQL (DuckDB) for the scans above; the landed tables are views named as the tables.
CLEAN_SYMBOL_SQL = "trim({c}, chr(32) || chr(9) || chr(13) || chr(10))"

DAILY_QUOTE_SCAN_SQL = f"""
select symbol, price_date,
       arg_max(close, (landed_at, close)) filter (where close is not null) as close
from (
  select {CLEAN_SYMBOL_SQL.format(c='symbol')} as symbol, cast(bar_ts as date) as price_date,
         case when isnan(close) then null else close end as close, landed_at
  from quote_bars
) q
group by symbol, price_date
"""

MACRO_SERIES_SCAN_SQL = """
select series, max(area) as area, obs_date,
       arg_max(value, (landed_at, value)) filter (where value is not null) as value
from (
  select series, area, obs_date, case when isnan(value) then null else value end as value, landed_at
  from macro_obs
) m
group by series, obs_date
"""

SYMBOL_CLEANUP_SQL = f"""
select raw_symbol, symbol,
  case symbol when 'GC=F' then 'gold_price' when 'SI=F' then 'silver_price'
    when 'PL=F' then 'platinum_price' when 'PA=F' then 'palladium_price'
    when 'DX-Y.NYB' then 'dxy_index' when '^GSPC' then 'sp500' when '^VIX' then 'vix_index'
    when 'EURUSD=X' then 'usd_eur' when 'USDCNY=X' then 'usd_cny' when 'RUB=X' then 'usd_rub'
    when 'GLD' then 'gld_price' when 'IAU' then 'iau_price' when 'CL=F' then 'wti_oil'
    when 'BZ=F' then 'brent_oil' when 'HG=F' then 'copper_price' end as column_name
from (select distinct symbol as raw_symbol, {CLEAN_SYMBOL_SQL.format(c='symbol')} as symbol from quote_bars) s
"""

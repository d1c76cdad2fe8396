"""The stored warehouse: asset dimension, typed fact tables and incremental loads.

Stored tables are folders under a warehouse folder; each load adds one that
counts once it is complete, so a load that stops half-way adds nothing and is
made up for by the next one.  Loads only ever append: unseen assets are inserted with ids continuing after the largest one,
and each fact table receives the staged rows dated strictly after its own
latest stored date (its high-water mark).  A repeated load therefore adds
nothing.  The mark is per table, not per asset, so late rows and revisions of
already-stored dates are not loaded; an incremental store can differ from a
rebuild (see the stream diff job).

Each table's append is one Spark write job; Parquet offers no transaction
across tables, so readers may see tables at different dates between loads,
and a rerun completes whatever a stopped load left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldlake import config as C
from goldlake.functions.columns import clean_text, round_half_away
from goldlake.plans.market_frame import (
    ENERGY_COLUMNS, MACRO_TABLE_COLUMNS, OTHER_CLOSES, STAGED_TABLES_SQL, Staged, collect_market_frame, derive_features,
    output_base, write_staged, write_table,
)
from goldlake.session import new_run_dir
from goldlake.sources import landed
from goldlake.sources.committed import append_rows, complete_folders, read_appended
from goldlake.sources.scans import CLEAN_SYMBOL_SQL, daily_closes

DEC15, DEC10, DEC8, DEC6, DEC20 = (T.DecimalType(15, 4), T.DecimalType(10, 4), T.DecimalType(8, 4),
                                   T.DecimalType(6, 4), T.DecimalType(20, 4))

# Declared types of the stored tables (column, type), in declared order.
STORED_TYPES: dict[str, list[tuple[str, T.DataType]]] = {
    "assets": [("asset_id", T.IntegerType()), ("symbol", T.StringType()), ("name", T.StringType()),
               ("category", T.StringType()), ("data_source", T.StringType())],
    "daily_prices": [("asset_id", T.IntegerType()), ("price_date", T.DateType()), ("close_price", DEC15),
                     ("open_price", DEC15), ("high_price", DEC15), ("low_price", DEC15), ("volume", T.LongType())],
    "macro_indicators": [("indicator_date", T.DateType()), ("fed_rate", DEC6), ("treasury_10y", DEC6),
                         ("treasury_2y", DEC6), ("real_rate_calc", DEC8), ("yield_curve_10y2y", DEC8),
                         ("cpi_index", DEC10), ("inflation_yoy", DEC8), ("unemployment", DEC6),
                         ("m2_supply", DEC20)],
    "market_events": [("event_id", T.LongType()), ("event_start", T.DateType()), ("event_end", T.DateType()),
                      ("event_type", T.StringType()), ("event_name", T.StringType()), ("region", T.StringType()),
                      ("impact_on_gold", T.StringType())],
    "etf_flows": [("asset_id", T.IntegerType()), ("flow_date", T.DateType()), ("etf_price", DEC15),
                  ("etf_volume", T.LongType()), ("gld_gold_premium", DEC8), ("etf_signal", T.ByteType())],
    "energy_mining": [("record_date", T.DateType()), ("wti_oil", DEC10), ("brent_oil", DEC10),
                      ("copper_price", DEC10), ("mining_cost_index", DEC10), ("gold_mining_margin", DEC10),
                      ("mining_bull_signal", T.ByteType())],
}

STORED_TABLES = ["assets", "daily_prices", "macro_indicators", "etf_flows", "energy_mining", "market_events"]
FACT_DATES = {"daily_prices": "price_date", "macro_indicators": "indicator_date", "etf_flows": "flow_date",
              "energy_mining": "record_date"}


def stored_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, t) for c, t in STORED_TYPES[table]])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast to the declared stored types, rounding decimals to four places half away from zero.

    Declared but never-loaded columns are added as NULL.  Casts run in ANSI
    mode, so a value that does not fit its type fails the job.
    """
    cols = []
    for name, typ in STORED_TYPES[table]:
        if name not in df.columns:
            cols.append(F.lit(None).cast(typ).alias(name))
        elif isinstance(typ, T.DecimalType):
            cols.append(round_half_away(F.col(name), typ.scale).cast(typ).alias(name))
        else:
            cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


def conform_fact_types(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cast the four staged fact tables to their declared stored types and write them; returns the macro table."""
    base = output_base(spark, "conform_fact_types", out_dir)
    st = Staged(spark, source_dir).materialize(new_run_dir(spark, "conform_fact_types_market"))
    ids = asset_dimension(spark, source_dir).select("symbol", "asset_id")
    staged = {"macro_indicators": st.macro_indicators, "daily_prices": st.daily_prices.join(ids, "symbol"),
              "etf_flows": st.etf_flows.join(ids, "symbol"), "energy_mining": st.energy_mining}
    written = {table: write_table(conform(rows, table), f"{base}/{table}") for table, rows in staged.items()}
    return written["macro_indicators"]


# ---------------------------------------------------------------- assets

def first_listings(listing: DataFrame) -> DataFrame:
    """One row per clean symbol from its earliest listing; ties go to the smallest name, NULL last."""
    rows = listing.select(clean_text("symbol").alias("symbol"), "name", "category", "data_source", "listed_at")
    first = rows.groupBy("symbol").agg(F.min(F.struct(
        F.col("listed_at"), F.col("name").isNull().alias("_no_name"), F.col("name"), F.col("category"),
        F.col("data_source"))).alias("_f"))
    return first.select("symbol", F.col("_f.name").alias("name"), F.col("_f.category").alias("category"),
                        F.col("_f.data_source").alias("data_source"), F.col("_f.listed_at").alias("listed_at"))


def number_assets(first: DataFrame, offset: int = 0) -> DataFrame:
    """Ids offset+1, offset+2, ... in order of earliest listing, then symbol.

    Instruments are numbered within their listing day, on top of the number
    listed on earlier days, so only the counts per day meet in one task.
    """
    rows = first.withColumn("_day", F.coalesce(F.to_date("listed_at"), F.make_date(F.lit(1), F.lit(1), F.lit(1))))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("_day").agg(F.count(F.lit(1)).alias("_listed")).select(
        "_day", F.coalesce(F.sum("_listed").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_day").orderBy("listed_at", "symbol"))
    return rows.join(days, "_day").select((F.col("_before") + place + F.lit(offset)).cast("int").alias("asset_id"),
                                          "symbol", "name", "category", "data_source")


def asset_dimension_from(listing: DataFrame) -> DataFrame:
    return number_assets(first_listings(listing))


def asset_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per clean listed symbol, first listing wins, with stable integer ids."""
    return asset_dimension_from(landed.asset_listing(spark, source_dir))


def insert_unseen_assets(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """New dimension rows for batch symbols absent from ``existing``; existing rows never change."""
    top = existing.agg(F.max("asset_id")).first()[0] or 0
    fresh = first_listings(batch).join(existing.select("symbol"), "symbol", "left_anti")
    return number_assets(fresh, int(top))


def read_stored(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    return read_appended(spark, f"{warehouse}/{table}", stored_schema(table))


def append_stored(df: DataFrame, warehouse: str, table: str) -> None:
    append_rows(df.select(*[c for c, _ in STORED_TYPES[table]]), f"{warehouse}/{table}")


def ensure_stored(spark: SparkSession, warehouse: str, table: str) -> None:
    """Create an empty stored table if it does not exist yet."""
    if not complete_folders(spark, f"{warehouse}/{table}"):
        append_stored(spark.createDataFrame([], stored_schema(table)), warehouse, table)


def load_assets(spark: SparkSession, warehouse: str, listing: DataFrame) -> None:
    """Insert listed symbols that the stored dimension does not hold yet."""
    existing = read_stored(spark, warehouse, "assets")
    append_stored(insert_unseen_assets(existing, listing), warehouse, "assets")


def asset_insert_if_absent(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2005, 1, 1),
                           out_dir: str | None = None) -> DataFrame:
    """Add listings after ``cutoff`` to a dimension built from earlier listings, never changing stored rows."""
    warehouse = output_base(spark, "asset_insert_if_absent", out_dir)
    listing = landed.asset_listing(spark, source_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    load_assets(spark, warehouse, listing.filter(F.col("listed_at") < cut))
    load_assets(spark, warehouse, listing.filter(F.col("listed_at") >= cut))
    return read_stored(spark, warehouse, "assets")


def resolve_asset_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily closes of all instruments with their asset id; symbols without an asset are dropped."""
    dim = asset_dimension(spark, source_dir).select("symbol", "asset_id")
    closes = daily_closes(spark, source_dir)
    return closes.join(dim, "symbol", "inner").select("asset_id", "price_date", F.col("close").alias("close_price"))


# ---------------------------------------------------------------- facts

def high_water_mark(stored: DataFrame, date_col: str) -> dt.date | None:
    """Latest stored date of a table; None when it is empty."""
    return stored.agg(F.max(date_col)).first()[0]


def newer_than_mark(batch: DataFrame, mark: dt.date | None, date_col: str) -> DataFrame:
    """Batch rows dated strictly after the mark (all rows when there is no mark); repeats are kept."""
    return batch if mark is None else batch.filter(F.col(date_col) > F.lit(mark))


def append_newer(spark: SparkSession, warehouse: str, table: str, batch: DataFrame) -> dt.date | None:
    """Append conformed batch rows newer than the table's mark; returns the mark read before the append."""
    date_col = FACT_DATES[table]
    mark = high_water_mark(read_stored(spark, warehouse, table), date_col)
    rows = conform(newer_than_mark(batch, mark, date_col), table)
    append_stored(rows, warehouse, table)
    return mark


def incremental_append(spark: SparkSession, source_dir: str, target_end: dt.date = dt.date(2003, 12, 31),
                       batch_start: dt.date = dt.date(2003, 12, 1), out_dir: str | None = None) -> DataFrame:
    """Append an overlapping staged batch to each stored fact table under its own strict mark.

    The targets hold staged rows through ``target_end``, the batches those from
    ``batch_start``; only batch rows after a target's latest date are appended.
    Returns the daily prices after the append.
    """
    base = output_base(spark, "incremental_append", out_dir)
    st = Staged(spark, source_dir).materialize(new_run_dir(spark, "incremental_append_market"))
    for table, day in FACT_DATES.items():
        staged: DataFrame = getattr(st, table)
        for part in (staged.filter(F.col(day) <= F.lit(target_end)), staged.filter(F.col(day) >= F.lit(batch_start))):
            mark = high_water_mark(read_appended(spark, f"{base}/{table}", staged.schema), day)
            append_rows(newer_than_mark(part, mark, day), f"{base}/{table}")
    return read_appended(spark, f"{base}/daily_prices", st.daily_prices.schema)


def load_facts(spark: SparkSession, warehouse: str, staged: dict[str, DataFrame]) -> None:
    """Resolve asset ids and append each staged fact table after its own mark."""
    assets = read_stored(spark, warehouse, "assets").select("symbol", "asset_id")
    prices = staged["daily_prices"].join(assets, "symbol", "inner")
    funds = staged["etf_flows"].join(assets, "symbol", "inner")
    append_newer(spark, warehouse, "daily_prices", prices)
    append_newer(spark, warehouse, "macro_indicators", staged["macro_indicators"])
    append_newer(spark, warehouse, "etf_flows", funds)
    append_newer(spark, warehouse, "energy_mining", staged["energy_mining"])


def stored_market(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored tables side by side, one wide row per date, in the columns that the views read.

    Closes and indicators have their stored precision of four places.
    """
    assets = read_stored(spark, warehouse, "assets").select("asset_id", "symbol")
    prices = read_stored(spark, warehouse, "daily_prices").join(assets, "asset_id")
    closes = prices.groupBy(F.col("price_date").alias("date")).agg(
        *[F.max(F.when(F.col("symbol") == F.lit(s), F.col("close_price").cast("double"))).alias(c)
          for s, c in C.SEEDED_TICKERS if c in ("gold_price", *OTHER_CLOSES)])
    macro = read_stored(spark, warehouse, "macro_indicators").select(
        F.col("indicator_date").alias("date"), F.lit(True).alias("has_macro"),
        *[F.col(c).cast("double").alias(f"m_{c}") for c in MACRO_TABLE_COLUMNS])
    energy = read_stored(spark, warehouse, "energy_mining").select(
        F.col("record_date").alias("date"), F.lit(True).alias("has_energy"), F.col("mining_bull_signal").cast("int").alias("e_mining_bull_signal"),
        *[F.col(c).cast("double").alias(f"e_{c}") for c in ENERGY_COLUMNS])
    funds = read_stored(spark, warehouse, "etf_flows").join(assets.filter(F.col("symbol") == F.lit("GLD")), "asset_id").select(
        F.col("flow_date").alias("date"), F.col("etf_signal").cast("int").alias("etf_signal"))
    wide = closes.join(macro, "date", "full").join(energy, "date", "full").join(funds, "date", "left")
    return wide.fillna(False, ["has_macro", "has_energy"])


def stored_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    parts = [read_stored(spark, warehouse, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in STORED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_warehouse(spark: SparkSession, warehouse: str, listing: DataFrame, staged: dict[str, DataFrame]) -> None:
    """Load assets, then the four fact tables; market events are created empty if absent."""
    load_assets(spark, warehouse, listing)
    load_facts(spark, warehouse, staged)
    ensure_stored(spark, warehouse, "market_events")


def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the staged tables into the stored warehouse and report each stored table's row count."""
    warehouse = output_base(spark, "warehouse_refresh", warehouse_dir)
    # The four staged tables are read from one written copy of the market rows, so the landed
    # quotes are resolved once for all four loads.
    st = Staged(spark, source_dir).materialize(new_run_dir(spark, "warehouse_refresh_market"))
    staged = {"daily_prices": st.daily_prices, "macro_indicators": st.macro_indicators,
              "etf_flows": st.etf_flows, "energy_mining": st.energy_mining}
    refresh_warehouse(spark, warehouse, landed.asset_listing(spark, source_dir), staged)
    return stored_counts(spark, warehouse)


def nightly_refresh(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Collect, derive and load in order, stopping at the first failure; reports every table written.

    Each step reads what the previous one wrote.  A failing step raises and
    leaves earlier outputs in place; since every load appends only after each
    table's mark, the next complete run finishes the load without duplicates.
    """
    base = output_base(spark, "nightly_refresh", warehouse_dir)
    run = f"{base}/runs/{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    frame = collect_market_frame(spark, source_dir, out_dir=run)
    features = write_table(derive_features(frame), f"{run}/feature_frame")
    staged = write_staged(features, frame, run)
    warehouse = f"{base}/warehouse"
    refresh_warehouse(spark, warehouse, landed.asset_listing(spark, source_dir), staged)
    parts = [frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("raw_frame").alias("table_name"), "row_count")]
    for name, df in staged.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(f"staged_{name}").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:] + [stored_counts(spark, warehouse)]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB).
_CLEAN = CLEAN_SYMBOL_SQL.format(c="symbol")
_FIRST = f"""
first_rows as (
  select symbol, arg_min(struct_pack(name, category, data_source, listed_at),
                         (listed_at, name is null, name, category, data_source)) as f
  from (select {_CLEAN} as symbol, name, category, data_source, listed_at from asset_listing {{where}}) l
  group by symbol
)"""

ASSET_DIMENSION_SQL = "with " + _FIRST.format(where="") + """
select cast(row_number() over (order by f.listed_at, symbol) as integer) as asset_id, symbol,
  f.name as name, f.category as category, f.data_source as data_source
from first_rows
"""

ASSET_INSERT_IF_ABSENT_SQL = ASSET_DIMENSION_SQL

RESOLVE_ASSET_IDS_SQL = STAGED_TABLES_SQL + ", " + _FIRST.format(where="") + """
, dim as (select row_number() over (order by f.listed_at, symbol) as asset_id, symbol from first_rows)
select cast(d.asset_id as integer) as asset_id, q.price_date, q.close as close_price
from qscan q join dim d using (symbol) where q.close is not null
"""

_D = "cast(sign({c}) * floor(abs({c}) * 10000 + 0.5) / 10000 + 0.0 as decimal({p},4)) as {c}"
CONFORM_FACT_TYPES_SQL = STAGED_TABLES_SQL + f"""
select indicator_date, {_D.format(c='fed_rate', p=6)}, {_D.format(c='treasury_10y', p=6)},
  {_D.format(c='treasury_2y', p=6)}, {_D.format(c='real_rate_calc', p=8)}, {_D.format(c='yield_curve_10y2y', p=8)},
  {_D.format(c='cpi_index', p=10)}, {_D.format(c='inflation_yoy', p=8)}, {_D.format(c='unemployment', p=6)},
  {_D.format(c='m2_supply', p=20)}
from macro_indicators
"""

INCREMENTAL_APPEND_SQL = STAGED_TABLES_SQL + "select price_date, symbol, close_price from daily_prices"

WAREHOUSE_REFRESH_SQL = STAGED_TABLES_SQL + ", " + _FIRST.format(where="") + """
select 'assets' as table_name, count(*) as row_count from first_rows
union all select 'daily_prices', count(*) from daily_prices where symbol in (select symbol from first_rows)
union all select 'macro_indicators', count(*) from macro_indicators
union all select 'etf_flows', count(*) from etf_flows where symbol in (select symbol from first_rows)
union all select 'energy_mining', count(*) from energy_mining
union all select 'market_events', 0
"""

NIGHTLY_REFRESH_SQL = WAREHOUSE_REFRESH_SQL + """
union all select 'raw_frame', count(*) from frame
union all select 'staged_daily_prices', count(*) from daily_prices
union all select 'staged_macro_indicators', count(*) from macro_indicators
union all select 'staged_etf_flows', count(*) from etf_flows
union all select 'staged_energy_mining', count(*) from energy_mining
"""

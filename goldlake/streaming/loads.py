"""Streaming loads of landed quote runs.

Landed quote files are read as a Structured Streaming file source with an
explicit schema and processed with ``foreachBatch``; every sink is a
batch-keyed store (see ``store``), and the stream checkpoint records which
batches are done, so a restart neither repeats nor loses a batch.

* ``stream_staged_prices`` appends the ten price tickers under the strict
  per-table high-water mark, run by run in landing order.  The runs stored and
  those of the micro-batch are ordered by (landed_at, run_id), and the mark of
  each run is the running maximum of the dates of earlier runs, so a run may be
  spread over several files, and a batch is one job however many runs it holds.
* ``stream_current_closes`` keeps the current close per symbol and date.  The
  table is stored by year, and a batch merges and rewrites only the years it
  has closes for.
* ``stream_surge_alerts`` maintains the instrument-days whose trailing 21-row
  return exceeds 5 percent.  A late close shifts the rows that a return spans,
  so the table is stored by groups of symbols with whole histories, and a
  batch rewrites the groups it touches.  Days with and without an alert lie
  side by side: replacing a group also withdraws alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldlake import config as C
from goldlake.functions.columns import flag, round_half_away
from goldlake.operators.timeseries import lag_return, ordered
from goldlake.plans.market_frame import output_base
from goldlake.plans.panels import KEYED_FEATURE_PANEL_SQL
from goldlake.sources import landed
from goldlake.sources.landed import QUOTE_BARS_SCHEMA, table_path
from goldlake.sources.scans import daily_quote_frame, landed_quotes, resolve_quotes
from goldlake.streaming.store import read_batches, read_parts, write_batch

STAGED_PRICE_SCHEMA = T.StructType([
    T.StructField("price_date", T.DateType()), T.StructField("symbol", T.StringType()),
    T.StructField("close_price", T.DoubleType()), T.StructField("run_id", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType())])
CLOSE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("price_date", T.DateType()),
    T.StructField("close", T.DoubleType()), T.StructField("landed_at", T.TimestampNTZType())])
#: Days with and without an alert, as stored.
SURGE_DAY_SCHEMA = T.StructType([*CLOSE_SCHEMA.fields, T.StructField("ret_21", T.DoubleType()),
                                 T.StructField("surge_flag", T.IntegerType())])
#: Landed or shuffled bytes that one task merges; closes take about ten times as much memory there.
MERGE_BYTES = "16m"
#: Settings for the bytes that a task reads from files and from a shuffle.
SHARE_SETTINGS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
#: Groups of symbols in the table of surge days.
SYMBOL_GROUPS = 64


def landed_quote_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The landed quote table as a stream: new files in its folder are new landings.

    A table stored as a single file is streamed from its parent folder with a
    file-name filter, so the same job reads a landing folder or one file.
    """
    reader = spark.readStream.schema(QUOTE_BARS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(source_dir, "quote_bars")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def _run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def strict_mark_append(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of a batch that the strict mark of their run lets through, runs taken in landing order."""
    rows = landed_quotes(batch).filter(F.col("symbol").isin(C.PRICE_TICKERS) & F.col("close").isNotNull())
    seen = rows.select("run_id", "landed_at", "price_date").unionByName(stored.select("run_id", "landed_at", "price_date"))
    runs = seen.groupBy("run_id").agg(F.min("landed_at").alias("_landed"), F.max("price_date").alias("_top"))
    w = Window.orderBy("_landed", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = runs.select("run_id", F.max("_top").over(w).alias("_prior"))
    kept = rows.join(prior, "run_id").filter(F.col("_prior").isNull() | (F.col("price_date") > F.col("_prior")))
    return kept.select("price_date", "symbol", F.col("close").alias("close_price"), "run_id", "landed_at")


def stream_staged_prices(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream landed runs into stored daily prices under the strict mark; returns the stored rows."""
    store = f"{out_dir}/daily_prices"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = read_batches(spark, store, STAGED_PRICE_SCHEMA, before=batch_id)
        write_batch(strict_mark_append(batch, stored), store, batch_id)

    _run_stream(landed_quote_stream(spark, source_dir, max_files), handle, f"{out_dir}/_checkpoints/daily_prices")
    return read_batches(spark, store, STAGED_PRICE_SCHEMA).select("price_date", "symbol", "close_price")


def staged_stream_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored daily prices after streaming every landed run under the strict high-water mark."""
    return stream_staged_prices(spark, source_dir, output_base(spark, "staged_stream_load", out_dir))


def merge_session(spark: SparkSession) -> SparkSession:
    """A new session with the settings of ``spark`` that cuts files and shuffles into shares of ``MERGE_BYTES`` or less.

    A stream's files are split by the settings of the session that defines it, not of the one that runs its batches.
    Stream listeners of ``spark`` do not hear of streams defined here.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.get(key, None) != value:
            own.conf.set(key, value)
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in SHARE_SETTINGS:
        if size(own.conf.get(key)) > size(MERGE_BYTES):
            own.conf.set(key, MERGE_BYTES)
    return own


def merge_closes(batch: DataFrame, table: str, schema: T.StructType, batch_id: int, part: Column) -> DataFrame:
    """Current closes of the parts that a batch of landed quotes touches: those stored and those of the batch."""
    fresh = resolve_quotes(landed_quotes(batch)).filter(F.col("close").isNotNull())
    touched = [r.part for r in fresh.select(part.cast("string").alias("part")).distinct().collect()]
    stored = read_parts(batch.sparkSession, table, schema, touched, before=batch_id).select(*fresh.columns)
    return resolve_quotes(stored.unionByName(fresh)).withColumn("part", part)


def stream_current_closes(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Merge streamed landings into the current close per symbol and date; returns the merged table."""
    table = f"{out_dir}/current_closes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = merge_closes(batch, table, CLOSE_SCHEMA, batch_id, F.year("price_date"))
        write_batch(merged.hint("rebalance", "part"), table, batch_id, ["part"])

    landings = landed_quote_stream(merge_session(spark), source_dir, max_files)
    _run_stream(landings, handle, f"{out_dir}/_checkpoints/current_closes")
    return read_parts(spark, table, CLOSE_SCHEMA)


def quote_upsert_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current close per symbol and trading date after merging every streamed landing batch."""
    return stream_current_closes(spark, source_dir, output_base(spark, "quote_upsert_stream", out_dir))


def stream_surge_alerts(spark: SparkSession, source_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Maintain surge alerts while landings stream in; returns the current alerts."""
    table = f"{out_dir}/surge_days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        group = F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS))
        closes = merge_closes(batch, table, SURGE_DAY_SCHEMA, batch_id, group)
        ret = lag_return("close", C.RETURN_ROWS, ordered(("symbol",), "price_date"))
        days = closes.select("*", round_half_away(ret, 4).alias("ret_21"), flag(ret > F.lit(C.SURGE_PCT)).alias("surge_flag"))
        write_batch(days.hint("rebalance", "part"), table, batch_id, ["part"])

    landings = landed_quote_stream(merge_session(spark), source_dir, max_files)
    _run_stream(landings, handle, f"{out_dir}/_checkpoints/surge_alerts")
    days = read_parts(spark, table, SURGE_DAY_SCHEMA)
    return days.filter("surge_flag = 1").select("symbol", "price_date", "close", "ret_21")


def surge_alert_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Instrument-days whose trailing 21-row return exceeds 5 percent after the whole quote stream."""
    return stream_surge_alerts(spark, source_dir, output_base(spark, "surge_alert_stream", out_dir))


def incremental_vs_rebuild_diff(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily prices where the incrementally streamed store differs from a full rebuild."""
    incremental = staged_stream_load(spark, source_dir, out_dir)
    rebuild = daily_quote_frame(landed.quote_bars(spark, source_dir), C.PRICE_TICKERS) \
        .filter(F.col("close").isNotNull()).withColumnRenamed("close", "rebuild_close")
    inc = incremental.groupBy("symbol", "price_date").agg(
        F.count(F.lit(1)).alias("incremental_rows"), F.first("close_price").alias("_inc_close"))
    j = rebuild.join(inc, ["symbol", "price_date"], "left").withColumn(
        "incremental_rows", F.coalesce(F.col("incremental_rows"), F.lit(0)).cast("long"))
    status = (F.when(F.col("incremental_rows") == 0, F.lit("lost"))
              .when(F.col("incremental_rows") > 1, F.lit("repeated"))
              .when(F.col("_inc_close") != F.col("rebuild_close"), F.lit("stale")))
    return j.select("symbol", "price_date", "rebuild_close", "incremental_rows", status.alias("status")) \
        .filter(F.col("status").isNotNull())


# Reference SQL (DuckDB): the final tables of the streams, computed in one pass.
_TICKERS = ", ".join(f"'{s}'" for s in C.PRICE_TICKERS)

STAGED_STREAM_LOAD_SQL = f"""
with q as (
  select run_id, landed_at, trim(symbol, chr(32) || chr(9) || chr(13) || chr(10)) as symbol,
    cast(bar_ts as date) as price_date, case when isnan(close) then null else close end as close
  from quote_bars
), v as (select * from q where symbol in ({_TICKERS}) and close is not null),
runs as (
  select run_id, max(top) over (order by landed, run_id rows between unbounded preceding and 1 preceding) as prior
  from (select run_id, min(landed_at) as landed, max(price_date) as top from v group by run_id) r
)
select v.price_date, v.symbol, v.close as close_price
from v join runs using (run_id) where runs.prior is null or v.price_date > runs.prior
"""

QUOTE_UPSERT_STREAM_SQL = """
select symbol, price_date, arg_max(close, (landed_at, close)) as close, max(landed_at) as landed_at
from (
  select trim(symbol, chr(32) || chr(9) || chr(13) || chr(10)) as symbol, cast(bar_ts as date) as price_date,
    close, landed_at
  from quote_bars where close is not null and not isnan(close)
) q group by all
"""

INCREMENTAL_VS_REBUILD_DIFF_SQL = STAGED_STREAM_LOAD_SQL.replace(
    "select v.price_date, v.symbol, v.close as close_price\nfrom v join runs", ", inc as (\n"
    "select v.price_date, v.symbol, v.close as close_price\nfrom v join runs") + """)
, rebuild as (
  select symbol, price_date, arg_max(close, (landed_at, close)) as rebuild_close from v group by all
), agg as (
  select symbol, price_date, count(*) as n, min(close_price) as lo, max(close_price) as hi from inc group by all
)
select r.symbol, r.price_date, r.rebuild_close, coalesce(a.n, 0) as incremental_rows,
  case when coalesce(a.n, 0) = 0 then 'lost' when a.n > 1 then 'repeated'
       when a.lo <> r.rebuild_close then 'stale' end as status
from rebuild r left join agg a using (symbol, price_date)
where coalesce(a.n, 0) <> 1 or a.lo <> r.rebuild_close
"""

SURGE_ALERT_STREAM_SQL = ("select symbol, price_date, close, ret_21 from (" + KEYED_FEATURE_PANEL_SQL
                          + ") k where surge_flag = 1")

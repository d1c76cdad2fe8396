"""Audits of the landed inputs and of what each stage holds.

Counting jobs that a data team runs after each landing: rule violations,
unloadable rows, provider revisions, per-run landing summaries, row counts
and the high-water mark of every fact table.  All of them are aggregations
with map-side partial combining; none gathers a key's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldlake import config as C
from goldlake.functions.columns import clean_text, nan_to_null
from goldlake.plans.market_frame import STAGED_TABLES_SQL, Staged, output_base, write_table
from goldlake.sources import landed
from goldlake.sources.scans import CLEAN_SYMBOL_SQL, daily_quote_frame, landed_macro, landed_quotes

BROADCAST_KEYS = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_KEYS) -> DataFrame:
    """Hint a broadcast only after counting the rows; beyond the limit the join shuffles."""
    return F.broadcast(df) if df.count() <= limit else df


def listed_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clean symbols of the asset listing."""
    return landed.asset_listing(spark, source_dir).select(clean_text("symbol").alias("symbol")).distinct()


def _rule(table: str, rule: str, value) -> F.Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.coalesce(value, F.lit(0)).cast("long").alias("violations"))


def constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the landed inputs breaking the not-null, unique, foreign-key and grain rules."""
    quotes = landed_quotes(landed.quote_bars(spark, source_dir))
    pairs = quotes.groupBy("symbol", "price_date").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("close").isNull()).alias("m"))
    listed = listed_symbols(spark, source_dir).withColumn("_listed", F.lit(1))
    pairs = pairs.join(broadcast_if_small(listed), "symbol", "left")
    q = pairs.agg(F.sum("c").alias("rows"), F.sum("m").alias("missing"),
                  F.sum(F.when(F.col("_listed").isNull(), F.col("c"))).alias("unknown"),
                  F.count(F.lit(1)).alias("pairs"))
    q = q.select(F.inline(F.array(
        _rule("quote_bars", "missing_close", F.col("missing")),
        _rule("quote_bars", "unknown_symbol", F.col("unknown")),
        _rule("quote_bars", "repeated_grain", F.coalesce(F.col("rows"), F.lit(0)) - F.col("pairs")),
    )))
    macro = landed_macro(landed.macro_obs(spark, source_dir))
    mpairs = macro.groupBy("series", "obs_date").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("value").isNull()).alias("m"))
    m = mpairs.agg(F.sum("c").alias("rows"), F.sum("m").alias("missing"), F.count(F.lit(1)).alias("pairs")).select(
        F.inline(F.array(
            _rule("macro_obs", "missing_value", F.col("missing")),
            _rule("macro_obs", "repeated_grain", F.coalesce(F.col("rows"), F.lit(0)) - F.col("pairs")),
        )))
    listing = landed.asset_listing(spark, source_dir).select(clean_text("symbol").alias("symbol"))
    a = listing.groupBy("symbol").agg(F.count(F.lit(1)).alias("c")).agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("syms")).select(
        F.inline(F.array(_rule("asset_listing", "repeated_symbol",
                               F.coalesce(F.col("rows"), F.lit(0)) - F.col("syms")))))
    ev = landed.event_entries(spark, source_dir).agg(
        F.count_if(F.col("event_end") < F.col("event_start")).alias("bad")).select(
        F.inline(F.array(_rule("event_entries", "end_before_start", F.col("bad")))))
    return q.unionByName(m).unionByName(a).unionByName(ev)


QUARANTINE_COLUMNS = ["run_id", "symbol", "bar_ts", "close", "landed_at"]


def quarantine_split(bars: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine, passed): unloadable landed rows with a reason each, and the rows passed on unchanged."""
    rows = bars.withColumn("_clean", clean_text("symbol")).withColumn("close", nan_to_null("close"))
    flagged = rows.join(broadcast_if_small(listed.select(F.col("symbol").alias("_clean"), F.lit(1).alias("_listed"))),
                        "_clean", "left")
    reasons = F.filter(F.array(
        F.when(F.col("close").isNull(), F.lit("missing_close")),
        F.when(F.col("_listed").isNull(), F.lit("unlisted_symbol")),
    ), lambda r: r.isNotNull())
    tagged = flagged.withColumn("_reasons", reasons)
    quarantine = tagged.select(*QUARANTINE_COLUMNS, F.explode("_reasons").alias("reason"))
    passed = tagged.filter(F.size("_reasons") == 0).select(*bars.columns)
    return quarantine, passed


def quote_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed quote rows that cannot be loaded (missing close, unlisted symbol), one row per reason.

    The quarantine and the passed rows are written as two tables; the
    quarantine is returned read back.
    """
    base = output_base(spark, "quote_quarantine", out_dir)
    quarantine, passed = quarantine_split(landed.quote_bars(spark, source_dir), listed_symbols(spark, source_dir))
    out = write_table(quarantine, f"{base}/quote_quarantine")
    write_table(passed, f"{base}/quote_passed")
    return out


def revisions(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key whose landed values disagree: rows, distinct values, and the first and the final value with their times."""
    per_value = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("c"), F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"))
    per_key = per_value.groupBy(*keys).agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min(F.struct(F.col("lo").alias("t"), F.col(value).alias("v"))).alias("_first"),
        F.max(F.struct(F.col("hi").alias("t"), F.col(value).alias("v"))).alias("_final"))
    return per_key.filter(F.col("n_distinct") >= 2).select(
        *keys, "n_rows", "n_distinct",
        F.col("_first.v").alias(f"first_{value}"), F.col("_first.t").alias("first_landed_at"),
        F.col("_final.v").alias(f"final_{value}"), F.col("_final.t").alias("final_landed_at"))


def quote_revision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every instrument-day whose landed closes disagree, with the first and the final value."""
    return revisions(landed_quotes(landed.quote_bars(spark, source_dir)), ["symbol", "price_date"], "close")


def macro_revision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every macro series and observation date whose landed values disagree, with the first and the final value."""
    rows = landed.macro_obs(spark, source_dir).withColumn("value", nan_to_null("value"))
    return revisions(rows, ["series", "obs_date"], "value")


def close_gap_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every instrument, each run of market days between two of its closes on which it has none.

    A market day is a date on which any instrument has a close.  The days are
    numbered, so a gap is a jump between the numbers of neighbouring closes and no
    missing day has to be listed.
    """
    closes = daily_quote_frame(landed.quote_bars(spark, source_dir))
    days = closes.filter(F.col("close").isNotNull()).select("price_date").distinct()
    # One row per calendar date, however many instruments there are.
    days = days.select("price_date", F.row_number().over(Window.orderBy("price_date")).alias("day"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    own = closes.join(days, "price_date").withColumn("empty", F.count_if(F.col("close").isNull()).over(by_day))
    own = own.filter(F.col("close").isNotNull()).select(
        "symbol", "day", "empty", F.lag("day").over(by_day).alias("before"), F.lag("empty").over(by_day).alias("empty_before"))
    gaps = own.filter(F.col("day") > F.col("before") + 1).select(
        "symbol", (F.col("before") + 1).alias("start"), (F.col("day") - 1).alias("end"), (F.col("empty") - F.col("empty_before")).alias("n_empty"))
    first, last = (days.select(F.col("day").alias(n), F.col("price_date").alias(f"gap_{n}")) for n in ("start", "end"))
    return gaps.join(first, "start").join(last, "end").select(
        "symbol", "gap_start", "gap_end", (F.col("end") - F.col("start") + 1).cast("long").alias("n_days"), F.col("n_empty").cast("long").alias("n_empty"))


def run_landing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection run: rows landed, distinct instrument-days and bars dated before its window."""
    runs = landed.collection_runs(spark, source_dir)
    q = landed_quotes(landed.quote_bars(spark, source_dir))
    per_pair = q.groupBy("run_id", "symbol", "price_date").agg(F.count(F.lit(1)).alias("c"))
    windows = runs.select("run_id", "window_start")
    per_run = per_pair.join(broadcast_if_small(windows), "run_id", "left").groupBy("run_id").agg(
        F.sum("c").alias("quote_rows"), F.count(F.lit(1)).alias("quote_pairs"),
        F.sum(F.when(F.col("price_date") < F.col("window_start"), F.col("c")).otherwise(0)).alias("early_quote_rows"))
    macro = landed.macro_obs(spark, source_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("macro_rows"))
    out = runs.select("run_id", "kind", "status").join(per_run, "run_id", "left").join(macro, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("run_id", "kind", "status",
                      F.coalesce("quote_rows", zero).cast("long").alias("quote_rows"),
                      F.coalesce("macro_rows", zero).cast("long").alias("macro_rows"),
                      F.coalesce("quote_pairs", zero).cast("long").alias("quote_pairs"),
                      F.coalesce("early_quote_rows", zero).cast("long").alias("early_quote_rows"))


LANDED_TABLES = ["quote_bars", "macro_obs", "asset_listing", "event_entries", "collection_runs", "chat_log"]


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count of each landed input table, repeated rows included."""
    parts = [landed.read_landed(spark, source_dir, t).select(F.lit(1).alias("_one")).agg(
        F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in LANDED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest date held by each fact table, the mark an incremental load appends after.

    All four marks come from one aggregation over the wide market rows: a
    date is in a table exactly when that table's columns are present on it.
    """
    m = Staged(spark, source_dir).market
    any_price = F.coalesce(*[F.col(C.TICKER_COLUMN[s]) for s in C.PRICE_TICKERS]).isNotNull()
    any_fund = F.coalesce("gld_price", "iau_price").isNotNull()
    marks = m.agg(
        F.max(F.when(any_price, F.col("date"))).alias("daily_prices"),
        F.max(F.when(F.col("has_macro"), F.col("date"))).alias("macro_indicators"),
        F.max(F.when(any_fund, F.col("date"))).alias("etf_flows"),
        F.max(F.when(F.col("has_energy"), F.col("date"))).alias("energy_mining"))
    return marks.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.col(t).alias("max_date"))
        for t in ("daily_prices", "macro_indicators", "etf_flows", "energy_mining")])))


def subscriber_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct digest recipients registered by the chat log, with first and last contact."""
    chats = landed.chat_log(spark, source_dir).select(clean_text("chat_id").alias("chat_id"), "received_at") \
        .filter(F.length("chat_id") > 0)
    return chats.groupBy("chat_id").agg(F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"),
                                        F.count(F.lit(1)).alias("n_messages"))


# Reference SQL (DuckDB).
_CLEAN = CLEAN_SYMBOL_SQL.format(c="symbol")

CONSTRAINT_REPORT_SQL = f"""
with q as (
  select {_CLEAN} as symbol, cast(bar_ts as date) as price_date,
    case when isnan(close) then null else close end as close from quote_bars
), l as (select distinct {_CLEAN} as symbol from asset_listing)
select 'quote_bars' as table_name, 'missing_close' as rule, count(*) filter (where close is null) as violations from q
union all select 'quote_bars', 'unknown_symbol', count(*) from q where symbol not in (select symbol from l)
union all select 'quote_bars', 'repeated_grain', count(*) - (select count(*) from (select distinct symbol, price_date from q) d) from q
union all select 'macro_obs', 'missing_value', count(*) filter (where value is null or isnan(value)) from macro_obs
union all select 'macro_obs', 'repeated_grain', count(*) - (select count(*) from (select distinct series, obs_date from macro_obs) d) from macro_obs
union all select 'asset_listing', 'repeated_symbol', count(*) - (select count(*) from l) from asset_listing
union all select 'event_entries', 'end_before_start', count(*) filter (where event_end < event_start) from event_entries
"""

QUOTE_QUARANTINE_SQL = f"""
with q as (
  select run_id, symbol, bar_ts, case when isnan(close) then null else close end as close, landed_at,
    {_CLEAN} as clean from quote_bars
), l as (select distinct {_CLEAN} as symbol from asset_listing)
select run_id, symbol, bar_ts, close, landed_at, 'missing_close' as reason from q where close is null
union all
select run_id, symbol, bar_ts, close, landed_at, 'unlisted_symbol' from q where clean not in (select symbol from l)
"""

QUOTE_REVISION_REPORT_SQL = f"""
with q as (
  select {_CLEAN} as symbol, cast(bar_ts as date) as price_date, close, landed_at
  from quote_bars where close is not null and not isnan(close)
)
select symbol, price_date, count(*) as n_rows, count(distinct close) as n_distinct,
  arg_min(close, (landed_at, close)) as first_close, min(landed_at) as first_landed_at,
  arg_max(close, (landed_at, close)) as final_close, max(landed_at) as final_landed_at
from q group by all having count(distinct close) >= 2
"""

MACRO_REVISION_REPORT_SQL = """
select series, obs_date, count(*) as n_rows, count(distinct value) as n_distinct,
  arg_min(value, (landed_at, value)) as first_value, min(landed_at) as first_landed_at,
  arg_max(value, (landed_at, value)) as final_value, max(landed_at) as final_landed_at
from macro_obs where value is not null and not isnan(value)
group by all having count(distinct value) >= 2
"""

CLOSE_GAP_RANGES_SQL = f"""
with q as (select {_CLEAN} as symbol, cast(bar_ts as date) as d, max(case when not isnan(close) then 1 else 0 end) as has from quote_bars group by all),
market as (select distinct d from q where has = 1),
life as (select symbol, min(d) as a, max(d) as b from q where has = 1 group by symbol),
grid as (
  select symbol, m.d, coalesce(q.has, 0) as has, q.has is not null as landed
  from life join market m on m.d between a and b left join q using (symbol, d)
), runs as (select *, sum(has) over (partition by symbol order by d) as run from grid)
select symbol, min(d) as gap_start, max(d) as gap_end, count(*) as n_days, count(*) filter (where landed) as n_empty
from runs where has = 0 group by symbol, run
"""

RUN_LANDING_SUMMARY_SQL = f"""
with q as (select run_id, {_CLEAN} as symbol, cast(bar_ts as date) as price_date from quote_bars),
qa as (
  select q.run_id, count(*) as quote_rows, count(distinct (q.symbol, q.price_date)) as quote_pairs,
    count(*) filter (where q.price_date < r.window_start) as early_quote_rows
  from q left join collection_runs r using (run_id) group by q.run_id
), ma as (select run_id, count(*) as macro_rows from macro_obs group by run_id)
select r.run_id, r.kind, r.status, coalesce(qa.quote_rows, 0) as quote_rows, coalesce(ma.macro_rows, 0) as macro_rows,
  coalesce(qa.quote_pairs, 0) as quote_pairs, coalesce(qa.early_quote_rows, 0) as early_quote_rows
from collection_runs r left join qa using (run_id) left join ma using (run_id)
"""

TABLE_ROW_COUNTS_SQL = "\nunion all ".join(
    f"select '{t}' as table_name, count(*) as row_count from {t}" for t in LANDED_TABLES)

TABLE_HIGH_WATER_MARKS_SQL = STAGED_TABLES_SQL + """
select 'daily_prices' as table_name, max(price_date) as max_date from daily_prices
union all select 'macro_indicators', max(indicator_date) from macro_indicators
union all select 'etf_flows', max(flow_date) from etf_flows
union all select 'energy_mining', max(record_date) from energy_mining
"""

SUBSCRIBER_ROSTER_SQL = f"""
select chat_id, min(received_at) as first_seen, max(received_at) as last_seen, count(*) as n_messages
from (select {CLEAN_SYMBOL_SQL.format(c='chat_id')} as chat_id, received_at from chat_log) c
where length(chat_id) > 0 group by chat_id
"""

"""Keyed panels: the same series operators run for every instrument or area at once.

Input is the resolved daily close of every symbol (or the resolved value of
every macro series).  Each key holds at most one row per calendar date, so
the windows partition by key with bounded partitions and spread over the
cluster as the number of instruments grows.  Laws: a keyed run equals the
union of single-key runs, and input order and partitioning do not matter.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake import config as C
from goldlake.functions.columns import (
    exact_rounded_mean, flag, guarded_corr, nan_to_null, pct_change, round_half_away, safe_div,
)
from goldlake.operators.timeseries import (
    asof_lookup, forward_fill, full_window_above_mean, latest_rows, ordered, running, trailing,
)
from goldlake.plans.market_frame import STAGED_TABLES_SQL, Staged
from goldlake.plans.views import events_of, resolve_as_of
from goldlake.sources.scans import daily_closes, daily_quote_scan, macro_series_scan

KEY = ("symbol",)


def keyed_features_from(closes: DataFrame, keys=KEY) -> DataFrame:
    """Trailing 21-row return, surge flag, 20-row mean signal and 30-row mean per key."""
    w = ordered(keys, "price_date")
    ret = pct_change(F.col("close"), F.lag("close", C.RETURN_ROWS).over(w))
    return closes.select(
        *keys, "price_date", "close",
        round_half_away(ret, 4).alias("ret_21"),
        flag(ret > F.lit(C.SURGE_PCT)).alias("surge_flag"),
        full_window_above_mean("close", C.ETF_SIGNAL_ROWS, w).alias("above_mean_20"),
        exact_rounded_mean("close", 4, trailing(w, C.MARGIN_MEAN_ROWS), input_places=8).alias("avg_30"),
    )


def keyed_feature_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing return, surge flag, mean signal and trailing mean of every instrument's closes."""
    return keyed_features_from(daily_closes(spark, source_dir))


def backtest_signal(panel: DataFrame, keys=KEY) -> DataFrame:
    """Per key, growth of an account that is only invested after a 1 in ``above_mean_20``, against always holding.

    Rows without a close above 0 are left out first.  A step from one row to the
    next multiplies the account by the ratio of their closes if the signal of the
    row it starts from is 1.  ``max_drawdown`` is the deepest fall below the
    highest account so far, the start at 1 included.
    """
    w = ordered(keys, "price_date")
    steps = panel.filter(F.col("close") > 0).select(
        *keys, "price_date", "close", F.lag("close").over(w).alias("_before"), F.lag("above_mean_20").over(w).alias("_held"))
    first = F.first("close").over(w)
    # The account is a running product, kept as a sum of logarithms.
    gain = F.when(F.col("_held") == 1, F.ln(F.col("close") / F.col("_before"))).otherwise(0.0)
    so_far = running(w)
    accounts = steps.select(*keys, "price_date", "_before", "_held", (F.col("close") / first).alias("_hold"), F.sum(gain).over(so_far).alias("_log"))
    peak = F.greatest(F.lit(0.0), F.max("_log").over(so_far))
    falls = accounts.withColumn("_fall", F.lit(1.0) - F.exp(F.col("_log") - peak)).filter(F.col("_before").isNotNull())
    return falls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_steps"), F.sum(F.when(F.col("_held") == 1, 1).otherwise(0)).alias("n_held"),
        F.exp(F.max_by("_log", "price_date")).alias("signal_growth"), F.max_by("_hold", "price_date").alias("hold_growth"),
        F.max("_fall").alias("max_drawdown"))


def signal_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every instrument held only after its 20-row mean signal, compared with always holding it."""
    return backtest_signal(keyed_feature_panel(spark, source_dir))


def forward_returns_of(closes: DataFrame, rows: int = C.RETURN_ROWS, keys=KEY) -> DataFrame:
    w = ordered(keys, "price_date")
    fwd = pct_change(F.lead("close", rows).over(w), F.col("close"))
    return closes.select(*keys, "price_date", "close", fwd.alias("fwd_return_21")) \
        .filter(F.col("fwd_return_21").isNotNull())


def forward_return_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward 21-row percent return of every instrument's close (rows without one are excluded)."""
    return forward_returns_of(daily_closes(spark, source_dir))


def latest_rows_per_key(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    """The n newest closes of every instrument, rank 1 the newest."""
    top = latest_rows(daily_closes(spark, source_dir), KEY, "price_date", n)
    return top.select("symbol", F.col("rank").cast("int").alias("rank"), "price_date", "close")


def daily_returns_of(closes: DataFrame, keys=KEY) -> DataFrame:
    w = ordered(keys, "price_date")
    return closes.select(*keys, "price_date", (safe_div(F.col("close"), F.lag("close").over(w)) - F.lit(1.0)).alias("ret"))


def gold_correlation_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per instrument and year, the correlation of its daily returns with gold's.

    Gold's return series has one row per trading date (bounded by the
    calendar), so it is broadcast to every task of the panel.
    """
    rets = daily_returns_of(daily_closes(spark, source_dir)).filter(F.col("ret").isNotNull())
    gold = rets.filter(F.col("symbol") == F.lit(C.GOLD)).select("price_date", F.col("ret").alias("gold_ret"))
    others = rets.filter(F.col("symbol") != F.lit(C.GOLD))
    pairs = others.join(F.broadcast(gold), "price_date", "inner")
    return pairs.groupBy("symbol", F.year("price_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), guarded_corr("ret", "gold_ret").alias("r"))


QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_return_quantiles(spark: SparkSession, source_dir: str, qs=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate yearly quantiles of the trailing 21-row return across all instruments.

    ``percentile_approx`` keeps a bounded sketch per year and merges partial
    sketches, so no year's values are ever gathered in one place; its rank
    error is at most ``n / accuracy``.
    """
    rets = keyed_features_from(daily_closes(spark, source_dir)).filter(F.col("ret_21").isNotNull())
    per_year = rets.groupBy(F.year("price_date").alias("year")).agg(
        F.percentile_approx("ret_21", list(qs), accuracy).alias("_vals"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per_year.select("year", F.inline(F.arrays_zip(qarr.alias("q"), F.col("_vals").alias("value"))))


def approx_rolling_median(spark: SparkSession, source_dir: str, rows: int = 252, min_values: int = 20) -> DataFrame:
    """Rolling 252-row median close of every instrument, NULL below 20 values.

    One task takes an instrument's closes, at most one per date, and moves a
    sorted window along them, so a row costs one insertion and one removal.
    """
    def medians(closes: pd.DataFrame) -> pd.DataFrame:
        closes = closes.sort_values("price_date", ignore_index=True)
        window = closes["close"].rolling(rows, min_periods=min_values)
        counts = np.minimum(np.arange(1, len(closes) + 1), rows).astype("int32")
        return pd.DataFrame({"symbol": closes["symbol"], "price_date": closes["price_date"], "n_values": counts, "median_close": window.median()})

    found = daily_closes(spark, source_dir).groupBy("symbol").applyInPandas(
        medians, "symbol string, price_date date, n_values int, median_close double")
    return found.withColumn("median_close", nan_to_null("median_close"))


def month_end_probes(closes: DataFrame, keys=KEY) -> DataFrame:
    """Every calendar month-end from each key's first month through its last."""
    span = closes.groupBy(*keys).agg(F.min("price_date").alias("_lo"), F.max("price_date").alias("_hi"))
    months = span.select(*keys, F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"),
                                                      F.expr("interval 1 month"))).alias("_m"))
    return months.select(*keys, F.last_day("_m").alias("probe_date"))


def asof_close_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every instrument and month-end, the last close on or before and the first on or after it."""
    closes = daily_closes(spark, source_dir)
    found = asof_lookup(month_end_probes(closes), closes, KEY, "probe_date", "price_date", "close")
    return found.select("symbol", "probe_date", "back_date", F.col("back_value").alias("back_close"),
                        "fwd_date", F.col("fwd_value").alias("fwd_close"))


def window_returns(closes: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """Return of every instrument over every event with a close inside it; ``event_id`` is unique.

    Each instrument becomes one row with its closes in order and, for every day
    since the first, the place of the latest close so far.  An event then finds its
    first and last close by two look-ups, so no close is copied per event and
    what leaves the join are the results themselves.
    """
    until_next = F.coalesce(F.datediff(F.lead("price_date").over(ordered(KEY, "price_date")), "price_date"), F.lit(1))
    held = F.sort_array(F.collect_list(F.struct("price_date", "close", "_gap")))
    series = closes.withColumn("_gap", until_next).groupBy(*KEY).agg(
        F.min("price_date").alias("_lo"), F.max("price_date").alias("_hi"), held.alias("_rows"),
        F.flatten(F.transform(held, lambda r, i: F.array_repeat(i, r["_gap"]))).alias("_place"))
    spans = events.select("event_id", "event_start", F.coalesce("event_end", F.lit(as_of)).alias("event_end"))
    met = series.join(F.broadcast(spans), (F.col("event_start") <= F.col("_hi")) & (F.col("event_end") >= F.col("_lo")))
    before = F.get("_place", F.datediff("event_start", "_lo") - 1)
    found = met.withColumn("_first", F.coalesce(before + 1, F.lit(0))) \
        .withColumn("_last", F.get("_place", F.datediff(F.least("event_end", "_hi"), "_lo"))).filter("_last >= _first")
    start, end = F.get("_rows", F.col("_first")), F.get("_rows", F.col("_last"))
    return found.select(
        "event_id", "symbol", start["price_date"].alias("start_date"), start["close"].alias("start_close"),
        end["price_date"].alias("end_date"), end["close"].alias("end_close"), (F.col("_last") - F.col("_first") + 1).cast("long").alias("n_days"),
        pct_change(end["close"], start["close"]).alias("return_pct"))


def event_window_returns(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Return of every instrument over every event, first close inside it to last close inside it."""
    return window_returns(daily_closes(spark, source_dir), events_of(spark, source_dir), resolve_as_of(spark, source_dir, as_of))


def resume_window(spark: SparkSession, source_dir: str, fallback: dt.date = C.DEFAULT_START) -> DataFrame:
    """For every instrument, the first date the next collection run must request (its last stored day)."""
    scan = daily_quote_scan(spark, source_dir)
    last = scan.groupBy("symbol").agg(F.max(F.when(F.col("close").isNotNull(), F.col("price_date"))).alias("last_date"))
    return last.select("symbol", "last_date", F.coalesce(F.col("last_date"), F.lit(fallback)).alias("resume_from"))


REGIONAL_MEASURES = [("FEDFUNDS", "fed_rate"), ("DGS10", "treasury_10y"), ("DGS2", "treasury_2y"),
                     ("CPIAUCSL", "cpi_index"), ("UNRATE", "unemployment"), ("M2SL", "m2_supply"), ("PPIACO", "ppi")]


def regional_indicators_from(scan: DataFrame) -> DataFrame:
    """The macro indicator build per economic area, over that area's own spine."""
    rows = scan.withColumn("measure", F.substring_index("series", ".", 1)) \
        .filter(F.col("measure").isin([m for m, _ in REGIONAL_MEASURES]))
    wide = rows.groupBy("area", F.col("obs_date").alias("date")).agg(
        *[F.max(F.when(F.col("measure") == F.lit(m), F.col("value"))).alias(c) for m, c in REGIONAL_MEASURES])
    w = ordered(("area",), "date")
    cols = [c for _, c in REGIONAL_MEASURES if c != "ppi"]
    filled = wide.select("area", "date", *[forward_fill(c, w).alias(c) for c in cols])
    infl = pct_change(F.col("cpi_index"), F.lag("cpi_index", C.INFLATION_LAG_ROWS).over(w))
    out = filled.select("*", infl.alias("inflation_yoy")).filter(F.col("fed_rate").isNotNull())
    return out.select("area", "date", "fed_rate", "treasury_10y", "treasury_2y", "cpi_index", "unemployment",
                      "m2_supply", "inflation_yoy",
                      (F.col("treasury_10y") - F.col("inflation_yoy")).alias("real_rate_calc"),
                      (F.col("treasury_10y") - F.col("treasury_2y")).alias("yield_curve_10y2y"))


def regional_inflation_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carried-forward rates, inflation, real rate and yield curve for every economic area at once."""
    return regional_indicators_from(macro_series_scan(spark, source_dir))


def real_rate_regimes(panel: DataFrame, gold: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Gold prices per area on dates when its policy rate is below, or at or above, the threshold."""
    stored = panel.select("area", "date", *[round_half_away(c, 4).alias(c) for c in ("fed_rate", "inflation_yoy", "real_rate_calc")])
    # Gold has one row per date.
    days = stored.join(F.broadcast(gold.select(F.col("price_date").alias("date"), round_half_away("gold_price", 4).alias("gold_price"))), "date")
    regime = F.concat(F.when(F.col("fed_rate") < threshold, "Fed < ").otherwise("Fed >= "), F.lit(f"{threshold:.4f}%"))
    return days.groupBy("area", regime.alias("regime")).agg(
        F.count(F.lit(1)).alias("trading_days"), exact_rounded_mean("gold_price", 2, input_places=4).alias("avg_gold_price"),
        round_half_away(F.min("gold_price"), 2).alias("min_gold_price"), round_half_away(F.max("gold_price"), 2).alias("max_gold_price"),
        exact_rounded_mean("inflation_yoy", 4).alias("avg_inflation_yoy"), exact_rounded_mean("real_rate_calc", 4).alias("avg_real_rate"))


def regional_real_rate_regimes(spark: SparkSession, source_dir: str, threshold: float = 2.0) -> DataFrame:
    """Gold price statistics per economic area below and at or above a policy rate, with its mean inflation and real rate."""
    return real_rate_regimes(regional_inflation_panel(spark, source_dir), Staged(spark, source_dir).gold, threshold)


# Reference SQL (DuckDB).  The scan subqueries come from the staged-table chain.

_CLOSES = ", closes as (select symbol, price_date, close from qscan where close is not null)\n"
_U8 = "cast(sign(close) * floor(abs(close) * 100000000 + 0.5) as bigint)"

KEYED_FEATURE_PANEL_SQL = STAGED_TABLES_SQL + _CLOSES + f"""
, k as (
  select symbol, price_date, close,
    (close / nullif(lag(close, 21) over w, 0) - 1) * 100 as r,
    case when count(close) over w20 = 20 and close > avg(close) over w20 then 1 else 0 end as above_mean_20,
    sum({_U8}) over w30 as s30, count(close) over w30 as n30
  from closes
  window w as (partition by symbol order by price_date),
         w20 as (partition by symbol order by price_date rows between 19 preceding and current row),
         w30 as (partition by symbol order by price_date rows between 29 preceding and current row)
)
select symbol, price_date, close, sign(r) * floor(abs(r) * 10000 + 0.5) / 10000 + 0.0 as ret_21,
  case when r > 5 then 1 else 0 end as surge_flag, above_mean_20,
  sign(s30) * floor((2 * abs(s30) + 10000 * n30) / (20000 * n30)) / 10000 + 0.0 as avg_30
from k
"""

SIGNAL_BACKTEST_SQL = f"""
with panel as ({KEYED_FEATURE_PANEL_SQL}),
steps as (
  select symbol, price_date, close, close / lag(close) over w as factor, lag(above_mean_20) over w as held,
    first_value(close) over w as opened
  from panel where close > 0
  window w as (partition by symbol order by price_date)
),
accounts as (
  select *, product(case when held = 1 then factor else 1 end) over (
    partition by symbol order by price_date rows between unbounded preceding and current row) as account
  from steps
),
peaks as (
  select *, greatest(1, max(account) over (
    partition by symbol order by price_date rows between unbounded preceding and current row)) as peak
  from accounts
)
select symbol, count(*) as n_steps, count(*) filter (where held = 1) as n_held, arg_max(account, price_date) as signal_growth,
  arg_max(close / opened, price_date) as hold_growth, max(1 - account / peak) as max_drawdown
from peaks where factor is not null group by symbol
"""

FORWARD_RETURN_PANEL_SQL = STAGED_TABLES_SQL + _CLOSES + """
select * from (
  select symbol, price_date, close,
    (lead(close, 21) over (partition by symbol order by price_date) / nullif(close, 0) - 1) * 100 as fwd_return_21
  from closes
) t where fwd_return_21 is not null
"""

LATEST_ROWS_PER_KEY_SQL = STAGED_TABLES_SQL + _CLOSES + """
select symbol, cast(row_number() over (partition by symbol order by price_date desc) as integer) as rank,
  price_date, close
from closes qualify rank <= 2
"""

GOLD_CORRELATION_PANEL_SQL = STAGED_TABLES_SQL + _CLOSES + """
, r as (
  select symbol, price_date,
    close / nullif(lag(close) over (partition by symbol order by price_date), 0) - 1 as ret
  from closes
), g as (select price_date, ret as gold_ret from r where symbol = 'GC=F' and ret is not null)
select r.symbol, cast(year(r.price_date) as integer) as year, count(*) as n,
  case when count(*) >= 2 and stddev_samp(r.ret) > 0 and stddev_samp(g.gold_ret) > 0
       then covar_samp(r.ret, g.gold_ret) / (stddev_samp(r.ret) * stddev_samp(g.gold_ret)) end as r
from r join g on g.price_date = r.price_date
where r.symbol <> 'GC=F' and r.ret is not null
group by all
"""

ASOF_CLOSE_LOOKUP_SQL = STAGED_TABLES_SQL + _CLOSES + """
, probes as (
  select symbol, last_day(unnest(range(date_trunc('month', min(price_date)), date_trunc('month', max(price_date))
                                        + interval 1 month, interval 1 month))) as probe_date
  from closes group by symbol
)
select p.symbol, cast(p.probe_date as date) as probe_date,
  (select max(price_date) from closes c where c.symbol = p.symbol and c.price_date <= p.probe_date) as back_date,
  (select arg_max(close, price_date) from closes c where c.symbol = p.symbol and c.price_date <= p.probe_date)
    as back_close,
  (select min(price_date) from closes c where c.symbol = p.symbol and c.price_date >= p.probe_date) as fwd_date,
  (select arg_min(close, price_date) from closes c where c.symbol = p.symbol and c.price_date >= p.probe_date)
    as fwd_close
from probes p
"""

EVENT_WINDOW_RETURNS_SQL = STAGED_TABLES_SQL + _CLOSES + """
, as_of as (select max(price_date) as d from qscan where symbol = 'GC=F')
select e.event_id, c.symbol, min(c.price_date) as start_date, arg_min(c.close, c.price_date) as start_close,
  max(c.price_date) as end_date, arg_max(c.close, c.price_date) as end_close, count(*) as n_days,
  (arg_max(c.close, c.price_date) / nullif(arg_min(c.close, c.price_date), 0) - 1) * 100 as return_pct
from closes c join event_entries e
  on c.price_date between e.event_start and coalesce(e.event_end, (select d from as_of))
group by all
"""

RESUME_WINDOW_SQL = STAGED_TABLES_SQL + """
select symbol, max(price_date) filter (where close is not null) as last_date,
  coalesce(max(price_date) filter (where close is not null), date '2000-01-01') as resume_from
from qscan group by symbol
"""

REGIONAL_INFLATION_PANEL_SQL = """
with mscan as (
  select series, max(area) as area, obs_date,
         arg_max(value, (landed_at, value)) filter (where value is not null) as value
  from (select series, area, obs_date, case when isnan(value) then null else value end as value, landed_at
        from macro_obs) m
  group by series, obs_date
), wide as (
  select area, obs_date as date,
    max(value) filter (where split_part(series, '.', 1) = 'FEDFUNDS') as fed_rate,
    max(value) filter (where split_part(series, '.', 1) = 'DGS10') as treasury_10y,
    max(value) filter (where split_part(series, '.', 1) = 'DGS2') as treasury_2y,
    max(value) filter (where split_part(series, '.', 1) = 'CPIAUCSL') as cpi_index,
    max(value) filter (where split_part(series, '.', 1) = 'UNRATE') as unemployment,
    max(value) filter (where split_part(series, '.', 1) = 'M2SL') as m2_supply
  from mscan
  where split_part(series, '.', 1) in ('FEDFUNDS', 'DGS10', 'DGS2', 'CPIAUCSL', 'UNRATE', 'M2SL', 'PPIACO')
  group by all
), filled as (
  select area, date,
    last_value(fed_rate ignore nulls) over w as fed_rate,
    last_value(treasury_10y ignore nulls) over w as treasury_10y,
    last_value(treasury_2y ignore nulls) over w as treasury_2y,
    last_value(cpi_index ignore nulls) over w as cpi_index,
    last_value(unemployment ignore nulls) over w as unemployment,
    last_value(m2_supply ignore nulls) over w as m2_supply
  from wide
  window w as (partition by area order by date rows between unbounded preceding and current row)
), f2 as (
  select *, (cpi_index / nullif(lag(cpi_index, 252) over (partition by area order by date), 0) - 1) * 100
    as inflation_yoy
  from filled
)
select area, date, fed_rate, treasury_10y, treasury_2y, cpi_index, unemployment, m2_supply, inflation_yoy,
  treasury_10y - inflation_yoy as real_rate_calc, treasury_10y - treasury_2y as yield_curve_10y2y
from f2 where fed_rate is not null
"""

REGIONAL_REAL_RATE_REGIMES_SQL = f"""
with panel as ({REGIONAL_INFLATION_PANEL_SQL}), prices as ({STAGED_TABLES_SQL} select * from gold),
days as (
  select area, fed_rate, cast(round(gold_price, 4) as decimal(18, 4)) as g, cast(round(inflation_yoy, 4) as decimal(18, 4)) as i,
    cast(round(real_rate_calc, 4) as decimal(18, 4)) as r
  from panel join prices on price_date = date
)
select area, case when round(fed_rate, 4) < 2 then 'Fed < 2.0000%' else 'Fed >= 2.0000%' end as regime, count(*) as trading_days,
  round(sum(g) / count(*), 2) as avg_gold_price, cast(round(min(g), 2) as double) as min_gold_price,
  cast(round(max(g), 2) as double) as max_gold_price,
  round(sum(i) / count(i), 4) as avg_inflation_yoy, round(sum(r) / count(r), 4) as avg_real_rate
from days group by 1, 2
"""

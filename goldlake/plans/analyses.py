"""Analyses over the stored tables and views: the questions the warehouse answers.

Each analysis is a parameterised function returning a DataFrame.  A forward
return is ``(gold 21 rows later / gold - 1) * 100`` over the rows of the
macro-predictor view; rows without one are excluded.  Bands are half-open:
band 0 lies below the first edge, band i starts at edge i-1 inclusive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldlake import config as C
from goldlake.functions.columns import band, flag, guarded_corr, pct_change, round_half_away, safe_div
from goldlake.operators.intervals import covered_flag, interval_join
from goldlake.operators.timeseries import ordered
from goldlake.plans.market_frame import STAGED_TABLES_SQL, Staged
from goldlake.plans.views import (
    AS_OF_SQL, asset_panel_from, events_of, gold_during_events_from, gold_dxy_fed_from, predictor_rows,
    resolve_as_of,
)


def forward_returns_from(st: Staged, rows: int = C.RETURN_ROWS) -> DataFrame:
    """Macro-predictor rows with their forward return ``fwd``; rows without one are dropped."""
    mp = predictor_rows(st)
    w = ordered((), "indicator_date")
    return mp.withColumn("fwd", pct_change(F.lead("gold_price", rows).over(w), F.col("gold_price"))) \
        .filter(F.col("fwd").isNotNull())


def top_events_by_gain(spark: SparkSession, source_dir: str, k: int = 5, event_type: str = "crisis",
                       as_of: dt.date | None = None) -> DataFrame:
    """Events of one type ranked by gold's percent change from their first to last covered close."""
    as_of = resolve_as_of(spark, source_dir, as_of)
    events = events_of(spark, source_dir).filter(F.col("event_type") == F.lit(event_type))
    rows = gold_during_events_from(Staged(spark, source_dir), events, as_of)
    per_event = rows.groupBy("event_id", "event_name", "event_start", "event_end").agg(
        F.min_by("gold_price", "price_date").alias("first_price"),
        F.max_by("gold_price", "price_date").alias("last_price"),
    ).select("*", (F.col("last_price") - F.col("first_price")).alias("change"),
             pct_change("last_price", "first_price").alias("pct_change"))
    order = [F.col("pct_change").desc_nulls_last(), F.col("event_name").asc(), F.col("event_id").asc()]
    top = per_event.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "event_id", "event_name",
                      "event_start", "event_end", "first_price", "last_price", "change", "pct_change")


def yearly_averages(spark: SparkSession, source_dir: str, from_year: int = 2002) -> DataFrame:
    """Mean gold, silver and equity-index close per calendar year, each over its own dates."""
    m = Staged(spark, source_dir).market.filter(
        (F.col("date") >= F.lit(dt.date(from_year, 1, 1)))
        & F.coalesce("gold_price", "silver_price", "sp500").isNotNull())
    return m.groupBy(F.year("date").alias("year")).agg(
        round_half_away(F.avg("gold_price"), 2).alias("avg_gold"),
        round_half_away(F.avg("silver_price"), 2).alias("avg_silver"),
        round_half_away(F.avg("sp500"), 2).alias("avg_sp500"))


def negative_real_rate_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of gold dates with a negative stored real rate, and the mean gold price on them."""
    rows = gold_dxy_fed_from(Staged(spark, source_dir)).filter(F.col("real_rate_calc") < 0)
    return rows.agg(F.count(F.lit(1)).alias("days"), F.avg("gold_price").alias("avg_gold_price"))


def falling_rate_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean month-on-month gold return over the months whose month-end Fed rate fell."""
    rows = gold_dxy_fed_from(Staged(spark, source_dir)).filter(F.col("fed_rate").isNotNull())
    months = rows.groupBy(F.trunc("price_date", "month").alias("month")).agg(
        F.max_by(F.struct("gold_price", "fed_rate"), "price_date").alias("_end"))
    w = ordered((), "month")
    m = months.select("month", F.col("_end.gold_price").alias("gold_end"), F.col("_end.fed_rate").alias("fed_end"),
                      F.lag("_end.gold_price").over(w).alias("prev_gold"),
                      F.lag("_end.fed_rate").over(w).alias("prev_fed"))
    counted = m.filter(F.col("prev_fed").isNotNull() & (F.col("fed_end") < F.col("prev_fed"))
                       & F.col("prev_gold").isNotNull() & (F.col("prev_gold") != 0))
    return counted.agg(F.count(F.lit(1)).alias("months"),
                       F.avg(pct_change("gold_end", "prev_gold")).alias("mean_return"))


MACRO_BANDS = (("fed_rate", (1.0, 3.0)), ("real_rate_calc", (0.0, 2.0)), ("inflation_yoy", (2.0, 4.0)))


def _band_bounds(b, edges):
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for i in range(len(edges) + 1):
        lo = F.lit(float(edges[i - 1])) if i > 0 else F.lit(None).cast("double")
        hi = F.lit(float(edges[i])) if i < len(edges) else F.lit(None).cast("double")
        lower = F.when(b == i, lo).otherwise(lower)
        upper = F.when(b == i, hi).otherwise(upper)
    return lower, upper


def returns_by_macro_bucket(spark: SparkSession, source_dir: str, bands=MACRO_BANDS) -> DataFrame:
    """Mean forward gold return and share above 5 percent by band of Fed rate, real rate and inflation."""
    rows = forward_returns_from(Staged(spark, source_dir))
    parts = []
    for factor, edges in bands:
        b = band(F.col(factor), edges)
        lower, upper = _band_bounds(b, edges)
        parts.append(F.struct(F.lit(factor).alias("factor"), b.alias("band"), lower.alias("lower"),
                              upper.alias("upper")))
    long = rows.select("fwd", F.inline(F.array(*parts))).filter(F.col("band").isNotNull())
    return long.groupBy("factor", "band", "lower", "upper").agg(
        F.count(F.lit(1)).alias("n"), F.avg("fwd").alias("mean_fwd_return"),
        F.avg(flag(F.col("fwd") > F.lit(C.SURGE_PCT))).alias("share_above_5"))


def entry_signal_hit_rate(spark: SparkSession, source_dir: str, vix_max: float = 19.0) -> DataFrame:
    """Share of forward gold returns of at least 5 percent by fund signal and a low-volatility flag."""
    rows = forward_returns_from(Staged(spark, source_dir))
    return rows.groupBy(F.coalesce(F.col("etf_signal"), F.lit(0)).alias("etf_signal"),
                        flag(F.col("vix_index") < F.lit(float(vix_max))).alias("low_vix")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(flag(F.col("fwd") >= F.lit(C.SURGE_PCT))).alias("hit_rate"))


def crisis_relative_returns(spark: SparkSession, source_dir: str, event_type: str = "crisis",
                            as_of: dt.date | None = None) -> DataFrame:
    """Per crisis, first-to-last returns of gold, the equity index and oil, and gold's excess over each."""
    as_of = resolve_as_of(spark, source_dir, as_of)
    m = Staged(spark, source_dir).market
    long = m.select(F.col("date").alias("d"), F.inline(F.array(
        F.struct(F.lit("gold").alias("series"), F.col("gold_price").alias("v")),
        F.struct(F.lit("sp500").alias("series"), F.col("sp500").alias("v")),
        F.struct(F.lit("wti").alias("series"), F.when(F.col("has_energy"), F.col("wti_oil")).alias("v")),
    ))).filter(F.col("v").isNotNull())
    events = events_of(spark, source_dir).filter(F.col("event_type") == F.lit(event_type))
    covered = interval_join(long, "d", events, as_of, "inner", ["event_id", "event_name"])
    per = covered.groupBy("event_id", "event_name", "series").agg(
        pct_change(F.max_by("v", "d"), F.min_by("v", "d")).alias("ret"))
    wide = per.groupBy("event_id", "event_name").agg(
        F.max(F.when(F.col("series") == "gold", 1)).alias("_has_gold"),
        *[F.max(F.when(F.col("series") == s, F.col("ret"))).alias(f"{s}_return") for s in ("gold", "sp500", "wti")])
    return wide.filter(F.col("_has_gold") == 1).select(
        "event_id", "event_name", "gold_return", "sp500_return", "wti_return",
        (F.col("gold_return") - F.col("sp500_return")).alias("excess_vs_sp500"),
        (F.col("gold_return") - F.col("wti_return")).alias("excess_vs_wti"))


def mining_breakeven(spark: SparkSession, source_dir: str, edges: tuple[float, float] = (1.0, 2.0)) -> DataFrame:
    """Days, mean gold price and mean forward return by band of the stored mining margin."""
    m = Staged(spark, source_dir).market.filter(F.col("gold_price").isNotNull())
    # The forward return runs over the macro-predictor rows only; partitioning the window by that
    # flag computes it in the same pass that reads the energy rows.
    pred = Window.partitionBy("has_macro").orderBy("date")
    fwd = F.when(F.col("has_macro"), pct_change(F.lead("gold_price", C.RETURN_ROWS).over(pred), F.col("gold_price")))
    rows = m.select("date", "gold_price", "has_energy", F.col("e_gold_mining_margin").alias("gold_mining_margin"),
                    fwd.alias("fwd")).filter(F.col("has_energy") & F.col("gold_mining_margin").isNotNull())
    return rows.groupBy(band("gold_mining_margin", edges).alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("gold_price").alias("mean_gold_price"),
        F.avg("fwd").alias("mean_fwd_return"))


def crisis_margin_drivers(spark: SparkSession, source_dir: str, event_type: str = "crisis",
                          as_of: dt.date | None = None) -> DataFrame:
    """Mean oil, cost and margin and the oil-to-margin correlation inside versus outside crises."""
    as_of = resolve_as_of(spark, source_dir, as_of)
    st = Staged(spark, source_dir)
    events = events_of(spark, source_dir).filter(F.col("event_type") == F.lit(event_type))
    rows = covered_flag(st.stored_energy, "record_date", events, as_of, "in_crisis")
    return rows.groupBy("in_crisis").agg(
        F.count(F.lit(1)).alias("n"), F.avg("wti_oil").alias("mean_wti"), F.avg("mining_cost_index").alias("mean_cost"),
        F.avg("gold_mining_margin").alias("mean_margin"), guarded_corr("wti_oil", "gold_mining_margin").alias("r"))


CORRELATION_SERIES = ("gold", "silver", "wti", "dxy", "real_rate")


def asset_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly pairwise correlation of gold, silver, oil, dollar index and real rate on gold's dates."""
    m = Staged(spark, source_dir).market.filter(F.col("gold_price").isNotNull())
    wide = m.select(F.col("date").alias("price_date"), F.col("gold_price").alias("gold"),
                    F.col("silver_price").alias("silver"), F.col("e_wti_oil").alias("wti"),
                    F.col("dxy_index").alias("dxy"), F.col("m_real_rate_calc").alias("real_rate"))
    pairs = [(a, b) for i, a in enumerate(CORRELATION_SERIES) for b in CORRELATION_SERIES[i + 1:]]
    long = wide.select(F.year("price_date").alias("year"), F.inline(F.array(*[
        F.struct(F.lit(f"{a}|{b}").alias("pair"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs])))
    return long.groupBy("year", "pair").agg(
        F.count(F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), 1)).alias("n"),
        guarded_corr("x", "y").alias("r"))


def market_signals(spark: SparkSession, source_dir: str, low_edge: float = 15.0, high_edge: float = 25.0) -> DataFrame:
    """Gold-to-silver ratio and a low, middle or high volatility regime for each gold date."""
    panel = asset_panel_from(Staged(spark, source_dir))
    vix = F.col("vix_index")
    regime = (F.when(vix < F.lit(low_edge), F.lit("low")).when(vix < F.lit(high_edge), F.lit("middle"))
              .when(vix.isNotNull(), F.lit("high")))
    return panel.select("price_date", safe_div("gold_price", "silver_price").alias("gold_silver_ratio"),
                        regime.alias("vix_regime"))


def etf_quarter_return(spark: SparkSession, source_dir: str, rows: int = 63) -> DataFrame:
    """Trailing 63-row percent return of each gold fund, counted over that fund's rows."""
    flows = Staged(spark, source_dir).etf_flows
    w = ordered(("symbol",), "flow_date")
    return flows.select("symbol", "flow_date", "etf_price",
                        round_half_away(pct_change(F.col("etf_price"), F.lag("etf_price", rows).over(w)), 4)
                        .alias("pct_return"))


# Reference SQL (DuckDB), built on the staged-table subqueries.
_COVERS = "{d} between e.event_start and coalesce(e.event_end, (select d from as_of))"
_MP = """
, mp as (
  select m.*, g.gold_price,
    (lead(g.gold_price, 21) over (order by m.indicator_date) / nullif(g.gold_price, 0) - 1) * 100 as fwd
  from stored_macro m join gold g on g.price_date = m.indicator_date
), fr as (select * from mp where fwd is not null)
"""

TOP_EVENTS_BY_GAIN_SQL = STAGED_TABLES_SQL + AS_OF_SQL + f"""
, per as (
  select e.event_id, e.event_name, e.event_start, e.event_end,
    arg_min(g.gold_price, g.price_date) as first_price, arg_max(g.gold_price, g.price_date) as last_price
  from gold g join event_entries e on {_COVERS.format(d='g.price_date')}
  where e.event_type = 'crisis'
  group by all
), ranked as (
  select *, last_price - first_price as change, (last_price / nullif(first_price, 0) - 1) * 100 as pct_change
  from per
)
select cast(row_number() over (order by pct_change desc nulls last, event_name, event_id) as integer) as rank,
  event_id, event_name, event_start, event_end, first_price, last_price, change, pct_change
from ranked
qualify rank <= 5
"""

YEARLY_AVERAGES_SQL = STAGED_TABLES_SQL + """
select cast(year(price_date) as integer) as year,
  sign(avg(close_price) filter (where symbol = 'GC=F')) * floor(abs(avg(close_price) filter (where symbol = 'GC=F')) * 100 + 0.5) / 100 + 0.0 as avg_gold,
  sign(avg(close_price) filter (where symbol = 'SI=F')) * floor(abs(avg(close_price) filter (where symbol = 'SI=F')) * 100 + 0.5) / 100 + 0.0 as avg_silver,
  sign(avg(close_price) filter (where symbol = '^GSPC')) * floor(abs(avg(close_price) filter (where symbol = '^GSPC')) * 100 + 0.5) / 100 + 0.0 as avg_sp500
from daily_prices
where symbol in ('GC=F', 'SI=F', '^GSPC') and price_date >= date '2002-01-01'
group by 1
"""

NEGATIVE_REAL_RATE_PRICE_SQL = STAGED_TABLES_SQL + """
select count(*) as days, avg(g.gold_price) as avg_gold_price
from gold g join stored_macro m on m.indicator_date = g.price_date
where m.real_rate_calc < 0
"""

FALLING_RATE_GROWTH_SQL = STAGED_TABLES_SQL + """
, rows_ as (
  select g.price_date, g.gold_price, m.fed_rate
  from gold g join stored_macro m on m.indicator_date = g.price_date where m.fed_rate is not null
), months as (
  select date_trunc('month', price_date) as month,
    arg_max(gold_price, price_date) as gold_end, arg_max(fed_rate, price_date) as fed_end
  from rows_ group by 1
), lagged as (
  select *, lag(gold_end) over (order by month) as prev_gold, lag(fed_end) over (order by month) as prev_fed
  from months
)
select count(*) as months, avg((gold_end / prev_gold - 1) * 100) as mean_return
from lagged where prev_fed is not null and fed_end < prev_fed and prev_gold is not null and prev_gold <> 0
"""

RETURNS_BY_MACRO_BUCKET_SQL = STAGED_TABLES_SQL + _MP + """
, long as (
  select 'fed_rate' as factor, fed_rate as v, 1.0 as e1, 3.0 as e2, fwd from fr
  union all select 'real_rate_calc', real_rate_calc, 0.0, 2.0, fwd from fr
  union all select 'inflation_yoy', inflation_yoy, 2.0, 4.0, fwd from fr
), banded as (
  select factor, fwd, case when v < e1 then 0 when v < e2 then 1 else 2 end as band, e1, e2
  from long where v is not null
)
select factor, cast(band as integer) as band,
  case band when 0 then null when 1 then e1 else e2 end as lower,
  case band when 0 then e1 when 1 then e2 else null end as upper,
  count(*) as n, avg(fwd) as mean_fwd_return, avg(case when fwd > 5 then 1 else 0 end) as share_above_5
from banded group by all
"""

ENTRY_SIGNAL_HIT_RATE_SQL = STAGED_TABLES_SQL + _MP + """
select cast(coalesce(f.etf_signal, 0) as integer) as etf_signal,
  cast(case when v.close_price < 19 then 1 else 0 end as integer) as low_vix,
  count(*) as n, avg(case when fr.fwd >= 5 then 1 else 0 end) as hit_rate
from fr
left join etf_flows f on f.symbol = 'GLD' and f.flow_date = fr.indicator_date
left join daily_prices v on v.symbol = '^VIX' and v.price_date = fr.indicator_date
group by 1, 2
"""

CRISIS_RELATIVE_RETURNS_SQL = STAGED_TABLES_SQL + AS_OF_SQL + f"""
, long as (
  select 'gold' as series, price_date as d, close_price as v from daily_prices where symbol = 'GC=F'
  union all select 'sp500', price_date, close_price from daily_prices where symbol = '^GSPC'
  union all select 'wti', record_date, wti_oil from energy_mining
), per as (
  select e.event_id, e.event_name, l.series,
    (arg_max(l.v, l.d) / nullif(arg_min(l.v, l.d), 0) - 1) * 100 as ret
  from long l join event_entries e on {_COVERS.format(d='l.d')}
  where e.event_type = 'crisis' and l.v is not null
  group by all
), wide as (
  select event_id, event_name,
    max(case when series = 'gold' then 1 end) as has_gold,
    max(ret) filter (where series = 'gold') as gold_return,
    max(ret) filter (where series = 'sp500') as sp500_return,
    max(ret) filter (where series = 'wti') as wti_return
  from per group by all
)
select event_id, event_name, gold_return, sp500_return, wti_return,
  gold_return - sp500_return as excess_vs_sp500, gold_return - wti_return as excess_vs_wti
from wide where has_gold = 1
"""

MINING_BREAKEVEN_SQL = STAGED_TABLES_SQL + _MP + """
select cast(case when en.gold_mining_margin < 1 then 0 when en.gold_mining_margin < 2 then 1 else 2 end as integer)
    as band,
  count(*) as n, avg(g.gold_price) as mean_gold_price, avg(fr.fwd) as mean_fwd_return
from stored_energy en join gold g on g.price_date = en.record_date
left join fr on fr.indicator_date = en.record_date
where en.gold_mining_margin is not null
group by 1
"""

CRISIS_MARGIN_DRIVERS_SQL = STAGED_TABLES_SQL + AS_OF_SQL + f"""
, flagged as (
  select en.*, case when exists (
      select 1 from event_entries e where e.event_type = 'crisis' and {_COVERS.format(d='en.record_date')}
    ) then 1 else 0 end as in_crisis
  from stored_energy en
)
select cast(in_crisis as integer) as in_crisis, count(*) as n, avg(wti_oil) as mean_wti,
  avg(mining_cost_index) as mean_cost, avg(gold_mining_margin) as mean_margin,
  case when count(wti_oil * gold_mining_margin) >= 2
        and stddev_samp(case when gold_mining_margin is not null then wti_oil end) > 0
        and stddev_samp(case when wti_oil is not null then gold_mining_margin end) > 0
       then covar_samp(wti_oil, gold_mining_margin)
            / (stddev_samp(case when gold_mining_margin is not null then wti_oil end)
               * stddev_samp(case when wti_oil is not null then gold_mining_margin end)) end as r
from flagged group by 1
"""

_PAIRS = [(a, b) for i, a in enumerate(CORRELATION_SERIES) for b in CORRELATION_SERIES[i + 1:]]
ASSET_CORRELATION_SQL = STAGED_TABLES_SQL + """
, wide as (
  select g.price_date, g.gold_price as gold, s.close_price as silver, en.wti_oil as wti, x.close_price as dxy,
    m.real_rate_calc as real_rate
  from gold g
  left join daily_prices s on s.symbol = 'SI=F' and s.price_date = g.price_date
  left join stored_energy en on en.record_date = g.price_date
  left join daily_prices x on x.symbol = 'DX-Y.NYB' and x.price_date = g.price_date
  left join stored_macro m on m.indicator_date = g.price_date
), long as (
""" + "\n  union all ".join(
    f"select year(price_date) as year, '{a}|{b}' as pair, case when {b} is not null then {a} end as x, "
    f"case when {a} is not null then {b} end as y from wide" for a, b in _PAIRS) + """
)
select cast(year as integer) as year, pair, count(x) as n,
  case when count(x) >= 2 and stddev_samp(x) > 0 and stddev_samp(y) > 0
       then covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) end as r
from long group by all
"""

MARKET_SIGNALS_SQL = STAGED_TABLES_SQL + """
, panel as (
  select price_date,
    max(case when symbol = 'GC=F' then close_price end) as gold_price,
    max(case when symbol = 'SI=F' then close_price end) as silver_price,
    max(case when symbol = '^VIX' then close_price end) as vix_index
  from daily_prices group by price_date
  having max(case when symbol = 'GC=F' then close_price end) is not null
)
select price_date, gold_price / nullif(silver_price, 0) as gold_silver_ratio,
  case when vix_index < 15 then 'low' when vix_index < 25 then 'middle' when vix_index is not null then 'high' end
    as vix_regime
from panel
"""

ETF_QUARTER_RETURN_SQL = STAGED_TABLES_SQL + """
select symbol, flow_date, etf_price,
  sign(r) * floor(abs(r) * 10000 + 0.5) / 10000 + 0.0 as pct_return
from (
  select *, (etf_price / nullif(lag(etf_price, 63) over (partition by symbol order by flow_date), 0) - 1) * 100 as r
  from etf_flows
) t
"""

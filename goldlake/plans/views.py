"""The five analytical views and the three parameterised reports.

Views read the stored form of the staged tables: closes as staged, macro and
energy values rounded to four places.  Every view is a lazy DataFrame; the
reports are functions of their parameters.  Joins are on the exact date, with
nothing carried forward from other dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldlake import config as C
from goldlake.functions.columns import exact_rounded_mean, flag, pct_change, round_half_away
from goldlake.operators.intervals import interval_join
from goldlake.operators.timeseries import asof_lookup, ordered, trailing
from goldlake.plans.market_frame import STAGED_TABLES_SQL, Staged
from goldlake.sources import landed
from goldlake.sources.scans import landed_quotes

EVENT_COLUMNS = ["event_id", "event_name", "event_type", "region", "impact_on_gold", "event_start", "event_end"]


def default_as_of(spark: SparkSession, source_dir: str) -> dt.date | None:
    """The as-of date of event coverage: the latest gold trading date landed."""
    quotes = landed_quotes(landed.quote_bars(spark, source_dir))
    return quotes.filter(F.col("symbol") == F.lit(C.GOLD)).agg(F.max("price_date")).first()[0]


def resolve_as_of(spark: SparkSession, source_dir: str, as_of: dt.date | None) -> dt.date:
    """The date given, else the latest gold date, else (no gold landed) the start of the market frame."""
    return as_of or default_as_of(spark, source_dir) or C.DEFAULT_START


def events_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.event_entries(spark, source_dir).select(*EVENT_COLUMNS)


def gold_dxy_fed_from(st: Staged) -> DataFrame:
    m = st.market.filter(F.col("gold_price").isNotNull())
    return m.select(F.col("date").alias("price_date"), "gold_price", "dxy_index",
                    *[F.col(f"m_{c}").alias(c) for c in ("fed_rate", "treasury_10y", "inflation_yoy",
                                                        "real_rate_calc", "yield_curve_10y2y")])


def gold_dxy_fed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored gold date with the dollar index and that exact date's macro rates, where present."""
    return gold_dxy_fed_from(Staged(spark, source_dir))


def gold_during_events_from(st: Staged, events: DataFrame, as_of: dt.date) -> DataFrame:
    gold = st.market.filter(F.col("gold_price").isNotNull()).select(
        F.col("date").alias("price_date"), "gold_price", F.col("sp500").alias("sp500_price"))
    covered = interval_join(gold, "price_date", events, as_of, "inner", EVENT_COLUMNS)
    return covered.select(*EVENT_COLUMNS, "price_date", "gold_price", "sp500_price")


def gold_during_events(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every gold date inside every event, with the equity index on that date."""
    as_of = resolve_as_of(spark, source_dir, as_of)
    return gold_during_events_from(Staged(spark, source_dir), events_of(spark, source_dir), as_of)


PREDICTOR_COLUMNS = ["fed_rate", "treasury_10y", "treasury_2y", "real_rate_calc", "yield_curve_10y2y",
                     "inflation_yoy", "unemployment", "m2_supply"]


def predictor_rows(st: Staged) -> DataFrame:
    """Dates with both a stored macro row and a gold close, with the stored values and the row's other columns."""
    rows = st.market.filter(F.col("gold_price").isNotNull() & F.col("has_macro"))
    return rows.select(F.col("date").alias("indicator_date"), *[F.col(f"m_{c}").alias(c) for c in PREDICTOR_COLUMNS],
                       "gold_price", "etf_signal", "vix_index")


def macro_predictors_from(st: Staged) -> DataFrame:
    rows = predictor_rows(st)
    w = ordered((), "indicator_date")
    ret = pct_change(F.col("gold_price"), F.lag("gold_price", C.RETURN_ROWS).over(w))
    return rows.select(
        "indicator_date", *PREDICTOR_COLUMNS, "gold_price",
        round_half_away(ret, 4).alias("gold_return_1m"),
        flag(ret > F.lit(C.SURGE_PCT)).alias("gold_up5pct_signal"),
    )


def macro_predictors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates with both stored macro values and a gold close, with a trailing 21-row return and surge flag."""
    return macro_predictors_from(Staged(spark, source_dir))


def asset_panel_from(st: Staged) -> DataFrame:
    return st.market.filter(F.col("gold_price").isNotNull()).select(
        F.col("date").alias("price_date"), "gold_price", "silver_price", "dxy_index",
        F.col("sp500").alias("sp500_price"), "vix_index")


def asset_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold, silver, dollar index, equity index and volatility index side by side on gold's dates."""
    return asset_panel_from(Staged(spark, source_dir))


def stored_energy_with_gold(st: Staged) -> DataFrame:
    """Stored energy rows on dates with a gold close, with that close."""
    rows = st.market.filter(F.col("has_energy") & F.col("gold_price").isNotNull())
    return rows.select(F.col("date").alias("record_date"),
                       *[F.col(f"e_{c}").alias(c) for c in ("wti_oil", "brent_oil", "copper_price",
                                                           "mining_cost_index", "gold_mining_margin")],
                       F.col("e_mining_bull_signal").alias("mining_bull_signal"), "gold_price")


def energy_mining_crisis_from(st: Staged, events: DataFrame, as_of: dt.date) -> DataFrame:
    energy = stored_energy_with_gold(st)
    ev_cols = ["event_id", "event_name", "event_type", "impact_on_gold", "event_start", "event_end"]
    joined = interval_join(energy, "record_date", events.select(*ev_cols), as_of, "left",
                           ["event_id", "event_name", "event_type", "impact_on_gold"])
    return joined.select(
        "record_date", "wti_oil", "brent_oil", "copper_price", "mining_cost_index", "gold_mining_margin",
        "mining_bull_signal", "gold_price", "event_id", "event_name", "event_type", "impact_on_gold")


def energy_mining_crisis(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stored energy rows on gold dates, once per covering event or once with no event."""
    as_of = resolve_as_of(spark, source_dir, as_of)
    return energy_mining_crisis_from(Staged(spark, source_dir), events_of(spark, source_dir), as_of)


def all_views(st: Staged, events: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """The five views over one set of market rows and events, by name."""
    return {
        "gold_dxy_fed": gold_dxy_fed_from(st),
        "gold_during_events": gold_during_events_from(st, events.select(*EVENT_COLUMNS), as_of),
        "macro_predictors": macro_predictors_from(st),
        "asset_panel": asset_panel_from(st),
        "energy_mining_crisis": energy_mining_crisis_from(st, events.select(*EVENT_COLUMNS), as_of),
    }


def period_return_from(gold: DataFrame, periods: DataFrame) -> DataFrame:
    """Gold return between ``period_start`` and ``period_end`` for every period row.

    The start close is the first on or after the start and the end close the
    last on or before the end; the two lookups are independent.
    """
    probes = periods.select(F.col("period_start").alias("probe")).unionByName(
        periods.select(F.col("period_end").alias("probe"))).distinct()
    found = asof_lookup(probes, gold, (), "probe", "price_date", "gold_price")
    start = found.select(F.col("probe").alias("period_start"), F.col("fwd_value").alias("gold_price_start"))
    end = found.select(F.col("probe").alias("period_end"), F.col("back_value").alias("gold_price_end"))
    out = periods.join(start, "period_start", "left").join(end, "period_end", "left")
    return out.select(
        "period_start", "period_end", "gold_price_start", "gold_price_end",
        round_half_away(F.col("gold_price_end") - F.col("gold_price_start"), 4).alias("absolute_return"),
        round_half_away(pct_change("gold_price_end", "gold_price_start"), 4).alias("return_pct"),
    )


def yearly_periods(gold: DataFrame, first_year: int = C.BASE_YEAR) -> DataFrame:
    """One period per calendar year from ``first_year`` to the year of the last gold date."""
    years = gold.agg(F.max("price_date").alias("_last")).select(
        F.explode(F.sequence(F.lit(first_year), F.year("_last"))).alias("_y"))
    return years.select(
        F.make_date("_y", F.lit(1), F.lit(1)).alias("period_start"),
        F.make_date("_y", F.lit(12), F.lit(31)).alias("period_end"))


def period_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold's absolute and percent return over every calendar year, each lookup independent."""
    gold = Staged(spark, source_dir).gold
    return period_return_from(gold, yearly_periods(gold))


def macro_regime_from(st: Staged, threshold: float = 2.0) -> DataFrame:
    label = f"{threshold:.4f}"
    rows = predictor_rows(st).filter(F.col("fed_rate").isNotNull())
    regime = F.when(F.col("fed_rate") < F.lit(float(threshold)), F.lit(f"Fed < {label}%")) \
        .otherwise(F.lit(f"Fed >= {label}%"))
    return rows.groupBy(regime.alias("regime")).agg(
        F.count(F.lit(1)).alias("trading_days"),
        round_half_away(F.avg("gold_price"), 2).alias("avg_gold_price"),
        round_half_away(F.min("gold_price"), 2).alias("min_gold_price"),
        round_half_away(F.max("gold_price"), 2).alias("max_gold_price"),
        exact_rounded_mean("inflation_yoy", 4).alias("avg_inflation_yoy"),
        exact_rounded_mean("real_rate_calc", 4).alias("avg_real_rate"),
    )


def macro_regime(spark: SparkSession, source_dir: str, threshold: float = 2.0) -> DataFrame:
    """Gold price statistics below and at-or-above a Fed-rate threshold."""
    return macro_regime_from(Staged(spark, source_dir), threshold)


def margin_history_from(st: Staged, p_start: dt.date, p_end: dt.date) -> DataFrame:
    rows = stored_energy_with_gold(st).filter(F.col("record_date").between(F.lit(p_start), F.lit(p_end)))
    w = ordered((), "record_date")
    return rows.select(
        "record_date", "wti_oil", "copper_price", "mining_cost_index", "gold_mining_margin", "mining_bull_signal",
        "gold_price",
        exact_rounded_mean("gold_mining_margin", 4, trailing(w, C.MARGIN_MEAN_ROWS)).alias("margin_30d_avg"))


def margin_history(spark: SparkSession, source_dir: str, p_start: dt.date = dt.date(2001, 1, 1),
                   p_end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Stored mining margins in a range with gold and a 30-row mean that restarts at the range start."""
    return margin_history_from(Staged(spark, source_dir), p_start, p_end)


# Reference SQL (DuckDB), built on the staged-table subqueries.
AS_OF_SQL = ", as_of as (select max(price_date) as d from qscan where symbol = 'GC=F')\n"
_COVERS = "{d} between e.event_start and coalesce(e.event_end, (select d from as_of))"

GOLD_DXY_FED_SQL = STAGED_TABLES_SQL + """
select g.price_date, g.gold_price, x.close_price as dxy_index, m.fed_rate, m.treasury_10y, m.inflation_yoy,
       m.real_rate_calc, m.yield_curve_10y2y
from gold g
left join daily_prices x on x.symbol = 'DX-Y.NYB' and x.price_date = g.price_date
left join stored_macro m on m.indicator_date = g.price_date
"""

GOLD_DURING_EVENTS_SQL = STAGED_TABLES_SQL + AS_OF_SQL + f"""
select e.event_id, e.event_name, e.event_type, e.region, e.impact_on_gold, e.event_start, e.event_end,
       g.price_date, g.gold_price, s.close_price as sp500_price
from gold g
join event_entries e on {_COVERS.format(d='g.price_date')}
left join daily_prices s on s.symbol = '^GSPC' and s.price_date = g.price_date
"""

MACRO_PREDICTORS_SQL = STAGED_TABLES_SQL + """
, j as (
  select m.*, g.gold_price,
         (g.gold_price / nullif(lag(g.gold_price, 21) over (order by m.indicator_date), 0) - 1) * 100 as r
  from stored_macro m join gold g on g.price_date = m.indicator_date
)
select indicator_date, fed_rate, treasury_10y, treasury_2y, real_rate_calc, yield_curve_10y2y, inflation_yoy,
       unemployment, m2_supply, gold_price,
       sign(r) * floor(abs(r) * 10000 + 0.5) / 10000 + 0.0 as gold_return_1m,
       case when r > 5 then 1 else 0 end as gold_up5pct_signal
from j
"""

ASSET_PANEL_SQL = STAGED_TABLES_SQL + """
select price_date,
  max(case when symbol = 'GC=F' then close_price end) as gold_price,
  max(case when symbol = 'SI=F' then close_price end) as silver_price,
  max(case when symbol = 'DX-Y.NYB' then close_price end) as dxy_index,
  max(case when symbol = '^GSPC' then close_price end) as sp500_price,
  max(case when symbol = '^VIX' then close_price end) as vix_index
from daily_prices group by price_date
having max(case when symbol = 'GC=F' then close_price end) is not null
"""

ENERGY_MINING_CRISIS_SQL = STAGED_TABLES_SQL + AS_OF_SQL + f"""
select en.record_date, en.wti_oil, en.brent_oil, en.copper_price, en.mining_cost_index, en.gold_mining_margin,
       en.mining_bull_signal, g.gold_price, e.event_id, e.event_name, e.event_type, e.impact_on_gold
from stored_energy en
join gold g on g.price_date = en.record_date
left join event_entries e on {_COVERS.format(d='en.record_date')}
"""

PERIOD_RETURN_SQL = STAGED_TABLES_SQL + """
, periods as (
  select make_date(y::int, 1, 1) as period_start, make_date(y::int, 12, 31) as period_end
  from (select unnest(range(2000, year(max(price_date)) + 1)) as y from gold) t
), looked as (
  select p.period_start, p.period_end,
    (select gold_price from gold where price_date >= p.period_start order by price_date limit 1) as gold_price_start,
    (select gold_price from gold where price_date <= p.period_end order by price_date desc limit 1) as gold_price_end
  from periods p
)
select period_start, period_end, gold_price_start, gold_price_end,
  sign(gold_price_end - gold_price_start) * floor(abs(gold_price_end - gold_price_start) * 10000 + 0.5) / 10000 + 0.0
    as absolute_return,
  sign((gold_price_end / nullif(gold_price_start, 0) - 1) * 100)
    * floor(abs((gold_price_end / nullif(gold_price_start, 0) - 1) * 100) * 10000 + 0.5) / 10000 + 0.0 as return_pct
from looked
"""

_R2 = "sign({c}) * floor(abs({c}) * 100 + 0.5) / 100 + 0.0"
_R4 = "sign({c}) * floor(abs({c}) * 10000 + 0.5) / 10000 + 0.0"
# Exact mean of four-place values, rounded to four places: integer units, integer rounding.
_U = "cast(sign({c}) * floor(abs({c}) * 10000 + 0.5) as bigint)"
_EXACT_MEAN4 = ("case when count({c}) {o} > 0 then sign(sum(" + _U + ") {o}) * floor((2 * abs(sum(" + _U
                + ") {o}) + count({c}) {o}) / (2 * count({c}) {o})) / 10000 + 0.0 end")

MACRO_REGIME_SQL = STAGED_TABLES_SQL + f"""
select case when m.fed_rate < 2.0 then 'Fed < 2.0000%' else 'Fed >= 2.0000%' end as regime,
  count(*) as trading_days,
  {_R2.format(c='avg(g.gold_price)')} as avg_gold_price,
  {_R2.format(c='min(g.gold_price)')} as min_gold_price,
  {_R2.format(c='max(g.gold_price)')} as max_gold_price,
  {_EXACT_MEAN4.format(c='m.inflation_yoy', o='')} as avg_inflation_yoy,
  {_EXACT_MEAN4.format(c='m.real_rate_calc', o='')} as avg_real_rate
from stored_macro m join gold g on g.price_date = m.indicator_date
where m.fed_rate is not null
group by 1
"""

MARGIN_HISTORY_SQL = STAGED_TABLES_SQL + f"""
select en.record_date, en.wti_oil, en.copper_price, en.mining_cost_index, en.gold_mining_margin,
  en.mining_bull_signal, g.gold_price,
  {_EXACT_MEAN4.format(c='en.gold_mining_margin', o='over w30')} as margin_30d_avg
from stored_energy en join gold g on g.price_date = en.record_date
where en.record_date between date '2001-01-01' and date '2026-12-31'
window w30 as (order by en.record_date rows between 29 preceding and current row)
"""

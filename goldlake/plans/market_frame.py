"""Collect, align and derive: the raw wide market frame and the feature frame.

``collect_market_frame`` aligns the 15 seeded daily closes and the 7 US macro
series on one calendar (the *spine*: every date on which any of them has a
row).  ``derive_feature_frame`` carries macro values forward and derives
inflation, real rate, yield curve, the fund premium and signal and the mining
cost, margin and bull signal; the four staged tables are split from it.

Feature windows count spine rows, not trading days, and features are computed
before any row is dropped.  The spine is bounded by the calendar (one row per
date), so the single-market windows run in one partition of a few thousand
rows; the keyed forms partition by series key instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldlake import config as C
from goldlake.functions.columns import flag, nan_to_null, pct_change, round_half_away, safe_div
from goldlake.operators.timeseries import (
    forward_fill, full_window_above_mean, ordered, rolling_median, trailing, whole,
)
from goldlake.session import new_run_dir
from goldlake.sources import landed
from goldlake.sources.committed import new_folder, replace_table
from goldlake.sources.scans import daily_quote_frame, macro_series_frame

FRAME_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())] + [T.StructField(c, T.DoubleType()) for c in C.FRAME_COLUMNS]
)

FEATURE_COLUMNS = [
    "date", "gold_price", "gld_price", "iau_price", "wti_oil", "brent_oil", "copper_price",
    "fed_rate", "cpi_index", "treasury_10y", "treasury_2y", "unemployment", "m2_supply", "ppi",
    "inflation_yoy", "real_rate_calc", "yield_curve_10y2y", "gld_gold_premium", "etf_signal",
    "mining_cost_index", "gold_mining_margin", "mining_bull_signal",
]

MACRO_TABLE_COLUMNS = [
    "fed_rate", "treasury_10y", "treasury_2y", "cpi_index", "unemployment", "m2_supply",
    "inflation_yoy", "real_rate_calc", "yield_curve_10y2y",
]

# Columns carried forward on the spine (the seven macro series).
FILLED_COLUMNS = C.MACRO_COLUMNS


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table in place of its previous content, if any, and return it read back."""
    return replace_table(df, path)


def output_base(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def market_frame_from(quotes: DataFrame, macro: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pivot long quotes ``(keys, symbol, price_date, close)`` and macro rows
    ``(keys, series, obs_date, value)`` onto one row per spine date.

    One conditional aggregate per column replaces a chain of full outer joins;
    a date enters the spine when any row lands on it, even one with a NULL value.
    """
    long = quotes.select(*keys, F.col("price_date").alias("date"), F.col("symbol").alias("name"),
                         F.col("close").alias("value")).unionByName(
        macro.select(*keys, F.col("obs_date").alias("date"), F.col("series").alias("name"), "value"))
    names = [(s, c) for s, c in C.SEEDED_TICKERS] + [(s, c) for s, c in C.MACRO_SERIES]
    frame = long.groupBy(*keys, "date").agg(
        *[F.max(F.when(F.col("name") == F.lit(s), F.col("value"))).alias(c) for s, c in names]
    )
    return frame.withColumn("brent_oil", F.coalesce("brent_oil", "wti_oil")).select(*keys, "date", *C.FRAME_COLUMNS)


def market_frame(spark: SparkSession, source_dir: str, start: dt.date = C.DEFAULT_START,
                 end: dt.date | None = None) -> DataFrame:
    """The raw wide market frame, lazily (see ``collect_market_frame``)."""
    quotes = daily_quote_frame(landed.quote_bars(spark, source_dir), C.SEEDED_SYMBOLS, start, end)
    macro = macro_series_frame(landed.macro_obs(spark, source_dir), C.MACRO_CODES,
                               start - dt.timedelta(days=C.MACRO_LOOKBACK_DAYS), end)
    return market_frame_from(quotes, macro)


def collect_market_frame(spark: SparkSession, source_dir: str, start: dt.date = C.DEFAULT_START,
                         end: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Align the seeded closes and US macro series and write the raw wide frame.

    Quotes are kept with ``start <= price_date < end``, macro observations from
    40 days before ``start`` through ``end``.  Brent falls back to same-day WTI;
    nothing else is filled.  The frame is written under ``out_dir`` (a fresh
    folder in the shared output folder by default) and returned read back.
    """
    base = output_base(spark, "collect_market_frame", out_dir)
    return write_table(market_frame(spark, source_dir, start, end).orderBy("date"), f"{base}/raw_frame")


def derive_features(frame: DataFrame, keys: Sequence[str] = (), base_year: int = C.BASE_YEAR,
                    carry: Sequence[str] = ()) -> DataFrame:
    """All features of the market frame, unrounded, one row per spine row.

    ``carry`` names further frame columns (other closes) passed through unchanged.
    """
    w = ordered(keys, "date")
    filled = frame.select(
        *keys, "date", "gold_price", "gld_price", "iau_price", "wti_oil", "brent_oil", "copper_price", *carry,
        *[forward_fill(c, w).alias(c) for c in FILLED_COLUMNS],
    )
    in_base = (F.col("date") >= F.lit(dt.date(base_year, 1, 1))) & (F.col("date") < F.lit(dt.date(base_year + 1, 1, 1)))
    everything = whole(keys)

    def base_mean(c: str) -> Column:
        return F.avg(F.when(in_base, F.col(c))).over(everything)

    ratio = safe_div("gld_price", "gold_price")
    wti_floor = F.when(F.col("wti_oil") < F.lit(C.WTI_FLOOR), F.lit(C.WTI_FLOOR)).otherwise(F.col("wti_oil"))
    cost = (F.lit(C.WTI_WEIGHT) * safe_div(wti_floor, base_mean("wti_oil"))
            + F.lit(C.COPPER_WEIGHT) * safe_div(F.col("copper_price"), base_mean("copper_price")))
    derived = filled.select(
        "*",
        pct_change(F.col("cpi_index"), F.lag("cpi_index", C.INFLATION_LAG_ROWS).over(w)).alias("inflation_yoy"),
        (F.col("treasury_10y") - F.col("treasury_2y")).alias("yield_curve_10y2y"),
        rolling_median(ratio, C.PREMIUM_MEDIAN_ROWS, C.PREMIUM_MIN_VALUES, w).alias("_ratio_median"),
        full_window_above_mean("gld_price", C.ETF_SIGNAL_ROWS, w).alias("etf_signal"),
        cost.alias("mining_cost_index"),
        safe_div(F.col("gold_price"), base_mean("gold_price")).alias("_gold_rel"),
    )
    margin = safe_div(F.col("_gold_rel"), F.col("mining_cost_index"))
    return derived.select(
        *keys, "date", "gold_price", "gld_price", "iau_price", "wti_oil", "brent_oil", "copper_price", *carry,
        *FILLED_COLUMNS,
        "inflation_yoy",
        (F.col("treasury_10y") - F.col("inflation_yoy")).alias("real_rate_calc"),
        "yield_curve_10y2y",
        pct_change(F.col("gld_price"), F.col("gold_price") * F.col("_ratio_median")).alias("gld_gold_premium"),
        "etf_signal",
        "mining_cost_index",
        margin.alias("gold_mining_margin"),
        flag(margin > F.lit(C.BULL_MARGIN)).alias("mining_bull_signal"),
    )


def daily_prices_from(frame: DataFrame) -> DataFrame:
    """Unpivot the ten price columns to ``(price_date, symbol, close_price)``, dropping NULLs."""
    cols = [(s, C.TICKER_COLUMN[s]) for s in C.PRICE_TICKERS]
    rows = F.inline(F.array(*[
        F.struct(F.lit(s).alias("symbol"), F.col(c).alias("close_price")) for s, c in cols
    ]))
    return frame.select(F.col("date").alias("price_date"), rows).filter(F.col("close_price").isNotNull()) \
        .select("price_date", "symbol", "close_price")


def macro_indicators_from(features: DataFrame) -> DataFrame:
    """The nine macro columns on every spine date that has a carried-forward Fed rate."""
    return features.filter(F.col("fed_rate").isNotNull()).select(
        F.col("date").alias("indicator_date"), *MACRO_TABLE_COLUMNS)


def etf_flows_from(features: DataFrame) -> DataFrame:
    """GLD rows with premium and signal, IAU rows with zero placeholders, one per fund and priced date."""
    rows = F.inline(F.array(
        F.struct(F.lit(C.GLD).alias("symbol"), F.col("gld_price").alias("etf_price"),
                 F.coalesce(F.col("gld_gold_premium"), F.lit(0.0)).alias("gld_gold_premium"),
                 F.coalesce(F.col("etf_signal"), F.lit(0)).alias("etf_signal")),
        F.struct(F.lit(C.IAU).alias("symbol"), F.col("iau_price").alias("etf_price"),
                 F.lit(0.0).alias("gld_gold_premium"), F.lit(0).alias("etf_signal")),
    ))
    return features.select(F.col("date").alias("flow_date"), rows).filter(F.col("etf_price").isNotNull()) \
        .select("flow_date", "symbol", "etf_price", "gld_gold_premium", "etf_signal")


def energy_mining_from(features: DataFrame) -> DataFrame:
    """Energy and mining rows where WTI, cost and margin are all known."""
    return features.filter(
        F.col("wti_oil").isNotNull() & F.col("mining_cost_index").isNotNull() & F.col("gold_mining_margin").isNotNull()
    ).select(
        F.col("date").alias("record_date"), "wti_oil", "brent_oil", "copper_price",
        "mining_cost_index", "gold_mining_margin", "mining_bull_signal",
    )


# Closes that the feature frame does not need but the views read beside it.
OTHER_CLOSES = ["silver_price", "platinum_price", "palladium_price", "dxy_index", "sp500", "vix_index",
                "usd_eur", "usd_cny", "usd_rub"]
ENERGY_COLUMNS = ["wti_oil", "brent_oil", "copper_price", "mining_cost_index", "gold_mining_margin"]


def market_from(frame: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One wide row per spine date: every close, every feature and the stored (rounded) values.

    ``has_macro`` and ``has_energy`` tell whether the staged macro and energy
    tables hold a row for the date; ``m_*`` and ``e_*`` are that row's stored
    values (rounded to four places), NULL when there is no row.  A close is
    non-NULL exactly when the staged price table holds it.  Views that pair
    series on the same date read this one row instead of joining tables.
    """
    wide = derive_features(frame, keys, carry=OTHER_CLOSES)
    has_macro = F.col("fed_rate").isNotNull()
    has_energy = (F.col("wti_oil").isNotNull() & F.col("mining_cost_index").isNotNull()
                  & F.col("gold_mining_margin").isNotNull())
    return wide.select(
        "*", has_macro.alias("has_macro"), has_energy.alias("has_energy"),
        *[F.when(has_macro, round_half_away(c, 4)).alias(f"m_{c}") for c in MACRO_TABLE_COLUMNS],
        *[F.when(has_energy, round_half_away(c, 4)).alias(f"e_{c}") for c in ENERGY_COLUMNS],
        F.when(has_energy, F.col("mining_bull_signal")).alias("e_mining_bull_signal"),
    )


class Staged:
    """The market frame, the feature frame and the four staged tables of one source folder (lazy).

    ``market`` holds one wide row per spine date with every close, feature
    and stored value, so a view reads the landed quotes once and takes what
    it needs from a single row instead of joining tables that were each
    resolved from the landed quotes again.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None, start: dt.date = C.DEFAULT_START,
                 end: dt.date | None = None, frame: DataFrame | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.frame = frame if frame is not None else market_frame(spark, source_dir, start, end)
        self.market = market_from(self.frame)
        self.features = self.market.select(*FEATURE_COLUMNS)

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "Staged":
        """Staged tables derived from an already collected wide frame."""
        return cls(frame.sparkSession, None, frame=frame)

    def materialize(self, path: str) -> "Staged":
        """Write the wide market rows once to ``path`` and read every table from that copy."""
        self.market = write_table(self.market, path)
        self.frame = self.market
        self.features = self.market.select(*FEATURE_COLUMNS)
        return self

    @property
    def daily_prices(self) -> DataFrame:
        return daily_prices_from(self.frame)

    @property
    def macro_indicators(self) -> DataFrame:
        return macro_indicators_from(self.features)

    @property
    def etf_flows(self) -> DataFrame:
        return etf_flows_from(self.features)

    @property
    def energy_mining(self) -> DataFrame:
        return energy_mining_from(self.features)

    def prices_of(self, symbol: str) -> DataFrame:
        col = C.TICKER_COLUMN[symbol]
        return self.market.filter(F.col(col).isNotNull()).select(
            F.col("date").alias("price_date"), F.col(col).alias("close_price"))

    @property
    def gold(self) -> DataFrame:
        """Gold closes as stored: ``(price_date, gold_price)``."""
        return self.market.filter(F.col("gold_price").isNotNull()).select(
            F.col("date").alias("price_date"), "gold_price")

    @property
    def stored_macro(self) -> DataFrame:
        """Macro indicators as stored: every value rounded to four places."""
        return self.market.filter("has_macro").select(
            F.col("date").alias("indicator_date"), *[F.col(f"m_{c}").alias(c) for c in MACRO_TABLE_COLUMNS])

    @property
    def stored_energy(self) -> DataFrame:
        """Energy and mining rows as stored: values rounded to four places."""
        return self.market.filter("has_energy").select(
            F.col("date").alias("record_date"), *[F.col(f"e_{c}").alias(c) for c in ENERGY_COLUMNS],
            F.col("e_mining_bull_signal").alias("mining_bull_signal"))


def write_staged(features: DataFrame, frame: DataFrame, base: str) -> dict[str, DataFrame]:
    """Write the four staged tables under ``base`` and return them read back."""
    return {
        "daily_prices": write_table(daily_prices_from(frame), f"{base}/staged_daily_prices"),
        "macro_indicators": write_table(macro_indicators_from(features), f"{base}/staged_macro_indicators"),
        "etf_flows": write_table(etf_flows_from(features), f"{base}/staged_etf_flows"),
        "energy_mining": write_table(energy_mining_from(features), f"{base}/staged_energy_mining"),
    }


def derive_feature_frame(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         frame: DataFrame | None = None) -> DataFrame:
    """Fill macro gaps, derive every feature and write the four staged tables.

    The raw frame (collected with defaults unless given) is read once; the
    feature frame is written first and the staged tables are split from that
    written copy, so the window work runs once.  Returns the feature frame.
    """
    base = output_base(spark, "derive_feature_frame", out_dir)
    if frame is None:
        frame = collect_market_frame(spark, source_dir, out_dir=base)
    features = write_table(derive_features(frame), f"{base}/feature_frame")
    write_staged(features, frame, base)
    return features


def daily_prices_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staged daily prices of the ten non-fund, non-energy tickers, written and read back."""
    base = output_base(spark, "daily_prices_table", out_dir)
    return write_table(daily_prices_from(market_frame(spark, source_dir)), f"{base}/staged_daily_prices")


def macro_indicators_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staged macro indicators on spine dates with a carried-forward Fed rate, written and read back."""
    base = output_base(spark, "macro_indicators_table", out_dir)
    return write_table(Staged(spark, source_dir).macro_indicators, f"{base}/staged_macro_indicators")


def etf_flows_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staged GLD and IAU rows, written and read back."""
    base = output_base(spark, "etf_flows_table", out_dir)
    return write_table(Staged(spark, source_dir).etf_flows, f"{base}/staged_etf_flows")


def energy_mining_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staged energy and mining rows, written and read back."""
    base = output_base(spark, "energy_mining_table", out_dir)
    return write_table(Staged(spark, source_dir).energy_mining, f"{base}/staged_energy_mining")


def rolling_median_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling 252-row median of the GLD-to-gold ratio on the spine, behind the fund premium."""
    frame = market_frame(spark, source_dir)
    w = ordered((), "date")
    frame = frame.select("date", safe_div("gld_price", "gold_price").alias("ratio"))
    frame_w = trailing(w, C.PREMIUM_MEDIAN_ROWS)
    return frame.select(
        "date", "ratio",
        F.count("ratio").over(frame_w).cast("int").alias("n_values"),
        rolling_median("ratio", C.PREMIUM_MEDIAN_ROWS, C.PREMIUM_MIN_VALUES, w).alias("ratio_median"),
    )


def base_year_means(spark: SparkSession, source_dir: str, base_year: int = C.BASE_YEAR) -> DataFrame:
    """Base-year mean close of every instrument, the scale of each cost and margin index."""
    bars = landed.quote_bars(spark, source_dir)
    closes = daily_quote_frame(bars, None, dt.date(base_year, 1, 1), dt.date(base_year + 1, 1, 1)) \
        .filter(F.col("close").isNotNull())
    return closes.groupBy("symbol").agg(F.avg("close").alias("base_mean"), F.count("close").alias("n"))


def wide_csv_scan(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide frame as header CSV and read it back with the frame's explicit schema."""
    base = output_base(spark, "wide_csv_scan", out_dir)
    path = new_folder(spark, f"{base}/raw_frame_csv")
    market_frame(spark, source_dir).orderBy("date").write.option("header", True) \
        .option("dateFormat", "yyyy-MM-dd").option("nullValue", "").option("emptyValue", "").csv(path)
    return spark.read.schema(FRAME_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd") \
        .option("nullValue", "").option("mode", "FAILFAST").csv(path)


def point_in_time_macro(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each US macro series as known at the end of every spine date, without look-ahead.

    A landed value of observation date o becomes visible on
    ``known = max(o, date(landed_at))``.  For spine date d the answer is the
    greatest ``(obs_date, landed_at, value)`` among rows visible by d, which
    is a running maximum per series over the visibility date.  Spine dates are
    unioned in as probe rows, so no range join is needed.
    """
    frame_dates = market_frame(spark, source_dir).select("date")
    obs = landed.macro_obs(spark, source_dir).filter(F.col("series").isin(C.MACRO_CODES))
    rows = obs.select(
        "series", "obs_date", "landed_at", nan_to_null("value").alias("value"),
    ).filter(F.col("value").isNotNull())
    visible = rows.select(
        "series",
        F.greatest(F.col("obs_date"), F.to_date("landed_at")).alias("_d"),
        F.lit(0).alias("_probe"),
        F.struct("obs_date", "landed_at", "value").alias("_row"),
    )
    probes = frame_dates.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("series"), F.col("date").alias("_d")) for s in C.MACRO_CODES]))
    ).select(
        "series", "_d", F.lit(1).alias("_probe"),
        F.lit(None).cast("struct<obs_date:date,landed_at:timestamp_ntz,value:double>").alias("_row"),
    )
    w = Window.partitionBy("series").orderBy("_d", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    known = visible.unionByName(probes).select("series", "_d", "_probe", F.max("_row").over(w).alias("_best"))
    return known.filter((F.col("_probe") == 1) & F.col("_best").isNotNull()).select(
        F.col("_d").alias("date"), "series", F.col("_best.obs_date").alias("obs_date"),
        F.col("_best.value").alias("value"),
    )


# Reference SQL (DuckDB) for the frame, the features and the staged tables, as
# a chain of named subqueries that the view and report SQL builds on.  The
# landed tables are views named as the tables.
def _pivot_sql() -> str:
    names = [(s, c) for s, c in C.SEEDED_TICKERS] + [(s, c) for s, c in C.MACRO_SERIES]
    return ",\n    ".join(f"max(case when name = '{s}' then value end) as {c}" for s, c in names)


_FILL_SQL = ",\n    ".join(
    f"last_value({c} ignore nulls) over (order by date rows between unbounded preceding and current row) as {c}"
    for c in C.MACRO_COLUMNS
)
_QUOTE_CODES = ", ".join(f"'{s}'" for s in C.SEEDED_SYMBOLS)
_MACRO_CODES = ", ".join(f"'{s}'" for s in C.MACRO_CODES)
_PRICE_ROWS = "\n  union all ".join(
    f"select date as price_date, '{s}' as symbol, {C.TICKER_COLUMN[s]} as close_price from frame"
    for s in C.PRICE_TICKERS
)
_R4 = "sign({c}) * floor(abs({c}) * 10000 + 0.5) / 10000 + 0.0"

STAGED_TABLES_SQL = f"""
with qscan as (
  select symbol, price_date,
         arg_max(close, (landed_at, close)) filter (where close is not null) as close
  from (
    select trim(symbol, chr(32) || chr(9) || chr(13) || chr(10)) as symbol, cast(bar_ts as date) as price_date,
           case when isnan(close) then null else close end as close, landed_at
    from quote_bars
  ) q
  group by symbol, price_date
),
mscan as (
  select series, obs_date,
         arg_max(value, (landed_at, value)) filter (where value is not null) as value
  from (select series, obs_date, case when isnan(value) then null else value end as value, landed_at from macro_obs) m
  group by series, obs_date
),
frame0 as (
  select date,
    {_pivot_sql()}
  from (
    select price_date as date, symbol as name, close as value from qscan
    where symbol in ({_QUOTE_CODES}) and price_date >= date '2000-01-01'
    union all
    select obs_date, series, value from mscan
    where series in ({_MACRO_CODES}) and obs_date >= date '1999-11-22'
  ) u
  group by date
),
frame as (
  select * replace (coalesce(brent_oil, wti_oil) as brent_oil) from frame0
),
filled as (
  select date, gold_price, gld_price, iau_price, wti_oil, brent_oil, copper_price,
    {_FILL_SQL}
  from frame
),
feat0 as (
  select *,
    (cpi_index / nullif(lag(cpi_index, 252) over (order by date), 0) - 1) * 100 as inflation_yoy,
    treasury_10y - treasury_2y as yield_curve_10y2y,
    case when count(gld_price / nullif(gold_price, 0)) over w252 >= 20
         then quantile_cont(gld_price / nullif(gold_price, 0), 0.5) over w252 end as ratio_median,
    case when count(gld_price) over w20 = 20 and gld_price > avg(gld_price) over w20 then 1 else 0 end as etf_signal,
    avg(case when date >= date '2000-01-01' and date < date '2001-01-01' then wti_oil end) over () as wti_base,
    avg(case when date >= date '2000-01-01' and date < date '2001-01-01' then copper_price end) over () as copper_base,
    avg(case when date >= date '2000-01-01' and date < date '2001-01-01' then gold_price end) over () as gold_base
  from filled
  window w252 as (order by date rows between 251 preceding and current row),
         w20 as (order by date rows between 19 preceding and current row)
),
feat1 as (
  select *,
    0.60 * (case when wti_oil < 1 then 1.0 else wti_oil end) / nullif(wti_base, 0)
      + 0.40 * copper_price / nullif(copper_base, 0) as mining_cost_index
  from feat0
),
features as (
  select date, gold_price, gld_price, iau_price, wti_oil, brent_oil, copper_price,
    fed_rate, cpi_index, treasury_10y, treasury_2y, unemployment, m2_supply, ppi,
    inflation_yoy, treasury_10y - inflation_yoy as real_rate_calc, yield_curve_10y2y,
    (gld_price / nullif(gold_price * ratio_median, 0) - 1) * 100 as gld_gold_premium,
    etf_signal, mining_cost_index,
    (gold_price / nullif(gold_base, 0)) / nullif(mining_cost_index, 0) as gold_mining_margin,
    case when (gold_price / nullif(gold_base, 0)) / nullif(mining_cost_index, 0) > 2.0 then 1 else 0 end
      as mining_bull_signal
  from feat1
),
daily_prices as (
  select * from ({_PRICE_ROWS}) p where close_price is not null
),
macro_indicators as (
  select date as indicator_date, fed_rate, treasury_10y, treasury_2y, cpi_index, unemployment, m2_supply,
         inflation_yoy, real_rate_calc, yield_curve_10y2y
  from features where fed_rate is not null
),
etf_flows as (
  select date as flow_date, 'GLD' as symbol, gld_price as etf_price,
         coalesce(gld_gold_premium, 0.0) as gld_gold_premium, coalesce(etf_signal, 0) as etf_signal
  from features where gld_price is not null
  union all
  select date, 'IAU', iau_price, 0.0, 0 from features where iau_price is not null
),
energy_mining as (
  select date as record_date, wti_oil, brent_oil, copper_price, mining_cost_index, gold_mining_margin,
         mining_bull_signal
  from features
  where wti_oil is not null and mining_cost_index is not null and gold_mining_margin is not null
),
gold as (
  select price_date, close_price as gold_price from daily_prices where symbol = 'GC=F'
),
stored_macro as (
  select indicator_date,
    {_R4.format(c='fed_rate')} as fed_rate, {_R4.format(c='treasury_10y')} as treasury_10y,
    {_R4.format(c='treasury_2y')} as treasury_2y, {_R4.format(c='cpi_index')} as cpi_index,
    {_R4.format(c='unemployment')} as unemployment, {_R4.format(c='m2_supply')} as m2_supply,
    {_R4.format(c='inflation_yoy')} as inflation_yoy, {_R4.format(c='real_rate_calc')} as real_rate_calc,
    {_R4.format(c='yield_curve_10y2y')} as yield_curve_10y2y
  from macro_indicators
),
stored_energy as (
  select record_date,
    {_R4.format(c='wti_oil')} as wti_oil, {_R4.format(c='brent_oil')} as brent_oil,
    {_R4.format(c='copper_price')} as copper_price, {_R4.format(c='mining_cost_index')} as mining_cost_index,
    {_R4.format(c='gold_mining_margin')} as gold_mining_margin, mining_bull_signal
  from energy_mining
)
"""

COLLECT_MARKET_FRAME_SQL = STAGED_TABLES_SQL + "select * from frame"
DERIVE_FEATURE_FRAME_SQL = STAGED_TABLES_SQL + "select * from features"
DAILY_PRICES_TABLE_SQL = STAGED_TABLES_SQL + "select price_date, symbol, close_price from daily_prices"
MACRO_INDICATORS_TABLE_SQL = STAGED_TABLES_SQL + "select * from macro_indicators"
ETF_FLOWS_TABLE_SQL = STAGED_TABLES_SQL + "select * from etf_flows"
ENERGY_MINING_TABLE_SQL = STAGED_TABLES_SQL + "select * from energy_mining"
WIDE_CSV_SCAN_SQL = COLLECT_MARKET_FRAME_SQL

ROLLING_MEDIAN_RATIO_SQL = STAGED_TABLES_SQL + """
select date, gld_price / nullif(gold_price, 0) as ratio,
  cast(count(gld_price / nullif(gold_price, 0)) over w as integer) as n_values,
  case when count(gld_price / nullif(gold_price, 0)) over w >= 20
       then quantile_cont(gld_price / nullif(gold_price, 0), 0.5) over w end as ratio_median
from frame
window w as (order by date rows between 251 preceding and current row)
"""

BASE_YEAR_MEANS_SQL = STAGED_TABLES_SQL + """
select symbol, avg(close) as base_mean, count(close) as n
from qscan
where price_date >= date '2000-01-01' and price_date < date '2001-01-01' and close is not null
group by symbol
"""

POINT_IN_TIME_MACRO_SQL = STAGED_TABLES_SQL + f"""
, vis as (
  select series, obs_date, landed_at, value
  from (select series, obs_date, landed_at, case when isnan(value) then null else value end as value from macro_obs
        where series in ({_MACRO_CODES})) m
  where value is not null
)
select f.date, v.series,
  arg_max(v.obs_date, (v.obs_date, v.landed_at, v.value)) as obs_date,
  arg_max(v.value, (v.obs_date, v.landed_at, v.value)) as value
from frame f join vis v on v.obs_date <= f.date and cast(v.landed_at as date) <= f.date
group by f.date, v.series
"""

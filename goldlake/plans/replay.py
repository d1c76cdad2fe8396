"""Replaying the nightly loads: the macro table as it grew run by run.

Each ok collection run r (in order of finish time) rebuilds the macro
indicator table from what had landed by its finish ``f_r`` and appends the
rows dated strictly after the stored mark.  Running the whole pipeline once
per run would cost runs x history; this job computes the same table in one
set-based pass:

* A spine date y enters run r's snapshot when its first landing ``k(y)`` is at
  or before ``f_r``.  The snapshot's last date is a running maximum, the
  stored mark ``M_r`` after run r is a running maximum over runs, and a date d
  can only be appended by the first run whose mark reaches it (when d is in
  that run's snapshot and on or after its first Fed-rate observation).
* The appended dates ``d_q`` and their snapshot cut-offs ``f_q`` both increase
  along the stored table, so "the latest vintage of the latest observation on
  or before d_q landed by f_q" is a running maximum over q of the vintages
  that have become visible, found with as-of lookups instead of a range join.
* The 252-row inflation lag counts the snapshot's spine: the full spine minus
  the few dates not landed yet at that run, so each appended date checks only
  a handful of candidate positions.

Everything is bounded by the calendar (spine dates) and the number of runs,
not by the number of landed rows, apart from the first aggregation of
landing times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldlake import config as C
from goldlake.functions.columns import nan_to_null, pct_change
from goldlake.operators.timeseries import asof_lookup
from goldlake.plans.market_frame import output_base
from goldlake.session import shared_dir
from goldlake.sources import landed
from goldlake.sources.committed import replace_table
from goldlake.sources.scans import bound_quotes, landed_quotes

FILLED = [("FEDFUNDS", "fed_rate"), ("DGS10", "treasury_10y"), ("DGS2", "treasury_2y"), ("CPIAUCSL", "cpi_index"),
          ("UNRATE", "unemployment"), ("M2SL", "m2_supply")]
LAG = C.INFLATION_LAG_ROWS


def _first_at_or_after(probes: DataFrame, probe: str, series: DataFrame, key: str, value: str) -> DataFrame:
    """For each distinct probe value, ``value`` of the series row with the smallest key >= probe."""
    p = probes.select(F.col(probe).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    s = series.groupBy(key).agg(F.min(value).alias("_v"))
    found = asof_lookup(p, s, (), "_p", key, "_v")
    return found.select(F.col("_p").alias(probe), F.col("fwd_value").alias(value))


def replay_nightly_loads(spark: SparkSession, source_dir: str, start: dt.date = C.DEFAULT_START,
                         out_dir: str | None = None) -> DataFrame:
    """The macro indicator table as grown by replaying every ok run under the strict mark, written and read back.

    The stored table also holds ``load_number``, the place of the run that appended
    a row among the ok runs; rows up to a number are the table as that run left it.
    """
    grown = replace_table(replay_loads(spark, source_dir, start),
                          f"{output_base(spark, 'replay_nightly_loads', out_dir)}/replayed_macro_indicators")
    return grown.drop("load_number")


def replay_loads(spark: SparkSession, source_dir: str, start: dt.date = C.DEFAULT_START) -> DataFrame:
    """The rows that every ok run appends to the macro indicator table, with the run's ``load_number``."""
    macro_start = start - dt.timedelta(days=C.MACRO_LOOKBACK_DAYS)
    bars = landed.quote_bars(spark, source_dir)
    obs = landed.macro_obs(spark, source_dir).filter(
        F.col("series").isin(C.MACRO_CODES) & (F.col("obs_date") >= F.lit(macro_start)))
    quotes = landed_quotes(bound_quotes(bars, start)).filter(F.col("symbol").isin(C.SEEDED_SYMBOLS))
    # First landing time of every candidate spine date (any row counts, even one without a value).
    first = quotes.select(F.col("price_date").alias("y"), "landed_at").unionByName(
        obs.select(F.col("obs_date").alias("y"), "landed_at")).groupBy("y").agg(F.min("landed_at").alias("k"))
    # The spine, the runs and the appended path are bounded by the calendar and the run count and are
    # used by several branches, so each is computed once and checkpointed into the shared folder.
    shared_dir(spark)
    first = first.withColumn("pos", F.row_number().over(Window.orderBy("y"))).checkpoint()
    vintages = obs.select("series", F.col("obs_date").alias("o"), F.col("landed_at").alias("t"),
                          nan_to_null("value").alias("v")).filter(F.col("v").isNotNull()).checkpoint()

    runs = landed.collection_runs(spark, source_dir).filter(
        (F.col("status") == F.lit("ok")) & F.col("finished_at").isNotNull())
    runs = runs.select(F.row_number().over(Window.orderBy("finished_at", "run_id")).alias("i"),
                       F.col("finished_at").alias("f"))
    # Last spine date and first Fed observation of each run's snapshot.
    frontier = first.select("k", F.max("y").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
                            .alias("top"))
    fed = vintages.filter(F.col("series") == F.lit("FEDFUNDS")).select(
        "t", F.min("o").over(Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)).alias("fed0"))
    fs = runs.select("f").distinct()
    top = asof_lookup(fs, frontier.groupBy("k").agg(F.max("top").alias("top")), (), "f", "k", "top") \
        .select("f", F.col("back_value").alias("top"))
    fed0 = asof_lookup(fs, fed.groupBy("t").agg(F.min("fed0").alias("fed0")), (), "f", "t", "fed0") \
        .select("f", F.col("back_value").alias("fed0"))
    order = Window.orderBy("i")
    runs = runs.join(top, "f", "left").join(fed0, "f", "left").withColumn(
        "mark", F.max(F.when(F.col("fed0").isNotNull(), F.col("top"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).checkpoint()
    # The run that can append each date: the first whose mark reaches it.
    reach = _first_at_or_after(first, "y", runs.filter(F.col("mark").isNotNull()), "mark", "i")
    appended = first.join(reach, "y").join(runs.select("i", "f", "fed0"), "i") \
        .filter((F.col("k") <= F.col("f")) & (F.col("y") >= F.col("fed0")))
    path = appended.select(F.row_number().over(Window.orderBy("y")).alias("q"), F.col("y").alias("d"), "f", "pos", "i") \
        .checkpoint()

    values = _visible_max(vintages, [s for s, _ in FILLED], path, "d")
    wide = values.groupBy("q").agg(*[F.max(F.when(F.col("series") == s, F.col("v"))).alias(c) for s, c in FILLED])

    lag_dates = _lagged_dates(first, path).checkpoint()
    cpi_path = lag_dates.select("q", F.col("x252").alias("d"), "f")
    cpi_lag = _visible_max(vintages, ["CPIAUCSL"], cpi_path, "d") \
        .select("q", F.col("v").alias("cpi_lag"))
    out = path.join(wide, "q", "left").join(cpi_lag, "q", "left")
    infl = pct_change(F.col("cpi_index"), F.col("cpi_lag"))
    return out.select(
        F.col("d").alias("indicator_date"), "fed_rate", "treasury_10y", "treasury_2y", "cpi_index", "unemployment",
        "m2_supply", infl.alias("inflation_yoy"), (F.col("treasury_10y") - infl).alias("real_rate_calc"),
        (F.col("treasury_10y") - F.col("treasury_2y")).alias("yield_curve_10y2y"), F.col("i").alias("load_number"))


def _visible_max(vintages: DataFrame, series: list[str], path: DataFrame, date: str) -> DataFrame:
    """Per path row q and series: the greatest (o, t, v) with o <= date_q and t <= f_q.

    Along the path both bounds only grow, so a vintage is visible from the
    first q that satisfies both, and the answer is a running maximum per series.
    """
    p = path.filter(F.col(date).isNotNull())
    vintages = vintages.filter(F.col("series").isin(series))
    by_date = _first_at_or_after(vintages, "o", p, date, "q").withColumnRenamed("q", "_q_date")
    by_time = _first_at_or_after(vintages, "t", p, "f", "q").withColumnRenamed("q", "_q_time")
    points = vintages.join(by_date, "o").join(by_time, "t").filter(
        F.col("_q_date").isNotNull() & F.col("_q_time").isNotNull()).select(
        "series", F.greatest("_q_date", "_q_time").alias("_q"), F.lit(0).alias("_probe"),
        F.struct("o", "t", "v").alias("_row"))
    probes = p.select(F.inline(F.array(*[F.struct(F.lit(s).alias("series"), F.col("q").alias("_q")) for s in series])))
    probes = probes.select("series", "_q", F.lit(1).alias("_probe"),
                           F.lit(None).cast("struct<o:date,t:timestamp_ntz,v:double>").alias("_row"))
    w = Window.partitionBy("series").orderBy("_q", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    run = points.unionByName(probes).select("series", "_q", "_probe", F.max("_row").over(w).alias("_best"))
    return run.filter((F.col("_probe") == 1) & F.col("_best").isNotNull()).select(
        F.col("_q").alias("q"), "series", F.col("_best.v").alias("v"))


def _lagged_dates(first: DataFrame, path: DataFrame) -> DataFrame:
    """For each path row q, the spine date 252 snapshot rows before d_q (``x252``), NULL without one."""
    # Dates not landed yet at q although earlier than d_q: hidden for q in [first q with d_q > y, first q with f_q >= k(y)).
    after = _first_at_or_after(first.select(F.date_add("y", 1).alias("y1")), "y1", path, "d", "q") \
        .withColumnRenamed("q", "q_from")
    landed_by = _first_at_or_after(first, "k", path, "f", "q").withColumnRenamed("q", "q_to")
    q_max = path.agg(F.max("q")).first()[0] or 0
    hidden = first.withColumn("y1", F.date_add("y", 1)).join(after, "y1").join(landed_by, "k", "left") \
        .withColumn("q_end", F.coalesce(F.col("q_to") - 1, F.lit(q_max))) \
        .filter(F.col("q_end") >= F.col("q_from")) \
        .select("pos", F.explode(F.sequence("q_from", "q_end")).alias("q"))
    per_q = hidden.groupBy("q").agg(F.count(F.lit(1)).alias("m"))
    cand = path.join(per_q, "q", "left").withColumn("m", F.coalesce("m", F.lit(0))).select(
        "q", "pos", F.explode(F.sequence(F.col("pos") - LAG - F.col("m"), F.col("pos") - LAG)).alias("p")) \
        .filter(F.col("p") >= 1)
    h = hidden.select("q", F.col("pos").alias("h"))
    scored = cand.join(h, "q", "left").groupBy("q", "pos", "p").agg(
        F.count(F.when(F.col("h") >= F.col("p"), 1)).alias("cnt"),
        F.max(F.when(F.col("h") == F.col("p"), 1)).alias("is_hidden"))
    chosen = scored.filter(((F.col("pos") - F.col("p")) - F.col("cnt") == LAG) & F.col("is_hidden").isNull())
    dates = first.select(F.col("pos").alias("p"), F.col("y").alias("x252"))
    picked = chosen.join(dates, "p").select("q", "x252")
    return path.join(picked, "q", "left").select("q", "x252", "f")


_CODES = ", ".join(f"'{s}'" for s in C.MACRO_CODES)
_SEEDED = ", ".join(f"'{s}'" for s in C.SEEDED_SYMBOLS)

# Reference SQL (DuckDB): the same table with direct inequality joins instead of running maxima.
REPLAY_NIGHTLY_LOADS_SQL = f"""
with k as (
  select y, min(landed_at) as k from (
    select cast(bar_ts as date) as y, landed_at from quote_bars
    where trim(symbol, chr(32) || chr(9) || chr(13) || chr(10)) in ({_SEEDED}) and bar_ts >= timestamp '2000-01-01'
    union all
    select obs_date, landed_at from macro_obs where series in ({_CODES}) and obs_date >= date '1999-11-22'
  ) u group by y
), vint as (
  select series, obs_date as o, landed_at as t, value as v from macro_obs
  where series in ({_CODES}) and obs_date >= date '1999-11-22' and value is not null and not isnan(value)
), runs as (
  select row_number() over (order by finished_at, run_id) as i, finished_at as f
  from collection_runs where status = 'ok' and finished_at is not null
), snap as (
  select r.i, r.f, (select max(y) from k where k.k <= r.f) as top,
    (select min(o) from vint where series = 'FEDFUNDS' and t <= r.f) as fed0
  from runs r
), marks as (
  select *, max(case when fed0 is not null then top end) over (order by i rows between unbounded preceding and current row)
    as mark
  from snap
), marks2 as (select *, lag(mark) over (order by i) as prev_mark from marks),
appended as (
  select k.y as d, m.f from k join marks2 m
    on k.y <= m.mark and (m.prev_mark is null or k.y > m.prev_mark)
  where k.k <= m.f and k.y >= m.fed0
), vals as (
  select a.d, v.series, arg_max(v.v, (v.o, v.t, v.v)) as val
  from appended a join vint v on v.o <= a.d and v.t <= a.f group by a.d, v.series
), ranked as (
  select a.d, a.f, y.y as yd, row_number() over (partition by a.d order by y.y desc) as rn
  from appended a join k y on y.y < a.d and y.k <= a.f
), lag252 as (select d, f, yd from ranked where rn = 252),
cpilag as (
  select l.d, arg_max(v.v, (v.o, v.t, v.v)) as cpi_lag
  from lag252 l join vint v on v.series = 'CPIAUCSL' and v.o <= l.yd and v.t <= l.f group by l.d
), wide as (
  select a.d,
    max(val) filter (where series = 'FEDFUNDS') as fed_rate, max(val) filter (where series = 'DGS10') as treasury_10y,
    max(val) filter (where series = 'DGS2') as treasury_2y, max(val) filter (where series = 'CPIAUCSL') as cpi_index,
    max(val) filter (where series = 'UNRATE') as unemployment, max(val) filter (where series = 'M2SL') as m2_supply
  from appended a left join vals using (d) group by a.d
)
select w.d as indicator_date, fed_rate, treasury_10y, treasury_2y, cpi_index, unemployment, m2_supply,
  (cpi_index / nullif(c.cpi_lag, 0) - 1) * 100 as inflation_yoy,
  treasury_10y - (cpi_index / nullif(c.cpi_lag, 0) - 1) * 100 as real_rate_calc,
  treasury_10y - treasury_2y as yield_curve_10y2y
from wide w left join cpilag c using (d)
"""

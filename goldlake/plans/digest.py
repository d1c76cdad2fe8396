"""The morning digest: snapshot, message text and the recipient outbox.

The snapshot is one row built in a single global aggregation over a union of
tagged parts (the two newest gold closes, stored macro rows, stored mining
rows and active events), so each part keeps its own latest date and a part
with no rows comes out NULL.  The message is rendered with Spark string
functions; delivery is outside the library, which writes an outbox table of
(recipient, message) rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldlake.functions.columns import clean_text, safe_div
from goldlake.plans.market_frame import STAGED_TABLES_SQL, Staged, output_base, write_table
from goldlake.plans.views import resolve_as_of
from goldlake.sources import landed
from goldlake.sources.scans import CLEAN_SYMBOL_SQL


def active_events_from(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Events with no end or ending on or after ``as_of`` (the start is not tested), newest start first."""
    active = events.filter(F.col("event_end").isNull() | (F.col("event_end") >= F.lit(as_of)))
    w = Window.orderBy(F.col("event_start").desc(), F.col("event_id").asc())
    return active.select("event_id", "event_name", "event_start", "event_end",
                         F.row_number().over(w).cast("int").alias("position"))


def active_events(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Events still running on the as-of date, including those not yet started."""
    as_of = resolve_as_of(spark, source_dir, as_of)
    return active_events_from(landed.event_entries(spark, source_dir), as_of)


def _gold_parts(gold: DataFrame) -> DataFrame:
    return gold.orderBy(F.col("price_date").desc()).limit(2).select(
        F.struct(F.col("price_date").alias("d"), F.col("gold_price").alias("p")).alias("g"))


def _change_fields(newest: Column, older: Column, n: Column) -> dict[str, Column]:
    price, prev = newest["p"], F.when(n >= 2, older["p"])
    pct = safe_div(price - prev, prev) * F.lit(100.0)
    return {"price_date": newest["d"], "price": price, "prev_price": prev, "pct_change": pct,
            "direction": F.when(pct >= 0, F.lit("up")).when(pct < 0, F.lit("down"))}


def latest_gold_change_from(st: Staged) -> DataFrame:
    g = _gold_parts(st.gold).agg(F.max("g").alias("_new"), F.min("g").alias("_old"), F.count("g").alias("_n"))
    fields = _change_fields(F.col("_new"), F.col("_old"), F.col("_n"))
    return g.select(*[v.alias(k) for k, v in fields.items()])


def latest_gold_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold's newest stored close and its percent change from the previous one; always one row."""
    return latest_gold_change_from(Staged(spark, source_dir))


def kpi_snapshot_from(st: Staged, events: DataFrame, as_of: dt.date) -> DataFrame:
    """One snapshot row from one pass over the market rows plus the active events.

    The two newest gold closes are ranked with a window limited to two rows
    per side; the latest macro and mining rows are maxima of structs led by
    their date, so each part keeps its own latest date.
    """
    m = st.market
    has_gold = F.col("gold_price").isNotNull()
    ranked = m.withColumn("_gold_rank", F.row_number().over(
        Window.partitionBy(has_gold).orderBy(F.col("date").desc())))
    parts = ranked.select(
        F.when(has_gold & (F.col("_gold_rank") <= 2),
               F.struct(F.col("date").alias("d"), F.col("gold_price").alias("p"))).alias("g"),
        F.when(F.col("has_macro"), F.struct(F.col("date").alias("d"), F.col("m_fed_rate").alias("fed"),
                                            F.col("m_real_rate_calc").alias("real"),
                                            F.col("m_inflation_yoy").alias("infl"))).alias("m"),
        F.when(F.col("has_energy"), F.struct(F.col("date").alias("d"), F.col("e_gold_mining_margin").alias("margin"),
                                             F.col("e_mining_bull_signal").alias("signal"))).alias("e"),
        F.lit(None).cast("struct<pos:int,name:string>").alias("a"))
    act = active_events_from(events, as_of).select(
        F.lit(None).cast("struct<d:date,p:double>").alias("g"),
        F.lit(None).cast("struct<d:date,fed:double,real:double,infl:double>").alias("m"),
        F.lit(None).cast("struct<d:date,margin:double,signal:int>").alias("e"),
        F.struct(F.col("position").alias("pos"), F.col("event_name").alias("name")).alias("a"))
    snap = parts.unionByName(act).agg(
        F.max("g").alias("_new"), F.min("g").alias("_old"), F.count("g").alias("_n"),
        F.max("m").alias("_m"), F.max("e").alias("_e"), F.sort_array(F.collect_list("a")).alias("_a"))
    ch = _change_fields(F.col("_new"), F.col("_old"), F.col("_n"))
    return snap.select(
        ch["price_date"].alias("gold_date"), ch["price"].alias("gold_price"), ch["pct_change"].alias("gold_pct_change"),
        F.col("_m.d").alias("macro_date"), F.col("_m.fed").alias("fed_rate"), F.col("_m.real").alias("real_rate_calc"),
        F.col("_m.infl").alias("inflation_yoy"),
        F.col("_e.d").alias("mining_date"), F.col("_e.margin").alias("gold_mining_margin"),
        F.col("_e.signal").alias("mining_bull_signal"),
        F.transform("_a", lambda x: x["name"]).alias("active_events"))


def kpi_snapshot(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One digest snapshot row: latest gold change, macro rates, mining margin and active events."""
    as_of = resolve_as_of(spark, source_dir, as_of)
    return kpi_snapshot_from(Staged(spark, source_dir), landed.event_entries(spark, source_dir), as_of)


def escape_html(c: Column) -> Column:
    """Escape &, < and > (in that order) for the chat service's HTML mode."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def _figure(name: str, sign: str = "") -> Column:
    """A number with two places and its sign, or N/A."""
    return F.coalesce(F.concat(F.format_number(F.col(name), 2), F.lit(sign)), F.lit("N/A"))


def digest_text_from(snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """The snapshot as one short message: a sentence for the price, one for rates, one for miners, then events.

    Numbers have two places, a missing one reads N/A, and the events only appear
    when there are any.
    """
    signal = F.when(F.col("mining_date").isNull(), "N/A").when(F.col("mining_bull_signal") == 1, "BULL").otherwise("BEAR")
    lines = [
        F.concat(F.lit("<b>Gold on "), F.date_format(F.lit(as_of), "yyyy-MM-dd"), F.lit("</b>")),
        F.concat(F.lit("Close "), _figure("gold_price", " USD"), F.lit(", change since the close before "),
                 F.when(F.col("gold_pct_change") >= 0, F.lit("+")).otherwise(F.lit("")), _figure("gold_pct_change", "%")),
        F.concat(F.lit("Policy rate "), _figure("fed_rate", "%"), F.lit(", after inflation "), _figure("real_rate_calc", "%"),
                 F.lit("; prices over a year "), _figure("inflation_yoy", "%")),
        F.concat(F.lit("Gold against mining cost "), _figure("gold_mining_margin"), F.lit(": "), signal),
        F.when(F.size("active_events") > 0, F.concat(
            F.lit("Under way: "), F.array_join(F.transform("active_events", escape_html), "; "))),
    ]
    return snapshot.select(F.lit(as_of).alias("as_of"), F.concat_ws("\n", *lines).alias("message"))


def digest_text(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The morning message for ``as_of`` as one text row."""
    as_of = resolve_as_of(spark, source_dir, as_of)
    snap = kpi_snapshot_from(Staged(spark, source_dir), landed.event_entries(spark, source_dir), as_of)
    return digest_text_from(snap, as_of)


def recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-empty cleaned chat ids of every chat-log sender, compared exactly as text."""
    ids = landed.chat_log(spark, source_dir).select(clean_text("chat_id").alias("chat_id"))
    return ids.filter(F.length("chat_id") > 0).distinct()


def morning_digest_outbox(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Pair the digest for ``as_of`` with every registered recipient in a written outbox table.

    The snapshot and message are computed once; the message is a single
    bounded text, attached to every recipient row as a literal.
    """
    base = output_base(spark, "morning_digest_outbox", out_dir)
    message = digest_text(spark, source_dir, as_of).first()["message"]
    outbox = recipients(spark, source_dir).select("chat_id", F.lit(message).alias("message"))
    return write_table(outbox, f"{base}/outbox")


# Reference SQL (DuckDB).
_AS_OF = "(select max(price_date) from qscan where symbol = 'GC=F')"

ACTIVE_EVENTS_SQL = STAGED_TABLES_SQL + f"""
select event_id, event_name, event_start, event_end,
  cast(row_number() over (order by event_start desc, event_id) as integer) as position
from event_entries where event_end is null or event_end >= {_AS_OF}
"""

_LATEST = """
, top2 as (select price_date, gold_price from gold order by price_date desc limit 2),
chg as (
  select max(price_date) as price_date, arg_max(gold_price, price_date) as price,
    case when count(*) >= 2 then arg_min(gold_price, price_date) end as prev_price
  from top2
)
"""

LATEST_GOLD_CHANGE_SQL = STAGED_TABLES_SQL + _LATEST + """
select price_date, price, prev_price, (price - prev_price) / nullif(prev_price, 0) * 100 as pct_change,
  case when (price - prev_price) / nullif(prev_price, 0) * 100 >= 0 then 'up'
       when (price - prev_price) / nullif(prev_price, 0) * 100 < 0 then 'down' end as direction
from chg
"""

KPI_SNAPSHOT_SQL = STAGED_TABLES_SQL + _LATEST + f"""
, mac as (select * from stored_macro order by indicator_date desc limit 1),
min_ as (select * from stored_energy order by record_date desc limit 1),
act as (
  select list(event_name order by event_start desc, event_id) as names
  from event_entries where event_end is null or event_end >= {_AS_OF}
)
select chg.price_date as gold_date, chg.price as gold_price,
  (chg.price - chg.prev_price) / nullif(chg.prev_price, 0) * 100 as gold_pct_change,
  mac.indicator_date as macro_date, mac.fed_rate, mac.real_rate_calc, mac.inflation_yoy,
  min_.record_date as mining_date, min_.gold_mining_margin, min_.mining_bull_signal,
  coalesce(act.names, []) as active_events
from chg left join mac on true left join min_ on true left join act on true
"""

SUBSCRIBERS_SQL = f"""
select distinct {CLEAN_SYMBOL_SQL.format(c='chat_id')} as chat_id from chat_log
where length({CLEAN_SYMBOL_SQL.format(c='chat_id')}) > 0
"""

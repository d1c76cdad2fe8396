"""Joining dated rows to the events (closed date intervals) that cover them.

An event covers date d when ``event_start <= d <= event_end``, with an open
end read as the as-of date; an event that ends before it starts covers
nothing.  Instead of a nested-loop range join, every event is exploded into
the calendar months it spans and the facts are equi-joined on their month,
then the exact predicate is applied.  The exploded event side is broadcast
when its row count is checked to be small; beyond that limit it is joined by
shuffle, with a salt spreading each month of facts over several tasks so a
busy month cannot become one huge task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_EVENT_MONTHS = 200_000
SALT_BUCKETS = 16


def event_months(events: DataFrame, as_of: dt.date, cols: Sequence[str]) -> DataFrame:
    """Each covering event once per calendar month it spans, with its effective bounds."""
    span = events.select(
        *cols,
        F.col("event_start").alias("_ev_start"),
        F.coalesce(F.col("event_end"), F.lit(as_of)).alias("_ev_end"),
    ).filter(F.col("_ev_end") >= F.col("_ev_start"))
    return span.withColumn(
        "_ev_month",
        F.explode(F.sequence(F.trunc("_ev_start", "month"), F.trunc("_ev_end", "month"), F.expr("interval 1 month"))),
    )


def interval_join(facts: DataFrame, date_col: str, events: DataFrame, as_of: dt.date, how: str = "inner",
                  event_cols: Sequence[str] | None = None,
                  broadcast_limit: int = BROADCAST_EVENT_MONTHS) -> DataFrame:
    """Pair each fact row with every event covering its date.

    ``how`` is ``inner`` (uncovered facts dropped) or ``left`` (uncovered
    facts kept once with NULL event columns).  ``event_cols`` chooses the
    event columns that come along (all by default); they must not clash with
    fact column names.
    """
    cols = list(event_cols) if event_cols is not None else list(events.columns)
    ev = event_months(events, as_of, cols)
    f = facts.withColumn("_f_month", F.trunc(F.col(date_col), "month"))
    d = f[date_col]
    if ev.count() <= broadcast_limit:
        cond = (f["_f_month"] == ev["_ev_month"]) & (d >= ev["_ev_start"]) & (d <= ev["_ev_end"])
        out = f.join(F.broadcast(ev), cond, how)
    else:
        f = f.withColumn("_f_salt", F.pmod(F.xxhash64(*[f[c] for c in facts.columns]), F.lit(SALT_BUCKETS)))
        ev = ev.withColumn("_ev_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
        cond = ((f["_f_month"] == ev["_ev_month"]) & (f["_f_salt"] == ev["_ev_salt"])
                & (d >= ev["_ev_start"]) & (d <= ev["_ev_end"]))
        out = f.join(ev, cond, how).drop("_f_salt", "_ev_salt")
    return out.drop("_f_month", "_ev_month", "_ev_start", "_ev_end")


def merged_intervals(events: DataFrame, as_of: dt.date) -> DataFrame:
    """The stretches of days that at least one event covers, as disjoint ``event_start`` to ``event_end``.

    A stretch begins where the latest end of all earlier starts has passed.  The
    window runs over distinct start dates, so the calendar bounds it.
    """
    spans = events.select("event_start", F.coalesce(F.col("event_end"), F.lit(as_of)).alias("event_end")).filter("event_end >= event_start")
    starts = spans.groupBy("event_start").agg(F.max("event_end").alias("event_end"))
    w = Window.orderBy("event_start")
    reached = F.max("event_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = starts.withColumn("_begins", F.when(reached >= F.col("event_start"), 0).otherwise(1))
    return begins.withColumn("_stretch", F.sum("_begins").over(w)).groupBy("_stretch").agg(
        F.min("event_start").alias("event_start"), F.max("event_end").alias("event_end")).drop("_stretch")


def covered_flag(facts: DataFrame, date_col: str, events: DataFrame, as_of: dt.date,
                 name: str = "covered") -> DataFrame:
    """Facts with a 0/1 column telling whether any event covers the date; no row is repeated.

    Events are merged first, so that a date meets at most one of them.
    """
    joined = interval_join(facts, date_col, merged_intervals(events, as_of), as_of, "left", event_cols=["event_start"])
    return joined.withColumn(name, F.when(F.col("event_start").isNotNull(), 1).otherwise(0)).drop("event_start")

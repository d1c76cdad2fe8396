"""Overlapping events merge into disjoint stretches, and each fact is marked once."""

from __future__ import annotations

import datetime as dt

import pytest

from goldlake.operators.intervals import covered_flag, merged_intervals
from goldlake.plans import panels

from frames import days

YEAR = days(dt.date(2020, 1, 1), 366)
# Positions in the year; one event lies within another, one ends before it starts, one is still open.
EVENTS = [(10, 50), (20, 30), (45, 70), (70, 71), (73, 80), (73, 75), (200, 100), (360, None), (10, 12)]


def test_merged_stretches(spark):
    rows = [(YEAR[a], YEAR[b] if b is not None else None) for a, b in EVENTS]
    events = spark.createDataFrame(rows, "event_start date, event_end date")
    found = sorted((YEAR.index(r.event_start), YEAR.index(r.event_end)) for r in merged_intervals(events, YEAR[363]).collect())
    assert found == [(10, 71), (73, 80), (360, 363)]
    assert merged_intervals(events.limit(0), YEAR[0]).count() == 0


@pytest.mark.parametrize("count", [len(EVENTS), 0])
def test_every_fact_is_marked_once(spark, count):
    rows = [(YEAR[a], YEAR[b] if b is not None else None) for a, b in EVENTS[:count]]
    events = spark.createDataFrame(rows, "event_start date, event_end date")
    facts = spark.createDataFrame([(d, 1.0) for d in YEAR] + [(YEAR[25], 1.0), (None, 2.0)], "day date, value double")
    marked = covered_flag(facts, "day", events, YEAR[363]).collect()
    assert len(marked) == len(YEAR) + 2
    inside = {d for a, b in rows for d in YEAR if a <= d <= (b or YEAR[363])}
    assert all(r.covered == (r.day in inside) for r in marked)


def test_window_returns_look_up_first_and_last_close(spark):
    day = lambda k: dt.date(2020, 1, 1) + dt.timedelta(days=k)
    closes = {"A": {0: 0.0, 1: 10.0, 5: 20.0, 40: 5.0}, "B": {5: 1.0}}
    spans = {1: (-9, -1), 2: (-9, 0), 3: (0, 4), 4: (2, 4), 5: (1, 39), 6: (5, None), 7: (41, 50), 8: (5, 1), 9: (40, 99)}
    rows = [(s, day(k), c) for s, own in closes.items() for k, c in own.items()]
    events = [(e, day(a), None if b is None else day(b)) for e, (a, b) in spans.items()]
    found = panels.window_returns(spark.createDataFrame(rows, "symbol string, price_date date, close double"),
                                  spark.createDataFrame(events, "event_id long, event_start date, event_end date"), day(45))
    want = []
    for e, (a, b) in spans.items():
        for s, own in closes.items():
            inside = [k for k in own if a <= k <= (45 if b is None else b)]
            if inside:
                start, end = own[inside[0]], own[inside[-1]]
                want.append((e, s, day(inside[0]), start, day(inside[-1]), end, len(inside), (end / start - 1) * 100 if start else None))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    # Closes are not copied for each event and shuffled again.
    assert "event_id" not in "".join(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in line or "Aggregate" in line)

"""Influences, similar instruments, unusual events, calm mixes and value histories on small rows with known answers."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from goldlake.plans import history
from goldlake.plans.panels import real_rate_regimes

from frames import days

DAY = dt.date(2020, 1, 1)


def test_values_come_back_as_known_at_any_time(spark):
    at = [dt.datetime(2020, 1, 1, h) for h in range(8)]
    landings = [(1.0, 1), (1.0, 2), (None, 3), (2.0, 4), (1.5, 4), (2.0, 4), (1.0, 5), (1.0, 6)]
    rows = [("quote", "A", DAY, v, at[h]) for v, h in landings] + [("macro", "A", DAY, None, at[1])]
    table = spark.createDataFrame(rows, "source string, name string, value_date date, value double, landed_at timestamp_ntz")
    spans = history.value_spans(table)
    assert sorted(tuple(r)[3:] for r in spans.collect()) == sorted([(1.0, at[1], at[4]), (2.0, at[4], at[5]), (1.0, at[5], None)], key=str)
    known = [[r.value for r in history.values_known_at(spans, t).collect()] for t in at]
    assert known == [[], [1.0], [1.0], [1.0], [2.0], [1.0], [1.0], [1.0]]


def test_regimes_are_split_per_area(spark):
    panel = spark.createDataFrame([("US", DAY, 1.99996, 2.0, None), ("EU", DAY, 1.0, 3.0, 1.0), ("EU", days(DAY, 2)[1], 1.0, 4.0, None), ("EU", days(DAY, 3)[2], 1.0, 9.0, None)],
                                  "area string, date date, fed_rate double, inflation_yoy double, real_rate_calc double")
    gold = spark.createDataFrame([(DAY, 10.0), (days(DAY, 2)[1], 10.01)], "price_date date, gold_price double")
    found = {r.area: tuple(r)[1:] for r in real_rate_regimes(panel, gold).collect()}
    assert found == {"US": ("Fed >= 2.0000%", 1, 10.0, 10.0, 10.0, 2.0, None), "EU": ("Fed < 2.0000%", 2, 10.01, 10.0, 10.01, 3.5, 1.0)}

"""The stored warehouse: events, repairs, extracts and reports called from SQL. All events and prices are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldlake.operators.ordering import number_rows
from goldlake.plans import chat, events, extracts, panels, repair, views
from goldlake.plans import warehouse as W
from goldlake.plans.market_frame import Staged
from goldlake.sources.committed import append_rows, complete_folders, read_appended, replace_table
from goldlake.sources.landed import EVENT_ENTRIES_SCHEMA

from oracle import rows_of

DAY = dt.date(2001, 5, 1)


def _entry(event_id, minute, name="Strike", end=None, kind=None):
    return event_id, DAY, end, kind, name, None, "positive", dt.datetime(2020, 1, 1, 0, minute)


def _load(spark, warehouse, rows):
    events.load_market_events(spark, warehouse, spark.createDataFrame(rows, EVENT_ENTRIES_SCHEMA))
    return {r.event_id: (r.event_name, r.entry_ids) for r in events.events_with_entries(spark, warehouse).collect()}


def test_events_are_stored_once_and_every_entry_is_linked(spark, tmp_path):
    first = [_entry(9, 1), _entry(4, 1), _entry(2, 3), _entry(5, 0, "strike"), _entry(6, 0, "Strike "), _entry(7, 0, end=DAY), _entry(8, 0, kind="fed")]
    want = {4: ("Strike", [2, 4, 9]), 5: ("strike", [5]), 6: ("Strike ", [6]), 7: ("Strike", [7]), 8: ("Strike", [8])}
    assert _load(spark, str(tmp_path), first) == want
    assert _load(spark, str(tmp_path), first[::-1]) == want
    assert _load(spark, str(tmp_path), [*first, _entry(1, 9)]) == want | {4: ("Strike", [1, 2, 4, 9])}


def test_a_load_stopped_before_its_links_is_completed(spark, tmp_path):
    rows = [_entry(1, 0), _entry(2, 1), _entry(3, 2, "Other")]
    described = spark.createDataFrame(rows, EVENT_ENTRIES_SCHEMA).filter("event_id <> 2")
    W.append_stored(W.conform(described, "market_events"), str(tmp_path), "market_events")
    assert _load(spark, str(tmp_path), rows) == {1: ("Strike", [1, 2]), 3: ("Other", [3])}


def test_a_whole_write_takes_the_place_of_earlier_rows_and_later_ones_add_to_it(spark, tmp_path):
    table, schema = str(tmp_path / "t"), spark.range(1).schema
    append_rows(spark.range(5), table)
    replace_table(spark.range(2), table)
    append_rows(spark.range(7, 8), table)
    assert sorted(r.id for r in read_appended(spark, table, schema).collect()) == [0, 1, 7]


def test_a_repair_changes_what_differs_and_only_once(spark, sf_small, tmp_path):
    warehouse = str(tmp_path)
    W.warehouse_refresh(spark, sf_small, warehouse)
    whole = {t: rows_of(W.read_stored(spark, warehouse, t).toPandas()) for t in W.FACT_DATES}
    prices = W.read_stored(spark, warehouse, "daily_prices")
    assets = {r.symbol: r.asset_id for r in W.read_stored(spark, warehouse, "assets").collect()}
    gold = prices.filter(F.col("asset_id") == assets["GC=F"])
    lost, revised = [r.price_date for r in gold.orderBy("price_date").limit(2).collect()]
    mine = F.col("asset_id") == assets["GC=F"]
    damaged = prices.filter(~(mine & (F.col("price_date") == F.lit(lost)))).withColumn(
        "close_price", F.when(mine & (F.col("price_date") == F.lit(revised)), None).otherwise(F.col("close_price")))
    extra = gold.limit(1).withColumn("price_date", F.lit(dt.date(1990, 1, 1)))
    replace_table(damaged.unionByName(extra), f"{warehouse}/daily_prices")
    untouched = complete_folders(spark, f"{warehouse}/etf_flows")

    changes = {tuple(r) for r in repair.repair_warehouse(spark, sf_small, warehouse).collect()}
    assert changes == {("daily_prices", lost, "GC=F", "insert"), ("daily_prices", revised, "GC=F", "update"),
                       ("daily_prices", dt.date(1990, 1, 1), "GC=F", "delete")}
    assert {t: rows_of(W.read_stored(spark, warehouse, t).toPandas()) for t in W.FACT_DATES} == whole
    assert complete_folders(spark, f"{warehouse}/etf_flows") == untouched
    assert repair.repair_warehouse(spark, sf_small, warehouse).count() == 0


def test_rows_are_numbered_in_sorted_order_over_many_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v")).repartition(13)
    found = number_rows(rows, ["k"])
    assert found.columns == ["k", "v", "position"] and found.filter("position <> k + 1").count() == 0
    assert number_rows(rows.limit(0), ["k"]).count() == 0


def test_extracts_are_sorted_and_read_stored_tables_only(spark, sf_small, tmp_path):
    listed = extracts.stored_view_extracts(spark, sf_small, str(tmp_path)).toPandas()
    assert set(listed.view_name) == {name for name, _, _ in extracts.EXTRACTS}
    stored = extracts.stored_views(spark, f"{tmp_path}/warehouse")
    for name, date, order in extracts.EXTRACTS:
        part = listed[listed.view_name == name].sort_values("position")
        assert list(part.position) == list(range(1, stored[name].count() + 1))
        assert not any("quote_bars" in f or "macro_obs" in f for f in stored[name].inputFiles())
        want = sorted((tuple((r[c] is not None, r[c].encode() if isinstance(r[c], str) else r[c]) for c in order), r[date]) for r in stored[name].collect())
        assert list(part.row_date) == [d for _, d in want]


def test_reports_called_from_sql_give_the_numbers_of_the_reports(spark, sf_small, tmp_path):
    got = {(r.call_no, r.row_key, r.measure): r.value for r in chat.report_calls_from_sql(spark, sf_small, str(tmp_path)).collect()}
    st = Staged(spark, sf_small)
    period = lambda a, b: views.period_return_from(st.gold, spark.createDataFrame([(a, b)], "period_start date, period_end date"))
    reports = {
        1: (period(dt.date(2001, 3, 10), dt.date(2002, 9, 20)), "period_start"), 2: (period(dt.date(2020, 1, 1), dt.date(2020, 12, 31)), "period_start"),
        3: (views.macro_regime_from(st), "regime"), 4: (views.margin_history_from(st, dt.date(2001, 6, 1), dt.date(2002, 6, 30)), "record_date"),
        5: (views.margin_history_from(st, dt.date(2020, 1, 1), dt.date(2023, 12, 31)), "record_date"),
    }
    want = {(n, r.row_key, r.measure): r.value for n, (df, key) in reports.items() for r in chat.measures_of(df, key).collect()}
    assert got.keys() == want.keys() and {n for n, _, _ in want} >= {1, 2, 3, 4}
    for place, value in want.items():
        assert got[place] == (value if value is None else pytest.approx(value, abs=1e-9)), place
    per_row = "SELECT c.y, r.gold_price_end FROM VALUES (2001), (2002) AS c(y), LATERAL sp_gold_return_period(make_date(c.y, 1, 1), make_date(c.y, 12, 31)) r"
    assert len(chat.run_read_only(spark, per_row).collect()) == 2


def _panel(spark, rows):
    return spark.createDataFrame([(s, DAY + dt.timedelta(days=k), c, m) for s, series in rows.items() for k, (c, m) in enumerate(series)],
                                 "symbol string, price_date date, close double, above_mean_20 int")


def test_backtest_of_hand_worked_series(spark):
    rows = {
        "UP": [(1.0, 1), (2.0, 1), (4.0, 0), (2.0, 1)],      # held 1->2->4, out for 4->2
        "FALL": [(10.0, 1), (5.0, 0), (1.0, 1), (2.0, 0)],   # halves at once, misses 5->1, doubles again
        "BAD": [(0.0, 1), (3.0, 0), (-1.0, 1), (6.0, 0)],    # rows without a price above 0 do not count
        "ONE": [(5.0, 1)],
    }
    got = {r.symbol: tuple(r)[1:] for r in panels.backtest_signal(_panel(spark, rows)).collect()}
    assert got.keys() == {"UP", "FALL", "BAD"}
    assert got["UP"] == pytest.approx((3, 2, 4.0, 2.0, 0.0))
    assert got["FALL"] == pytest.approx((3, 2, 1.0, 0.2, 0.5))
    assert got["BAD"] == pytest.approx((1, 0, 1.0, 2.0, 0.0))
    assert got["UP"][4] == 0.0

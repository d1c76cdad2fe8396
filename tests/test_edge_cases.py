"""Hand-worked cases for the rules the features, views and loads must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldlake.functions.columns import exact_rounded_mean, round_half_away
from goldlake.operators.intervals import interval_join
from goldlake.operators.timeseries import forward_fill, ordered
from goldlake.plans import digest as D
from goldlake.plans import views as V
from goldlake.plans.market_frame import Staged, daily_prices_from, derive_features, market_frame_from
from goldlake.plans.panels import keyed_features_from
from goldlake.plans.warehouse import first_listings, insert_unseen_assets, newer_than_mark, number_assets

from frames import days, frame

D0 = dt.date(2001, 1, 1)


def test_forward_fill_keeps_leading_nulls(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([None, 5.0, None, None, 6.0])], "i int, v double")
    out = df.select("i", forward_fill("v", ordered((), "i")).alias("f")).orderBy("i")
    assert [r.f for r in out.collect()] == [None, 5.0, 5.0, 5.0, 6.0]


def test_weekend_macro_date_is_its_own_spine_row(spark):
    quotes = spark.createDataFrame([("GC=F", dt.date(2000, 3, 31), 300.0)], "symbol string, price_date date, close double")
    macro = spark.createDataFrame([("FEDFUNDS", dt.date(2000, 4, 1), 5.0)], "series string, obs_date date, value double")
    fr = market_frame_from(quotes, macro)
    st = Staged.from_frame(fr)
    assert fr.count() == 2
    assert [r.indicator_date for r in st.macro_indicators.collect()] == [dt.date(2000, 4, 1)]


def test_brent_falls_back_to_wti(spark):
    fr = frame(spark, [{"date": D0, "brent_oil": None, "wti_oil": 30}, {"date": D0 + dt.timedelta(1), "brent_oil": 32,
                                                                          "wti_oil": 30},
                       {"date": D0 + dt.timedelta(2)}])
    quotes = daily_prices_from(fr)  # prices are untouched by the fallback
    assert quotes.count() == 0
    long_q = spark.createDataFrame([("CL=F", D0, 30.0), ("BZ=F", D0 + dt.timedelta(1), 32.0),
                                    ("CL=F", D0 + dt.timedelta(1), 30.0), ("GC=F", D0 + dt.timedelta(2), 1.0)],
                                   "symbol string, price_date date, close double")
    empty = spark.createDataFrame([], "series string, obs_date date, value double")
    got = {r.date: r.brent_oil for r in market_frame_from(long_q, empty).collect()}
    assert got == {D0: 30.0, D0 + dt.timedelta(1): 32.0, D0 + dt.timedelta(2): None}


def test_inflation_uses_cpi_252_rows_earlier(spark):
    rows = [{"date": d, "cpi_index": 100} for d in days(D0, 252)] + [{"date": D0 + dt.timedelta(252), "cpi_index": 103}]
    feats = derive_features(frame(spark, rows)).orderBy("date").collect()
    assert all(r.inflation_yoy is None for r in feats[:252])
    assert feats[252].inflation_yoy == pytest.approx(3.0)


def test_premium_needs_twenty_ratios_and_iau_is_placeholder(spark):
    rows = [{"date": d, "gold_price": 1000, "gld_price": 100, "iau_price": 10} for d in days(D0, 19)]
    rows.append({"date": D0 + dt.timedelta(19), "gold_price": 1000, "gld_price": 102, "iau_price": 10})
    st = Staged.from_frame(frame(spark, rows))
    feats = st.features.orderBy("date").collect()
    assert all(r.gld_gold_premium is None for r in feats[:19])
    assert round(feats[19].gld_gold_premium, 4) == 2.0
    flows = st.etf_flows.collect()
    assert all(r.gld_gold_premium == 0.0 for r in flows if r.symbol == "GLD" and r.flow_date < D0 + dt.timedelta(19))
    assert all(r.gld_gold_premium == 0.0 and r.etf_signal == 0 for r in flows if r.symbol == "IAU")


def test_fund_signal_needs_a_full_window(spark):
    rows = [{"date": d, "gld_price": None if i == 21 else i + 1} for i, d in enumerate(days(D0, 45))]
    feats = derive_features(frame(spark, rows)).orderBy("date").collect()
    on = [i + 1 for i, r in enumerate(feats) if r.etf_signal == 1]
    assert on == [20, 21, 42, 43, 44, 45]


def _mining_frame(spark, test_rows):
    base = [{"date": dt.date(2000, 6, 1), "wti_oil": 30, "copper_price": 1, "gold_price": 300}]
    return frame(spark, base + test_rows)


def test_mining_cost_margin_and_signal(spark):
    rows = [{"date": D0, "wti_oil": 60, "copper_price": 2, "gold_price": 1200},
            {"date": D0 + dt.timedelta(1), "wti_oil": -5, "copper_price": 1, "gold_price": 300},
            {"date": D0 + dt.timedelta(2), "wti_oil": None, "copper_price": 1, "gold_price": 300}]
    st = Staged.from_frame(_mining_frame(spark, rows))
    f = {r.date: r for r in st.features.collect()}
    assert f[D0].mining_cost_index == pytest.approx(2.0) and f[D0].gold_mining_margin == pytest.approx(2.0)
    assert f[D0].mining_bull_signal == 0
    neg = f[D0 + dt.timedelta(1)]
    assert neg.mining_cost_index == pytest.approx(0.42) and round(neg.gold_mining_margin, 4) == 2.3810
    assert neg.mining_bull_signal == 1
    assert f[D0 + dt.timedelta(2)].mining_cost_index is None and f[D0 + dt.timedelta(2)].mining_bull_signal == 0
    energy = {r.record_date: r for r in st.energy_mining.collect()}
    assert D0 + dt.timedelta(2) not in energy and energy[D0 + dt.timedelta(1)].wti_oil == -5.0


def test_no_base_year_gives_empty_energy_table(spark):
    rows = [{"date": D0, "wti_oil": 60, "copper_price": 2, "gold_price": 1200}]
    assert Staged.from_frame(frame(spark, rows)).energy_mining.count() == 0


def test_trailing_return_and_surge_flag(spark):
    closes = [100.0] * 21 + [104.0, 106.0]
    df = spark.createDataFrame([("X", d, c) for d, c in zip(days(D0, 23), closes)], "symbol string, price_date date, close double")
    out = keyed_features_from(df).orderBy("price_date").collect()
    assert all(r.ret_21 is None and r.surge_flag == 0 for r in out[:21])
    assert (out[21].ret_21, out[21].surge_flag) == (4.0, 0)
    assert (out[22].ret_21, out[22].surge_flag) == (6.0, 1)


def test_surge_flag_uses_the_unrounded_return(spark):
    closes = [10000.0] * 21 + [10500.001]
    df = spark.createDataFrame([("X", d, c) for d, c in zip(days(D0, 22), closes)], "symbol string, price_date date, close double")
    last = keyed_features_from(df).orderBy("price_date").collect()[-1]
    assert last.ret_21 == 5.0 and last.surge_flag == 1


def test_macro_predictors_lag_skips_gold_dates_without_macro(spark):
    rows = [{"date": d, "gold_price": 100.0 + i, "fed_rate": 1.0} for i, d in enumerate(days(D0, 23))]
    rows[5]["fed_rate"] = None
    fr = frame(spark, rows)
    st = Staged.from_frame(fr)
    mp = V.macro_predictors_from(st).orderBy("indicator_date").collect()
    assert len(mp) == 23  # the fed rate is carried forward, so every date keeps a macro row
    rows2 = [{"date": d, "gold_price": 100.0 + i} for i, d in enumerate(days(D0, 23))]
    for i in range(23):
        if i != 5:
            rows2[i]["fed_rate"] = 1.0
    rows2[0]["fed_rate"] = None
    mp2 = V.macro_predictors_from(Staged.from_frame(frame(spark, rows2))).orderBy("indicator_date").collect()
    assert mp2[0].indicator_date == D0 + dt.timedelta(1) and mp2[21].gold_return_1m is not None


def _gold(spark, pairs):
    return spark.createDataFrame(pairs, "price_date date, gold_price double")


def test_period_return_lookups_are_independent(spark):
    g = _gold(spark, [(dt.date(2020, 1, 3), 100.0), (dt.date(2020, 1, 6), 110.0), (dt.date(2020, 1, 7), 121.0)])
    periods = spark.createDataFrame([(dt.date(2020, 1, 3), dt.date(2020, 1, 7)), (dt.date(2020, 1, 4), dt.date(2020, 1, 5)),
                                     (dt.date(2020, 1, 8), dt.date(2020, 1, 9))], "period_start date, period_end date")
    got = {r.period_start: r for r in V.period_return_from(g, periods).collect()}
    a, b, c = got[dt.date(2020, 1, 3)], got[dt.date(2020, 1, 4)], got[dt.date(2020, 1, 8)]
    assert (a.gold_price_start, a.gold_price_end, a.absolute_return, a.return_pct) == (100.0, 121.0, 21.0, 21.0)
    assert (b.gold_price_start, b.gold_price_end, b.absolute_return, b.return_pct) == (110.0, 100.0, -10.0, -9.0909)
    assert (c.gold_price_start, c.gold_price_end, c.absolute_return, c.return_pct) == (None, 121.0, None, None)


def test_macro_regime_label_and_boundary(spark):
    rows = [{"date": D0, "gold_price": 10, "fed_rate": 1.99}, {"date": D0 + dt.timedelta(1), "gold_price": 20, "fed_rate": 2.0}]
    got = {r.regime: r.trading_days for r in V.macro_regime_from(Staged.from_frame(frame(spark, rows)), 2.0).collect()}
    assert got == {"Fed < 2.0000%": 1, "Fed >= 2.0000%": 1}


def test_margin_mean_restarts_at_range_start(spark):
    base = [{"date": dt.date(2000, 6, 1), "wti_oil": 30, "copper_price": 1, "gold_price": 300}]
    rows = base + [{"date": D0 + dt.timedelta(i), "wti_oil": 30, "copper_price": 1, "gold_price": 300 * m}
                   for i, m in enumerate([1, 2, 3, 4])]
    st = Staged.from_frame(frame(spark, rows))
    out = V.margin_history_from(st, D0 + dt.timedelta(2), D0 + dt.timedelta(3)).orderBy("record_date").collect()
    assert [r.margin_30d_avg for r in out] == [3.0, 3.5]


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id bigint, event_name string, event_type string, region string, "
                                       "impact_on_gold string, event_start date, event_end date")


def test_overlapping_events_repeat_dates_and_uncovered_dates_stay_once(spark):
    rows = [{"date": D0 + dt.timedelta(i), "gold_price": 100, "wti_oil": 30, "copper_price": 1} for i in range(4)]
    rows.append({"date": dt.date(2000, 6, 1), "wti_oil": 30, "copper_price": 1, "gold_price": 100})
    st = Staged.from_frame(frame(spark, rows))
    ev = _events(spark, [(1, "a", "crisis", None, None, D0, D0 + dt.timedelta(1)),
                         (2, "b", "crisis", None, None, D0 + dt.timedelta(1), D0 + dt.timedelta(2))])
    v2 = V.gold_during_events_from(st, ev, dt.date(2006, 6, 30)).filter(F.col("price_date") >= F.lit(D0))
    assert v2.count() == 4
    v5 = V.energy_mining_crisis_from(st, ev, dt.date(2006, 6, 30)).filter(F.col("record_date") >= F.lit(D0)).collect()
    assert len(v5) == 5 and [r.event_id for r in v5 if r.record_date == D0 + dt.timedelta(3)] == [None]


def test_binned_and_broadcast_interval_joins_agree(spark):
    facts = spark.createDataFrame([(d,) for d in days(dt.date(2000, 1, 1), 400, 3)], "d date")
    ev = _events(spark, [(i, f"e{i}", "crisis", None, None, dt.date(2000, 1, 1) + dt.timedelta(days=37 * i),
                          None if i == 5 else dt.date(2000, 1, 1) + dt.timedelta(days=37 * i + 20 + 11 * (i % 4)))
                         for i in range(12)] + [(99, "backwards", "fed", None, None, dt.date(2001, 5, 1), dt.date(2001, 4, 1))])
    as_of = dt.date(2001, 2, 1)
    small = interval_join(facts, "d", ev, as_of, "left", ["event_id"]).collect()
    salted = interval_join(facts, "d", ev, as_of, "left", ["event_id"], broadcast_limit=0).collect()
    brute = [(f, e.event_id) for (f,) in facts.collect() for e in ev.collect()
             if e.event_start <= f <= (e.event_end or as_of)]
    covered = {f for f, _ in brute}
    brute += [(f, None) for (f,) in facts.collect() if f not in covered]
    key = lambda r: (r[0], -1 if r[1] is None else r[1])
    assert sorted(map(tuple, small), key=key) == sorted(brute, key=key) == sorted(map(tuple, salted), key=key)


def test_active_events_include_future_ones(spark):
    today = dt.date(2003, 6, 30)
    ev = _events(spark, [(1, "ended", None, None, None, dt.date(2003, 1, 1), today - dt.timedelta(1)),
                         (2, "ends today", None, None, None, dt.date(2003, 1, 2), today),
                         (3, "open", None, None, None, dt.date(2003, 1, 3), None),
                         (4, "future", None, None, None, today + dt.timedelta(1), today + dt.timedelta(9))])
    got = [r.event_id for r in D.active_events_from(ev, today).orderBy("position").collect()]
    assert got == [4, 3, 2]


def _listing(spark, rows):
    return spark.createDataFrame(rows, "symbol string, name string, category string, data_source string, listed_at timestamp_ntz")


def test_insert_if_absent_never_renames_stored_assets(spark):
    t = dt.datetime(2000, 1, 1)
    existing = number_assets(first_listings(_listing(spark, [("GC=F", "Gold", "precious_metal", "a", t)])))
    batch = _listing(spark, [("GC=F\n", "Gold renamed", "precious_metal", "a", t + dt.timedelta(days=9)),
                             (" SI=F", "Silver", "precious_metal", "a", t + dt.timedelta(days=9))])
    new = insert_unseen_assets(existing, batch).collect()
    assert [(r.asset_id, r.symbol) for r in new] == [(2, "SI=F")]


def test_strict_mark_keeps_only_newer_rows(spark):
    stored_mark = dt.date(2000, 1, 2)
    batch = spark.createDataFrame([(dt.date(2000, 1, 2), "SI=F", 5.0), (dt.date(2000, 1, 3), "GC=F", 300.0),
                                   (dt.date(2000, 1, 3), "ZZZ", 1.0)], "price_date date, symbol string, close_price double")
    assets = spark.createDataFrame([("GC=F", 1), ("SI=F", 2)], "symbol string, asset_id int")
    kept = newer_than_mark(batch.join(assets, "symbol"), stored_mark, "price_date").collect()
    assert [(r.symbol, r.price_date) for r in kept] == [("GC=F", dt.date(2000, 1, 3))]


def _snapshot(spark, gold_rows):
    st = Staged.from_frame(frame(spark, [{"date": d, "gold_price": p} for d, p in gold_rows]))
    ev = _events(spark, [(1, "A&B <x>", "crisis", None, None, D0, None)])
    return D.kpi_snapshot_from(st, ev.select("event_id", "event_name", "event_start", "event_end"), D0)


def test_digest_shows_price_change_and_escapes_names(spark):
    msg = D.digest_text_from(_snapshot(spark, [(D0, 2000.0), (D0 + dt.timedelta(1), 2020.0)]), D0).first().message
    assert "Close 2,020.00 USD" in msg and "+1.00%" in msg and "A&amp;B &lt;x&gt;" in msg
    one = D.digest_text_from(_snapshot(spark, [(D0, 2000.0)]), D0).first().message
    assert "Close 2,000.00 USD, change since the close before N/A" in one and "Policy rate N/A" in one


def test_half_away_rounding_and_exact_means(spark):
    df = spark.createDataFrame([(0.5,), (-0.5,), (1.005,), (2.675,)], "x double")
    got = [r.r for r in df.select(round_half_away("x", 0).alias("r")).collect()]
    assert got[:2] == [1.0, -1.0]
    m = spark.createDataFrame([(1.0001,), (1.0002,)], "x double").agg(exact_rounded_mean("x", 4).alias("m")).first().m
    assert m == 1.0002


def test_recipients_are_distinct_cleaned_ids(spark, tmp_path):
    # Made-up chat ids for the test.
    rows = [("7", dt.datetime(2020, 1, 1), "start", "/start"), ("7 ", dt.datetime(2020, 1, 2), "question", "hi"),
            ("  ", dt.datetime(2020, 1, 3), "start", "/start"), ("9\n", dt.datetime(2020, 1, 4), "start", "/start")]
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("chat_id", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()), T.StructField("text", T.StringType())]))
    df.write.parquet(str(tmp_path / "chat_log.parquet"))
    assert sorted(r.chat_id for r in D.recipients(spark, str(tmp_path)).collect()) == ["7", "9"]


def test_means_of_very_large_closes_do_not_overflow(spark):
    rows = spark.createDataFrame([(9.0e9,)] * 300 + [(-1.5,)], "x double")
    assert rows.agg(exact_rounded_mean("x", 4, input_places=8).alias("m")).first().m == pytest.approx((9.0e9 * 300 - 1.5) / 301, abs=1e-3)
    assert rows.filter("x < 0").agg(exact_rounded_mean("x", 0).alias("m")).first().m == -2.0


def test_asset_ids_follow_listing_time_then_symbol(spark):
    at = dt.datetime(2001, 5, 1, 9)
    later = at + dt.timedelta(hours=2)
    listed = [("B", later), ("C", at), ("A", later), ("D", None), ("E", at + dt.timedelta(days=3))]
    first = first_listings(_listing(spark, [(s, s, "x", "a", t) for s, t in listed]))
    assert {r.symbol: r.asset_id for r in number_assets(first, 10).collect()} == {"D": 11, "C": 12, "A": 13, "B": 14, "E": 15}

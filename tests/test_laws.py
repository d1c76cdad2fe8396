"""Laws the jobs promise: keyed runs, repeats, order and partitioning, reloads and stream batching."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from goldlake.plans import warehouse as W
from goldlake.plans.panels import keyed_features_from
from goldlake.sources import landed
from goldlake.sources.scans import daily_quote_frame
from goldlake.streaming import loads as L
from goldlake.streaming.store import read_parts

from oracle import rows_of


def same(a, b) -> bool:
    return rows_of(a.toPandas()) == rows_of(b.toPandas())


def test_repeats_order_and_partitioning_do_not_change_the_scan(spark, sf_small):
    bars = landed.quote_bars(spark, sf_small)
    base = daily_quote_frame(bars)
    shuffled = daily_quote_frame(bars.unionByName(bars).repartition(5).orderBy(F.rand(7)))
    assert same(base, shuffled)


def test_keyed_run_equals_union_of_single_symbol_runs(spark, sf_small):
    closes = daily_quote_frame(landed.quote_bars(spark, sf_small)).filter(F.col("close").isNotNull())
    symbols = ["GC=F", "SI=F", "^VIX"]
    keyed = keyed_features_from(closes.filter(F.col("symbol").isin(symbols)))
    parts = None
    for s in symbols:
        one = keyed_features_from(closes.filter(F.col("symbol") == s))
        parts = one if parts is None else parts.unionByName(one)
    assert same(keyed, parts)


def test_refresh_twice_changes_no_count(spark, sf_small, tmp_path):
    wh = str(tmp_path / "wh")
    first = {r.table_name: r.row_count for r in W.warehouse_refresh(spark, sf_small, wh).collect()}
    second = {r.table_name: r.row_count for r in W.warehouse_refresh(spark, sf_small, wh).collect()}
    assert first == second and first["daily_prices"] > 0 and first["market_events"] == 0


def test_nightly_rerun_after_a_partial_load_completes_without_duplicates(spark, sf_small, tmp_path):
    base = str(tmp_path / "nightly")
    # A stopped run: only the asset dimension and daily prices were loaded.
    from goldlake.plans.market_frame import Staged
    st = Staged(spark, sf_small)
    W.load_assets(spark, f"{base}/warehouse", landed.asset_listing(spark, sf_small))
    assets = W.read_stored(spark, f"{base}/warehouse", "assets").select("symbol", "asset_id")
    W.append_newer(spark, f"{base}/warehouse", "daily_prices", st.daily_prices.join(assets, "symbol"))
    after_rerun = {r.table_name: r.row_count for r in W.nightly_refresh(spark, sf_small, base).collect()}
    clean = {r.table_name: r.row_count for r in W.nightly_refresh(spark, sf_small, str(tmp_path / "clean")).collect()}
    assert after_rerun == clean
    again = {r.table_name: r.row_count for r in W.nightly_refresh(spark, sf_small, base).collect()}
    assert again == clean


def test_asset_insert_equals_full_dimension_and_is_idempotent(spark, sf_small, tmp_path):
    out = str(tmp_path / "assets")
    inserted = W.asset_insert_if_absent(spark, sf_small, out_dir=out)
    assert same(inserted, W.asset_dimension(spark, sf_small))
    W.load_assets(spark, out, landed.asset_listing(spark, sf_small).filter(F.col("listed_at") >= F.lit(dt.datetime(2005, 1, 1))))
    assert W.read_stored(spark, out, "assets").count() == inserted.count()


def _landing_folder(sf_dir: str, out: str, parts: int) -> str:
    """The quote table split by run into `parts` files with increasing modification times."""
    table = pq.read_table(f"{sf_dir}/quote_bars.parquet")
    frame = table.select(["run_id", "landed_at"]).to_pandas()
    order = frame.groupby("run_id")["landed_at"].min().sort_values().index.tolist()
    folder = os.path.join(out, "quote_bars.parquet")
    os.makedirs(folder)
    step = max(1, len(order) // parts)
    now = time.time() - 10_000
    for i in range(0, len(order), step):
        chunk = table.filter(pc.is_in(table["run_id"], value_set=pa.array(order[i:i + step], pa.int64())))
        path = os.path.join(folder, f"part-{i:06d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (now + i, now + i))
    return out


def test_stream_batches_and_restarts_do_not_change_the_store(spark, sf_small, tmp_path):
    src = _landing_folder(sf_small, str(tmp_path / "landing"), parts=6)
    whole = L.stream_staged_prices(spark, sf_small, str(tmp_path / "one"))
    batched = L.stream_staged_prices(spark, src, str(tmp_path / "many"), max_files=2)
    assert same(whole, batched)
    again = L.stream_staged_prices(spark, src, str(tmp_path / "many"), max_files=2)
    assert same(batched, again)


def test_upsert_stream_equals_the_scan_for_any_batching(spark, sf_small, tmp_path):
    src = _landing_folder(sf_small, str(tmp_path / "landing"), parts=5)
    batched = L.stream_current_closes(spark, src, str(tmp_path / "up"), max_files=1)
    scan = daily_quote_frame(landed.quote_bars(spark, sf_small)).filter(F.col("close").isNotNull())
    assert same(batched.select("symbol", "price_date", "close"), scan)
    assert same(read_parts(spark, str(tmp_path / "up" / "current_closes"), L.CLOSE_SCHEMA), batched)


def test_a_batch_rewrites_only_the_years_it_touches(spark, tmp_path):
    schema = landed.QUOTE_BARS_SCHEMA
    folder = tmp_path / "landing" / "quote_bars.parquet"

    def land(*quotes):
        rows = [{"run_id": 1, "symbol": s, "bar_ts": dt.datetime(*day), "close": close, "landed_at": dt.datetime(2020, 3, at)} for s, day, close, at in quotes]
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).coalesce(1).write.mode("append").parquet(str(folder))
        return {tuple(r)[:3] for r in L.stream_current_closes(spark, str(tmp_path / "landing"), str(tmp_path / "out")).collect()}

    land(("A", (2019, 1, 2), 1.0, 1), ("A", (2020, 2, 3), 2.0, 1), ("B", (2020, 2, 3), 5.0, 3))
    # A late revision wins, an older landing and a missing close change nothing.
    now = land((" A", (2020, 2, 3), 3.0, 2), ("B", (2020, 2, 3), 6.0, 2), ("B", (2020, 2, 3), None, 9))
    assert now == {("A", dt.date(2019, 1, 2), 1.0), ("A", dt.date(2020, 2, 3), 3.0), ("B", dt.date(2020, 2, 3), 5.0)}
    written = {p.name for p in (tmp_path / "out" / "current_closes" / "batch_id=1").glob("*/part=*")}
    assert written == {"part=2020"}


def test_an_alert_is_withdrawn_from_the_stored_table(spark, tmp_path):
    schema = landed.QUOTE_BARS_SCHEMA

    def alerts(quotes, at):
        rows = [{"run_id": at, "symbol": "A", "bar_ts": dt.datetime(2020, 1, 1) + dt.timedelta(days=d), "close": c, "landed_at": dt.datetime(2020, 3, at)} for d, c in quotes]
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing" / "quote_bars.parquet"))
        L.stream_surge_alerts(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
        stored = read_parts(spark, str(tmp_path / "out" / "surge_days"), L.SURGE_DAY_SCHEMA)
        return [r.price_date.day for r in stored.filter("surge_flag = 1").collect()]

    assert alerts([(d, 100.0) for d in range(21)] + [(21, 106.0)], 1) == [22]
    assert alerts([(21, 104.0)], 2) == []


@pytest.mark.parametrize("stream", [L.stream_current_closes, L.stream_surge_alerts])
def test_merges_are_cut_finer_in_the_session_of_their_stream_only(spark, sf_small, tmp_path, monkeypatch, stream):
    key, merge, seen = "spark.sql.adaptive.advisoryPartitionSizeInBytes", L.merge_closes, []

    def watched(batch, *rest):
        merged = merge(batch, *rest)
        seen.append(batch.sparkSession.conf.get(key))
        return merged

    monkeypatch.setattr(L, "merge_closes", watched)
    before = spark.conf.get(key)
    stream(spark, sf_small, str(tmp_path / "out"))
    assert seen == [L.MERGE_BYTES] and spark.conf.get(key) == before != L.MERGE_BYTES


@pytest.mark.parametrize("stream", [L.stream_current_closes, L.stream_surge_alerts])
def test_landed_files_are_read_in_shares(spark, tmp_path, monkeypatch, stream):
    source, merge, seen = tmp_path / "landing", L.merge_closes, []
    days = spark.range(4000).select(
        F.lit(1).cast("long").alias("run_id"), F.lit("A").alias("symbol"),
        F.expr("timestamp_ntz'2010-01-01 00:00:00' + make_dt_interval(cast(id as int))").alias("bar_ts"),
        *[F.rand(i).alias(c) for i, c in enumerate(("open", "high", "low", "close"))], F.col("id").alias("volume"),
        F.expr("timestamp_ntz'2022-01-01 00:00:00'").alias("landed_at"))
    days.coalesce(1).write.parquet(str(source / "quote_bars.parquet"))
    size = sum(f.stat().st_size for f in (source / "quote_bars.parquet").glob("*.parquet"))

    def watched(batch, *rest):
        seen.append(batch.rdd.getNumPartitions())
        return merge(batch, *rest)

    monkeypatch.setattr(L, "merge_closes", watched)
    monkeypatch.setattr(L, "MERGE_BYTES", str(size // 20))
    stream(spark, str(source), str(tmp_path / "out"))
    assert len(seen) == 1 and seen[0] >= 20


def test_a_merge_session_keeps_the_settings_of_its_caller(spark):
    size, other = L.SHARE_SETTINGS[0], "fs.goldlake.example"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    spark.conf.set(other, "kept")
    try:
        own = L.merge_session(spark)
        assert (own.conf.get(size), own.conf.get(other)) == ("1m", "kept")
        assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    finally:
        spark.conf.set(size, before)
        spark.conf.unset(other)


def test_surge_alerts_do_not_depend_on_batching(spark, sf_small, tmp_path):
    src = _landing_folder(sf_small, str(tmp_path / "landing"), parts=4)
    batched = L.stream_surge_alerts(spark, src, str(tmp_path / "alerts"), max_files=1)
    closes = daily_quote_frame(landed.quote_bars(spark, sf_small)).filter(F.col("close").isNotNull())
    want = keyed_features_from(closes).filter("surge_flag = 1").select("symbol", "price_date", "close", "ret_21")
    assert same(batched, want)


def test_regional_panel_equals_union_of_single_area_runs(spark, sf_mid):
    from goldlake.plans.panels import regional_indicators_from
    from goldlake.sources.scans import macro_series_frame
    scan = macro_series_frame(landed.macro_obs(spark, sf_mid))
    areas = [r.area for r in scan.select("area").distinct().collect()]
    keyed = regional_indicators_from(scan)
    parts = None
    for a in areas:
        one = regional_indicators_from(scan.filter(F.col("area") == a))
        parts = one if parts is None else parts.unionByName(one)
    assert len(areas) >= 2 and same(keyed, parts)

"""Stored tables survive stopped and repeated writes, and every job writes all the tables it should."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from goldlake.plans import audits, market_frame
from goldlake.plans import warehouse as W
from goldlake.sources import landed
from goldlake.sources.committed import append_rows, complete_folders, read_appended, replace_table
from goldlake.streaming import loads as L

from oracle import rows_of


def test_a_stopped_write_is_not_seen_and_the_next_load_makes_up_for_it(spark, sf_small, tmp_path):
    broken, clean = str(tmp_path / "broken"), str(tmp_path / "clean")
    W.warehouse_refresh(spark, sf_small, clean)
    # The stop left only the newest half of the files' rows, without the mark of a complete write.
    rows = W.read_stored(spark, clean, "daily_prices")
    late = rows.filter(F.col("price_date") > F.lit(W.high_water_mark(rows, "price_date")) - F.expr("interval 200 days"))
    late.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{broken}/daily_prices/write=00000001-stopped")
    assert complete_folders(spark, f"{broken}/daily_prices") == []
    W.warehouse_refresh(spark, sf_small, broken)
    assert rows_of(W.read_stored(spark, broken, "daily_prices").toPandas()) == rows_of(rows.toPandas())


def test_appends_add_up_and_replacing_keeps_the_newest(spark, tmp_path):
    for n in (1, 2, 3):
        append_rows(spark.range(n), str(tmp_path / "sum"))
        last = replace_table(spark.range(n), str(tmp_path / "last"))
    assert read_appended(spark, str(tmp_path / "sum"), spark.range(1).schema).count() == 6
    assert last.count() == 3


def test_inserting_the_same_listings_twice_adds_no_asset(spark, sf_small, tmp_path):
    first = W.asset_insert_if_absent(spark, sf_small, out_dir=str(tmp_path)).count()
    assert W.asset_insert_if_absent(spark, sf_small, out_dir=str(tmp_path)).count() == first


@pytest.mark.parametrize("job", [market_frame.collect_market_frame, market_frame.derive_feature_frame, market_frame.wide_csv_scan])
def test_a_second_run_replaces_the_first(spark, sf_small, tmp_path, job):
    first = job(spark, sf_small, out_dir=str(tmp_path)).count()
    assert first > 0 and job(spark, sf_small, out_dir=str(tmp_path)).count() == first


def test_every_fact_table_is_conformed_and_appended(spark, sf_small, tmp_path):
    W.conform_fact_types(spark, sf_small, str(tmp_path / "typed"))
    W.incremental_append(spark, sf_small, out_dir=str(tmp_path / "grown"))
    counts = []
    for _ in range(2):
        found = {}
        for table in W.FACT_DATES:
            typed = read_appended(spark, str(tmp_path / "typed" / table), W.stored_schema(table))
            grown = complete_folders(spark, str(tmp_path / "grown" / table))
            found[table] = (typed.count(), spark.read.parquet(*grown).count())
        counts.append(found)
        W.incremental_append(spark, sf_small, out_dir=str(tmp_path / "grown"))
    assert counts[0] == counts[1]
    assert all(typed > 0 and grown > 0 for typed, grown in counts[0].values())


def test_loadable_rows_pass_the_quarantine_with_all_columns(spark, sf_small, tmp_path):
    audits.quote_quarantine(spark, sf_small, str(tmp_path))
    bars = landed.quote_bars(spark, sf_small)
    passed = read_appended(spark, str(tmp_path / "quote_passed"), bars.schema)
    assert passed.columns == bars.columns and passed.filter("volume IS NOT NULL AND open IS NOT NULL").count() > 0
    assert passed.exceptAll(bars).count() == 0


def test_runs_cut_across_files_store_the_same_prices(spark, sf_small, tmp_path):
    table = pq.read_table(f"{sf_small}/quote_bars.parquet").sort_by([("landed_at", "ascending"), ("run_id", "ascending"), ("bar_ts", "ascending")])
    folder = tmp_path / "landing" / "quote_bars.parquet"
    os.makedirs(folder)
    step, start = len(table) // 7 + 1, time.time() - 10_000
    for i in range(7):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (start + i, start + i))
    whole = L.stream_staged_prices(spark, sf_small, str(tmp_path / "whole"))
    cut = L.stream_staged_prices(spark, str(tmp_path / "landing"), str(tmp_path / "cut"), max_files=1)
    assert rows_of(whole.toPandas()) == rows_of(cut.toPandas())

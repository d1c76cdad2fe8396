"""Physical-plan checks: no Python UDFs, pushed filters, hash aggregation, keyed windows."""

from __future__ import annotations

import pytest

from goldlake.plans import analyses, audits, digest, market_frame, panels, views
from goldlake.sources import scans


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_QUERIES = [scans.daily_quote_scan, scans.macro_series_scan, market_frame.rolling_median_ratio,
                market_frame.point_in_time_macro, views.gold_dxy_fed, views.macro_predictors, views.period_return,
                views.margin_history, analyses.asset_correlation, analyses.returns_by_macro_bucket,
                panels.keyed_feature_panel, panels.asof_close_lookup, panels.event_window_returns,
                panels.regional_inflation_panel, audits.constraint_report, audits.run_landing_summary,
                digest.kpi_snapshot]


@pytest.mark.parametrize("fn", LAZY_QUERIES, ids=lambda f: f.__name__)
def test_no_python_udfs(spark, sf_small, fn):
    plan = plan_of(fn(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_quote_scan_pushes_date_bound_and_hash_aggregates(spark, sf_small):
    df = market_frame.market_frame(spark, sf_small)
    plan = plan_of(df)
    assert "GreaterThanOrEqual(bar_ts" in plan
    assert "In(series, [" in plan
    assert "SortAggregate" not in plan


def test_keyed_window_partitions_by_key(spark, sf_small):
    plan = plan_of(panels.keyed_feature_panel(spark, sf_small))
    assert "hashpartitioning(symbol" in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_unused_columns(spark, sf_small):
    df = scans.daily_quote_scan(spark, sf_small)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    assert "open" not in scan and "volume" not in scan


@pytest.mark.parametrize("fn", [views.gold_dxy_fed, views.asset_panel, views.macro_regime, analyses.asset_correlation,
                                audits.table_high_water_marks, digest.kpi_snapshot], ids=lambda f: f.__name__)
def test_views_resolve_the_landed_quotes_once(spark, sf_small, fn):
    plan = fn(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "bar_ts#" in line]
    assert len(scans) == 1

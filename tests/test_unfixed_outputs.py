"""Queries whose output is bounded rather than fixed: approximate statistics, the model, chat answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from goldlake.plans import chat, digest, models, panels, views, warehouse
from goldlake.sources.scans import daily_closes


def test_approx_return_quantiles_are_within_rank_bound(spark, sf_mid):
    got = panels.approx_return_quantiles(spark, sf_mid).toPandas()
    rets = panels.keyed_features_from(daily_closes(spark, sf_mid)).filter(F.col("ret_21").isNotNull()) \
        .select(F.year("price_date").alias("year"), "ret_21").toPandas()
    assert set(got.year) == set(rets.year)
    for (year, q), grp in got.groupby(["year", "q"]):
        vals = np.sort(rets.loc[rets.year == year, "ret_21"].to_numpy())
        n = len(vals)
        v = grp.value.iloc[0]
        lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
        assert hi >= lo, "value must be one of the year's values"
        slack = max(1.0, 0.01 * n)
        assert lo - slack <= q * n <= hi + slack


def test_approx_rolling_median_is_within_rank_bound(spark, sf_small):
    got = panels.approx_rolling_median(spark, sf_small).toPandas()
    closes = daily_closes(spark, sf_small).toPandas().sort_values(["symbol", "price_date"])
    checked = 0
    for sym, grp in closes.groupby("symbol"):
        vals = grp.close.to_numpy()
        mine = got[got.symbol == sym].sort_values("price_date")
        assert len(mine) == len(vals)
        for i, (n, med) in enumerate(zip(mine.n_values, mine.median_close)):
            window = np.sort(vals[max(0, i - 251): i + 1])
            assert n == len(window)
            if n < 20:
                assert med is None or (isinstance(med, float) and math.isnan(med))
                continue
            lo = min(max(math.floor((0.5 - 0.01) * n), 1), n)
            hi = min(max(math.ceil((0.5 + 0.01) * n) + 1, 1), n)
            assert window[lo - 1] <= med <= window[hi - 1]
            checked += 1
    assert checked > 0


def test_surge_classifier_scores_every_date_and_holds_out_the_latest(spark, sf_mid):
    scored = models.gold_surge_classifier(spark, sf_mid).toPandas()
    assert scored.probability.between(0, 1).all()
    train, test = scored[scored.split == "train"], scored[scored.split == "test"]
    assert train.indicator_date.max() < test.indicator_date.min()
    labelled = test.dropna(subset=["label"])
    accuracy = ((labelled.probability > 0.5).astype(int) == labelled.label).mean()
    majority = max(labelled.label.mean(), 1 - labelled.label.mean())
    assert accuracy >= majority - 0.05


@pytest.mark.parametrize("text,intent,param", [
    ("how many surge days in 2003", "surge_days", 2003),
    ("gold vs silver ratio in 2001?", "gold_silver_ratio", 2001),
    ("¿cómo fue el oro en 2002?", "gold_year", 2002),
    ("Wie stand Gold im Jahr 2004?", "gold_year", 2004),
    ("金价 2005 年表现如何", "gold_year", 2005),
    ("what did gold do during the last 3 crises", "crisis_gold", 3),
    ("is the curve inverted now", "curve_inverted", None),
    ("show me fund premium history & signal <short>", "fund_premium", None),
])
def test_questions_map_to_intents(spark, text, intent, param):
    df = spark.createDataFrame([(text,)], "q string")
    row = df.select(chat.match_intent(F.col("q")).alias("i")).withColumn(
        "p", chat.intent_param(F.col("i"), F.lit(text))).first()
    assert (row.i, row.p) == (intent, param)


def test_every_question_gets_an_answer(spark, sf_mid):
    answers = chat.nl_question_answer(spark, sf_mid)
    assert answers.filter(F.col("answer").isNull()).count() == 0
    answered = answers.filter(F.col("intent") == "gold_year").filter(F.col("param") <= 2007).limit(1).collect()
    assert answered and answered[0].answer.startswith("Gold in ")


def test_sql_over_views_is_read_only(spark, sf_small):
    assert chat.sql_over_views(spark, sf_small).count() > 0
    for bad in ("DROP VIEW v_gold_dxy_fed", "select 1; drop view assets", "INSERT INTO assets SELECT * FROM assets",
                "WITH x AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '/nowhere' USING parquet SELECT * FROM x",
                "RESET", "CLEAR CACHE", "USE default", "SHOW TABLES", "SET spark.sql.ansi.enabled=false",
                "select reflect('java.lang.System', 'currentTimeMillis')"):
        with pytest.raises(ValueError):
            chat.run_read_only(spark, bad)
    with pytest.raises(AnalysisException):
        chat.run_read_only(spark, f"select * from parquet.`{sf_small}/quote_bars.parquet`")
    assert chat.run_read_only(spark, "select ';' as mark;").first().mark == ";"
    cols = chat.sql_over_views(spark, sf_small, "select * from v_macro_predictors").columns
    assert "gold_up5pct_signal" in cols


def test_sql_reads_the_stored_warehouse_and_calls_reports(spark, sf_small, tmp_path):
    warehouse.nightly_refresh(spark, sf_small, str(tmp_path))
    stored = f"{tmp_path}/warehouse"
    asked = "select * from sp_gold_return_period(date'2001-01-01', date'2002-12-31')"
    report = chat.sql_over_views(spark, sf_small, asked, stored)
    assert not any("quote_bars" in f for f in report.inputFiles())
    gold = {r.price_date: r.gold_price for r in chat.run_read_only(spark, "select * from v_gold_dxy_fed").collect()}
    first = gold[min(d for d in gold if d.year >= 2001)]
    last = gold[max(d for d in gold if d.year <= 2002)]
    row = report.first()
    assert (row.gold_price_start, row.gold_price_end) == (first, last)
    assert row.return_pct == pytest.approx((last / first - 1) * 100, abs=1e-4)
    margins = chat.run_read_only(spark, "select * from sp_mining_margin_history(date'2001-01-01', date'2002-12-31')")
    assert {r.record_date.year for r in margins.collect()} <= {2001, 2002}
    sizes = "select (select count(*) from v_macro_predictors), (select count(*) from v_asset_correlation)"
    over_stored = chat.run_read_only(spark, sizes).first()
    assert chat.sql_over_views(spark, sf_small, sizes).first() == over_stored


def test_the_sql_given_with_an_answer_returns_it(spark, sf_small):
    answers = chat.nl_question_answer(spark, sf_small).filter("intent IS NOT NULL AND answer NOT LIKE 'No data%'").limit(3).collect()
    assert answers
    for row in answers:
        assert [r.answer for r in chat.run_read_only(spark, row.sql).collect()] == [row.answer]


def test_outbox_pairs_every_recipient_with_one_message(spark, sf_small):
    out = digest.morning_digest_outbox(spark, sf_small).toPandas()
    assert out.chat_id.is_unique and out.message.nunique() == 1
    assert len(out) == digest.recipients(spark, sf_small).count()

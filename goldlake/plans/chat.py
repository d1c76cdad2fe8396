"""SQL over the stored tables and views, and answers to chat questions.

``register_views`` publishes the stored tables (conformed types), the five
analytical views and the three reports, which take arguments, under names that
SQL can use; ``register_stored_views`` does so for a warehouse that the loads
keep.  ``sql_over_views`` runs caller-supplied read-only SQL against them, as
the chat front end does for generated questions.

``nl_question_answer`` answers the chat log's questions without a hosted
model: each question is matched to an intent by pattern (English, Spanish,
German and Chinese phrasings), its parameter (a year or a count) is
extracted, and the question gets the SQL that answers it.  Each intent's SQL
runs once, grouped by its parameter, so every question is answered by a join
rather than by a query per message.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldlake import config as C
from goldlake.functions.columns import clean_text
from goldlake.plans import views as V
from goldlake.plans.extracts import stored_views
from goldlake.plans.market_frame import Staged, output_base
from goldlake.plans.warehouse import asset_dimension_from, conform, nightly_refresh, read_stored
from goldlake.session import new_run_dir
from goldlake.sources import landed

#: The views' names in SQL.
VIEW_NAMES = {"gold_dxy_fed": "v_gold_dxy_fed", "gold_during_events": "v_gold_during_events",
              "macro_predictors": "v_macro_predictors", "asset_panel": "v_asset_correlation",
              "energy_mining_crisis": "v_energy_mining_crisis"}
TABLE_NAMES = ["assets", "daily_prices", "macro_indicators", "market_events", "etf_flows", "energy_mining"]


def register_views(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> list[str]:
    """Register the six stored tables and the five views as temporary views; returns their names."""
    as_of = V.resolve_as_of(spark, source_dir, as_of)
    # Every registered table and view reads one written copy of the market rows.
    st = Staged(spark, source_dir).materialize(new_run_dir(spark, "registered_views"))
    assets = asset_dimension_from(landed.asset_listing(spark, source_dir))
    ids = assets.select("symbol", "asset_id")
    tables = {
        "assets": assets,
        "daily_prices": conform(st.daily_prices.join(ids, "symbol"), "daily_prices"),
        "macro_indicators": conform(st.macro_indicators, "macro_indicators"),
        "market_events": conform(landed.event_entries(spark, source_dir), "market_events"),
        "etf_flows": conform(st.etf_flows.join(ids, "symbol"), "etf_flows"),
        "energy_mining": conform(st.energy_mining, "energy_mining"),
    }
    return publish(spark, tables, V.all_views(st, tables["market_events"], as_of))


def register_stored_views(spark: SparkSession, warehouse: str, as_of: dt.date | None = None) -> list[str]:
    """Register the tables stored in a warehouse folder and the views over them; returns their names.

    Nothing is derived again from landed rows.  Open events last until ``as_of``,
    by default the latest stored gold date.
    """
    return publish(spark, {t: read_stored(spark, warehouse, t) for t in TABLE_NAMES}, stored_views(spark, warehouse, as_of))


def publish(spark: SparkSession, tables: dict[str, DataFrame], views: dict[str, DataFrame]) -> list[str]:
    tables = tables | {VIEW_NAMES[name]: view for name, view in views.items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for report in REPORTS_SQL:
        spark.sql(report)
    return list(tables)


def _rounded(value: str, places: int) -> str:
    """Rounding of a double, ties away from zero."""
    return f"sign({value}) * floor(abs({value}) * 1e{places} + 0.5) / 1e{places} + 0.0D"


def _exact_mean(column: str, places: int) -> str:
    """Mean of four-place values, summed as whole numbers and rounded once, ties away from zero."""
    total = f"sum(CAST(round({column} * 10000) AS DECIMAL(28, 0)))"
    step = 10 ** (4 - places)
    return f"sign({total}) * ((2 * abs({total}) + {step} * count({column})) DIV ({2 * step} * count({column}))) / 1e{places}"


#: The three reports as table functions, for any query: ``SELECT * FROM sp_gold_return_period('2008-01-01', '2008-12-31')``.
REPORTS_SQL = [
    f"""
CREATE OR REPLACE TEMPORARY FUNCTION sp_gold_return_period(p_start DATE, p_end DATE)
RETURNS TABLE (period_start DATE, period_end DATE, gold_price_start DOUBLE, gold_price_end DOUBLE,
               absolute_return DOUBLE, return_pct DOUBLE)
RETURN SELECT p_start, p_end, opened, closed, {_rounded("(closed - opened)", 4)},
              {_rounded("((try_divide(closed, opened) - 1) * 100)", 4)}
FROM (SELECT min_by(gold_price, price_date) FILTER (WHERE opens) AS opened, max_by(gold_price, price_date) FILTER (WHERE closes) AS closed
      FROM (SELECT gold_price, price_date, price_date >= p_start AS opens, price_date <= p_end AS closes FROM v_gold_dxy_fed))
""",
    f"""
CREATE OR REPLACE TEMPORARY FUNCTION sp_macro_regime_analysis(threshold DOUBLE)
RETURNS TABLE (regime STRING, trading_days BIGINT, avg_gold_price DOUBLE, min_gold_price DOUBLE, max_gold_price DOUBLE,
               avg_inflation_yoy DOUBLE, avg_real_rate DOUBLE)
RETURN SELECT regime, count(*), {_exact_mean("gold_price", 2)}, {_rounded("min(gold_price)", 2)}, {_rounded("max(gold_price)", 2)},
              {_exact_mean("inflation_yoy", 4)}, {_exact_mean("real_rate_calc", 4)}
FROM (SELECT concat(if(fed_rate < threshold, 'Fed < ', 'Fed >= '), format_string('%.4f', threshold), '%') AS regime, *
      FROM v_macro_predictors WHERE fed_rate IS NOT NULL)
GROUP BY regime
""",
    f"""
CREATE OR REPLACE TEMPORARY FUNCTION sp_mining_margin_history(p_start DATE, p_end DATE)
RETURNS TABLE (record_date DATE, wti_oil DOUBLE, copper_price DOUBLE, mining_cost_index DOUBLE, gold_mining_margin DOUBLE,
               mining_bull_signal INT, gold_price DOUBLE, margin_30d_avg DOUBLE)
RETURN SELECT record_date, wti_oil, copper_price, mining_cost_index, gold_mining_margin, mining_bull_signal, gold_price,
              sign(total) * ((2 * abs(total) + n) DIV (2 * n)) / 1e4
FROM (SELECT e.*, g.gold_price, count(gold_mining_margin) OVER days AS n,
             sum(CAST(gold_mining_margin * 10000 AS DECIMAL(20, 0))) OVER days AS total
      FROM energy_mining e JOIN v_gold_dxy_fed g ON g.price_date = e.record_date
      WHERE e.record_date BETWEEN p_start AND p_end
      WINDOW days AS (ORDER BY record_date ROWS BETWEEN {C.MARGIN_MEAN_ROWS - 1} PRECEDING AND CURRENT ROW))
""",
]


#: Functions that run arbitrary Java code from within a query.
CODE_CALLS = re.compile(r"\b(try_reflect|reflect|java_method)`?\s*\(", re.IGNORECASE)

DEFAULT_SQL = """
SELECT year(price_date) AS year, count(*) AS gold_days, avg(gold_price) AS avg_gold_price,
       avg(real_rate_calc) AS avg_real_rate
FROM v_gold_dxy_fed
GROUP BY year(price_date)
"""


def run_read_only(spark: SparkSession, sql: str) -> DataFrame:
    """Run one query; anything that writes, calls Java code or reads files by path is refused.

    The parser is asked for a query and nothing else, so commands do not pass.
    """
    body = sql.strip().removesuffix(";")
    if CODE_CALLS.search(body):
        raise ValueError("functions that call Java code are not accepted")
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(body)
    except Exception as error:
        raise ValueError("only a single read-only query is accepted") from error
    by_path = spark.conf.get("spark.sql.runSQLOnFiles")
    spark.conf.set("spark.sql.runSQLOnFiles", "false")
    try:
        return spark.sql(body)
    finally:
        spark.conf.set("spark.sql.runSQLOnFiles", by_path)


def sql_over_views(spark: SparkSession, source_dir: str, sql: str = DEFAULT_SQL,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Run caller-supplied read-only SQL against the stored tables, the five views and the three reports.

    They are read from ``warehouse_dir`` if given, else built from the landed rows.
    """
    if warehouse_dir:
        register_stored_views(spark, warehouse_dir)
    else:
        register_views(spark, source_dir)
    return run_read_only(spark, sql)


#: (query, its key column) by call number.
REPORT_CALLS = {
    1: ("SELECT * FROM sp_gold_return_period('2001-03-10', '2002-09-20')", "period_start"),
    2: ("SELECT * FROM sp_gold_return_period('2020-01-01', '2020-12-31')", "period_start"),
    3: ("SELECT * FROM sp_macro_regime_analysis(2.0)", "regime"),
    4: ("SELECT * FROM sp_mining_margin_history('2001-06-01', '2002-06-30')", "record_date"),
    5: ("SELECT * FROM sp_mining_margin_history('2020-01-01', '2023-12-31')", "record_date"),
}


def measures_of(report: DataFrame, key: str) -> DataFrame:
    """One row per row and numeric column of a report; NULL values keep theirs."""
    numbers = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType)]
    rows = report.select(F.col(key).cast("string").alias("row_key"), *[F.col(c).cast("double").alias(c) for c in numbers])
    return rows.unpivot("row_key", numbers, "measure", "value")


def report_calls(spark: SparkSession, warehouse: str, calls: dict[int, tuple[str, str]] = REPORT_CALLS) -> DataFrame:
    """Run queries that call the reports on the stored warehouse and list all their numbers."""
    register_stored_views(spark, warehouse)
    out = None
    for number, (sql, key) in calls.items():
        part = measures_of(run_read_only(spark, sql), key).select(F.lit(number).alias("call_no"), "row_key", "measure", "value")
        out = part if out is None else out.unionByName(part)
    return out


def report_calls_from_sql(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the warehouse, then call the three reports on it from SQL."""
    base = output_base(spark, "report_calls_from_sql", out_dir)
    nightly_refresh(spark, source_dir, base)
    return report_calls(spark, f"{base}/warehouse")


# Question intents: name, pattern (matched case-insensitively on the whole text), parameter kind.
INTENTS: list[tuple[str, str, str]] = [
    ("fund_premium", r"premium", "none"),
    ("curve_inverted", r"curve|inverted|yield", "none"),
    ("negative_real_rate", r"real rate", "none"),
    ("crisis_gold", r"crises|crisis", "count"),
    ("surge_days", r"surge", "year"),
    ("gold_silver_ratio", r"silver", "year"),
    ("gold_vs_equity", r"equity|s&p|stocks", "year"),
    ("mining_margin", r"mining|margin", "year"),
    ("gold_year", r"gold|oro|金", "year"),
]

# SQL each intent runs once over the registered views, grouped by its parameter.
INTENT_SQL: dict[str, str] = {
    "fund_premium": """
        SELECT CAST(NULL AS INT) AS param,
               concat('Latest GLD premium to spot ', format_number(max_by(gld_gold_premium, flow_date), 2),
                      '% on ', cast(max(flow_date) AS STRING), '; signal ',
                      CASE max_by(etf_signal, flow_date) WHEN 1 THEN 'on' ELSE 'off' END, '; signal on ',
                      cast(sum(etf_signal) AS STRING), ' of ', cast(count(*) AS STRING), ' days') AS answer
        FROM etf_flows e JOIN assets a ON a.asset_id = e.asset_id WHERE a.symbol = 'GLD'""",
    "curve_inverted": """
        SELECT CAST(NULL AS INT) AS param,
               concat(CASE WHEN max_by(yield_curve_10y2y, indicator_date) < 0 THEN 'Yes' ELSE 'No' END,
                      ': the 10y-2y spread was ', format_number(max_by(yield_curve_10y2y, indicator_date), 2),
                      ' points on ', cast(max(indicator_date) AS STRING)) AS answer
        FROM macro_indicators WHERE yield_curve_10y2y IS NOT NULL""",
    "negative_real_rate": """
        SELECT CAST(NULL AS INT) AS param,
               CASE WHEN count(*) = 0 THEN 'There was no day with a negative real rate'
                    ELSE concat('Gold averaged $', format_number(avg(gold_price), 2), ' over ',
                                cast(count(*) AS STRING), ' days with a negative real rate') END AS answer
        FROM v_gold_dxy_fed WHERE real_rate_calc < 0""",
    "crisis_gold": """
        WITH per AS (
          SELECT event_id, event_name, min(event_start) AS event_start,
                 (max_by(gold_price, price_date) / min_by(gold_price, price_date) - 1) * 100 AS pct
          FROM v_gold_during_events WHERE event_type = 'crisis' GROUP BY event_id, event_name
        ), running AS (
          SELECT row_number() OVER (ORDER BY event_start DESC, event_id) AS param,
                 collect_list(concat(trim(event_name), ': ', format_number(pct, 2), '%')) OVER (
                   ORDER BY event_start DESC, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS items
          FROM per
        )
        SELECT CAST(param AS INT) AS param, concat_ws('; ', items) AS answer FROM running""",
    "surge_days": """
        SELECT year(indicator_date) AS param,
               concat(cast(sum(gold_up5pct_signal) AS STRING), ' surge days (21-row gain above 5%) in ',
                      cast(year(indicator_date) AS STRING)) AS answer
        FROM v_macro_predictors GROUP BY year(indicator_date)""",
    "gold_silver_ratio": """
        SELECT year(price_date) AS param,
               concat('Mean gold/silver ratio in ', cast(year(price_date) AS STRING), ': ',
                      format_number(avg(try_divide(gold_price, silver_price)), 2)) AS answer
        FROM v_asset_correlation GROUP BY year(price_date)""",
    "gold_vs_equity": """
        SELECT year(price_date) AS param,
               concat('In ', cast(year(price_date) AS STRING), ' gold returned ',
                      format_number((max_by(gold_price, price_date) / min_by(gold_price, price_date) - 1) * 100, 2),
                      '% and the equity index ',
                      format_number((max_by(sp500_price, CASE WHEN sp500_price IS NOT NULL THEN price_date END)
                        / min_by(sp500_price, CASE WHEN sp500_price IS NOT NULL THEN price_date END) - 1) * 100, 2),
                      '%') AS answer
        FROM v_asset_correlation GROUP BY year(price_date)""",
    "mining_margin": """
        WITH y AS (SELECT year(record_date) AS yr, avg(gold_mining_margin) AS m
                   FROM energy_mining GROUP BY year(record_date)),
        running AS (
          SELECT yr, collect_list(concat(cast(yr AS STRING), ' ', format_number(m, 2))) OVER (
                   ORDER BY yr DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS items
          FROM y
        )
        SELECT yr AS param, concat('Mean mining margin by year since ', cast(yr AS STRING), ': ',
                                   concat_ws(', ', reverse(items))) AS answer
        FROM running""",
    "gold_year": """
        SELECT year(price_date) AS param,
               concat('Gold in ', cast(year(price_date) AS STRING), ': from $',
                      format_number(min_by(gold_price, price_date), 2), ' to $',
                      format_number(max_by(gold_price, price_date), 2), ' (',
                      format_number((max_by(gold_price, price_date) / min_by(gold_price, price_date) - 1) * 100, 2),
                      '%)') AS answer
        FROM v_gold_dxy_fed GROUP BY year(price_date)""",
}

FALLBACK = ("I can answer questions about gold by year, crises, surge days, the gold/silver ratio, "
            "the equity index, mining margins, fund premiums, the yield curve and real rates.")


def match_intent(text: Column) -> Column:
    """The first intent whose pattern occurs anywhere in the text, else NULL."""
    expr = F.lit(None).cast("string")
    for name, pattern, _ in reversed(INTENTS):
        expr = F.when(text.rlike(f"(?i){pattern}"), F.lit(name)).otherwise(expr)
    return expr


def intent_param(intent: Column, text: Column) -> Column:
    year = F.regexp_extract(text, r"((?:19|20)[0-9]{2})", 1)
    count = F.regexp_extract(text, r"([0-9]+)\s*(?:crises|crisis)", 1)
    kinds = {name: kind for name, _, kind in INTENTS}
    expr = F.lit(None).cast("int")
    for name, kind in kinds.items():
        if kind == "year":
            expr = F.when(intent == name, F.when(year != "", year.cast("int"))).otherwise(expr)
        elif kind == "count":
            expr = F.when(intent == name, F.when(count != "", count.cast("int")).otherwise(F.lit(1))).otherwise(expr)
    return expr


def nl_question_answer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every chat question with the SQL generated for it and a one-line reply."""
    register_views(spark, source_dir)
    questions = landed.chat_log(spark, source_dir).filter(
        (F.col("kind") == F.lit("question")) & F.col("text").isNotNull()).select(
        clean_text("chat_id").alias("chat_id"), "received_at", F.col("text").alias("question"))
    q = questions.withColumn("intent", match_intent(F.col("question")))
    q = q.withColumn("param", intent_param(F.col("intent"), F.col("question")))
    answers = None
    for name, sql in INTENT_SQL.items():
        part = spark.sql(sql).select(F.lit(name).alias("intent"), F.col("param").cast("int").alias("param"), "answer")
        answers = part if answers is None else answers.unionByName(part)
    templates = F.create_map(*[x for name, sql in INTENT_SQL.items() for x in (F.lit(name), F.lit(" ".join(sql.split())))])
    a = F.broadcast(answers.withColumnRenamed("intent", "_a_intent").withColumnRenamed("param", "_a_param"))
    joined = q.join(a, (q["intent"] == a["_a_intent"]) & q["param"].eqNullSafe(a["_a_param"]), "left")
    return joined.select(
        "chat_id", "received_at", "question", "intent", "param",
        F.concat(F.lit("SELECT answer FROM ("), F.try_element_at(templates, F.col("intent")), F.lit(") WHERE param <=> "),
                 F.coalesce(F.col("param").cast("string"), F.lit("NULL"))).alias("sql"),
        F.coalesce(F.col("answer"), F.when(F.col("intent").isNotNull(), F.lit("No data for that period."))
                   .otherwise(F.lit(FALLBACK))).alias("answer"))

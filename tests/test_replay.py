"""The set-based replay equals replaying every ok run one at a time."""

from __future__ import annotations

import duckdb

from goldlake.plans.market_frame import MACRO_INDICATORS_TABLE_SQL
from goldlake.plans.replay import replay_nightly_loads
from goldlake.sources.committed import complete_folders

from oracle import rows_of


def literal_replay(source_dir: str):
    """Build the macro table from each ok run's snapshot in turn and append under the strict mark."""
    con = duckdb.connect()
    for t in ("quote_bars", "macro_obs", "collection_runs"):
        con.execute(f"create table landed_{t} as select * from read_parquet('{source_dir}/{t}.parquet')")
    runs = con.sql("select finished_at from landed_collection_runs where status = 'ok' and finished_at is not null "
                   "order by finished_at, run_id").fetchall()
    con.execute(f"create table stored as select * from ({MACRO_INDICATORS_TABLE_SQL.replace('from quote_bars', 'from landed_quote_bars').replace('from macro_obs', 'from landed_macro_obs')}) t where false")
    con.execute("alter table stored add column load_number integer")
    for number, (finished,) in enumerate(runs, 1):
        con.execute(f"create or replace view quote_bars as select * from landed_quote_bars where landed_at <= timestamp '{finished}'")
        con.execute(f"create or replace view macro_obs as select * from landed_macro_obs where landed_at <= timestamp '{finished}'")
        mark = con.sql("select max(indicator_date) from stored").fetchall()[0][0]
        cond = f"where indicator_date > date '{mark}'" if mark else ""
        con.execute(f"insert into stored select *, {number} from ({MACRO_INDICATORS_TABLE_SQL}) t {cond}")
    return con.sql("select * from stored").df()


def test_replay_equals_run_by_run_loads(spark, sf_small, tmp_path):
    returned = replay_nightly_loads(spark, sf_small, out_dir=str(tmp_path))
    stored = spark.read.parquet(*complete_folders(spark, f"{tmp_path}/replayed_macro_indicators"))
    assert returned.columns == stored.columns[:-1] and returned.count() == stored.count()
    got = rows_of(stored.toPandas())
    want = rows_of(literal_replay(sf_small))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert str(a[0])[:10] == str(b[0])[:10]
        for x, y in zip(a[1:], b[1:]):
            assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(y))

"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import decimal
import math

import duckdb
import numpy as np
import pandas as pd

LANDED = ["quote_bars", "macro_obs", "asset_listing", "event_entries", "collection_runs", "chat_log"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"create view {t} as select * from read_parquet('{source_dir}/{t}.parquet')")
    return con


def _is_null(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def _cell(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.generic):
        return v.item()
    return None if _is_null(v) else v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "year") and hasattr(b, "year"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df, sql: str, source_dir: str, rel: float = 1e-9, limit: int = 5) -> list[str]:
    got = spark_df.toPandas()
    want = duck(source_dir).sql(sql).df()
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    out = []
    for ra, rb in zip(rows_of(got), rows_of(want)):
        if not all(_same(x, y, rel) for x, y in zip(ra, rb)):
            out.append(f"{ra} != {rb}")
            if len(out) >= limit:
                break
    return out

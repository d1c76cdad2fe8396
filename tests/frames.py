"""Builders of small wide frames for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from goldlake.plans.market_frame import FRAME_SCHEMA


def frame(spark, rows: list[dict]):
    """A wide market frame from dicts of date and the columns given (others NULL)."""
    names = FRAME_SCHEMA.fieldNames()
    data = [tuple(float(r[c]) if c != "date" and r.get(c) is not None else r.get(c) for c in names) for r in rows]
    return spark.createDataFrame(data, FRAME_SCHEMA)


def days(start: dt.date, n: int, step: int = 1) -> list[dt.date]:
    return [start + dt.timedelta(days=i * step) for i in range(n)]

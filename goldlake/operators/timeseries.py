"""Row-counted window operators over one or many ordered series.

``keys`` selects the series: ``()`` is the single market of the warehouse and
keeps the whole (calendar-bounded, a few thousand rows) spine in one window
partition; passing keys such as ``("symbol",)`` runs the same operator for
every series in parallel, hash-partitioned by key.  Each series holds at most
one row per calendar date, so a window partition never grows with the number
of landings or instruments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from goldlake.functions.columns import flag, pct_change, round_half_away


def ordered(keys: Sequence[str], order: str | Column) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def whole(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(w: WindowSpec, rows: int) -> WindowSpec:
    """The current row and the ``rows - 1`` rows before it."""
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def forward_fill(c: str, w: WindowSpec) -> Column:
    """Last non-NULL value on or before the row; leading NULLs stay NULL."""
    return F.last(c, ignorenulls=True).over(running(w))


def lag_return(c: str, rows: int, w: WindowSpec) -> Column:
    """(c / c `rows` rows earlier - 1) * 100; NULL without such a row or on a zero divisor."""
    return pct_change(F.col(c), F.lag(c, rows).over(w))


def lead_return(c: str, rows: int, w: WindowSpec) -> Column:
    """(c `rows` rows later / c - 1) * 100; NULL without such a row or when c is zero."""
    return pct_change(F.lead(c, rows).over(w), F.col(c))


def rolling_median(c: str | Column, rows: int, min_values: int, w: WindowSpec) -> Column:
    """Exact median of the non-NULL values in the trailing frame, NULL below `min_values`.

    ``percentile`` interpolates, so an even count gives the mean of the two
    middle values.
    """
    frame = trailing(w, rows)
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c).over(frame) >= min_values, F.percentile(c, 0.5).over(frame))


def full_window_above_mean(c: str, rows: int, w: WindowSpec) -> Column:
    """1 when the current and `rows - 1` previous values all exist and the current exceeds their mean."""
    frame = trailing(w, rows)
    return flag((F.count(c).over(frame) == rows) & (F.col(c) > F.avg(c).over(frame)))


def trailing_mean(c: str, rows: int, w: WindowSpec, places: int | None = None) -> Column:
    """Mean of the current and up to `rows - 1` previous non-NULL values."""
    m = F.avg(c).over(trailing(w, rows))
    return round_half_away(m, places) if places is not None else m


def latest_rows(df: DataFrame, keys: Sequence[str], date: str, n: int) -> DataFrame:
    """The n newest rows of every key with rank 1 the newest (planned as a window group limit)."""
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc()) if keys else Window.orderBy(F.col(date).desc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def asof_lookup(probes: DataFrame, series: DataFrame, keys: Sequence[str], probe_date: str,
                date: str, value: str) -> DataFrame:
    """For each probe, the series row on or before and the row on or after its date.

    Probes and series rows are unioned and two running windows over the same
    partitioning carry the nearest row forward (ascending) and backward
    (descending), so there is no distance limit and no range join.  Probes
    must be unique on ``keys + probe_date``; returns them with
    ``back_date, back_value, fwd_date, fwd_value``.
    """
    vtype = series.schema[value].dataType
    dtype = series.schema[date].dataType
    s = series.select(
        *keys, F.col(date).alias("_d"), F.lit(0).alias("_probe"),
        F.struct(F.col(date).alias("d"), F.col(value).alias("v")).alias("_row"),
    )
    p = probes.select(
        *keys, F.col(probe_date).alias("_d"), F.lit(1).alias("_probe"),
        F.lit(None).cast(f"struct<d:{dtype.simpleString()},v:{vtype.simpleString()}>").alias("_row"),
    )
    u = s.unionByName(p)
    base = Window.partitionBy(*keys) if keys else Window.partitionBy()
    back_w = running(base.orderBy(F.col("_d").asc(), F.col("_probe").asc()))
    fwd_w = running(base.orderBy(F.col("_d").desc(), F.col("_probe").asc()))
    u = u.select(
        *keys, "_d", "_probe",
        F.last("_row", ignorenulls=True).over(back_w).alias("_back"),
        F.last("_row", ignorenulls=True).over(fwd_w).alias("_fwd"),
    ).filter(F.col("_probe") == 1)
    return u.select(
        *keys, F.col("_d").alias(probe_date),
        F.col("_back.d").alias("back_date"), F.col("_back.v").alias("back_value"),
        F.col("_fwd.d").alias("fwd_date"), F.col("_fwd.v").alias("fwd_value"),
    )

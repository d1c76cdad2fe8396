"""Scalar column expressions used throughout the library.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldlake.config import EDGE_WHITESPACE


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip spaces, tabs, CR and LF from both ends; inner characters and case are kept."""
    return F.btrim(col_(c), F.lit(EDGE_WHITESPACE))


def nan_to_null(c: str | Column) -> Column:
    """Provider gaps arrive as NaN; the library treats them as NULL."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def round_half_away(c: str | Column, places: int) -> Column:
    """Round a double to `places` decimals, ties away from zero.

    Written as sign * floor(|x| * 10^n + 0.5) / 10^n so that every engine doing
    IEEE arithmetic gets the same double; adding 0.0 turns -0.0 into 0.0.
    """
    c = col_(c)
    scale = float(10**places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(col_(a), col_(b))


def pct_change(new: str | Column, old: str | Column) -> Column:
    """(new / old - 1) * 100, NULL on a NULL side or a zero divisor."""
    return (safe_div(new, old) - F.lit(1.0)) * F.lit(100.0)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (also when it is NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation over complete pairs (aggregate expression).

    NULL with fewer than two complete pairs or a zero variance, instead of the
    error or NaN that a constant column gives.
    """
    x, y = col_(x), col_(y)
    both = x.isNotNull() & y.isNotNull()
    xp, yp = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xp), F.stddev_samp(yp)
    return F.when(
        (F.count(xp) >= 2) & (sx > 0) & (sy > 0),
        F.covar_samp(xp, yp) / (sx * sy),
    )


def band(value: str | Column, edges: tuple[float, ...]) -> Column:
    """Band index of a value: 0 below the first edge, i from edge i-1 (inclusive) up."""
    value = col_(value)
    expr = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        expr = F.when(value < F.lit(float(edges[i])), F.lit(i)).otherwise(expr)
    return F.when(value.isNotNull(), expr)


def exact_rounded_mean(c: str | Column, places: int = 4, over=None, input_places: int | None = None) -> Column:
    """Mean of a column rounded to `places` decimals, ties away from zero, independent of summation order.

    Values are first fixed to ``input_places`` decimals (``places`` by default)
    and summed as integers; the quotient is then rounded in integer units, so a
    mean that lands exactly on a tie (common for means of four-place values)
    is decided exactly rather than by floating-point summation order.  ``over``
    turns it into a window expression.  Sums are decimals, so only a single
    value of 2^63 units or more is out of range.
    """
    c = col_(c)
    in_places = places if input_places is None else input_places
    in_scale = float(10**in_places)
    step = 10 ** (in_places - places)
    units = (F.signum(c) * F.floor(F.abs(c) * F.lit(in_scale) + F.lit(0.5))).cast("decimal(28,0)")
    s, n = F.sum(units), F.count(units)
    if over is not None:
        s, n = s.over(over), n.over(over)
    size = F.call_function("div", F.lit(2) * F.abs(s) + F.lit(step) * n, F.lit(2 * step) * n)
    return F.when(n > 0, F.when(s < 0, -size).otherwise(size) / F.lit(float(10**places)))

"""Column expressions used across jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Times are computed from epoch numbers rather
than session-zone calendar functions, so results are UTC regardless of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.schema import TIMEFRAME_MS

MS_PER_DAY = 86_400_000
INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value if it is a finite number, else NULL (NULL, NaN and both infinities)."""
    c = col(c)
    # In Spark NaN sorts above +inf, so abs(NaN) < inf is false.
    return F.when(F.abs(c) < F.lit(INF), c)


def is_missing(c: str | Column) -> Column:
    """NULL or NaN; never NULL itself."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def is_infinite(c: str | Column) -> Column:
    return F.coalesce(F.abs(col(c)) == F.lit(INF), F.lit(False))


def timeframe_ms(tf: str | Column) -> Column:
    """Bar length in milliseconds for '1m', '5m', '15m' and '1h'; NULL otherwise."""
    tf = col(tf)
    expr = None
    for name, ms in TIMEFRAME_MS.items():
        expr = F.when(tf == name, F.lit(ms)) if expr is None else expr.when(tf == name, F.lit(ms))
    return expr.cast("long")


def ms_to_timestamp(ms: str | Column) -> Column:
    return F.timestamp_millis(col(ms))


def utc_date_of_ms(ms: str | Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_of_timestamp(ts: str | Column) -> Column:
    return utc_date_of_ms(F.unix_millis(col(ts)))


def floor_ms(ms: str | Column, step: str | Column | int) -> Column:
    """Round an epoch-millisecond value down to a multiple of step."""
    step = F.lit(step) if isinstance(step, int) else col(step)
    return (F.floor(col(ms) / step) * step).cast("long")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is missing (no ANSI error)."""
    return F.try_divide(col(num), col(den))


def safe_metric(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

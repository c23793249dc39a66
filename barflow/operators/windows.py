"""Row-offset window expressions with the missing-value rules the features need.

A rolling value needs a full window of present inputs (NULL otherwise), and
a window of equal values has exactly that value as its mean and deviation 0;
floating-point summation alone would give a tiny non-zero deviation and a
false spike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barflow.functions.columns import col


def trailing(window: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n-1 rows before it."""
    return window.rowsBetween(-(n - 1), 0)


def rolling_mean(value: str | Column, window: WindowSpec, n: int) -> Column:
    frame = trailing(window, n)
    v = col(value)
    full = F.count(v).over(frame) == F.lit(n)
    hi, lo = F.max(v).over(frame), F.min(v).over(frame)
    return F.when(full, F.when(hi == lo, hi).otherwise(F.avg(v).over(frame)))


def rolling_std(value: str | Column, window: WindowSpec, n: int) -> Column:
    """Sample standard deviation (divisor n-1) of a full window, 0 for equal values."""
    frame = trailing(window, n)
    v = col(value)
    full = F.count(v).over(frame) == F.lit(n)
    hi, lo = F.max(v).over(frame), F.min(v).over(frame)
    return F.when(full, F.when(hi == lo, F.lit(0.0)).otherwise(F.stddev_samp(v).over(frame)))


def long_rolling_stats(df: DataFrame, keys: Sequence[str], value: str, window: WindowSpec, n: int) -> DataFrame:
    """``_mean`` and ``_std`` of the last n values as above, in the same time per row however long the window is.

    Positions ``rn`` are cut into blocks of n rows. Every window is then the end
    of one block and the start of the next. Running aggregates give both parts,
    forwards and backwards through the blocks, and their counts, means and
    squared deviations are merged. ``keys`` are those that ``window`` is partitioned by.
    """
    v = F.col(value)

    def upto(direction: Column) -> Column:
        frame = Window.partitionBy(*keys, "_block").orderBy(direction).rowsBetween(Window.unboundedPreceding, 0)
        count = F.count(v).over(frame)
        parts = {"n": count, "mean": F.avg(v).over(frame), "squares": F.var_pop(v).over(frame) * count, "low": F.min(v).over(frame), "high": F.max(v).over(frame)}
        return F.struct(*[part.alias(name) for name, part in parts.items()])

    def moment(name: str) -> Column:
        return F.coalesce(F.col(f"_tail.{name}"), F.lit(0.0))

    blocks = df.withColumn("_block", F.floor(F.col("rn") / n)).withColumn("_head", upto(F.col("rn").asc())).withColumn("_ends", upto(F.col("rn").desc()))
    whole = F.col("rn") % n == n - 1
    split = blocks.withColumn("_tail", F.when(~whole, F.lag("_ends", n - 1).over(window)))
    apart = F.col("_head.mean") - moment("mean")
    squares = F.col("_head.squares") + moment("squares") + apart * apart * F.col("_head.n") * moment("n") / n
    low, high = F.least("_head.low", "_tail.low"), F.greatest("_head.high", "_tail.high")
    full = (F.col("_head.n") + moment("n") == n) & (F.col("rn") >= n - 1)
    mean = (F.col("_head.mean") * F.col("_head.n") + moment("mean") * moment("n")) / n
    return split.select(
        *df.columns,
        F.when(full, F.when(low == high, low).otherwise(mean)).alias("_mean"),
        F.when(full, F.when(low == high, F.lit(0.0)).otherwise(F.sqrt(squares / max(n - 1, 1)))).alias("_std"),
    )


def lag(value: str | Column, window: WindowSpec, k: int = 1) -> Column:
    return F.lag(col(value), k).over(window)


def lead(value: str | Column, window: WindowSpec, k: int = 1) -> Column:
    return F.lead(col(value), k).over(window)

"""The bar feature table: volume and price features, the future close and the label.

Per series in time order, offsets count rows, not time, and gaps are not
filled. Missing inputs (NULL, NaN, infinities) are NULL. The window
features run per (series, chunk) with copied context rows (see
``sequence``), and the EMA and forward-filled volume change come from the
exact chunked scan (see ``ema``), so no series is ever gathered into a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import finite, ratio
from barflow.operators.bars import timed_feed
from barflow.operators.ema import exact_ema
from barflow.operators.sequence import (
    CHUNK_ROWS,
    add_chunk,
    by_chunk,
    chunk_window,
    index_series,
    keep_home,
    with_context,
)
from barflow.operators.windows import lag, lead, rolling_mean, rolling_std
from barflow.schema import FEATURE_TABLE_COLUMNS, SERIES

SMA_WINDOW = 10
EMA_SPAN = 10
SPIKE_WINDOW = 20
SPIKE_STDS = 2.0
HORIZON = 5


def add_window_features(ctx: DataFrame, keys: list[str]) -> DataFrame:
    """All row-offset features except the EMA and the percent change."""
    w = chunk_window(keys)
    v = F.col("volume")
    first = ctx.select(
        "*",
        rolling_mean(v, w, SMA_WINDOW).alias("volume_sma_10"),
        rolling_mean(v, w, SPIKE_WINDOW).alias("volume_ma_spike"),
        rolling_std(v, w, SPIKE_WINDOW).alias("volume_std_spike"),
        (F.col("close") - lag("close", w)).alias("price_change"),
        lead("close", w, HORIZON).alias("future_close"),
    )
    second = first.select(
        "*",
        F.when(F.col("volume_sma_10") > 0, v / F.col("volume_sma_10")).otherwise(F.lit(0.0)).alias(
            "relative_volume_10"
        ),
    )
    spike_line = F.col("volume_ma_spike") + F.lit(SPIKE_STDS) * F.col("volume_std_spike")
    return second.select(
        "*",
        F.when(v > spike_line, 1).otherwise(0).alias("volume_spike"),
        (F.col("price_change") * v).alias("price_change_vol"),
        F.abs(F.col("close") - F.col("open")).alias("body_abs"),
        (F.abs(F.col("close") - F.col("open")) * v).alias("body_abs_vol"),
        lag("volume", w).alias("volume_lag_1"),
        lag("price_change", w).alias("price_change_lag_1"),
        lag("relative_volume_10", w).alias("relative_volume_10_lag_1"),
        F.when(F.col("future_close") > F.col("close"), 1).otherwise(0).alias("target"),
    )


def all_features(
    bars: DataFrame,
    keys: list[str] | None = None,
    chunk_rows: int = CHUNK_ROWS,
    first_by: str | None = None,
    initial: DataFrame | None = None,
    state: bool = False,
    average: bool = True,
) -> DataFrame:
    """Every bar with every feature column, before incomplete rows are dropped.

    ``bars`` have columns keys, open_time_ms, timestamp, open, high, low,
    close, volume with missing values already NULL. With ``first_by`` they
    may hold repeated deliveries, and the row with the smallest ``first_by``
    per bar is used (deduplicated in the same shuffle that numbers rows).

    ``initial`` and ``state`` continue a series from a stored EMA state (see
    ``ema.exact_ema``) when ``bars`` start mid-series. Without ``average`` the
    EMA is left out and everything stays in built-in expressions; the change
    of volume is then measured from the row before, which is the same on
    every row that has a full window of volumes.
    """
    keys = keys or SERIES
    indexed = index_series(bars, keys, first_by=first_by)
    chunk_rows = max(chunk_rows, SPIKE_WINDOW)
    ctx = by_chunk(with_context(indexed, before=SPIKE_WINDOW - 1, after=HORIZON, chunk_rows=chunk_rows), keys)
    home = keep_home(add_window_features(ctx, keys))
    if not average:
        return home.withColumn("volume_change", ratio("volume", "volume_lag_1") - F.lit(1.0))
    scanned = exact_ema(
        home,
        keys,
        "volume",
        EMA_SPAN,
        out="volume_ema_10",
        prev_present="_prev_volume",
        summary_source=add_chunk(indexed, chunk_rows),
        initial=initial,
        state=state,
    )
    return scanned.withColumn("volume_change", ratio("volume", "_prev_volume") - F.lit(1.0))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every listed column is present, and every double is finite."""
    cond = F.lit(True)
    for c in columns:
        present = finite(c).isNotNull() if df.schema[c].dataType.typeName() == "double" else F.col(c).isNotNull()
        cond = cond & present
    return df.where(cond)


def feature_table_from_bars(
    bars: DataFrame, chunk_rows: int = CHUNK_ROWS, first_by: str | None = None, average: bool = True
) -> DataFrame:
    """The feature table: complete rows only, in the published column order.

    Without ``average`` it has the same rows but no ``volume_ema_10``, for jobs that don't read it.
    """
    full = all_features(bars, SERIES, chunk_rows, first_by, average=average)
    columns = [c for c in FEATURE_TABLE_COLUMNS if average or c != "volume_ema_10"]
    return drop_incomplete(full.select(*columns), columns[len(SERIES) + 1 :])


def feature_table(feed: DataFrame, chunk_rows: int = CHUNK_ROWS, average: bool = True) -> DataFrame:
    """The feature table from raw feed messages (first arrival per bar wins)."""
    return feature_table_from_bars(timed_feed(feed), chunk_rows, "recv_seq", average)


def complete(df: DataFrame, columns: list[str]) -> Column:
    """True where every listed column is present, and every double is finite."""
    cond = F.lit(True)
    for c in columns:
        present = finite(c).isNotNull() if df.schema[c].dataType.typeName() == "double" else F.col(c).isNotNull()
        cond = cond & present
    return cond

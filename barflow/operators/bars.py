"""Bar construction: first-arrival deduplication, cleaning, ticks to bars, resampling.

Deduplication is an aggregate on the bar key with partial (map-side)
aggregation, so repeated deliveries collapse before the shuffle and no key
is ever gathered whole into one task beyond its own copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.columns import finite, floor_ms, ms_to_timestamp
from barflow.schema import BAR_KEY, BAR_VALUES, SERIES

FIXED_SIZE = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType)


def first_arrivals(feed: DataFrame, key: list[str] | None = None, order: str = "recv_seq") -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    Identical redeliveries share the same order value and are equal, so which
    copy wins does not matter. Later revisions are ignored even when they fix
    a missing value.
    """
    key = key or BAR_KEY
    rest = [c for c in feed.columns if c not in key]
    if all(isinstance(feed.schema[c].dataType, FIXED_SIZE) for c in rest):
        # Spark aggregates single values of fixed size by hash, but sorts all rows to aggregate structs.
        return feed.groupBy(*key).agg(*[F.min_by(c, order).alias(c) for c in rest])
    kept = F.min_by(F.struct(*rest), F.col(order)).alias("_first")
    return feed.groupBy(*key).agg(kept).select(*key, "_first.*")


def feed_bars(feed: DataFrame) -> DataFrame:
    """First-arrived feed bars with a UTC ``timestamp``; values as stored."""
    bars = first_arrivals(feed)
    return bars.select(
        *SERIES,
        "open_time_ms",
        ms_to_timestamp("open_time_ms").alias("timestamp"),
        *BAR_VALUES,
        "recv_seq",
        "received_at",
    )


def clean_values(bars: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN and both infinities into NULL in the given value columns."""
    columns = columns or BAR_VALUES
    return bars.select(*[finite(c).alias(c) if c in columns else F.col(c) for c in bars.columns])


def timed_feed(feed: DataFrame) -> DataFrame:
    """Feed messages (repeats included) with a UTC ``timestamp`` and missing values as NULL.

    For jobs that deduplicate inside their own per-series shuffle.
    """
    timed = feed.select(
        *SERIES, "open_time_ms", ms_to_timestamp("open_time_ms").alias("timestamp"), *BAR_VALUES, "recv_seq"
    )
    return clean_values(timed)


def clean_feed_bars(feed: DataFrame) -> DataFrame:
    """First-arrived bars with missing values as NULL: the input of every per-series feature."""
    return clean_values(feed_bars(feed))


def bars_from_ticks(ticks: DataFrame, bar_ms: int = 60_000) -> DataFrame:
    """OHLCV bars of ``bar_ms`` per (exchange, symbol) from individual trades.

    Repeated deliveries of a trade (same exchange and trade_id) count once.
    Trades with a missing or non-finite price, or a missing, non-finite or
    negative quantity, are ignored; zero quantity still counts as a trade.
    Open and close are the earliest and latest trade by (ts, trade_id).
    Empty buckets give no row.
    """
    trades = ticks.dropDuplicates(["exchange", "trade_id"])
    valid = trades.where(finite("price").isNotNull() & finite("qty").isNotNull() & (F.col("qty") >= 0))
    bucket_ms = floor_ms(F.unix_millis("ts"), bar_ms)
    order = F.struct(F.col("ts"), F.col("trade_id"))
    bars = valid.groupBy("exchange", "symbol", bucket_ms.alias("bucket_ms")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("price") * F.col("qty")).alias("_pv"),
    )
    return bars.select(
        "exchange",
        "symbol",
        ms_to_timestamp("bucket_ms").alias("timestamp"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trades",
        F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap"),
    )


def resample(bars_1m: DataFrame, target_ms: int, target_name: str) -> DataFrame:
    """Roll complete one-minute bars up to ``target_ms`` buckets, one row per non-empty bucket.

    ``bars_1m`` holds first-arrived, cleaned one-minute bars (exchange, symbol,
    open_time_ms and the five values); bars with any missing value are left out.
    """
    complete = bars_1m.dropna(subset=BAR_VALUES)
    order = F.col("open_time_ms")
    out = complete.groupBy("exchange", "symbol", floor_ms(order, target_ms).alias("bucket_ms")).agg(
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("bars"),
    )
    return out.select(
        "exchange",
        "symbol",
        F.lit(target_name).alias("timeframe"),
        ms_to_timestamp("bucket_ms").alias("timestamp"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "bars",
    )

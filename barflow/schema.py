"""Declared schemas, key lists and fixed names shared by every job.

Inputs are always read with these schemas, never inferred, so that a
drifting file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A bar series is identified by where it trades, what trades and the bar length.
SERIES = ["exchange", "symbol", "timeframe"]
# A bar is identified by its series and its open time in epoch milliseconds.
BAR_KEY = SERIES + ["open_time_ms"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUES = PRICE_COLUMNS + ["volume"]

# Bar lengths in milliseconds for the supported timeframes.
TIMEFRAME_MS = {"1m": 60_000, "5m": 300_000, "15m": 900_000, "1h": 3_600_000}

BAR_FEED = T.StructType(
    [
        T.StructField("recv_seq", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("open_time_ms", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

OHLCV_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("since_ms", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("error", T.StringType()),
    ]
)

TICKS = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("side", T.StringType()),
    ]
)

SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("open_time_ms", T.LongType()),
        T.StructField("prob_up", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("instrument_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("quote", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("delisted_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("tick_size", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "bar_feed": BAR_FEED,
    "ohlcv_pages": OHLCV_PAGES,
    "ticks": TICKS,
    "trade_archive": TICKS,
    "scores": SCORES,
    "instruments": INSTRUMENTS,
}

# The feature table's engineered columns, in table order.
ENGINEERED = [
    "volume_sma_10",
    "volume_ema_10",
    "volume_change",
    "relative_volume_10",
    "volume_ma_spike",
    "volume_std_spike",
    "volume_spike",
    "price_change",
    "price_change_vol",
    "body_abs",
    "body_abs_vol",
    "volume_lag_1",
    "price_change_lag_1",
    "relative_volume_10_lag_1",
]

# The 19 model inputs, in the order the model sees them: the raw bar values,
# then the engineered columns. Keys, time, future_close and target are never inputs.
MODEL_INPUTS = BAR_VALUES + ENGINEERED

FEATURE_TABLE_COLUMNS = SERIES + ["timestamp"] + MODEL_INPUTS + ["future_close", "target"]
FEATURE_KEY = SERIES + ["timestamp"]

SPLITS = ["train", "validation", "test"]

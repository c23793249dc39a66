"""Reference SQL fragments (DuckDB dialect) shared by the bar-based queries' checks.

Each query module builds its reference SQL from these common table
expressions, so every check states the bar rules in one place: the first
arrival per bar key, and missing values (NULL, NaN, infinities) as NULL.
"""

# First-arrived feed bars: the smallest recv_seq per (exchange, symbol, timeframe, open_time_ms).
FIRST_BARS_FROM_FEED_CTE = """
first_bars AS (
    SELECT * EXCLUDE (_k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY exchange, symbol, timeframe, open_time_ms ORDER BY recv_seq) AS _k
        FROM bar_feed)
    WHERE _k = 1
),"""

# Cleaned and numbered bars from a ``first_bars`` expression defined before it.
CLEAN_NUMBERED_BARS_CTE = """
clean_bars AS (
    SELECT exchange, symbol, timeframe, open_time_ms,
           make_timestamp(open_time_ms * 1000) AS "timestamp",
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM first_bars
),
numbered_bars AS (
    SELECT *, row_number() OVER (
        PARTITION BY exchange, symbol, timeframe ORDER BY open_time_ms) - 1 AS rn
    FROM clean_bars
)"""

FIRST_ARRIVAL_BARS_CTE = FIRST_BARS_FROM_FEED_CTE + CLEAN_NUMBERED_BARS_CTE

# The exact EMA of volume by recursion over each series (span given by {alpha}),
# with the last earlier present volume for the forward-filled percent change.
VOLUME_EMA_CTE = """
ema_scan AS (
    SELECT exchange, symbol, timeframe, rn,
           volume AS e,
           CASE WHEN volume IS NOT NULL THEN rn END AS lp,
           volume AS lv,
           CAST(NULL AS DOUBLE) AS prev_v
    FROM numbered_bars WHERE rn = 0
    UNION ALL
    SELECT b.exchange, b.symbol, b.timeframe, b.rn,
           CASE WHEN b.volume IS NULL THEN s.e
                WHEN s.e IS NULL THEN b.volume
                ELSE (pow(1 - {alpha}, b.rn - s.lp) * s.e + {alpha} * b.volume)
                     / (pow(1 - {alpha}, b.rn - s.lp) + {alpha}) END,
           CASE WHEN b.volume IS NOT NULL THEN b.rn ELSE s.lp END,
           CASE WHEN b.volume IS NOT NULL THEN b.volume ELSE s.lv END,
           s.lv
    FROM ema_scan s JOIN numbered_bars b
      ON b.exchange = s.exchange AND b.symbol = s.symbol AND b.timeframe = s.timeframe
     AND b.rn = s.rn + 1
)"""

# Every bar with all feature columns, before incomplete rows are dropped.
ALL_FEATURES_CTE = (
    VOLUME_EMA_CTE.replace("{alpha}", "(2.0 / 11.0)")
    + """,
with_ema AS (
    SELECT b.*, s.e AS volume_ema_10, s.prev_v
    FROM numbered_bars b JOIN ema_scan s USING (exchange, symbol, timeframe, rn)
),
windowed AS (
    SELECT *,
        CASE WHEN count(volume) OVER w10 = 10 THEN
            CASE WHEN max(volume) OVER w10 = min(volume) OVER w10 THEN max(volume) OVER w10
                 ELSE avg(volume) OVER w10 END END AS volume_sma_10,
        CASE WHEN count(volume) OVER w20 = 20 THEN
            CASE WHEN max(volume) OVER w20 = min(volume) OVER w20 THEN max(volume) OVER w20
                 ELSE avg(volume) OVER w20 END END AS volume_ma_spike,
        CASE WHEN count(volume) OVER w20 = 20 THEN
            CASE WHEN max(volume) OVER w20 = min(volume) OVER w20 THEN 0.0
                 ELSE stddev_samp(volume) OVER w20 END END AS volume_std_spike,
        close - lag(close) OVER w AS price_change,
        lead(close, 5) OVER w AS future_close,
        volume / nullif(prev_v, 0) - 1 AS volume_change
    FROM with_ema
    WINDOW w AS (PARTITION BY exchange, symbol, timeframe ORDER BY rn),
           w10 AS (PARTITION BY exchange, symbol, timeframe ORDER BY rn
                   ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w20 AS (PARTITION BY exchange, symbol, timeframe ORDER BY rn
                   ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
derived AS (
    SELECT *,
        CASE WHEN volume_sma_10 > 0 THEN volume / volume_sma_10 ELSE 0.0 END AS relative_volume_10,
        CAST(CASE WHEN volume > volume_ma_spike + 2 * volume_std_spike THEN 1 ELSE 0 END AS INTEGER)
            AS volume_spike,
        price_change * volume AS price_change_vol,
        abs(close - open) AS body_abs,
        abs(close - open) * volume AS body_abs_vol,
        CAST(CASE WHEN future_close > close THEN 1 ELSE 0 END AS INTEGER) AS target
    FROM windowed
),
all_features AS (
    SELECT *,
        lag(volume) OVER w AS volume_lag_1,
        lag(price_change) OVER w AS price_change_lag_1,
        lag(relative_volume_10) OVER w AS relative_volume_10_lag_1
    FROM derived
    WINDOW w AS (PARTITION BY exchange, symbol, timeframe ORDER BY rn)
)"""
)

_FEATURE_DOUBLES = [
    "open", "high", "low", "close", "volume", "volume_sma_10", "volume_ema_10", "volume_change",
    "relative_volume_10", "volume_ma_spike", "volume_std_spike", "price_change", "price_change_vol",
    "body_abs", "body_abs_vol", "volume_lag_1", "price_change_lag_1", "relative_volume_10_lag_1",
    "future_close",
]

# The complete feature rows: every double present and finite.
FEATURE_ROWS_CTE = (
    ALL_FEATURES_CTE
    + """,
feature_rows AS (
    SELECT exchange, symbol, timeframe, "timestamp", open_time_ms, rn,
        open, high, low, close, volume, volume_sma_10, volume_ema_10, volume_change,
        relative_volume_10, volume_ma_spike, volume_std_spike, volume_spike, price_change,
        price_change_vol, body_abs, body_abs_vol, volume_lag_1, price_change_lag_1,
        relative_volume_10_lag_1, future_close, target
    FROM all_features
    WHERE """
    + "\n      AND ".join(f"coalesce(isfinite({c}), false)" for c in _FEATURE_DOUBLES)
    + "\n)"
)


def with_ctes(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes)

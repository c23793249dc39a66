"""Feature table semantics on small series built in the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from barflow.functions.columns import finite
from barflow.operators.bars import first_arrivals
from barflow.operators.ema import exact_ema
from barflow.operators.features import all_features, feature_table_from_bars
from barflow.operators.sequence import add_chunk, index_series
from barflow.schema import FEATURE_TABLE_COLUMNS, SERIES

BASE_MS = 1_640_995_200_000  # 2022-01-01 00:00 UTC
BAR_SCHEMA = (
    "exchange string, symbol string, timeframe string, open_time_ms long, timestamp timestamp, "
    "open double, high double, low double, close double, volume double"
)


def bars_frame(spark, rows, symbol="AAA/BBB", exchange="ex", timeframe="1m"):
    data = [
        (exchange, symbol, timeframe, t, dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc), o, h, lo, c, v)
        for t, o, h, lo, c, v in rows
    ]
    return spark.createDataFrame(data, BAR_SCHEMA)


def golden_rows(shift_from=None):
    rows = []
    for i in range(30):
        close = 100.0 + i % 7
        open_ = close - 1 if i % 2 == 0 else close + 2
        high, low = max(open_, close) + 1, min(open_, close) - 1
        volume = 0.0 if i == 21 else 100.0 if i == 23 else 10.0
        t = BASE_MS + i * 60_000
        if shift_from is not None and i >= shift_from:
            t += 3_600_000
        rows.append((t, open_, high, low, close, volume))
    return rows


# Expected values at i = 19, 20, 21, 23, 24 for the thirty-bar case.
GOLDEN = {
    "open": [107, 105, 102, 104, 102],
    "close": [105, 106, 100, 102, 103],
    "volume": [10, 10, 0, 100, 10],
    "volume_sma_10": [10, 10, 9, 18, 18],
    "volume_ema_10": [10, 10, 8.181818, 25.146506, 22.392596],
    "volume_change": [0, 0, -1, 9, -0.9],
    "relative_volume_10": [1, 1, 0, 5.555556, 0.555556],
    "volume_ma_spike": [10, 10, 9.5, 14, 14],
    "volume_std_spike": [0, 0, 2.236068, 20.365089, 20.365089],
    "volume_spike": [0, 0, 0, 1, 0],
    "price_change": [1, 1, -6, 1, 1],
    "price_change_vol": [10, 10, 0, 100, 10],
    "body_abs": [2, 1, 2, 2, 1],
    "body_abs_vol": [20, 10, 0, 200, 10],
    "volume_lag_1": [10, 10, 10, 10, 100],
    "price_change_lag_1": [1, 1, 1, 1, 1],
    "relative_volume_10_lag_1": [1, 1, 1, 1.111111, 5.555556],
    "future_close": [103, 104, 105, 100, 101],
    "target": [0, 0, 1, 0, 0],
}


def assert_golden(rows):
    assert len(rows) == 5
    for col, expected in GOLDEN.items():
        got = [r[col] for r in rows]
        assert got == pytest.approx(expected, abs=1e-6), col


@pytest.mark.parametrize("chunk_rows", [20, 23, 200_000])
def test_thirty_bar_golden_case(spark, chunk_rows):
    table = feature_table_from_bars(bars_frame(spark, golden_rows()), chunk_rows=chunk_rows)
    assert table.columns == FEATURE_TABLE_COLUMNS
    assert_golden(table.orderBy("timestamp").collect())


def test_offsets_count_rows_not_time(spark):
    table = feature_table_from_bars(bars_frame(spark, golden_rows(shift_from=22)))
    assert_golden(table.orderBy("timestamp").collect())


def test_warm_up_and_tail_rows_are_dropped(spark):
    def flat(n):
        return [(BASE_MS + i * 60_000, 10.0, 11.0, 9.0, 10.0 + (i % 3), 5.0 + i) for i in range(n)]

    assert feature_table_from_bars(bars_frame(spark, flat(24))).count() == 0
    assert feature_table_from_bars(bars_frame(spark, flat(25))).count() == 1


def test_zero_volumes_give_zero_relative_volume(spark):
    rows = [(BASE_MS + i * 60_000, 1.0, 1.0, 1.0, 1.0, 0.0) for i in range(10)]
    out = all_features(bars_frame(spark, rows)).collect()
    assert [r["relative_volume_10"] for r in out] == [0.0] * 10


def test_equal_window_is_exact_and_never_spikes(spark):
    rows = [(BASE_MS + i * 60_000, 1.0, 1.0, 1.0, 1.0, 0.7) for i in range(20)]
    last = all_features(bars_frame(spark, rows)).orderBy("open_time_ms").collect()[-1]
    assert last["volume_ma_spike"] == 0.7
    assert last["volume_std_spike"] == 0.0
    assert last["volume_spike"] == 0


def test_constant_close_is_never_up(spark):
    rows = [(BASE_MS + i * 60_000, 5.0, 6.0, 4.0, 5.0, 1.0 + i) for i in range(30)]
    out = all_features(bars_frame(spark, rows)).collect()
    assert {r["target"] for r in out} == {0}


def test_missing_volume_holds_ema_and_forward_fills_change(spark):
    rows = [(BASE_MS + i * 60_000, 1.0, 1.0, 1.0, 1.0, v) for i, v in enumerate([10.0, None, 20.0])]
    out = all_features(bars_frame(spark, rows)).orderBy("open_time_ms").collect()
    assert [r["volume_ema_10"] for r in out] == pytest.approx([10.0, 10.0, 12.135922], abs=1e-6)
    assert [r["volume_change"] for r in out] == [None, None, 1.0]


def test_non_finite_values_become_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(finite("x")).collect()] == [1.0, None, None, None, None]


def test_first_arrival_wins(spark):
    # Made-up feed messages: the same bar twice, the later one revised.
    feed = spark.createDataFrame(
        [(2, "ex", "A/B", "1m", 0, 1.0, 1.0, 1.0, 2.0, 1.0), (1, "ex", "A/B", "1m", 0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "recv_seq long, exchange string, symbol string, timeframe string, open_time_ms long, "
        "open double, high double, low double, close double, volume double",
    )
    assert [r["close"] for r in first_arrivals(feed).collect()] == [1.0]


def _reference_ema(values, span):
    a = 2.0 / (span + 1.0)
    out, e, last = [], None, None
    for i, v in enumerate(values):
        if v is not None and math.isfinite(v):
            if e is None:
                e = v
            else:
                q = (1 - a) ** (i - last)
                e = (q * e + a * v) / (q + a)
            last = i
        out.append(e)
    return out


@pytest.mark.parametrize("chunk_rows", [3, 17, 1000])
def test_chunked_ema_equals_sequential_recurrence(spark, chunk_rows):
    rng = random.Random(7)
    series = {}
    for s in ["S1", "S2"]:
        vals = []
        for i in range(120):
            r = rng.random()
            vals.append(None if r < 0.15 else float("nan") if r < 0.2 else round(rng.uniform(0, 50), 3))
        vals[:6] = [None] * 6 if s == "S2" else vals[:6]
        series[s] = vals
    rows = [("ex", s, "1m", i * 60_000, v) for s, vals in series.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "exchange string, symbol string, timeframe string, open_time_ms long, v double")
    chunked = add_chunk(index_series(df, SERIES), chunk_rows)
    out = exact_ema(chunked, SERIES, "v", 10, out="ema").orderBy("symbol", "open_time_ms").collect()
    for s, vals in series.items():
        got = [r["ema"] for r in out if r["symbol"] == s]
        want = _reference_ema(vals, 10)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert (g is None and w is None) or g == pytest.approx(w, rel=1e-12)


def test_chunked_feature_table_equals_unchunked(spark):
    rng = random.Random(3)
    rows = []
    t = BASE_MS
    for i in range(400):
        t += 60_000 * (1 if rng.random() > 0.1 else rng.randint(2, 5))
        c = 100 + rng.uniform(-3, 3)
        v = None if rng.random() < 0.03 else float(rng.randint(0, 40))
        rows.append((t, c + 0.5, c + 1, c - 1, c, v))
    bars = bars_frame(spark, rows)
    whole = feature_table_from_bars(bars).orderBy("timestamp").collect()
    pieces = feature_table_from_bars(bars, chunk_rows=37).orderBy("timestamp").collect()
    assert len(whole) == len(pieces) > 0
    for a, b in zip(whole, pieces):
        for col in FEATURE_TABLE_COLUMNS:
            x, y = a[col], b[col]
            assert x == pytest.approx(y, rel=1e-12, abs=1e-12) if isinstance(x, float) else x == y, col


def test_series_do_not_affect_each_other(spark):
    one = bars_frame(spark, golden_rows(), symbol="AAA/BBB")
    other = bars_frame(spark, [(t, o * 3, h * 3, lo * 3, c * 3, v + 7) for t, o, h, lo, c, v in golden_rows()], symbol="CCC/DDD")
    table = feature_table_from_bars(one.unionByName(other))
    assert_golden(table.where(F.col("symbol") == "AAA/BBB").orderBy("timestamp").collect())


def test_ema_continues_from_stored_state(spark):
    from barflow.operators.ema import STATE_LAST, STATE_SINCE

    values = [5.0, None, 7.0, None, None, 3.0, 8.0, None, 2.0, 9.0, None, None, 4.0]
    rows = [("ex", "A/B", "1m", i * 60_000, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "exchange string, symbol string, timeframe string, open_time_ms long, v double")
    whole = exact_ema(add_chunk(index_series(df, SERIES)), SERIES, "v", 10, out="ema", state=True)
    whole_rows = whole.orderBy("open_time_ms").collect()
    cut = 7  # continue after the row before this position, with only its stored state
    anchor = whole_rows[cut - 1]
    initial = spark.createDataFrame(
        [("ex", "A/B", "1m", anchor["ema"], -1 - anchor[STATE_SINCE], anchor[STATE_LAST])],
        "exchange string, symbol string, timeframe string, _e_in double, _lp_in long, _lv_in double",
    )
    tail = df.where(F.col("open_time_ms") >= cut * 60_000)
    for chunk in (1000, 2):
        part = exact_ema(
            add_chunk(index_series(tail, SERIES), chunk), SERIES, "v", 10, out="ema", initial=initial
        ).orderBy("open_time_ms").collect()
        assert [r["ema"] for r in part] == pytest.approx([r["ema"] for r in whole_rows[cut:]], rel=1e-12)

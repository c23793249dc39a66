"""Page decoding, backfill rules, the paged download, writers and restartable streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barflow.functions.columns import MS_PER_DAY
from barflow.plans.features import build_feature_table
from barflow.schema import BAR_VALUES, OHLCV_PAGES, SERIES
from barflow.sources import paged, tables
from barflow.streaming import bars as stream_bars
from oracle import assert_frames_match, data_dir

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _pages(spark, rows):
    def as_float(elems):
        return None if elems is None else [[float(x) for x in e] for e in elems]

    data = [
        (pid, run, "ex", "A/B", "1m", since, no, T0 + dt.timedelta(seconds=pid), status, as_float(elems), None)
        for pid, run, since, no, status, elems in rows
    ]
    return spark.createDataFrame(data, OHLCV_PAGES)


def test_missing_input_fails(spark, scratch):
    with pytest.raises(tables.MissingInputError):
        tables.bar_feed(spark, scratch)


class _Exchange:
    """A made-up exchange answering page requests from 2,500 one-minute bars."""

    def __init__(self, fail_page_at=None):
        self.bars = [[float(i * 60_000), 1.0, 2.0, 0.5, 1.5, 10.0] for i in range(2500)]
        self.fail_page_at = fail_page_at

    def __call__(self, exchange, symbol, timeframe, since_ms, limit):
        if self.fail_page_at is not None and since_ms >= self.fail_page_at:
            raise ConnectionError("made-up network failure")
        start = next((i for i, b in enumerate(self.bars) if b[0] >= since_ms), len(self.bars))
        return self.bars[start : start + limit]


def _slices(spark):
    return spark.createDataFrame(
        [(1, "ex", "A/B", "1m", 0, 0, 10_000 * 60_000)],
        "instrument_id long, exchange string, symbol string, timeframe string, slice_no int, since_ms long, until_ms long",
    )


def test_paged_fetch_pages_until_empty(spark):
    out = paged.fetch_slices(_slices(spark), _Exchange()).groupBy("page_no").count().orderBy("page_no").collect()
    assert [(r["page_no"], r["count"]) for r in out] == [(0, 1000), (1, 1000), (2, 500)]


def test_paged_fetch_fails_the_job_after_retries(spark):
    failing = _Exchange(fail_page_at=1000 * 60_000)
    with pytest.raises(Exception, match="failed after"):
        paged.fetch_slices(_slices(spark), failing, retries=1).count()


def test_paged_fetch_stops_at_slice_end(spark):
    slices = _slices(spark).withColumn("until_ms", F.lit(1500 * 60_000).cast("long"))
    assert paged.fetch_slices(slices, _Exchange()).count() == 1500


def _split_feed_files(spark, base, folder, parts, in_order=True):
    feed = tables.bar_feed(spark, base)
    if in_order:
        lo, hi = feed.agg(F.min("recv_seq"), F.max("recv_seq")).first()
        part = F.least(F.floor((F.col("recv_seq") - lo) * parts / (hi - lo + 1)), F.lit(parts - 1))
    else:
        part = F.col("recv_seq") % parts
    feed = feed.withColumn("_part", part)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        feed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("in_order", [True, False])
def test_bar_stream_survives_restart_without_loss_or_duplicates(spark, scratch, in_order):
    base = data_dir("odd")
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    staged = _split_feed_files(spark, base, os.path.join(scratch, "staged"), 3, in_order)
    table, checkpoint = os.path.join(scratch, "bars"), os.path.join(scratch, "checkpoint")
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"feed-{i}.parquet"))
        # Each run is a fresh start from the same checkpoint: a stop and restart.
        stream_bars.run_bar_stream(spark, source, table, checkpoint, name=None, max_files=1)
    got = stream_bars.read_bar_table(spark, table)
    held = spark.read.parquet(table)
    expected = tables.bar_feed(spark, base)
    from barflow.operators.bars import first_arrivals

    want = first_arrivals(expected)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    if in_order:
        # Delivered in arrival order, every bar is written exactly once.
        assert held.count() == held.select("exchange", "symbol", "timeframe", "open_time_ms").distinct().count()


def test_a_batch_of_many_series_is_stored_in_few_folders(spark, scratch):
    # Made-up bars of 40 series on two neighbouring days.
    feed = spark.range(80).select(
        F.col("id").alias("recv_seq"),
        F.lit("ex").alias("exchange"),
        F.concat(F.lit("S"), F.col("id") % 40).alias("symbol"),
        F.lit("1m").alias("timeframe"),
        (F.floor(F.col("id") / 40) * MS_PER_DAY).alias("open_time_ms"),
        *[F.lit(1.0).alias(c) for c in BAR_VALUES],
        F.lit(T0).alias("received_at"),
    )
    stream_bars.FirstArrivalSink(scratch)(feed, 0)
    folders = {os.path.dirname(path) for path in spark.read.parquet(scratch).inputFiles()}
    assert len(folders) == 1
    assert stream_bars.read_bar_table(spark, scratch).count() == 80


def test_reads_nanosecond_series_files(spark, scratch):
    import pandas as pd

    from barflow.operators.bars import clean_values
    from barflow.operators.features import feature_table_from_bars

    times = pd.to_datetime([1_640_995_200_000 + i * 60_000 for i in range(30)], unit="ms")
    frame = pd.DataFrame(
        {"open": 1.0, "high": 2.0, "low": 0.5, "close": [100.0 + i % 7 for i in range(30)], "volume": 10.0 + 0.0},
        index=pd.Index(times, name="timestamp"),
    )
    path = os.path.join(scratch, "series.parquet")
    frame.to_parquet(path)
    bars = tables.read_series_file(spark, path, "ex", "A/B", "1m")
    first = bars.orderBy("open_time_ms").first()
    assert first["open_time_ms"] == 1_640_995_200_000
    assert first["timestamp"] == dt.datetime(2022, 1, 1)
    assert feature_table_from_bars(clean_values(bars)).count() == 30 - 24


def test_an_alert_that_is_withdrawn_and_returns_is_logged_once(spark, scratch):
    """Made-up bars: a late one with a huge volume hides the alert until later ones push it out of the window."""
    from barflow.schema import BAR_FEED
    from barflow.streaming.monitors import SpikeAlertSink
    from barflow.streaming.tables import read_batches

    def bars(minutes: list[int], volumes: list[float]):
        arrived = dt.datetime(2024, 1, 1)
        rows = [(i, "x", "A/B", "1m", 60_000 * m, 1.0, 1.0, 1.0, 1.0, v, arrived) for i, (m, v) in enumerate(zip(minutes, volumes))]
        return spark.createDataFrame(rows, BAR_FEED)

    sink, last = SpikeAlertSink(scratch), 1000
    batches = [
        (bars([*range(0, 900, 30), last], [10.0 + i % 2 for i in range(30)] + [30.0]), 1),
        (bars([901], [10_000.0]), 0),
        (bars(list(range(910, 935)), [10.0 + i % 2 for i in range(25)]), 1),
    ]
    for number, (batch, expected) in enumerate(batches):
        sink(batch, number)
        current = sink.current_decisions(spark).where(F.col("alert") & (F.col("open_time_ms") == 60_000 * last))
        assert current.count() == expected
    logged = read_batches(spark, sink.log, current.schema).where(F.col("open_time_ms") == 60_000 * last)
    assert logged.count() == 1


@pytest.mark.parametrize("in_order", [True, False])
def test_feature_stream_ends_with_the_batch_feature_table(spark, scratch, in_order):
    from barflow.streaming.monitors import FeatureTableSink
    from barflow.streaming.tables import run_available

    base = data_dir("odd")
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    staged = _split_feed_files(spark, base, os.path.join(scratch, "staged"), 3, in_order)
    root = os.path.join(scratch, "features")
    for i, path in enumerate(staged):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"feed-{i}.parquet"))
        stream = stream_bars.read_stream(spark, source, tables.TABLE_SCHEMAS["bar_feed"], None, max_files=1)
        run_available(stream, FeatureTableSink(root), os.path.join(scratch, "checkpoint"))
    got = FeatureTableSink(root).current(spark).toPandas()
    want = build_feature_table(spark, base).toPandas()
    assert_frames_match(got, want, [*SERIES, "timestamp"])


def test_score_monitor_interleaved_streams_end_with_batch_metrics(spark, scratch):
    from barflow.plans.evaluation import daily_metric_drift
    from barflow.streaming.monitors import ScoreMonitor
    from barflow.streaming.tables import run_available

    base = data_dir("odd")
    feed_parts = _split_feed_files(spark, base, os.path.join(scratch, "feed"), 2)
    scores = tables.scores(spark, base)
    score_parts = []
    for i in range(2):
        path = os.path.join(scratch, "scores", f"part{i}")
        scores.where(F.col("score_id") % 2 == i).coalesce(1).write.parquet(path)
        score_parts.append(path)
    monitor = ScoreMonitor(os.path.join(scratch, "monitor"))
    bar_in, score_in = os.path.join(scratch, "bars_in"), os.path.join(scratch, "scores_in")
    os.makedirs(bar_in)
    os.makedirs(score_in)

    def deliver(parts, target, i, prefix):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(target, f"{prefix}-{i}.parquet"))

    # Scores arrive before some of their bars and outcomes, and each run is a restart.
    for i in range(2):
        deliver(score_parts, score_in, i, "scores")
        run_available(
            stream_bars.read_stream(spark, score_in, tables.TABLE_SCHEMAS["scores"], None),
            monitor.score_sink,
            os.path.join(scratch, "ck-scores"),
        )
        deliver(feed_parts, bar_in, i, "feed")
        run_available(
            stream_bars.read_stream(spark, bar_in, tables.TABLE_SCHEMAS["bar_feed"], None),
            monitor.bar_sink,
            os.path.join(scratch, "ck-bars"),
        )
    got = monitor.current(spark).toPandas()
    want = daily_metric_drift(spark, base).toPandas()
    assert_frames_match(got, want, ["model_version", "day"])

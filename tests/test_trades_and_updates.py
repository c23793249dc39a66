"""Trade-based repair and checks, feature profile, update log, live predictions and walk-forward folds.

All bars and trades built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.operators.bars import first_arrivals
from barflow.plans import features, trades, training
from barflow.schema import BAR_FEED, FEATURE_KEY, FEATURE_TABLE_COLUMNS, MODEL_INPUTS, SERIES, TICKS
from barflow.sources import tables
from barflow.streaming import updates
from barflow.streaming.monitors import ScoreMonitor
from barflow.streaming.tables import latest_versions, not_rewritten
from oracle import assert_frames_match, assert_matches_sql, data_dir

DAY = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DAY_MS = int(DAY.timestamp() * 1000)


def _feed(spark, rows):
    """rows: (recv_seq, minute, close, volume)."""
    data = [(seq, "ex", "A/B", "1m", DAY_MS + m * 60_000, c, c, c, c, v, DAY) for seq, m, c, v in rows]
    return spark.createDataFrame(data, BAR_FEED)


def _trades(spark, rows):
    """rows: (trade_id, second, price, quantity)."""
    data = [(i, "ex", "A/B", DAY + dt.timedelta(seconds=s), p, q, "buy") for i, s, p, q in rows]
    return spark.createDataFrame(data, TICKS)


def test_minutes_that_disagree_with_their_trades(spark):
    feed = _feed(spark, [(1, 0, 5.0, 2.0), (2, 1, 5.0, 2.0), (3, 2, 5.0, 1.0), (4, 3, 5.0, 0.0), (5, 5, None, 1.0)])
    made = _trades(spark, [(1, 0, 5.0, 2.0), (1, 0, 5.0, 2.0), (2, 61, 5.0, 1.5), (3, 240, 7.0, 1.0), (4, 301, 5.0, 1.0)])
    found = {int(r.timestamp.timestamp() - DAY.timestamp()) // 60: (r.issue, r.changed) for r in trades.reconcile_trades_of(feed, made).collect()}
    assert found == {1: ("differs", ["volume"]), 2: ("no_trades", None), 4: ("no_bar", None), 5: ("differs", ["close", "high", "low", "open"])}


def test_trades_fill_gaps_and_replace_bad_bars_only(spark):
    feed = _feed(spark, [(1, 0, 5.0, 2.0), (2, 1, -1.0, 2.0), (3, 2, None, 2.0)])
    made = _trades(spark, [(1, 1, 9.0, 1.0), (2, 61, 6.0, 1.0), (3, 200, 8.0, 1.0)])
    rows = trades.repaired_bars_of(feed, made).orderBy("timestamp").collect()
    assert [(r.close, r.source) for r in rows] == [(5.0, "feed"), (6.0, "trades"), (8.0, "trades")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reconciliation_and_profile_match_their_sql(spark, scale):
    base = data_dir(scale)
    assert_matches_sql(trades.reconcile_trades_vs_feed(spark, base), base, trades.RECONCILE_TRADES_VS_FEED_SQL, trades.MINUTE)
    assert_matches_sql(features.profile_feature_table(spark, base), base, features.PROFILE_FEATURE_TABLE_SQL, ["position"])


def test_profile_of_an_empty_table_still_names_every_column(spark):
    empty = features.build_feature_table(spark, data_dir("sf0.001")).where("false")
    rows = features.profile_of_features(empty).collect()
    assert [r.column_name for r in rows] == FEATURE_TABLE_COLUMNS and {r.rows for r in rows} == {0}


def _late_and_revised(spark):
    """Forty bars in three batches: bar 20 comes late, bars 10 and 5 are revised, and an earlier message without volume replaces bar 39."""
    rows = [(100 + i, i, 100.0 + i % 5, 10.0 + i % 3) for i in range(40) if i != 20]
    return [_feed(spark, rows), _feed(spark, [(120, 20, 103.0, 50.0), (500, 10, 1.0, 1.0)]), _feed(spark, [(1, 39, 102.0, None), (600, 5, 2.0, 2.0)])]


def test_update_log_holds_changes_only(spark, scratch):
    batches = _late_and_revised(spark)
    sink = updates.UpdateLogSink(scratch)
    for i, batch in enumerate(batches):
        sink(batch, i)
        sink(batch, i)
    whole = features.feature_table(batches[0].unionByName(batches[1]).unionByName(batches[2]))
    assert_frames_match(sink.current(spark).drop("batch_id").toPandas(), whole.toPandas(), FEATURE_KEY)
    logged = {r._batch: r.n for r in sink.entries(spark).groupBy("_batch").agg(F.count("*").alias("n")).collect()}
    assert logged[2] == 1, "bar 39 is the later close of bar 34 and of no other row"
    again = updates.UpdateLogSink(scratch)
    again(_feed(spark, [(700, 30, 9.0, 9.0)]), 3)
    assert again.entries(spark).where("_batch = 3").count() == 0


def test_newest_bars_are_scored_and_agree_with_the_batch_job(spark, scratch):
    base = data_dir("sf0.001")
    feed = tables.bar_feed(spark, base).where(F.col("exchange") < "m")
    table = features.feature_table(feed)
    trained = training.train_direction_from_features(spark, table, f"{scratch}/model", depth=2)
    sink = updates.PredictionSink(f"{scratch}/bars", trained.model_dir)
    sink(feed, 0)
    live = sink.current(spark)
    stored = training.score_saved(spark, table, trained.model_dir)
    both = stored.join(live.withColumnRenamed("prob_up", "live"), FEATURE_KEY).where("abs(prob_up - live) < 1e-9")
    assert both.count() == stored.count() < live.count()


def _made_features(spark, rows):
    """Made-up feature rows of one series; the label is whether the price changed upwards."""
    made = spark.range(rows).select(
        *[F.lit("x").alias(c) for c in SERIES],
        F.timestamp_millis(F.lit(DAY_MS) + F.col("id") * 60_000).alias("timestamp"),
        *[(F.hash("id", F.lit(c)) % 100).cast("double").alias(c) for c in MODEL_INPUTS],
        F.lit(1.0).alias("future_close"),
    )
    return made.withColumn("target", (F.col("price_change") > 0).cast("int"))


def test_walk_forward_folds_partition_the_later_rows(spark):
    folds = training.walk_forward_of(_made_features(spark, 600), folds=2).orderBy("fold").collect()
    assert [(r.train_rows, r.validation_rows, r.test_rows) for r in folds] == [(170, 30, 200), (340, 60, 200)]
    assert folds[0].test_to < folds[1].test_from and all(r.accuracy > 0.9 for r in folds)


def test_first_arrivals_are_found_without_sorting(spark):
    rows = _feed(spark, [(2, 0, 1.0, 1.0), (1, 0, 2.0, None), (3, 1, 3.0, 3.0)])
    first = first_arrivals(rows)
    assert "SortAggregate" not in first._jdf.queryExecution().executedPlan().toString()
    assert {(r.recv_seq, r.close, r.volume) for r in first.collect()} == {(1, 2.0, None), (3, 3.0, 3.0)}


def test_current_rows_follow_from_where_batches_start(spark):
    rows = [("a", 1, 0), ("a", 2, 0), ("a", 3, 0), ("a", 2, 1), ("a", 3, 1), ("a", 3, 2), ("b", 1, 0)]
    held = spark.createDataFrame(rows, "symbol string, time int, _batch long").withColumns({"exchange": F.lit("x"), "timeframe": F.lit("1m")})
    expected = {("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("b", 1, 0)}
    for current in (not_rewritten(held, "time"), latest_versions(held, [*SERIES, "time"], "time")):
        assert {(r.symbol, r.time, r._batch) for r in current.collect()} == expected


def test_new_bars_are_not_computed_twice(spark, scratch, monkeypatch):
    feed = _feed(spark, [(i, i, 1.0, 1.0) for i in range(3)])

    def refused(*_, **__):
        raise AssertionError("a checkpoint computes its rows twice")

    monkeypatch.setattr(type(feed), "checkpoint", refused)
    monitor = ScoreMonitor(scratch)
    monitor.bar_sink(feed, 0)
    assert monitor.bars.held(spark).count() == 3

"""Streaming monitors: volume-spike alerts, a continuously maintained feature
table, and running evaluation of stored model scores.

Each monitor keeps the first-arrived bar table up to date (see
``streaming.bars``) and, per micro-batch, recomputes only what the batch
can change: row windows look back and the label looks five rows ahead, so a
bar that arrives at time t changes results from a few rows before t onward.
Re-assessed rows are written per batch; the latest version of each row wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.columns import MS_PER_DAY, ms_to_timestamp, utc_date_of_ms
from barflow.operators.bars import clean_values, first_arrivals
from barflow.operators.ema import STATE_LAST, STATE_SINCE
from barflow.operators.features import all_features, complete
from barflow.operators.sequence import CHUNK_ROWS, per_series_windows
from barflow.operators.windows import rolling_mean, rolling_std
from barflow.plans.bars_sql import FIRST_ARRIVAL_BARS_CTE, with_ctes
from barflow.plans.evaluation import DAILY_METRIC_DRIFT_SQL, daily_metric_drift_of, labelled_scores_of
from barflow.plans.features import BUILD_FEATURE_TABLE_SQL
from barflow.schema import BAR_FEED, BAR_KEY, BAR_VALUES, FEATURE_TABLE_COLUMNS, SCORES, SERIES
from barflow.session import work_path
from barflow.streaming.bars import PERIOD, FirstArrivalSink, read_stream
from barflow.streaming.tables import BATCH, earlier_batches, not_rewritten, read_batches, run_available, series_of, stored_batch, write_batch

SPIKE_WINDOW = 20

# ---------------------------------------------------------------- spike alerts

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("band_mean", T.DoubleType()),
        T.StructField("band_std", T.DoubleType()),
    ]
)


def spike_alerts_of(bars: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Bars whose volume is strictly above mean + 2 sample deviations of it and the 19 rows before it."""
    spikes = assess_spikes(bars, chunk_rows).where(F.col("alert"))
    return spikes.select(*SERIES, ms_to_timestamp("open_time_ms").alias("timestamp"), "volume", "band_mean", "band_std")


DECISION_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("open_time_ms", T.LongType()),
        T.StructField("alert", T.BooleanType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("band_mean", T.DoubleType()),
        T.StructField("band_std", T.DoubleType()),
    ]
)


class SpikeAlertSink:
    """Keeps bars current and re-evaluates only the bars a micro-batch can change.

    A bar's decision depends on it and the 19 rows before it, so a new or
    replaced bar at time t changes decisions only at or after t. Per touched
    series the sink re-evaluates bars from its earliest new bar onward, reading
    the 19 bars before that as context (a per-series top-19 with partial
    limits, never the whole history), and stores a decision per re-assessed bar.
    The latest decision of each bar wins. Each bar's alert is logged once, also
    if it was withdrawn in between.
    """

    def __init__(self, root: str):
        self.bars = FirstArrivalSink(f"{root}/bars")
        self.decisions = f"{root}/decisions"
        self.log = f"{root}/emitted"

    def current_decisions(self, spark: SparkSession) -> DataFrame | None:
        held = read_batches(spark, self.decisions, DECISION_SCHEMA)
        if held is None:
            return None
        rest = [c for c in DECISION_SCHEMA.fieldNames() if c not in BAR_KEY]
        latest = held.groupBy(*BAR_KEY).agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("v"))
        return latest.select(*BAR_KEY, "v.*")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        inserted = self.bars.new_rows(batch, batch_id).checkpoint(eager=True)
        self.bars.write(inserted, batch_id)
        start = inserted.groupBy(*SERIES).agg(F.min("open_time_ms").alias("_t0")).checkpoint(eager=True)
        held = self.bars.held(spark).where(F.col(BATCH) <= F.lit(batch_id)).join(start, SERIES)
        after = first_arrivals(held.where(F.col("open_time_ms") >= F.col("_t0")).drop(BATCH, PERIOD))
        latest_first = Window.partitionBy(*SERIES).orderBy(F.desc("open_time_ms"))
        earlier = held.where(F.col("open_time_ms") < F.col("_t0")).withColumn(
            "_r", F.dense_rank().over(latest_first)
        )
        context = first_arrivals(earlier.where(F.col("_r") < SPIKE_WINDOW).drop(BATCH, PERIOD, "_r"))
        # Numbering the rows of a series reads them twice.
        window_rows = after.unionByName(context).checkpoint(eager=True)
        assessed = assess_spikes(window_rows).join(start, SERIES).where(F.col("open_time_ms") >= F.col("_t0"))
        decisions = assessed.select(*DECISION_SCHEMA.fieldNames()).checkpoint(eager=True)
        fresh = decisions.where(F.col("alert"))
        logged = earlier_batches(read_batches(spark, self.log, DECISION_SCHEMA), batch_id)
        if logged is not None:
            fresh = fresh.join(logged.select(*BAR_KEY), BAR_KEY, "left_anti")
        write_batch(decisions, self.decisions, batch_id)
        write_batch(fresh, self.log, batch_id)

    def alerts(self, spark: SparkSession) -> DataFrame:
        decisions = self.current_decisions(spark)
        if decisions is None:
            return spark.createDataFrame([], ALERT_SCHEMA)
        alerts = decisions.where(F.col("alert"))
        return alerts.select(*SERIES, ms_to_timestamp("open_time_ms").alias("timestamp"), "volume", "band_mean", "band_std")


def assess_spikes(bars: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every bar with its 20-row band and whether its volume is above the band."""
    clean = clean_values(bars.select(*BAR_KEY, *BAR_VALUES))

    def compute(frame, w):
        return frame.select(
            "*",
            rolling_mean("volume", w, SPIKE_WINDOW).alias("band_mean"),
            rolling_std("volume", w, SPIKE_WINDOW).alias("band_std"),
        )

    out = per_series_windows(clean, SERIES, SPIKE_WINDOW - 1, 0, compute, chunk_rows=chunk_rows)
    alert = F.coalesce(F.col("volume") > F.col("band_mean") + F.lit(2.0) * F.col("band_std"), F.lit(False))
    return out.withColumn("alert", alert)


def stream_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert on live bars whose volume spikes above the 20-bar band; return the final alert set."""
    root = work_path(spark, "stream-alerts", fresh=True)
    run_available(read_stream(spark, base_dir, BAR_FEED, "bar_feed"), SpikeAlertSink(root), f"{root}/checkpoint")
    return SpikeAlertSink(root).alerts(spark)


# ---------------------------------------------------------------- continuous feature table


def _feature_state_schema() -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in SERIES]
    fields += [T.StructField("open_time_ms", T.LongType()), T.StructField("timestamp", T.TimestampType())]
    for c in FEATURE_TABLE_COLUMNS[len(SERIES) + 1 :]:
        fields.append(T.StructField(c, T.IntegerType() if c in ("volume_spike", "target") else T.DoubleType()))
    fields += [
        T.StructField(STATE_SINCE, T.LongType()),
        T.StructField(STATE_LAST, T.DoubleType()),
        T.StructField("complete", T.BooleanType()),
    ]
    return T.StructType(fields)


FEATURE_STATE_SCHEMA = _feature_state_schema()
# Rows a new bar can change before it: its future close reaches back this far.
LOOK_AHEAD = 5
# Rows of context each re-assessed row needs behind it.
LOOK_BACK = SPIKE_WINDOW - 1


def recompute_start(sink: FirstArrivalSink, spark: SparkSession, inserted: DataFrame, batch_id: int, ahead: int) -> DataFrame:
    """Per touched series, ``_t0`` (its earliest new bar) and ``_tr``, the time of the ``ahead``-th
    held bar before it (or ``_t0``): rows from ``_tr`` on may change when looking ``ahead`` rows forward."""
    start = inserted.groupBy(*SERIES).agg(F.min("open_time_ms").alias("_t0"))
    held = sink.held(spark).where(F.col(BATCH) <= F.lit(batch_id)).join(start, SERIES)
    latest_first = Window.partitionBy(*SERIES).orderBy(F.desc("open_time_ms"))
    earlier = held.where(F.col("open_time_ms") < F.col("_t0")).withColumn("_r", F.dense_rank().over(latest_first))
    back = earlier.where(F.col("_r") <= ahead).groupBy(*SERIES).agg(F.min("open_time_ms").alias("_back"))
    return start.join(back, SERIES, "left").select(*SERIES, "_t0", F.coalesce("_back", "_t0").alias("_tr"))


class FeatureTableSink:
    """Keeps bars current and re-evaluates only the feature rows a micro-batch can change.

    A new or replaced bar at time t changes the rows from five bars before t
    (their future close) onward. Per touched series the sink rebuilds those
    rows with 19 more bars of window context and the EMA continued from the
    stored state of the bar just before that context, so it never rereads
    the whole series. Each re-assessed row is stored with its EMA state and a
    completeness flag; the latest version of each row wins, and incomplete
    rows drop out of the table.
    """

    def __init__(self, root: str):
        self.root = root
        self.bars = FirstArrivalSink(f"{root}/bars")
        self.rows = f"{root}/rows"

    def latest_rows(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame | None:
        held = read_batches(spark, self.rows, FEATURE_STATE_SCHEMA)
        if held is None:
            return None
        if before_batch is not None:
            held = held.where(F.col(BATCH) < F.lit(before_batch))
        return not_rewritten(held, "open_time_ms").drop(BATCH)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.bars(batch, batch_id)
        inserted = self.bars.inserted(spark, batch_id)
        start = F.broadcast(stored_batch(inserted.groupBy(*SERIES).agg(F.min("open_time_ms").alias("_t0")), f"{self.root}/starts", batch_id))
        held = self.bars.held(spark).where(F.col(BATCH) <= F.lit(batch_id)).join(start, SERIES)
        after = first_arrivals(held.where(F.col("open_time_ms") >= F.col("_t0")).drop(BATCH, PERIOD, "_t0"))
        reach = LOOK_AHEAD + LOOK_BACK + 1
        latest_first = Window.partitionBy(*SERIES).orderBy(F.desc("open_time_ms"))
        earlier = held.where(F.col("open_time_ms") < F.col("_t0")).withColumn("_r", F.dense_rank().over(latest_first))
        earlier = stored_batch(first_arrivals(earlier.where(F.col("_r") <= reach).drop(BATCH, PERIOD, "_t0")), f"{self.root}/earlier", batch_id)
        # Recompute from the fifth bar before the earliest new bar; anchor the EMA just before the context.
        recompute_from = (
            start.join(
                earlier.where(F.col("_r") <= LOOK_AHEAD).groupBy(*SERIES).agg(F.min("open_time_ms").alias("_tr")),
                SERIES,
                "left",
            )
            .select(*SERIES, F.coalesce("_tr", "_t0").alias("_tr"))
        )
        window_bars = after.unionByName(earlier.where(F.col("_r") < reach).drop("_r"))
        anchor = earlier.where(F.col("_r") == reach).select(*BAR_KEY)
        initial = None
        previous = self.latest_rows(spark, before_batch=batch_id)
        if previous is not None:
            initial = previous.join(F.broadcast(anchor), BAR_KEY).select(
                *SERIES,
                F.col("volume_ema_10").alias("_e_in"),
                (F.lit(-1) - F.col(STATE_SINCE)).alias("_lp_in"),
                F.col(STATE_LAST).alias("_lv_in"),
            )
        timed = clean_values(window_bars.withColumn("timestamp", ms_to_timestamp("open_time_ms")))
        # The features read the bars several times.
        bars = stored_batch(timed.select(*SERIES, "open_time_ms", "timestamp", *BAR_VALUES), f"{self.root}/assessed", batch_id)
        rows = all_features(bars, SERIES, initial=initial, state=True)
        rows = rows.join(F.broadcast(recompute_from), SERIES).where(F.col("open_time_ms") >= F.col("_tr"))
        flagged = rows.withColumn("complete", complete(rows, FEATURE_TABLE_COLUMNS[len(SERIES) + 1 :]))
        write_batch(flagged.select(*FEATURE_STATE_SCHEMA.fieldNames()), self.rows, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The feature table as of the last committed batch."""
        latest = self.latest_rows(spark)
        if latest is None:
            return spark.createDataFrame([], FEATURE_STATE_SCHEMA).select(*FEATURE_TABLE_COLUMNS)
        return latest.where(F.col("complete")).select(*FEATURE_TABLE_COLUMNS)


def stream_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the feature table from the live feed, late and revised bars included; return it."""
    root = work_path(spark, "stream-features", fresh=True)
    run_available(read_stream(spark, base_dir, BAR_FEED, "bar_feed"), FeatureTableSink(root), f"{root}/checkpoint")
    return FeatureTableSink(root).current(spark)


# ---------------------------------------------------------------- score monitor

SCORE_TABLE_SCHEMA = T.StructType([f for f in SCORES.fields])
DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("mean_prob", T.DoubleType()),
        T.StructField("up_rate", T.DoubleType()),
        T.StructField("predicted_up_rate", T.DoubleType()),
    ]
)


class ScoreMonitor:
    """Two sinks sharing one state folder: bars from the feed, scores from the score stream.

    After each batch of either stream, the daily metrics of the
    (model_version, day) groups the batch can change are recomputed from the
    two tables: for a score batch, the groups of its scores; for a bar
    batch, the groups of scores on bars from five bars before its earliest
    new bar onward (their labels look five rows ahead). Labels are computed
    from bars no older than the earliest affected day. A score whose label
    is not known yet is not counted until its bar and the bar five rows
    later arrive.
    """

    def __init__(self, root: str):
        self.bars = FirstArrivalSink(f"{root}/bars")
        self.scores = f"{root}/scores"
        self.metrics = f"{root}/metrics"

    def score_table(self, spark: SparkSession) -> DataFrame | None:
        return read_batches(spark, self.scores, SCORE_TABLE_SCHEMA)

    def next_tag(self, spark: SparkSession) -> int:
        """Refreshes are numbered in the order they run, across both streams."""
        held = read_batches(spark, self.metrics, DRIFT_SCHEMA)
        if held is None:
            return 0
        last = held.agg(F.max(BATCH)).first()[0]
        return 0 if last is None else int(last) + 1

    def refresh(self, spark: SparkSession, groups: DataFrame) -> None:
        scores = self.score_table(spark)
        bar_rows = self.bars.held(spark)
        if scores is None or bar_rows is None:
            return
        groups = groups.distinct().checkpoint(eager=True)
        earliest = groups.agg(F.min("day")).first()[0]
        if earliest is None:
            return
        since_ms = int((earliest - dt.date(1970, 1, 1)).days) * MS_PER_DAY
        dated = scores.drop(BATCH).withColumn("day", utc_date_of_ms("open_time_ms"))
        in_groups = dated.join(groups, ["model_version", "day"], "left_semi").drop("day")
        recent_bars = bar_rows.where(F.col("open_time_ms") >= F.lit(since_ms)).drop(BATCH, PERIOD)
        drift = daily_metric_drift_of(labelled_scores_of(in_groups, recent_bars))
        # Groups whose scores all lack labels yet get no row; record them so older rows are replaced.
        result = groups.join(drift, ["model_version", "day"], "left").select(*DRIFT_SCHEMA.fieldNames())
        write_batch(result, self.metrics, self.next_tag(spark))

    def bar_sink(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.bars(batch, batch_id)
        scores = self.score_table(spark)
        if scores is None:
            return
        changed_from = recompute_start(self.bars, spark, self.bars.inserted(spark, batch_id), batch_id, LOOK_AHEAD)
        touched = scores.join(changed_from, SERIES).where(F.col("open_time_ms") >= F.col("_tr"))
        self.refresh(spark, touched.select("model_version", utc_date_of_ms("open_time_ms").alias("day")))

    def score_sink(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, self.scores, batch_id)
        self.refresh(spark, batch.select("model_version", utc_date_of_ms("open_time_ms").alias("day")))

    def current(self, spark: SparkSession) -> DataFrame:
        """Latest metrics per (model_version, day); groups whose scores have no label yet are omitted."""
        held = read_batches(spark, self.metrics, DRIFT_SCHEMA)
        if held is None:
            return spark.createDataFrame([], DRIFT_SCHEMA)
        key = ["model_version", "day"]
        rest = [c for c in DRIFT_SCHEMA.fieldNames() if c not in key]
        latest = held.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("m")).select(*key, "m.*")
        return latest.where(F.col("n").isNotNull())


def stream_score_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluate stored scores as their outcomes arrive: daily accuracy per model version, restart-safe."""
    root = work_path(spark, "stream-scores", fresh=True)
    monitor = ScoreMonitor(root)
    run_available(read_stream(spark, base_dir, BAR_FEED, "bar_feed"), monitor.bar_sink, f"{root}/checkpoint-bars")
    run_available(read_stream(spark, base_dir, SCORES, "scores"), monitor.score_sink, f"{root}/checkpoint-scores")
    return monitor.current(spark)


# Final alert set: first-arrived bars whose volume exceeds mean + 2 sample deviations of a full 20-row window.
STREAM_SPIKE_ALERTS_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE)
    + """,
band AS (
    SELECT exchange, symbol, timeframe, "timestamp", volume,
        CASE WHEN count(volume) OVER w = 20 THEN
            CASE WHEN max(volume) OVER w = min(volume) OVER w THEN max(volume) OVER w ELSE avg(volume) OVER w END
        END AS band_mean,
        CASE WHEN count(volume) OVER w = 20 THEN
            CASE WHEN max(volume) OVER w = min(volume) OVER w THEN 0.0 ELSE stddev_samp(volume) OVER w END
        END AS band_std
    FROM numbered_bars
    WINDOW w AS (PARTITION BY exchange, symbol, timeframe ORDER BY rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT * FROM band WHERE volume > band_mean + 2 * band_std
"""
)
# The maintained feature table ends equal to the batch build; the monitor to the batch daily metrics.
STREAM_FEATURE_TABLE_SQL = BUILD_FEATURE_TABLE_SQL
STREAM_SCORE_MONITOR_SQL = DAILY_METRIC_DRIFT_SQL

"""Evaluation of stored model scores against realised five-bar direction labels.

Scores are joined to first-arrived bars by bar key (a shuffle join on the
full key, so the hot symbol spreads over many tasks); labels come from the
close five rows later in the series, computed with chunked series windows.
All metrics are conditional counts and sums per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.columns import finite, ratio, utc_date_of_ms
from barflow.functions.metrics import confusion_aggs, log_loss_term, report_rows, with_class1_metrics
from barflow.operators.sequence import CHUNK_ROWS, add_chunk, index_series, per_series_windows, running_drawdown
from barflow.operators.windows import lead
from barflow.plans.bars_sql import FIRST_ARRIVAL_BARS_CTE, with_ctes
from barflow.schema import BAR_KEY, SERIES
from barflow.sources import tables

HORIZON = 5
VERSION_KEY = ["model_version", *BAR_KEY]


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (model_version, bar) the latest score (ties to the larger score_id), usable probabilities only."""
    order = F.struct(F.col("scored_at"), F.col("score_id"))
    kept = scores.groupBy(*VERSION_KEY).agg(F.max_by("prob_up", order).alias("prob_up"))
    return kept.where(F.col("prob_up").isNotNull() & ~F.isnan("prob_up"))


def labelled_bars(feed: DataFrame, horizon: int = HORIZON, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """First-arrived bars with the close ``horizon`` rows later; only bars where both closes are finite."""
    messages = feed.select(*BAR_KEY, "close", "recv_seq")

    def compute(frame, w):
        return frame.select("*", lead("close", w, horizon).alias("future_close"))

    out = per_series_windows(messages, SERIES, 0, horizon, compute, chunk_rows=chunk_rows, first_by="recv_seq")
    usable = finite("close").isNotNull() & finite("future_close").isNotNull()
    return out.where(usable).select(*BAR_KEY, "close", "future_close")


def labelled_scores_of(scores: DataFrame, feed: DataFrame) -> DataFrame:
    """Every kept score with its prediction, realised label and the two closes."""
    joined = latest_scores(scores).join(labelled_bars(feed), BAR_KEY)
    return joined.select(
        *VERSION_KEY,
        "prob_up",
        F.when(F.col("prob_up") > 0.5, 1).otherwise(0).alias("prediction"),
        F.when(F.col("future_close") > F.col("close"), 1).otherwise(0).alias("target"),
        "close",
        "future_close",
    )


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_scores_of(tables.scores(spark, base_dir), tables.bar_feed(spark, base_dir))


def score_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored score (latest per bar and version) with its prediction and realised label."""
    return _labelled(spark, base_dir).select(*VERSION_KEY, "prob_up", "prediction", "target")


SCORE_LABELS_CTE = (
    FIRST_ARRIVAL_BARS_CTE
    + """,
latest AS (
    SELECT model_version, exchange, symbol, timeframe, open_time_ms, prob_up FROM (
        SELECT *, row_number() OVER (PARTITION BY model_version, exchange, symbol, timeframe, open_time_ms
                                     ORDER BY scored_at DESC, score_id DESC) AS k
        FROM scores)
    WHERE k = 1 AND prob_up IS NOT NULL AND NOT isnan(prob_up)
),
bar_labels AS (
    SELECT exchange, symbol, timeframe, open_time_ms, close, future_close FROM (
        SELECT exchange, symbol, timeframe, open_time_ms, close,
            lead(close, 5) OVER (PARTITION BY exchange, symbol, timeframe ORDER BY open_time_ms) AS future_close
        FROM first_bars)
    WHERE isfinite(close) AND isfinite(future_close)
),
labelled AS (
    SELECT l.model_version, l.exchange, l.symbol, l.timeframe, l.open_time_ms, l.prob_up,
        CAST(CASE WHEN l.prob_up > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
        CAST(CASE WHEN b.future_close > b.close THEN 1 ELSE 0 END AS INTEGER) AS target,
        b.close, b.future_close
    FROM latest l JOIN bar_labels b USING (exchange, symbol, timeframe, open_time_ms)
)"""
)

SCORE_LABELS_SQL = (
    with_ctes(SCORE_LABELS_CTE)
    + """
SELECT model_version, exchange, symbol, timeframe, open_time_ms, prob_up, prediction, target FROM labelled
"""
)

_CONFUSION_SQL = """count(*) FILTER (WHERE prediction = 1 AND target = 1) AS tp,
        count(*) FILTER (WHERE prediction = 1 AND target = 0) AS fp,
        count(*) FILTER (WHERE prediction = 0 AND target = 1) AS fn,
        count(*) FILTER (WHERE prediction = 0 AND target = 0) AS tn"""

_METRICS_SQL = """coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1"""


def direction_metrics_of(labelled: DataFrame) -> DataFrame:
    counts = labelled.groupBy("model_version").agg(*confusion_aggs())
    out = with_class1_metrics(counts)
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return out.select("model_version", n.alias("n"), "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def direction_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the up class with confusion counts, per model version."""
    return direction_metrics_of(_labelled(spark, base_dir))


DIRECTION_METRICS_SQL = (
    with_ctes(SCORE_LABELS_CTE)
    + f""",
c AS (SELECT model_version, {_CONFUSION_SQL} FROM labelled GROUP BY model_version)
SELECT model_version, tp + fp + fn + tn AS n, tp, fp, fn, tn, {_METRICS_SQL} FROM c
"""
)


def classification_report_of(labelled: DataFrame) -> DataFrame:
    counts = labelled.groupBy("model_version").agg(*confusion_aggs())
    rows = counts.select("model_version", F.explode(report_rows()).alias("r"))
    return rows.select("model_version", "r.label", "r.precision", "r.recall", "r.f1", "r.support")


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages per version."""
    return classification_report_of(_labelled(spark, base_dir))


CLASSIFICATION_REPORT_SQL = (
    with_ctes(SCORE_LABELS_CTE)
    + f""",
c AS (SELECT model_version, {_CONFUSION_SQL} FROM labelled GROUP BY model_version),
m AS (
    SELECT *, tp + fp + fn + tn AS n, tn + fp AS s0, tp + fn AS s1,
        coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
        coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1
    FROM c
),
f AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0,
        coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1_,
        coalesce((tp + tn) / nullif(n, 0), 0.0) AS acc
    FROM m
)
SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1_, s1 FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n FROM f
UNION ALL SELECT model_version, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0.0),
    coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0.0), coalesce((f0 * s0 + f1_ * s1) / nullif(n, 0), 0.0), n FROM f
"""
)


def score_log_loss_of(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg(log_loss_term("prob_up", "target")).alias("log_loss")
    )


def score_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean binary cross-entropy of stored probabilities against realised labels, per version."""
    return score_log_loss_of(_labelled(spark, base_dir))


SCORE_LOG_LOSS_SQL = (
    with_ctes(SCORE_LABELS_CTE)
    + """
SELECT model_version, count(*) AS n,
    avg(-(target * ln(least(greatest(prob_up, 1e-15), 1 - 1e-15))
          + (1 - target) * ln(1 - least(greatest(prob_up, 1e-15), 1 - 1e-15)))) AS log_loss
FROM labelled GROUP BY model_version
"""
)


def metrics_by_series_of(labelled: DataFrame) -> DataFrame:
    counts = labelled.groupBy("model_version", *SERIES).agg(*confusion_aggs())
    out = with_class1_metrics(counts)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return out.select(
        "model_version",
        *SERIES,
        (tp + fp + fn + tn).alias("n"),
        (tp + fn).alias("positives"),
        (tp + fp).alias("predicted_up"),
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def metrics_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up-class accuracy, precision, recall and F1 per model version and series."""
    return metrics_by_series_of(_labelled(spark, base_dir))


METRICS_BY_SERIES_SQL = (
    with_ctes(SCORE_LABELS_CTE)
    + f""",
c AS (SELECT model_version, exchange, symbol, timeframe, {_CONFUSION_SQL} FROM labelled GROUP BY ALL)
SELECT model_version, exchange, symbol, timeframe, tp + fp + fn + tn AS n, tp + fn AS positives,
    tp + fp AS predicted_up, {_METRICS_SQL}
FROM c
"""
)


def version_comparison_of(labelled: DataFrame, old: str = "dir-v1", new: str = "dir-v2") -> DataFrame:
    cols = [*BAR_KEY, "prob_up", "prediction", "target"]
    a = labelled.where(F.col("model_version") == old).select(*cols)
    b = labelled.where(F.col("model_version") == new).select(*[F.col(c).alias(f"n_{c}") if c not in BAR_KEY else c for c in cols])
    common = a.join(b, BAR_KEY)
    return common.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_common"),
        F.avg(F.when(F.col("prediction") == F.col("target"), 1.0).otherwise(0.0)).alias("old_accuracy"),
        F.avg(F.when(F.col("n_prediction") == F.col("n_target"), 1.0).otherwise(0.0)).alias("new_accuracy"),
        F.avg(F.when(F.col("prediction") == F.col("n_prediction"), 1.0).otherwise(0.0)).alias("agreement"),
        F.avg(F.col("n_prob_up") - F.col("prob_up")).alias("mean_prob_diff"),
    )


def version_comparison(spark: SparkSession, base_dir: str, old: str = "dir-v1", new: str = "dir-v2") -> DataFrame:
    """Two model versions on the bars both scored: each one's accuracy and their agreement, per series."""
    return version_comparison_of(_labelled(spark, base_dir), old, new)


VERSION_COMPARISON_SQL = (
    with_ctes(SCORE_LABELS_CTE)
    + """
SELECT a.exchange, a.symbol, a.timeframe, count(*) AS n_common,
    avg(CASE WHEN a.prediction = a.target THEN 1.0 ELSE 0.0 END) AS old_accuracy,
    avg(CASE WHEN b.prediction = b.target THEN 1.0 ELSE 0.0 END) AS new_accuracy,
    avg(CASE WHEN a.prediction = b.prediction THEN 1.0 ELSE 0.0 END) AS agreement,
    avg(b.prob_up - a.prob_up) AS mean_prob_diff
FROM labelled a JOIN labelled b USING (exchange, symbol, timeframe, open_time_ms)
WHERE a.model_version = 'dir-v1' AND b.model_version = 'dir-v2'
GROUP BY a.exchange, a.symbol, a.timeframe
"""
)


def daily_metric_drift_of(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("model_version", utc_date_of_ms("open_time_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("prediction") == F.col("target"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg("prob_up").alias("mean_prob"),
        F.avg(F.col("target").cast("double")).alias("up_rate"),
        F.avg(F.col("prediction").cast("double")).alias("predicted_up_rate"),
    )


def daily_metric_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model version and UTC day of the bar: scored bars, accuracy, mean probability, up-rates."""
    return daily_metric_drift_of(_labelled(spark, base_dir))


DAILY_METRIC_DRIFT_SQL = (
    with_ctes(SCORE_LABELS_CTE)
    + """
SELECT model_version, CAST(make_timestamp(open_time_ms * 1000) AS DATE) AS day, count(*) AS n,
    avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy, avg(prob_up) AS mean_prob,
    avg(CAST(target AS DOUBLE)) AS up_rate, avg(CAST(prediction AS DOUBLE)) AS predicted_up_rate
FROM labelled GROUP BY ALL
"""
)


def signal_backtest_of(labelled: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    keys = ["model_version", *SERIES]
    trades = labelled.where(F.col("prediction") == 1).select(
        *keys, "open_time_ms", (ratio("future_close", "close") - 1).alias("r")
    )
    chunked = add_chunk(index_series(trades, keys), chunk_rows)
    dd = running_drawdown(chunked, keys, "r", "_dd")
    stats = dd.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg(F.when(F.col("r") > 0, 1.0).otherwise(0.0)).alias("win_rate"),
        F.avg("r").alias("mean_return"),
        F.stddev_samp("r").alias("_sd"),
        F.avg(F.pow(F.least(F.col("r"), F.lit(0.0)), 2)).alias("_down"),
        F.max("_dd").alias("max_drawdown"),
    )
    sharpe = F.when((F.col("trades") >= 2) & (F.col("_sd") != 0), F.col("mean_return") / F.col("_sd"))
    sortino = F.when(F.col("_down") != 0, F.col("mean_return") / F.sqrt("_down"))
    return stats.select(
        *keys, "trades", "win_rate", "mean_return", sharpe.alias("sharpe"), sortino.alias("sortino"), "max_drawdown"
    )


def signal_backtest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns of going long five bars on every up prediction: win rate, mean, Sharpe, Sortino, drawdown."""
    return signal_backtest_of(_labelled(spark, base_dir))


SIGNAL_BACKTEST_SUMMARY_SQL = (
    with_ctes(SCORE_LABELS_CTE)
    + """,
t AS (
    SELECT model_version, exchange, symbol, timeframe, open_time_ms, future_close / close - 1 AS r
    FROM labelled WHERE prediction = 1
),
d AS (
    SELECT *, greatest(0.0, max(cum) OVER w) - cum AS dd FROM (
        SELECT *, sum(r) OVER w AS cum FROM t
        WINDOW w AS (PARTITION BY model_version, exchange, symbol, timeframe ORDER BY open_time_ms
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    WINDOW w AS (PARTITION BY model_version, exchange, symbol, timeframe ORDER BY open_time_ms
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
s AS (
    SELECT model_version, exchange, symbol, timeframe, count(*) AS trades,
        avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS win_rate, avg(r) AS mean_return,
        stddev_samp(r) AS sd, avg(pow(least(r, 0.0), 2)) AS down, max(dd) AS max_drawdown
    FROM d GROUP BY ALL
)
SELECT model_version, exchange, symbol, timeframe, trades, win_rate, mean_return,
    CASE WHEN trades >= 2 AND sd <> 0 THEN mean_return / sd END AS sharpe,
    CASE WHEN down <> 0 THEN mean_return / sqrt(down) END AS sortino, max_drawdown
FROM s
"""
)

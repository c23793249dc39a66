"""Training and evaluation jobs on the feature table.

The feature table is built once per job and stored by column in the shared
working folder before the many passes that splitting, scaling and boosting
make over it. Splits are found from the keys alone, and inputs are scaled as
they are read, so its rows are neither moved nor stored again.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.columns import ratio
from barflow.functions.metrics import confusion_aggs, log_loss_term, with_class1_metrics
from barflow.ml import boosting
from barflow.ml.scaling import FittedScaler, fit_minmax, fit_standard
from barflow.ml.splits import VALIDATION_FRACTION, chrono_split_of, global_chrono_split_of, with_chrono_split
from barflow.plans.bars_sql import FEATURE_ROWS_CTE, FIRST_ARRIVAL_BARS_CTE, with_ctes
from barflow.plans.features import build_feature_table, features_without_average
from barflow.schema import FEATURE_KEY, MODEL_INPUTS, SERIES, SPLITS
from barflow.session import checkpoint_root, work_path, written

# ---------------------------------------------------------------- splits


def materialized_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table, stored once in the shared working folder.

    Splitting and training read it many times, but only some columns each;
    unstored, every read would rebuild it from the feed.
    """
    return written(build_feature_table(spark, base_dir), "features")


def materialized_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, label and price change of every feature row, checkpointed once: all that splits and rules need."""
    checkpoint_root(spark)
    return features_without_average(spark, base_dir).select(*FEATURE_KEY, "price_change", "target").checkpoint(eager=True)


def split_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored feature rows with their split."""
    return with_chrono_split(materialized_features(spark, base_dir))


def chrono_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature row's split by time within its series: first 70% train, next 15% validation, rest test."""
    return chrono_split_of(materialized_labels(spark, base_dir)).select(*FEATURE_KEY, "rn", "split")


_SPLIT_CTE = """,
split_rows AS (
    SELECT *, CASE WHEN rn2 < a THEN 'train' WHEN rn2 < a + b THEN 'validation' ELSE 'test' END AS split
    FROM (
        SELECT *, floor(n * CAST(0.7 AS DOUBLE)) AS a, floor(n * CAST(0.15 AS DOUBLE)) AS b FROM (
            SELECT * EXCLUDE (rn), row_number() OVER s - 1 AS rn2, count(*) OVER (PARTITION BY exchange, symbol, timeframe) AS n
            FROM feature_rows
            WINDOW s AS (PARTITION BY exchange, symbol, timeframe ORDER BY "timestamp")))
)"""

CHRONO_SPLIT_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + _SPLIT_CTE
    + """
SELECT exchange, symbol, timeframe, "timestamp", CAST(rn2 AS BIGINT) AS rn, split FROM split_rows
"""
)


def global_chrono_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled split across all series by (timestamp, exchange, symbol, timeframe) with a dense row index."""
    return global_chrono_split_of(materialized_labels(spark, base_dir)).select(*FEATURE_KEY, "row_index", "split")


GLOBAL_CHRONO_SPLIT_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + """,
g AS (
    SELECT exchange, symbol, timeframe, "timestamp",
        row_number() OVER (ORDER BY "timestamp", exchange, symbol, timeframe) - 1 AS row_index,
        count(*) OVER () AS n
    FROM feature_rows
)
SELECT exchange, symbol, timeframe, "timestamp", CAST(row_index AS BIGINT) AS row_index,
    CASE WHEN row_index < floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
         WHEN row_index < floor(n * CAST(0.7 AS DOUBLE)) + floor(n * CAST(0.15 AS DOUBLE)) THEN 'validation'
         ELSE 'test' END AS split
FROM g
"""
)


def split_shape_of(split_rows: DataFrame) -> DataFrame:
    counts = split_rows.groupBy(*SERIES).agg(
        *[F.count(F.when(F.col("split") == s, 1)).alias(f"{s}_rows") for s in SPLITS],
        *[F.count(F.when((F.col("split") == s) & (F.col("target") == 1), 1)).alias(f"{s}_pos") for s in SPLITS],
        F.count(F.lit(1)).alias("all_rows"),
        F.count(F.when(F.col("target") == 1, 1)).alias("all_pos"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("split"), F.col(f"{s}_rows").alias("rows"), F.col(f"{s}_pos").alias("positives"))
            for s in [*SPLITS, "all"]
        ]
    )
    out = counts.select(*SERIES, F.explode(rows).alias("r"))
    return out.select(*SERIES, "r.split", "r.rows", "r.positives", F.lit(len(MODEL_INPUTS)).alias("n_inputs"))


def split_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and positive labels per series and split, with series totals and the input count."""
    return split_shape_of(chrono_split_of(materialized_labels(spark, base_dir)))


SPLIT_SHAPE_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + _SPLIT_CTE
    + """,
series AS (SELECT DISTINCT exchange, symbol, timeframe FROM split_rows),
grid AS (SELECT *, unnest(['train', 'validation', 'test', 'all']) AS split FROM series)
SELECT g.exchange, g.symbol, g.timeframe, g.split,
    count(s.target) AS rows, count(s.target) FILTER (WHERE s.target = 1) AS positives, 19 AS n_inputs
FROM grid g LEFT JOIN split_rows s ON s.exchange = g.exchange AND s.symbol = g.symbol AND s.timeframe = g.timeframe
    AND (g.split = 'all' OR s.split = g.split)
GROUP BY ALL
"""
)

# ---------------------------------------------------------------- scalers


def scaler_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model input: training mean and population deviation (1 for constant inputs)."""
    rows = chrono_split_of(materialized_features(spark, base_dir))
    return fit_standard(rows.where(F.col("split") == "train"))


_TRAIN_STATS_CTE = """,
train_stats AS (
    SELECT """ + ",\n        ".join(
    f"avg({c}) AS m{i}, CASE WHEN min({c}) = max({c}) OR stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s{i}, "
    f"min({c}) AS lo{i}, CASE WHEN min({c}) = max({c}) THEN 1.0 ELSE max({c}) - min({c}) END AS r{i}"
    for i, c in enumerate(MODEL_INPUTS)
) + """
    FROM split_rows WHERE split = 'train'
)"""

SCALER_FIT_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + _SPLIT_CTE
    + _TRAIN_STATS_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i} AS position, '{c}' AS feature, m{i} AS mean, s{i} AS scale FROM train_stats"
        for i, c in enumerate(MODEL_INPUTS)
    )
)


def fitted_scaler(rows: DataFrame) -> FittedScaler:
    return FittedScaler.from_stats(fit_standard(rows.where(F.col("split") == "train")))


def scaler_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature row standardised with training statistics, as an array in input order."""
    rows = split_feature_rows(spark, base_dir)
    scaler = fitted_scaler(rows)
    return scaler.transform(rows).select(*FEATURE_KEY, "split", "features", "target")


SCALER_APPLY_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + _SPLIT_CTE
    + _TRAIN_STATS_CTE
    + """
SELECT exchange, symbol, timeframe, "timestamp", split,
    ["""
    + ", ".join(f"({c} - m{i}) / s{i}" for i, c in enumerate(MODEL_INPUTS))
    + """] AS features, target
FROM split_rows, train_stats
"""
)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature row mapped by the training minimum and maximum of each input (no clipping)."""
    rows = split_feature_rows(spark, base_dir)
    scaler = FittedScaler.from_stats(fit_minmax(rows.where(F.col("split") == "train")))
    return scaler.transform(rows).select(*FEATURE_KEY, "split", "features")


MINMAX_SCALE_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + _SPLIT_CTE
    + _TRAIN_STATS_CTE
    + """
SELECT exchange, symbol, timeframe, "timestamp", split,
    ["""
    + ", ".join(f"({c} - lo{i}) / r{i}" for i, c in enumerate(MODEL_INPUTS))
    + """] AS features
FROM split_rows, train_stats
"""
)

# ---------------------------------------------------------------- rule baseline


def per_split_metrics(scored: DataFrame, prob: str = "prob", *more: Column) -> DataFrame:
    """n, class-1 metrics and log loss per split; every split present, empty ones with zeros."""
    counts = scored.groupBy("split").agg(
        *confusion_aggs(), F.avg(log_loss_term(prob, "target")).alias("log_loss")
    )
    spark = scored.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    full = names.join(counts, "split", "left").fillna(0, subset=["tp", "fp", "fn", "tn"])
    out = with_class1_metrics(full)
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return out.select("split", n.cast("long").alias("n"), "accuracy", "precision", "recall", "f1", "log_loss", *more)


def rule_baseline_of(split_rows: DataFrame) -> DataFrame:
    scored = split_rows.select(
        "split",
        "target",
        F.when(F.col("price_change") < 0, 1).otherwise(0).alias("prediction"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("price_change") / F.lit(100.0)))).alias("prob"),
    )
    return per_split_metrics(scored)


def rule_baseline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics per split of the fixed rule 'up after a falling bar', an exact baseline."""
    return rule_baseline_of(chrono_split_of(materialized_labels(spark, base_dir)))


RULE_BASELINE_METRICS_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + _SPLIT_CTE
    + """,
scored AS (
    SELECT split, target, CASE WHEN price_change < 0 THEN 1 ELSE 0 END AS prediction,
        least(greatest(1.0 / (1.0 + exp(price_change / 100.0)), 1e-15), 1 - 1e-15) AS p
    FROM split_rows
),
c AS (
    SELECT split, count(*) FILTER (WHERE prediction = 1 AND target = 1) AS tp,
        count(*) FILTER (WHERE prediction = 1 AND target = 0) AS fp,
        count(*) FILTER (WHERE prediction = 0 AND target = 1) AS fn,
        count(*) FILTER (WHERE prediction = 0 AND target = 0) AS tn,
        avg(-(target * ln(p) + (1 - target) * ln(1 - p))) AS log_loss
    FROM scored GROUP BY split
),
names AS (SELECT unnest(['train', 'validation', 'test']) AS split),
f AS (
    SELECT n.split, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tn, 0) AS tn, log_loss
    FROM names n LEFT JOIN c USING (split)
)
SELECT split, tp + fp + fn + tn AS n,
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1, log_loss
FROM f
"""
)

# ---------------------------------------------------------------- boosted direction model


def model_matrix(rows: DataFrame, scaler: FittedScaler) -> DataFrame:
    """Keys, split, label and the array of scaled inputs."""
    return scaler.transform(rows).select(*FEATURE_KEY, "split", "target", "future_close", "close", "features")


def vector_matrix(rows: DataFrame, scaler: FittedScaler) -> DataFrame:
    """The same with the inputs as a vector ``vec``, materialised for MLlib's learners."""
    checkpoint_root(rows.sparkSession)
    return model_matrix(rows, scaler).withColumn("vec", array_to_vector("features")).drop("features").checkpoint(eager=True)


def probability_up(scored: DataFrame) -> DataFrame:
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("prob", prob).withColumn("prediction", F.when(F.col("prob") > 0.5, 1).otherwise(0))


def split_report(scored: DataFrame, n_trees: int) -> DataFrame:
    metrics = per_split_metrics(scored, "prob", (F.col("tp") + F.col("fn")).cast("long").alias("positives"))
    return metrics.select(
        "split",
        F.col("n").alias("rows"),
        "positives",
        F.lit(n_trees).cast("int").alias("n_trees"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        F.col("log_loss"),
    )


class TrainedDirectionModel:
    """The outputs of one training run, as written under ``model_dir``."""

    def __init__(self, model_dir: str, scaler: FittedScaler, result: boosting.BoostResult, data: DataFrame):
        self.model_dir = model_dir
        self.scaler = scaler
        self.result = result
        self.data = data

    @property
    def model_path(self) -> str:
        return os.path.join(self.model_dir, "model")

    @property
    def scaler_path(self) -> str:
        return os.path.join(self.model_dir, "scaler")

    @property
    def importances_path(self) -> str:
        return os.path.join(self.model_dir, "feature_importances")


def importances_frame(spark: SparkSession, model, inputs=MODEL_INPUTS, k: int = 20) -> DataFrame:
    values = model.feature_importances
    total = sum(values) or 1.0
    rows = [(name, float(v) / total) for name, v in zip(inputs, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    ranked = df.select(
        "feature",
        "importance",
        F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int").alias("rank"),
    )
    return ranked.where(F.col("rank") <= k)


def write_importances(ranked: DataFrame, path: str) -> None:
    """One CSV file with header feature,importance, rows in rank order."""
    ranked.repartition(1).sortWithinPartitions("rank").select("feature", "importance").write.mode("overwrite").csv(
        path, header=True
    )


def train_direction_from_features(
    spark: SparkSession,
    features: DataFrame,
    model_dir: str,
    depth: int = boosting.MAX_DEPTH,
    rate: float = boosting.LEARNING_RATE,
) -> TrainedDirectionModel:
    """Split, fit the scaler on train rows, boost with early stopping, save scaler, model and importances.

    ``features`` is read several times, so it should be a stored table.
    """
    rows = with_chrono_split(features)
    scaler = fitted_scaler(rows)
    data = model_matrix(rows, scaler)
    result = boosting.fit_logistic_boosting(
        data.where(F.col("split") == "train"), data.where(F.col("split") == "validation"), "features", depth=depth, rate=rate
    )
    trained = TrainedDirectionModel(model_dir, scaler, result, data)
    scaler.save(spark, trained.scaler_path)
    result.model.save(spark, trained.model_path)
    write_importances(importances_frame(spark, result.model), trained.importances_path)
    return trained


def train_direction(
    spark: SparkSession,
    base_dir: str,
    model_dir: str,
    depth: int = boosting.MAX_DEPTH,
    rate: float = boosting.LEARNING_RATE,
) -> TrainedDirectionModel:
    """Train the direction model on the feature table built from ``bar_feed`` under ``base_dir``."""
    return train_direction_from_features(spark, materialized_features(spark, base_dir), model_dir, depth, rate)


def train_direction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, stop early on validation loss, save, and report rows, positives and metrics per split."""
    trained = train_direction(spark, base_dir, work_path(spark, "direction-model", fresh=True))
    scored = trained.result.model.transform(trained.data)
    return split_report(scored, trained.result.n_trees)


def score_saved(spark: SparkSession, features: DataFrame, model_dir: str) -> DataFrame:
    """Score feature rows with a saved scaler and model: probability of up and a 0/1 prediction."""
    scaler = FittedScaler.load(spark, os.path.join(model_dir, "scaler"))
    model = boosting.TreeEnsemble.load(spark, os.path.join(model_dir, "model"))
    scored = model.transform(scaler.transform(features, model.features))
    return scored.select(*FEATURE_KEY, F.col("prob").alias("prob_up"), "prediction")


def score_with_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save a model, then reload scaler and model from storage and score every feature row."""
    features = materialized_features(spark, base_dir)
    trained = train_direction_from_features(spark, features, work_path(spark, "direction-model", fresh=True))
    return score_saved(spark, features, trained.model_dir)


def boosting_validation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation log loss per boosting round and the round kept by the ten-round patience rule."""
    trained = train_direction(spark, base_dir, work_path(spark, "direction-model", fresh=True))
    res = trained.result
    rows = [(i, float(loss), i == res.best_round) for i, loss in enumerate(res.curve)]
    return spark.createDataFrame(rows, "round int, val_log_loss double, best boolean")


def feature_importances(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The model inputs ranked by the trained model's normalised importance (also written as CSV)."""
    trained = train_direction(spark, base_dir, work_path(spark, "direction-model", fresh=True))
    return importances_frame(spark, trained.result.model, k=k)


TUNING_GRID = [(3, 0.05), (3, 0.1), (6, 0.05), (6, 0.1)]


def tune_on_validation(spark: SparkSession, base_dir: str, parallelism: int = len(TUNING_GRID)) -> DataFrame:
    """Depth and learning rate chosen by validation log loss over a small grid, train split only.

    The grid points are independent fits; like MLlib's ``CrossValidator``
    they are submitted from a small thread pool so Spark schedules them
    side by side.
    """
    rows = split_feature_rows(spark, base_dir)
    data = model_matrix(rows, fitted_scaler(rows))
    train, val = data.where(F.col("split") == "train"), data.where(F.col("split") == "validation")

    def evaluate(point):
        depth, rate = point
        res = boosting.fit_logistic_boosting(train, val, "features", depth=depth, rate=rate)
        loss = res.model.transform(val).agg(F.avg(log_loss_term("prob", "target"))).first()[0]
        return depth, rate, res.n_trees, float(loss) if loss is not None else None

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(evaluate, TUNING_GRID))
    best = min(results, key=lambda r: (float("inf") if r[3] is None else r[3], r[0], r[1]))
    out = [(d, r, n, loss, (d, r) == (best[0], best[1])) for d, r, n, loss in results]
    return spark.createDataFrame(out, "max_depth int, learning_rate double, n_trees int, val_log_loss double, chosen boolean")


def baseline_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic-regression and random-forest baselines on the same split and inputs, per split."""
    rows = split_feature_rows(spark, base_dir)
    data = vector_matrix(rows, fitted_scaler(rows))
    train = data.where(F.col("split") == "train")
    models = {
        "logistic": LogisticRegression(featuresCol="vec", labelCol="target", maxIter=100),
        "forest": RandomForestClassifier(featuresCol="vec", labelCol="target", numTrees=100, seed=42),
    }
    reports = []
    for name, estimator in models.items():
        scored = probability_up(estimator.fit(train).transform(data))
        metrics = per_split_metrics(scored)
        reports.append(
            metrics.select(F.lit(name).alias("model"), "split", F.col("n").alias("rows"), "accuracy", "precision", "recall", "f1")
        )
    return reports[0].unionByName(reports[1])


def return_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted regression of the five-bar forward return with early stopping; error per split vs a mean baseline."""
    rows = split_feature_rows(spark, base_dir)
    data = vector_matrix(rows, fitted_scaler(rows)).withColumn("y", ratio("future_close", "close") - 1)
    data = data.where(F.col("y").isNotNull())  # a bar that closed at 0 has no return
    train, val = data.where(F.col("split") == "train"), data.where(F.col("split") == "validation")
    res = boosting.fit_with_patience(train, val, label="y")
    mean_y = train.agg(F.avg("y")).first()[0]
    scored = res.model.transform(data)
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("prediction") - F.col("y"), 2)).alias("mse"),
        F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("mae"),
        F.avg(F.pow(F.col("y") - F.lit(mean_y), 2)).alias("baseline_mse"),
    )
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return names.join(agg, "split", "left").select(
        "split", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "mse", "mae", "baseline_mse"
    )


# ---------------------------------------------------------------- input drift


def feature_drift_of(split_rows: DataFrame, scaler: FittedScaler) -> DataFrame:
    """Per series, UTC day and model input: the day's mean and its shift from the training mean.

    ``shift`` is (day mean - training mean) / training scale, the drift in
    training standard deviations. The inputs are unpivoted in one projection
    and averaged with one aggregate; the 19 fitted pairs are literals.
    """
    day = F.date_from_unix_date(F.floor(F.unix_millis("timestamp") / F.lit(86_400_000)).cast("int"))
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("x"), F.lit(m).alias("m"), F.lit(s).alias("s"))
            for name, m, s in zip(scaler.features, scaler.centres, scaler.scales)
        ]
    )
    long = split_rows.select(*SERIES, day.alias("day"), F.explode(pairs).alias("p"))
    agg = long.groupBy(*SERIES, "day", "p.feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p.x").alias("mean"),
        F.first("p.m").alias("train_mean"),
        F.first("p.s").alias("train_scale"),
    )
    return agg.select(
        *SERIES, "day", "feature", "rows", "mean", "train_mean",
        ((F.col("mean") - F.col("train_mean")) / F.col("train_scale")).alias("shift"),
    )


def feature_drift_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily drift of every model input per series, against the training split's statistics."""
    rows = split_feature_rows(spark, base_dir)
    return feature_drift_of(rows, fitted_scaler(rows))


FEATURE_DRIFT_BY_SERIES_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + _SPLIT_CTE
    + _TRAIN_STATS_CTE
    + """,
long AS (
"""
    + "\nUNION ALL\n".join(
        f"    SELECT exchange, symbol, timeframe, CAST(\"timestamp\" AS DATE) AS day, '{c}' AS feature, "
        f"CAST({c} AS DOUBLE) AS x, m{i} AS m, s{i} AS s FROM split_rows, train_stats"
        for i, c in enumerate(MODEL_INPUTS)
    )
    + """
)
SELECT exchange, symbol, timeframe, day, feature, count(*) AS rows, avg(x) AS mean, any_value(m) AS train_mean,
    (avg(x) - any_value(m)) / any_value(s) AS shift
FROM long GROUP BY exchange, symbol, timeframe, day, feature
"""
)


# ---------------------------------------------------------------- walk-forward evaluation

WALK_FORWARD_SCHEMA = (
    "fold int, test_from timestamp, test_to timestamp, train_rows long, validation_rows long, test_rows long, "
    "positives long, accuracy double, precision double, recall double, f1 double, log_loss double"
)


def walk_forward_of(features: DataFrame, folds: int = 5) -> DataFrame:
    """Train on all rows before each of ``folds`` consecutive periods and test on that period.

    Rows are ordered by time over all series and cut into folds + 1 equal parts; the first part is only
    trained on. The latest 15% of a fold's past decide when its training stops. Folds without rows are
    left out. Only each fold's one row of metrics and the keys of the rows at which its parts begin reach
    the driver. ``features`` is read several times, so it should be a stored table.
    """
    spark = features.sparkSession
    n = features.count()
    parts = {}
    for fold in range(1, folds + 1):
        past, until = n * fold // (folds + 1), n * (fold + 1) // (folds + 1)
        if 0 < past < until:
            parts[fold] = past - int(past * VALIDATION_FRACTION), past, until
    # Rows are told apart by the keys at which parts begin, so only keys are numbered and no row is moved.
    limits = {at for part in parts.values() for at in part if at < n}
    order = ["timestamp", *SERIES]
    numbered = global_chrono_split_of(features.select(*FEATURE_KEY)).where(F.col("row_index").isin(*limits))
    starts = {row["row_index"]: row for row in numbered.select("row_index", F.unix_micros("timestamp").alias("at"), *SERIES).collect()}

    def before(index: int) -> Column:
        if index >= n:
            return F.lit(True)
        key = starts[index]
        return F.struct(*order) < F.struct(F.timestamp_micros(F.lit(key["at"])), *[F.lit(key[c]) for c in SERIES])

    def report_of(fold: int) -> tuple:
        validation_from, past, until = parts[fold]
        held_out = past - validation_from
        split = F.when(before(validation_from), "train").when(before(past), "validation").otherwise("test")
        part = features.where(before(until)).withColumn("split", split)
        data = model_matrix(part, fitted_scaler(part))
        trained = boosting.fit_logistic_boosting(data.where("split = 'train'"), data.where("split = 'validation'"), "features")
        tested = data.where("split = 'test'")
        report = split_report(trained.model.transform(tested), trained.n_trees).where("split = 'test'").first()
        first, last = tested.agg(F.min("timestamp"), F.max("timestamp")).first()
        metrics = [report[c] for c in ("positives", "accuracy", "precision", "recall", "f1", "log_loss")]
        return fold, first, last, past - held_out, held_out, until - past, *metrics

    # Folds don't depend on each other, so the cluster works on all of them at once.
    with ThreadPoolExecutor(folds) as pool:
        reports = list(pool.map(report_of, parts))
    return spark.createDataFrame(reports, WALK_FORWARD_SCHEMA)


def walk_forward_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the direction model on five consecutive periods, each trained on the past alone."""
    return walk_forward_of(materialized_features(spark, base_dir))

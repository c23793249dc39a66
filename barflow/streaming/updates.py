"""Streams that publish what a micro-batch of the live feed changed: feature updates and predictions.

Both build on the maintained feature table (`streaming.monitors.FeatureTableSink`), which re-evaluates
only the rows that a batch can change. Every batch writes its own folder, so a replayed batch replaces
its entries instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators.features import complete
from barflow.plans.features import BUILD_FEATURE_TABLE_SQL
from barflow.plans.training import score_saved, train_direction
from barflow.schema import BAR_FEED, FEATURE_KEY, FEATURE_TABLE_COLUMNS, MODEL_INPUTS
from barflow.session import work_path
from barflow.streaming.bars import read_stream
from barflow.streaming.monitors import FEATURE_STATE_SCHEMA, FeatureTableSink
from barflow.streaming.tables import BATCH, latest_versions, not_rewritten, read_batches, run_available, write_batch

VALUES = [c for c in FEATURE_TABLE_COLUMNS if c not in FEATURE_KEY]
TOLERANCE = 1e-9


class _BatchLog:
    """A table of one folder per micro-batch next to the maintained feature table."""

    schema: T.StructType

    def __init__(self, root: str):
        self.features = FeatureTableSink(root)
        self.log = f"{root}/log"

    def entries(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        held = read_batches(spark, self.log, self.schema)
        if held is None:
            return spark.createDataFrame([], T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())]))
        return held if before_batch is None else held.where(F.col(BATCH) < F.lit(before_batch))

    def reassessed(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Apply the batch to the feature table and return the rows it re-evaluated."""
        self.features(batch, batch_id)
        return read_batches(batch.sparkSession, self.features.rows, FEATURE_STATE_SCHEMA).where(F.col(BATCH) == F.lit(batch_id)).drop(BATCH)


# ---------------------------------------------------------------- feature updates


class UpdateLogSink(_BatchLog):
    """Logs the feature rows that each micro-batch added, changed or removed, and no others.

    ``removed`` marks a row that is no longer part of the feature table; its values are those the bar
    has now. A value counts as changed if it differs from the one last logged by more than rounding.
    """

    schema = T.StructType([f for f in FEATURE_STATE_SCHEMA.fields if f.name in FEATURE_TABLE_COLUMNS] + [T.StructField("removed", T.BooleanType())])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.reassessed(batch, batch_id)
        before = latest_versions(self.entries(batch.sparkSession, batch_id), FEATURE_KEY, "timestamp").where(~F.col("removed"))
        before = before.select(*FEATURE_KEY, F.struct(*VALUES).alias("_old"))
        joined = rows.join(before, FEATURE_KEY, "left")
        known = F.col("_old").isNotNull()
        differs = F.lit(False)
        for name in VALUES:
            differs = differs | _moved(F.col(f"_old.{name}"), F.col(name))
        changed = joined.where(F.when(F.col("complete"), ~known | differs).otherwise(known))
        write_batch(changed.select(*FEATURE_KEY, *VALUES, (~F.col("complete")).alias("removed")), self.log, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The feature table that applying the log gives, with the batch that last changed each row."""
        held = latest_versions(self.entries(spark), FEATURE_KEY, "timestamp").where(~F.col("removed"))
        return held.select(*FEATURE_TABLE_COLUMNS, F.col(BATCH).alias("batch_id"))


def _moved(old: Column, new: Column) -> Column:
    return F.coalesce(F.abs(new - old) > F.lit(TOLERANCE) * F.abs(old), F.lit(True))


def stream_late_bar_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log the feature rows that new, late and revised bars change; return the latest entry of each."""
    root = work_path(spark, "stream-updates", fresh=True)
    run_available(read_stream(spark, base_dir, BAR_FEED, "bar_feed"), UpdateLogSink(root), f"{root}/checkpoint")
    return UpdateLogSink(root).current(spark)


#: What the log comes to after all input, without the batch numbers.
LATE_BAR_CORRECTIONS_SQL = BUILD_FEATURE_TABLE_SQL

# ---------------------------------------------------------------- live predictions


class PredictionSink(_BatchLog):
    """Scores the bars of each micro-batch, and earlier ones whose inputs it changed.

    The newest bars are scored too, before their outcome is known. A bar whose inputs are no longer
    complete gets an empty prediction, which takes the earlier one back.
    """

    schema = T.StructType(
        [f for f in FEATURE_STATE_SCHEMA.fields if f.name in FEATURE_KEY]
        + [T.StructField("prob_up", T.DoubleType()), T.StructField("prediction", T.IntegerType())]
    )

    def __init__(self, root: str, model_dir: str):
        super().__init__(root)
        self.model_dir = model_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.reassessed(batch, batch_id)
        usable = complete(rows, MODEL_INPUTS)
        scored = score_saved(batch.sparkSession, rows.where(usable), self.model_dir)
        empty = rows.where(~usable).select(*FEATURE_KEY, F.lit(None).cast("double").alias("prob_up"), F.lit(None).cast("int").alias("prediction"))
        write_batch(scored.unionByName(empty), self.log, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest prediction of every bar that has one."""
        return not_rewritten(self.entries(spark), "timestamp").where(F.col("prob_up").isNotNull()).drop(BATCH)


def stream_live_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the direction model, then score the live feed with it as bars arrive."""
    root = work_path(spark, "stream-predictions", fresh=True)
    trained = train_direction(spark, base_dir, f"{root}/model")
    sink = PredictionSink(f"{root}/bars", trained.model_dir)
    run_available(read_stream(spark, base_dir, BAR_FEED, "bar_feed"), sink, f"{root}/checkpoint")
    return sink.current(spark)

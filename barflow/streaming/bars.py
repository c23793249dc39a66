"""Streaming bar jobs: a deduplicated bar table from the live feed, and one-minute
bars from the trade stream.

The feed stream keeps the first-arrived message of each bar. Within a
micro-batch the smallest recv_seq wins (an aggregate); across batches a
message is written only when its bar is not held yet or it arrived with a
smaller recv_seq, so a bar is normally written once, and a reader resolving
the table by smallest recv_seq is exact even for out-of-order delivery. No
bar is dropped for lateness.

The trade stream deduplicates trades in operator state (no watermark, so a
late trade is never dropped) and keeps running per-minute aggregates; each
batch's updated minutes are written, and readers take the latest version of
each minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.columns import MS_PER_DAY, finite, floor_ms, ms_to_timestamp
from barflow.operators.bars import first_arrivals
from barflow.plans.ingest import BUILD_BARS_FROM_TICKS_SQL, INGEST_BAR_FEED_SQL
from barflow.schema import BAR_FEED, BAR_KEY, BAR_VALUES, SERIES, TICKS
from barflow.session import work_path
from barflow.sources.tables import is_folder, table_path
from barflow.streaming.tables import BATCH, earlier_batches, read_batches, run_available, write_batch

# ---------------------------------------------------------------- sources


def read_stream(spark: SparkSession, directory: str, schema: T.StructType, name: str | None = None, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files in ``directory``.

    With a name, only that table is read: the files of the folder ``<name>.parquet``, or the single file of that name.
    """
    reader = spark.readStream.schema(schema)
    if name and is_folder(spark, table_path(directory, name)):
        directory = table_path(directory, name)
    elif name:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(directory)


# ---------------------------------------------------------------- first-arrival bar table

BAR_TABLE_SCHEMA = T.StructType([f for f in BAR_FEED.fields])


# Days of bars that share a folder. Folders follow the time that a batch spans, not its number of series.
PERIOD_DAYS = 30
PERIOD = "_period"


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn(PERIOD, F.floor(F.col("open_time_ms") / F.lit(PERIOD_DAYS * MS_PER_DAY)).cast("long"))


class FirstArrivalSink:
    """foreachBatch sink maintaining the first-arrived message of every bar.

    Rows are stored per batch and partitioned by 30-day period, so a batch
    reads back only the periods its own messages fall in (dynamic partition
    pruning on the small set of touched periods).
    """

    def __init__(self, table: str):
        self.table = table

    def held(self, spark: SparkSession) -> DataFrame | None:
        return read_batches(spark, self.table, BAR_TABLE_SCHEMA, extra=[T.StructField(PERIOD, T.LongType())])

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        candidates = _with_period(first_arrivals(batch))
        held = earlier_batches(self.held(batch.sparkSession), batch_id)
        if held is None:
            return candidates
        periods = candidates.select(PERIOD).distinct()
        touched = held.join(F.broadcast(periods), PERIOD, "left_semi")
        best = touched.groupBy(*BAR_KEY).agg(F.min("recv_seq").alias("_held"))
        joined = candidates.join(best, BAR_KEY, "left")
        return joined.where(F.col("_held").isNull() | (F.col("recv_seq") < F.col("_held"))).drop("_held")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the new rows of a batch, in files that follow the size of each period."""
        write_batch(rows.hint("rebalance", F.col(PERIOD)), self.table, batch_id, [PERIOD])

    def inserted(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that a batch has stored."""
        return self.held(spark).where(F.col(BATCH) == F.lit(batch_id)).drop(BATCH)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The held rows are read only from earlier batches' folders, so writing
        # this batch's folder while reading the table is safe, also on a retry.
        self.write(self.new_rows(batch, batch_id), batch_id)


def read_bar_table(spark: SparkSession, table: str) -> DataFrame:
    """The current bar table: the smallest recv_seq per bar over all written batches."""
    held = FirstArrivalSink(table).held(spark)
    if held is None:
        return spark.createDataFrame([], BAR_TABLE_SCHEMA)
    return first_arrivals(held.drop("_batch", PERIOD))


BAR_STREAM_COLUMNS = [*SERIES, "timestamp", *BAR_VALUES, "recv_seq", "received_at"]


def run_bar_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str, name: str | None = "bar_feed", max_files: int | None = None) -> None:
    run_available(read_stream(spark, source_dir, BAR_FEED, name, max_files), FirstArrivalSink(table), checkpoint)


def stream_bar_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the bar feed into a deduplicated bar table that survives restarts; return the table."""
    root = work_path(spark, "stream-bar-feed", fresh=True)
    run_bar_stream(spark, base_dir, f"{root}/bars", f"{root}/checkpoint")
    bars = read_bar_table(spark, f"{root}/bars")
    return bars.select(*SERIES, ms_to_timestamp("open_time_ms").alias("timestamp"), *BAR_VALUES, "recv_seq", "received_at")


# ---------------------------------------------------------------- trades to minute bars

MINUTE_BAR_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bucket_ms", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trades", T.LongType()),
        T.StructField("pv", T.DoubleType()),
    ]
)


def minute_bar_updates(ticks: DataFrame, bar_ms: int = 60_000) -> DataFrame:
    """Running per-minute aggregates of valid, deduplicated trades (a stateful streaming plan)."""
    trades = ticks.dropDuplicates(["exchange", "trade_id"])
    valid = trades.where(finite("price").isNotNull() & finite("qty").isNotNull() & (F.col("qty") >= 0))
    order = F.struct(F.col("ts"), F.col("trade_id"))
    return valid.groupBy("exchange", "symbol", floor_ms(F.unix_millis("ts"), bar_ms).alias("bucket_ms")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("price") * F.col("qty")).alias("pv"),
    )


class MinuteBarSink:
    def __init__(self, table: str):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.table, batch_id)


def read_minute_bars(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of each minute bar over all written batches."""
    held = read_batches(spark, table, MINUTE_BAR_SCHEMA)
    key = ["exchange", "symbol", "bucket_ms"]
    rest = [c for c in MINUTE_BAR_SCHEMA.fieldNames() if c not in key]
    latest = held.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("_batch")).alias("b")).select(*key, "b.*")
    return latest.select(
        "exchange",
        "symbol",
        ms_to_timestamp("bucket_ms").alias("timestamp"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trades",
        F.when(F.col("volume") != 0, F.col("pv") / F.col("volume")).alias("vwap"),
    )


def run_tick_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str, name: str | None = "ticks", max_files: int | None = None) -> None:
    updates = minute_bar_updates(read_stream(spark, source_dir, TICKS, name, max_files))
    run_available(updates, MinuteBarSink(table), checkpoint, output_mode="update")


def stream_ticks_to_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream trades into one-minute bars with checkpointed state; return the final bars."""
    root = work_path(spark, "stream-ticks", fresh=True)
    run_tick_stream(spark, base_dir, f"{root}/minutes", f"{root}/checkpoint")
    return read_minute_bars(spark, f"{root}/minutes")


# The streamed bar table must end equal to the batch ingest; the minute bars to the batch tick bars.
STREAM_BAR_FEED_SQL = INGEST_BAR_FEED_SQL
STREAM_TICKS_TO_BARS_SQL = BUILD_BARS_FROM_TICKS_SQL

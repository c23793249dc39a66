"""Micro-batch tables for Structured Streaming sinks.

A stream sink writes each micro-batch into its own folder
``<table>/_batch=<id>``, partitioned by series inside. Writing a batch
overwrites exactly that folder, so a batch that Spark replays after a
failure or restart rewrites the same rows and never duplicates them; the
stream's checkpoint records which batches are committed. Readers resolve
the batches into the current table (first arrival, latest version, or
latest snapshot per key), reading only the partitions they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.schema import SERIES
from barflow.sources.tables import _exists

BATCH = "_batch"
# Most rows, of one series and batch each, that are sent to every task.
MOST_BROADCAST = 1_000_000


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows, replacing anything an earlier attempt of the batch wrote."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table, batch_id))


def stored_batch(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write rows that a micro-batch reads several times, and read them back."""
    write_batch(df, table, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_path(table, batch_id))


def read_batches(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
    extra: list[T.StructField] | None = None,
) -> DataFrame | None:
    """All written batches with their ``_batch`` number, or None before the first batch.

    ``extra`` declares partition columns that are not part of ``schema``.
    """
    if not _exists(spark, table):
        return None
    fields = list(schema.fields) + list(extra or [])
    names = {f.name for f in fields}
    for p in partition_by or []:
        if p not in names:
            fields.append(T.StructField(p, T.StringType()))
    fields.append(T.StructField(BATCH, T.LongType()))
    return spark.read.schema(T.StructType(fields)).option("basePath", table).parquet(table)


def run_available(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``sink`` (a foreachBatch function) and stop.

    Progress and operator state live under ``checkpoint``; running again
    with the same checkpoint resumes after the last committed batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def series_of(df: DataFrame) -> DataFrame:
    return df.select(*SERIES).distinct()


def earlier_batches(held: DataFrame | None, batch_id: int) -> DataFrame | None:
    return None if held is None else held.where(F.col(BATCH) < F.lit(batch_id))


def _starts(held: DataFrame, time: str) -> DataFrame:
    return held.groupBy(*SERIES, BATCH).agg(F.min(time).alias("_start"))


def not_rewritten(held: DataFrame, time: str) -> DataFrame:
    """The latest version of every row, if each batch writes all rows of its series from some time on.

    A row is the latest if it lies before everything that later batches wrote of its series, so
    versions needn't be grouped by row.
    """
    later = Window.partitionBy(*SERIES).orderBy(BATCH).rowsBetween(1, Window.unboundedFollowing)
    ends = _starts(held, time).select(*SERIES, BATCH, F.min("_start").over(later).alias("_end"))
    if ends.count() <= MOST_BROADCAST:
        ends = F.broadcast(ends)
    return held.join(ends, [*SERIES, BATCH]).where(F.col("_end").isNull() | (F.col(time) < F.col("_end"))).drop("_end")


def latest_versions(held: DataFrame, key: list[str], time: str) -> DataFrame:
    """The version of each row with the largest batch number, which stays as ``_batch``.

    Only rows that lie where a second batch wrote to their series can have several versions.
    """
    second = _starts(held, time).groupBy(*SERIES).agg(F.get(F.sort_array(F.collect_list("_start")), F.lit(1)).alias("_second"))
    known = held.join(F.broadcast(second), SERIES)
    alone = F.col("_second").isNull() | (F.col(time) < F.col("_second"))
    rest = [c for c in held.columns if c not in key]
    latest = known.where(~alone).groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("_latest"))
    return known.where(alone).select(*key, *rest).unionByName(latest.select(*key, "_latest.*"))

"""Intermediate tables of the training-data operators, kept in the shared working folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.session import written


def arrow_uri(spark: SparkSession, path: str) -> str:
    """The place that Spark means by path, in the form that Arrow's file systems open in tasks.

    A path without a scheme lies in the cluster's default file system, which may not be a local one.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return arrow_scheme(store.makeQualified(place).toString())


def arrow_scheme(uri: str) -> str:
    """Hadoop has several names for S3, Arrow has one."""
    scheme, _, rest = uri.partition("://")
    return f"s3://{rest}" if scheme in ("s3a", "s3n") else uri


def broadcast_if_small(df: DataFrame, most_rows: int = 4_000_000) -> DataFrame:
    """df marked for broadcasting if it has few rows; for tables of a few short columns only.

    Beyond that, Spark joins it by shuffle.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """All rows with their place in the given order, from 0.

    Spark sorts them by range, so no group has to fit one task; only the row counts of the parts are added
    up in one place. Rows that are equal in all columns of order may change places.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(dealt.withColumn("_row", F.monotonically_increasing_id()), "ordered")
    part, row = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = counts.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    return rows.join(F.broadcast(before), part == F.col("_part")).withColumn(name, F.col("_before") + row).drop("_row", "_part", "_before")


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """Rows of sorted batches, one list for each value of the keys."""
    held, current = [], None
    for batch in batches:
        for row in batch.to_pylist():
            key = [row[k] for k in keys]
            if held and key != current:
                yield held
                held = []
            current = key
            held.append(row)
    if held:
        yield held


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")

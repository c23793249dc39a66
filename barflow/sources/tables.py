"""Readers for the market tables, always with a declared schema.

A missing input is an error, never an empty result: a job that silently
reads nothing would overwrite good output with nothing.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.schema import BAR_VALUES, SERIES, TABLE_SCHEMAS


class MissingInputError(FileNotFoundError):
    """Raised when a job's input table does not exist."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, with or without a scheme, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    store, hadoop_path = _file_system(spark, path)
    return store.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, hadoop_path = _file_system(spark, path)
    return store.exists(hadoop_path) and store.getFileStatus(hadoop_path).isDirectory()


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read Parquet at path, failing with MissingInputError if it is absent."""
    if not _exists(spark, path):
        raise MissingInputError(f"input not found: {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the named market tables from base_dir with its declared schema."""
    return read_parquet(spark, table_path(base_dir, name), TABLE_SCHEMAS.get(name))


def bar_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bar_feed")


def ohlcv_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ohlcv_pages")


def ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticks")


def trade_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_archive")


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scores")


def instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "instruments")


def by_series(bars: DataFrame) -> DataFrame:
    """Bars dealt out by series for writing: Spark joins small series in one task and splits large ones.

    So the number of files follows from the size of the series, not from the
    number of tasks that made the bars.
    """
    return bars.hint("rebalance", *[F.col(c) for c in SERIES])


def _bars_of_file(df: DataFrame, *series: Column) -> DataFrame:
    """Keyed bars from a ``timestamp`` column, in nanoseconds if it is a whole number, and the five values."""
    kind = df.schema["timestamp"].dataType
    ms = F.floor(F.col("timestamp") / F.lit(1_000_000)) if isinstance(kind, T.LongType) else F.unix_millis("timestamp")
    return df.select(
        *[name.alias(c) for c, name in zip(SERIES, series)],
        ms.cast("long").alias("open_time_ms"),
        F.timestamp_millis(ms.cast("long")).alias("timestamp"),
        *[F.col(c).cast("double").alias(c) for c in BAR_VALUES],
    )


def read_series_file(spark: SparkSession, path: str, exchange: str, symbol: str, timeframe: str) -> DataFrame:
    """Read a single-series bar file (a ``timestamp`` column and the five values) as keyed bars.

    Files written by pandas store the time index in nanoseconds, which Spark
    only reads as a whole number; this sets ``spark.sql.legacy.parquet.nanosAsLong``
    for the session and converts either encoding to ``open_time_ms``.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return _bars_of_file(read_parquet(spark, path), F.lit(exchange), F.lit(symbol), F.lit(timeframe))


def series_file(folder: str, exchange: str, symbol: str, timeframe: str) -> str:
    """Where a series' bar file lies: folder/exchange/symbol/timeframe.parquet.

    Characters other than letters and digits are percent-encoded, so that no
    two series share a file, whatever their names hold, and none is hidden.
    """
    names = ["".join(c if c.isascii() and c.isalnum() else quote(c, safe="") if c not in "_.-~" else f"%{ord(c):02X}" for c in name) for name in (exchange, symbol, timeframe)]
    return f"{folder.rstrip('/')}/{'/'.join(names)}.parquet"


def read_series_files(spark: SparkSession, folder: str, series: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Keyed bars of all series files below a folder in one scan, or of the named series only.

    The files hold no series names; these come from each file's own path. A
    named series without a file is an error, and so is a folder without files.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    paths = [folder] if series is None else [series_file(folder, *names) for names in series]
    for path in paths:
        if not _exists(spark, path):
            raise MissingInputError(f"input not found: {path}")
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(*paths)
    # The path is encoded once more where Spark reports it.
    parts = F.split(F.regexp_replace(F.url_decode("_metadata.file_path"), r"\.parquet$", ""), "/")
    return _bars_of_file(files, *[F.url_decode(F.element_at(parts, at)) for at in (-3, -2, -1)])

"""Feature-table jobs: build, write, and the queries that read the feature table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.columns import ratio
from barflow.operators.bars import timed_feed
from barflow.operators.ema import exact_ema
from barflow.operators.features import feature_table
from barflow.operators.sequence import CHUNK_ROWS, add_chunk, by_chunk, index_series
from barflow.plans.bars_sql import FEATURE_ROWS_CTE, FIRST_ARRIVAL_BARS_CTE, VOLUME_EMA_CTE, with_ctes
from barflow.schema import FEATURE_TABLE_COLUMNS, MODEL_INPUTS, SERIES
from barflow.sources import tables


def build_feature_table(spark: SparkSession, base_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Fourteen volume and price features, the five-bar-ahead close and the label for every
    complete first-arrived bar of ``bar_feed``; rows with any missing value are dropped."""
    return feature_table(tables.bar_feed(spark, base_dir), chunk_rows)


def features_without_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same rows without ``volume_ema_10``: no Python step, for jobs that don't read that column."""
    return feature_table(tables.bar_feed(spark, base_dir), average=False)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Overwrite the feature table at ``path``, partitioned by series."""
    tables.by_series(features).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*SERIES).parquet(
        path
    )


def run_feature_job(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Read the feed (failing if it is missing), build and overwrite the feature table."""
    features = build_feature_table(spark, base_dir)
    write_feature_table(features, out_path)
    return spark.read.parquet(out_path)


BUILD_FEATURE_TABLE_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + """
SELECT exchange, symbol, timeframe, "timestamp", open, high, low, close, volume, volume_sma_10,
       volume_ema_10, volume_change, relative_volume_10, volume_ma_spike, volume_std_spike,
       volume_spike, price_change, price_change_vol, body_abs, body_abs_vol, volume_lag_1,
       price_change_lag_1, relative_volume_10_lag_1, future_close, target
FROM feature_rows
"""
)


def volume_spike_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete feature rows whose volume is strictly above its 20-bar mean plus two sample
    deviations, with the close five bars later and whether it was higher."""
    features = features_without_average(spark, base_dir)
    return features.where(F.col("volume_spike") == 1).select(
        *SERIES,
        "timestamp",
        "close",
        "volume",
        "volume_ma_spike",
        "volume_std_spike",
        "future_close",
        "target",
    )


VOLUME_SPIKE_DIRECTION_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + """
SELECT exchange, symbol, timeframe, "timestamp", close, volume, volume_ma_spike, volume_std_spike,
       future_close, target
FROM feature_rows WHERE volume_spike = 1
"""
)


def volume_ema(spark: SparkSession, base_dir: str, span: float = 1440, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Exact EMA of volume per series over its whole history (missing volumes hold the EMA)."""
    feed = timed_feed(tables.bar_feed(spark, base_dir))
    indexed = index_series(feed, SERIES, first_by="recv_seq")
    chunked = by_chunk(add_chunk(indexed, chunk_rows), SERIES)
    out = exact_ema(chunked, SERIES, "volume", span, out="ema")
    return out.select(*SERIES, "timestamp", "volume", "ema")


def volume_ema_long_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 1440-bar-span EMA of volume on every bar (one day of one-minute bars)."""
    return volume_ema(spark, base_dir, 1440)


VOLUME_EMA_LONG_SPAN_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, VOLUME_EMA_CTE.replace("{alpha}", "(2.0 / 1441.0)"))
    + """
SELECT b.exchange, b.symbol, b.timeframe, b."timestamp", b.volume, s.e AS ema
FROM numbered_bars b JOIN ema_scan s USING (exchange, symbol, timeframe, rn)
"""
)


def head_rows(features: DataFrame, k: int = 5) -> DataFrame:
    """The k earliest feature rows of each series with their 1-based rank."""
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    ranked = features.select(*SERIES, "timestamp", F.row_number().over(w).alias("rn"), "close", "volume", "target")
    return ranked.where(F.col("rn") <= k)


def head_per_series(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The first k feature rows of each series by time."""
    return head_rows(features_without_average(spark, base_dir), k)


HEAD_PER_SERIES_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + """
SELECT * FROM (
    SELECT exchange, symbol, timeframe, "timestamp",
           CAST(row_number() OVER (PARTITION BY exchange, symbol, timeframe ORDER BY "timestamp") AS INTEGER) AS rn,
           close, volume, target
    FROM feature_rows)
WHERE rn <= 5
"""
)


CORRELATION_VARIABLES = [*MODEL_INPUTS, "target"]


def feature_correlations_of(features: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of model inputs and the label.

    One distributed pass computes the whole correlation matrix (MLlib
    ``Correlation``); only the 20 x 20 matrix reaches the driver. A constant
    variable gives NULL.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    doubles = features.select(*[F.col(c).cast("double").alias(c) for c in CORRELATION_VARIABLES])
    vectors = VectorAssembler(inputCols=CORRELATION_VARIABLES, outputCol="_v").transform(doubles).select("_v")
    # The matrix takes several passes over its input; keep the vectors for them, then release.
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        matrix = Correlation.corr(vectors, "_v").first()[0].toArray()
    finally:
        vectors.unpersist()
    rows = [
        (x, y, None if matrix[i, j] != matrix[i, j] else float(matrix[i, j]))
        for i, x in enumerate(CORRELATION_VARIABLES)
        for j, y in enumerate(CORRELATION_VARIABLES)
        if j > i
    ]
    return features.sparkSession.createDataFrame(rows, "x string, y string, corr double")


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation between every pair of the 19 model inputs and the label, all series pooled."""
    return feature_correlations_of(build_feature_table(spark, base_dir))


FEATURE_CORRELATIONS_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN stddev_pop({x}) = 0 OR stddev_pop({y}) = 0 THEN NULL "
        f"ELSE corr(CAST({x} AS DOUBLE), CAST({y} AS DOUBLE)) END AS corr FROM feature_rows"
        for i, x in enumerate(CORRELATION_VARIABLES)
        for y in CORRELATION_VARIABLES[i + 1 :]
    )
)


def spike_forward_returns_of(features: DataFrame) -> DataFrame:
    fwd = ratio("future_close", "close") - F.lit(1.0)
    framed = features.select(*SERIES, "volume_spike", "target", fwd.alias("r"))
    return framed.groupBy(*SERIES, "volume_spike").agg(
        F.count(F.lit(1)).alias("bars"),
        F.avg(F.col("target").cast("double")).alias("up_rate"),
        F.avg("r").alias("mean_forward_return"),
        F.avg(F.when(F.abs("r") > 0.01, 1.0).otherwise(0.0)).alias("big_move_share"),
    )


def spike_forward_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up-rate and mean five-bar forward return after volume-spike bars versus other bars, per series."""
    return spike_forward_returns_of(features_without_average(spark, base_dir))


SPIKE_FORWARD_RETURNS_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + """
SELECT exchange, symbol, timeframe, volume_spike, count(*) AS bars, avg(CAST(target AS DOUBLE)) AS up_rate,
    avg(future_close / close - 1) AS mean_forward_return,
    avg(CASE WHEN abs(future_close / close - 1) > 0.01 THEN 1.0 ELSE 0.0 END) AS big_move_share
FROM feature_rows GROUP BY ALL
"""
)


def profile_of_features(features: DataFrame) -> DataFrame:
    """One row per column: type, rows, filled rows and value range, and the table's time range.

    One pass over the table; numbers have a range, text and times none.
    """
    kinds = {f.name: f.dataType.simpleString() for f in features.schema.fields}
    numbers = [c for c, kind in kinds.items() if kind in ("double", "int")]
    totals = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        *[F.count(c).alias(f"{c}__filled") for c in kinds],
        *[f(F.col(c).cast("double")).alias(f"{c}__{f.__name__}") for c in numbers for f in (F.min, F.max, F.avg)],
    )
    nothing = F.lit(None).cast("double")
    described = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(kind).alias("data_type"),
            F.col("rows"),
            F.col(f"{c}__filled").alias("non_null"),
            *[(F.col(f"{c}__{f}") if c in numbers else nothing).alias(name) for f, name in (("min", "min_value"), ("max", "max_value"), ("avg", "mean_value"))],
            F.col("first_timestamp"),
            F.col("last_timestamp"),
        )
        for i, (c, kind) in enumerate(kinds.items())
    ]
    return totals.select(F.explode(F.array(*described)).alias("c")).select("c.*")


def profile_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, filled values and value range of every column of the feature table."""
    return profile_of_features(build_feature_table(spark, base_dir))


def _profile_sql(position: int, column: str) -> str:
    kind = "string" if column in SERIES else "timestamp" if column == "timestamp" else "int" if column in ("volume_spike", "target") else "double"
    bounds = [f'CAST({f}("{column}") AS DOUBLE)' if kind in ("int", "double") else "CAST(NULL AS DOUBLE)" for f in ("min", "max", "avg")]
    return (
        f"SELECT {position} AS position, '{column}' AS column_name, '{kind}' AS data_type, count(*) AS rows, "
        f'count("{column}") AS non_null, {bounds[0]} AS min_value, {bounds[1]} AS max_value, {bounds[2]} AS mean_value, '
        'min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp FROM feature_rows'
    )


PROFILE_FEATURE_TABLE_SQL = (
    with_ctes(FIRST_ARRIVAL_BARS_CTE, FEATURE_ROWS_CTE)
    + "\n"
    + "\nUNION ALL\n".join(_profile_sql(i, c) for i, c in enumerate(FEATURE_TABLE_COLUMNS))
)

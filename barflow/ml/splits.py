"""Chronological train / validation / test splits.

Split sizes follow two separate truncations computed in binary double
precision: a = floor(n * 0.7), b = a + floor(n * 0.15), so n = 90 gives
62 training rows (a decimal 0.7 would give 63). Positions are dense row
numbers computed without gathering a series or the whole table in one task
(see ``operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.sequence import dense_global_index, index_series
from barflow.schema import SERIES
from barflow.session import written

TRAIN_FRACTION = 0.7
VALIDATION_FRACTION = 0.15


def split_label(position: Column, n: Column) -> Column:
    n_double = n.cast("double")
    a = F.floor(n_double * F.lit(TRAIN_FRACTION))
    b = a + F.floor(n_double * F.lit(VALIDATION_FRACTION))
    return F.when(position < a, "train").when(position < b, "validation").otherwise("test")


def chrono_split_of(features: DataFrame) -> DataFrame:
    """Add ``rn`` (position by time within the series, from 0) and ``split`` to every feature row."""
    timed = features.withColumn("_t", F.unix_millis("timestamp"))
    indexed = index_series(timed, SERIES, order="_t")
    return indexed.withColumn("split", split_label(F.col("rn"), F.col("n"))).drop("_t", "n")


def with_chrono_split(features: DataFrame) -> DataFrame:
    """Add ``split`` to every feature row, as ``chrono_split_of`` does, without moving the rows.

    Only the keys are numbered. What is joined to the rows is one line per
    series: the times at which its validation and test rows begin. ``features``
    is read twice, so it should be a stored table.
    """
    times = features.select(*SERIES, F.unix_millis("timestamp").alias("_t"))
    numbered = index_series(times, SERIES, order="_t").withColumn("split", split_label(F.col("rn"), F.col("n")))
    starts = numbered.groupBy(*SERIES).agg(
        *[F.min(F.when(F.col("split") == s, F.col("_t"))).alias(f"_{s}_from") for s in ("validation", "test")]
    )
    starts = written(starts, "split-starts")
    t = F.unix_millis("timestamp")
    split = F.when(t >= F.col("_test_from"), "test").when(t >= F.col("_validation_from"), "validation").otherwise("train")
    return features.join(F.broadcast(starts), SERIES).withColumn("split", split).drop("_validation_from", "_test_from")


def global_chrono_split_of(features: DataFrame) -> DataFrame:
    """Add ``row_index`` over all series by (timestamp, exchange, symbol, timeframe) and ``split``."""
    timed = features.withColumn("_t", F.unix_millis("timestamp"))
    indexed = dense_global_index(timed, ["_t", *SERIES], "_t", name="row_index", total="_n")
    return indexed.withColumn("split", split_label(F.col("row_index"), F.col("_n"))).drop("_t", "_n")

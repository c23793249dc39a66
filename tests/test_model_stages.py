"""Splits, scalers, metrics and the boosting patience rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from barflow.ml.splits import chrono_split_of, global_chrono_split_of


def _features(spark, n, symbol="A/B"):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("ex", symbol, "1m", base + dt.timedelta(minutes=i)) for i in range(n)]
    return spark.createDataFrame(rows, "exchange string, symbol string, timeframe string, timestamp timestamp")


@pytest.mark.parametrize(
    "n, expected",
    [(1, (0, 0, 1)), (6, (4, 0, 2)), (10, (7, 1, 2)), (90, (62, 13, 15)), (100, (70, 15, 15))],
)
def test_split_sizes_use_binary_truncation(spark, n, expected):
    out = chrono_split_of(_features(spark, n)).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in out}
    assert tuple(counts.get(s, 0) for s in ("train", "validation", "test")) == expected


def test_splits_are_ordered_and_contiguous(spark):
    rows = chrono_split_of(_features(spark, 90)).orderBy("timestamp").collect()
    labels = [r["split"] for r in rows]
    assert labels == ["train"] * 62 + ["validation"] * 13 + ["test"] * 15
    assert [r["rn"] for r in rows] == list(range(90))


def test_global_index_is_dense_across_series(spark):
    df = _features(spark, 50, "A/B").unionByName(_features(spark, 40, "C/D"))
    rows = global_chrono_split_of(df).collect()
    assert sorted(r["row_index"] for r in rows) == list(range(90))
    first = min(rows, key=lambda r: r["row_index"])
    assert first["symbol"] == "A/B"


def _confusion_rows(spark, tp, fp, fn, tn):
    rows = [(1, 1)] * tp + [(1, 0)] * fp + [(0, 1)] * fn + [(0, 0)] * tn
    return spark.createDataFrame(rows, "prediction int, target int")


def test_splits_found_from_keys_equal_numbered_ones(spark):
    from barflow.ml.splits import chrono_split_of, with_chrono_split

    rows = [("x", name, "1m", i) for name, n in (("a", 1), ("b", 7), ("c", 90)) for i in range(n)]
    table = spark.createDataFrame(rows, "exchange string, symbol string, timeframe string, i long")
    table = table.select("exchange", "symbol", "timeframe", F.timestamp_millis(F.col("i") * 60_000).alias("timestamp"))
    expected, found = ({tuple(r) for r in df.select("symbol", "timestamp", "split").collect()} for df in (chrono_split_of(table), with_chrono_split(table)))
    assert found == expected and len(found) == 98

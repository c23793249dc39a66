"""Downloads from a made-up exchange, bar files on disk, arrival order and long windows."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import types as T
from barflow.plans import features
from barflow.schema import BAR_VALUES, INSTRUMENTS
from barflow.sources import exchange, tables

MINUTE = 60_000


class MadeUpExchange:
    """Has a bar for every minute up to `last`, repeats one on each page, and fails for some symbols."""

    def __init__(self, last: int = 4000, broken: str | None = None):
        self.last, self.broken = last, broken

    def __call__(self, name, symbol, timeframe, since_ms, limit):
        if symbol == self.broken:
            raise ConnectionError("made-up network failure")
        first = -(-since_ms // MINUTE)
        rows = [[float(i * MINUTE), 1.0, 2.0, 0.5, 1.5, float(i)] for i in range(first, min(first + limit - 1, self.last))]
        return rows[:1] + rows


def _listed(spark, *symbols: str):
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, "00", s, "A", "B", "1m", start, None, "trading", 0.1) for i, s in enumerate(symbols)], INSTRUMENTS)


def test_requests_stay_within_the_limit_together():
    whole = exchange.Slice("ex", "A/B", "1m", 0, 10_000 * MINUTE)
    few = exchange.Download(None, [whole], requests_per_second=2, tasks=4).slices()
    assert len(few) == 10 and {s.pause_s for s in few} == {2.0}
    assert {s.pause_s for s in exchange.Download(None, [whole], requests_per_second=2, tasks=50).slices()} == {5.0}


def _write_file(folder: str, names: tuple, rows: pd.DataFrame) -> None:
    path = tables.series_file(folder, *names)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    rows.assign(timestamp=rows["timestamp"].astype("datetime64[ns]")).to_parquet(path, index=False)

"""Bars of an exchange as a Spark data source, for one download or for continuous polling.

The range that each series lacks is cut into slices, and every slice is a partition of its own, so that
Spark spreads a download over its tasks and repeats only the slices that fail. A request that keeps failing
fails its task, and with it the job; nothing is saved of a download that isn't complete.

An exchange's limit of requests per second is shared out: each task waits so long between its requests
that all tasks that can run at once stay within the limit together.

As a stream, the source asks for the bars up to the present again and again. Its offset is the time up to
which all series have been asked for, and each series starts at its own cursor, so a restarted query goes on
where the last finished batch ended. A bar counts as published `settle_ms` after it ends.
"""

from __future__ import annotations

import sys
import time
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from barflow.schema import BAR_VALUES, SERIES, TIMEFRAME_MS
from barflow.sources.paged import PAGE_LIMIT, Fetcher, page_through

# The source runs inside Python workers; ship it by value so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_SLICES = 10_000


@dataclass(frozen=True)
class Slice(InputPartition):
    """The half-open time range of one series that one task downloads, and its pause between requests."""

    exchange: str
    symbol: str
    timeframe: str
    since_ms: int
    until_ms: int
    pause_s: float = 0.0


@dataclass(frozen=True)
class Download:
    """What to ask for: each series' missing range, how to fetch a page, and how often at most."""

    fetch: Fetcher
    missing: Sequence[Slice]
    requests_per_second: float | None = None
    tasks: int = 1
    settle_ms: int = 0
    now_ms: int | None = None

    def slices(self, after_ms: int | None = None, upto_ms: int | None = None) -> list[Slice]:
        """The missing ranges cut into slices of whole pages; of bars that end after after_ms and by upto_ms only."""
        ranges = []
        for r in self.missing:
            step = TIMEFRAME_MS[r.timeframe]
            start = r.since_ms if after_ms is None else max(r.since_ms, after_ms - step + 1)
            stop = r.until_ms if upto_ms is None else min(r.until_ms, upto_ms - step + 1)
            if start < stop:
                ranges.append((replace(r, since_ms=start, until_ms=stop), step * PAGE_LIMIT))
        pages = sum(-(-(r.until_ms - r.since_ms) // page) for r, page in ranges)
        each = -(-pages // MOST_SLICES)
        cut = [
            replace(r, since_ms=start, until_ms=min(start + page * each, r.until_ms))
            for r, page in ranges
            for start in range(r.since_ms, r.until_ms, page * each)
        ]
        if not self.requests_per_second:
            return cut
        held = Counter(s.exchange for s in cut)
        return [replace(s, pause_s=min(held[s.exchange], self.tasks) / self.requests_per_second) for s in cut]

    def read(self, part: Slice) -> Iterator[tuple]:
        """The first copy of each bar of a slice."""

        def fetch(*request):
            time.sleep(part.pause_s)
            return self.fetch(*request)

        seen = set()
        for _, _, row in page_through(fetch, part.exchange, part.symbol, part.timeframe, part.since_ms, part.until_ms):
            opened = int(row[0])
            if opened >= part.since_ms and opened not in seen:
                seen.add(opened)
                values = [None if x is None else float(x) for x in row[1:6]]
                yield part.exchange, part.symbol, part.timeframe, opened, *values, *[None] * (5 - len(values))


class _SliceReader(DataSourceReader):
    def __init__(self, download: Download):
        self.download = download

    def partitions(self) -> list[Slice]:
        return self.download.slices()

    def read(self, partition: Slice) -> Iterator[tuple]:
        return self.download.read(partition)


class _PollingReader(DataSourceStreamReader):
    def __init__(self, download: Download):
        self.download = download

    def initialOffset(self) -> dict:
        return {"upto_ms": 0}

    def latestOffset(self) -> dict:
        now = self.download.now_ms or int(time.time() * 1000)
        return {"upto_ms": now - self.download.settle_ms}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        return self.download.slices(start["upto_ms"], end["upto_ms"])

    def read(self, partition: Slice) -> Iterator[tuple]:
        return self.download.read(partition)


class ExchangeBars(DataSource):
    """The source itself; ``_register`` makes a subclass for each download."""

    download: Download

    @classmethod
    def name(cls) -> str:
        return "exchange_bars"

    def schema(self) -> str:
        return ", ".join([*(f"{c} string" for c in SERIES), "open_time_ms long", *(f"{c} double" for c in BAR_VALUES)])

    def reader(self, schema) -> DataSourceReader:
        return _SliceReader(self.download)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _PollingReader(self.download)


def _register(missing: DataFrame, fetch: Fetcher, **limits) -> SparkSession:
    """missing has one row per listed series, which is all that reaches the driver."""
    spark = missing.sparkSession
    ranges = [Slice(*row) for row in missing.select(*SERIES, "since_ms", "until_ms").collect()]
    download = Download(fetch, ranges, tasks=spark.sparkContext.defaultParallelism, **limits)
    spark.dataSource.register(type("ExchangeBars", (ExchangeBars,), {"download": download}))
    return spark


def downloaded_bars(missing: DataFrame, fetch: Fetcher, requests_per_second: float | None = None) -> DataFrame:
    """The bars of all missing ranges (series, since_ms, until_ms), one slice per task."""
    return _register(missing, fetch, requests_per_second=requests_per_second).read.format("exchange_bars").load()


def polled_bars(
    missing: DataFrame, fetch: Fetcher, requests_per_second: float | None = None, settle_ms: int = 5000, now_ms: int | None = None
) -> DataFrame:
    """A stream of the same bars as they are published; now_ms fixes the present for a single run."""
    limits = {"requests_per_second": requests_per_second, "settle_ms": settle_ms, "now_ms": now_ms}
    return _register(missing, fetch, **limits).readStream.format("exchange_bars").load()

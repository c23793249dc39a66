"""Paged history download, distributed over planned slices.

Each slice is a half-open time range of one series. A task pages through
its slices: request up to 1,000 bars from the slice start, continue one
millisecond after the last returned bar, stop at an empty page or the slice
end. A failed request is retried with backoff and then fails the task, so
Spark re-runs it; because the slice is bounded at both ends the retry reads
exactly the same range. Slices are rows of a DataFrame, so the plan never
passes through the driver.

``fetch_slices`` drives a live fetcher (any picklable callable with the
signature of ``Fetcher``). ``replay_slices`` runs the same paging against
bars already recorded in fetched pages, grouped per slice by Spark, which
reproduces a download without a network.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.columns import timeframe_ms
from barflow.schema import SERIES

# Functions of this module run inside Python workers; ship them by value so that
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_LIMIT = 1000

# fetch(exchange, symbol, timeframe, since_ms, limit) -> rows of [open_time_ms, open, high, low, close, volume]
Fetcher = Callable[[str, str, str, int, int], Sequence[Sequence[float]]]

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("instrument_id", T.LongType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("slice_no", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("open_time_ms", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)
FETCHED_COLUMNS = [f.name for f in FETCHED_SCHEMA.fields]


class FetchFailed(RuntimeError):
    """A page request kept failing; the task fails so that Spark retries the slice."""


def fetch_with_retry(fetch: Fetcher, args: tuple, retries: int = 3, backoff_s: float = 0.5):
    for attempt in range(retries + 1):
        try:
            return fetch(*args)
        except Exception as err:  # any request error is retried, then fails the task
            if attempt == retries:
                raise FetchFailed(f"request {args} failed after {retries + 1} attempts") from err
            time.sleep(backoff_s * (2**attempt))
    return None


def page_through(
    fetch: Fetcher, exchange: str, symbol: str, timeframe: str, since_ms: int, until_ms: int,
    limit: int = PAGE_LIMIT, retries: int = 3, backoff_s: float = 0.5,
) -> Iterator[tuple[int, int, list]]:
    """Yield (page_no, pos, row) for every bar of one slice, in request order."""
    cursor, page_no = since_ms, 0
    while cursor < until_ms:
        page = fetch_with_retry(fetch, (exchange, symbol, timeframe, cursor, limit), retries, backoff_s)
        if not page:
            return
        last = None
        for pos, row in enumerate(page):
            t = row[0] if len(row) else None
            if t is None or not np.isfinite(t):
                continue
            if t >= until_ms:
                return
            last = t
            yield page_no, pos, list(row)
        if last is None:
            return
        cursor, page_no = int(last) + 1, page_no + 1


def _rows_frame(records: list, meta: dict) -> pd.DataFrame:
    out = pd.DataFrame(records, columns=["page_no", "pos", "row"]) if records else None
    if out is None:
        return pd.DataFrame({c: pd.Series(dtype="object") for c in FETCHED_COLUMNS})
    values = [list(r) + [None] * (6 - len(r)) for r in out["row"]]
    arr = np.array(values, dtype="float64") if values else np.empty((0, 6))
    frame = pd.DataFrame(
        {
            "page_no": out["page_no"].astype("int32"),
            "pos": out["pos"].astype("int32"),
            "open_time_ms": arr[:, 0].astype("int64"),
            "open": arr[:, 1],
            "high": arr[:, 2],
            "low": arr[:, 3],
            "close": arr[:, 4],
            "volume": arr[:, 5],
        }
    )
    for k, v in meta.items():
        frame[k] = v
    return frame[FETCHED_COLUMNS]


def fetch_slices(slices: DataFrame, fetch: Fetcher, limit: int = PAGE_LIMIT, retries: int = 3) -> DataFrame:
    """Download every planned slice with a live fetcher; one output row per returned bar."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples(index=False):
                meta = {
                    "instrument_id": s.instrument_id, "exchange": s.exchange, "symbol": s.symbol,
                    "timeframe": s.timeframe, "slice_no": s.slice_no,
                }
                records = list(
                    page_through(fetch, s.exchange, s.symbol, s.timeframe, int(s.since_ms), int(s.until_ms), limit, retries)
                )
                yield _rows_frame(records, meta)

    cols = ["instrument_id", *SERIES, "slice_no", "since_ms", "until_ms"]
    return slices.select(*cols).mapInPandas(run, FETCHED_SCHEMA)


def _recorded_fetcher(times: np.ndarray, rows: list) -> Fetcher:
    """A fetcher answering from bars recorded for one slice (sorted by time, one per time)."""

    def fetch(exchange, symbol, timeframe, since_ms, limit):
        start = int(np.searchsorted(times, since_ms, side="left"))
        return rows[start : start + limit]

    return fetch


def replay_slices(slices: DataFrame, recorded: DataFrame, limit: int = PAGE_LIMIT) -> DataFrame:
    """Page through each slice against recorded bars (series, open_time_ms and five values).

    Recorded bars are routed to their slice by arithmetic on the slice grid
    and an equi-join on (series, slice_no), so each group holds one slice.
    """
    span = timeframe_ms("timeframe") * F.lit(PAGE_LIMIT)
    grid = slices.groupBy("instrument_id", *SERIES).agg(
        F.min("since_ms").alias("_start"), F.max("until_ms").alias("_stop")
    )
    placed = (
        recorded.join(grid, SERIES)
        .where((F.col("open_time_ms") >= F.col("_start")) & (F.col("open_time_ms") < F.col("_stop")))
        .withColumn("slice_no", F.floor((F.col("open_time_ms") - F.col("_start")) / span).cast("int"))
    )
    framed = placed.join(slices.select("instrument_id", "slice_no", "since_ms", "until_ms"), ["instrument_id", "slice_no"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("open_time_ms")
        first = pdf.iloc[0]
        rows = pdf[["open_time_ms", "open", "high", "low", "close", "volume"]].to_numpy(dtype="float64").tolist()
        fetch = _recorded_fetcher(pdf["open_time_ms"].to_numpy(), rows)
        meta = {k: first[k] for k in ["instrument_id", *SERIES, "slice_no"]}
        records = list(
            page_through(fetch, first.exchange, first.symbol, first.timeframe, int(first.since_ms), int(first.until_ms), limit)
        )
        return _rows_frame(records, meta)

    return framed.groupBy("instrument_id", "slice_no").applyInPandas(run, FETCHED_SCHEMA)

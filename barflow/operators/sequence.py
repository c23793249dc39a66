"""Row-position operators that stay balanced when one series is huge.

Features count rows, not time, so every per-series computation needs each
row's position in its series. A plain ``Window.partitionBy(series)`` puts a
whole series into one task, and one symbol may hold a large share of all
bars. Instead:

1. ``index_series`` gives every row a dense 0-based position ``rn`` with
   only bounded groups: rows are counted per (series, time bucket), the
   small count table is prefix-summed, and ``row_number`` runs inside each
   bucket.
2. ``with_context`` cuts each series into chunks of ``chunk_rows`` positions
   and copies the few rows a window needs from the neighbouring chunks, so
   window functions run per (series, chunk) and still see exactly the rows
   they would see over the whole series.
3. ``dense_global_index`` numbers rows across all series by time the same
   way, for pooled splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import timeframe_ms

# Rows per time bucket when numbering a series: bucket width = bar length * this.
ROWS_PER_BUCKET = 4096
# Default rows per chunk for per-series window work.
CHUNK_ROWS = 200_000


def default_bucket_width() -> Column:
    return F.coalesce(timeframe_ms("timeframe"), F.lit(60_000).cast("long")) * F.lit(ROWS_PER_BUCKET)


def index_series(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "open_time_ms",
    bucket_width: Column | None = None,
    first_by: str | None = None,
) -> DataFrame:
    """Add ``rn`` (0-based position by ``order`` within the series) and ``n`` (series length).

    ``bucket_width`` (a positive long expression, by default 4096 bar
    lengths) bounds how many rows are numbered in one group. ``order`` must
    be a long; it must be unique within a series unless ``first_by`` is
    given, in which case only the row with the smallest ``first_by`` per
    (series, order) is kept. That deduplication runs in the same shuffle and
    sort as the numbering, since all copies of a key share a bucket.
    """
    keys = list(keys)
    width = bucket_width if bucket_width is not None else default_bucket_width()
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / width).cast("long"))
    distinct_times = bucketed.select(*keys, "_bucket", order).distinct() if first_by else bucketed
    counts = distinct_times.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    by_series = Window.partitionBy(*keys)
    running = by_series.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        *keys,
        "_bucket",
        (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(by_series).alias("n"),
    )
    joined = bucketed.join(offsets, [*keys, "_bucket"])
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    if first_by:
        by_arrival = Window.partitionBy(*keys, "_bucket").orderBy(order, first_by)
        previous = F.lag(order).over(by_arrival)
        joined = joined.withColumn("_repeat", F.coalesce(previous == F.col(order), F.lit(False)))
        joined = joined.where(~F.col("_repeat")).drop("_repeat")
    return joined.withColumn("rn", F.col("_offset") + F.row_number().over(in_bucket) - 1).drop(
        "_bucket", "_offset"
    )


def add_chunk(indexed: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    return indexed.withColumn("_chunk", F.floor(F.col("rn") / F.lit(chunk_rows)).cast("long"))


def with_context(indexed: DataFrame, before: int, after: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Chunk a numbered series and copy neighbouring rows in as window context.

    Each row gets ``_chunk`` (the chunk it is evaluated in) and ``_home``
    (true for the copy that belongs to that chunk). A row is also copied into
    the next chunk when it is among the last ``before`` rows of its own chunk,
    and into the previous chunk when it is among the first ``after`` rows.
    Evaluate windows over ``chunk_window`` and keep ``_home`` rows. Chunks are
    at least as long as the window reaches, so any window length works.
    """
    chunk_rows = max(chunk_rows, before + 1, after + 1)
    home = F.floor(F.col("rn") / F.lit(chunk_rows)).cast("long")
    pos = F.col("rn") - home * F.lit(chunk_rows)
    targets = F.array_compact(
        F.array(
            home,
            F.when(pos >= F.lit(chunk_rows - before), home + 1) if before > 0 else F.lit(None).cast("long"),
            F.when((pos < F.lit(after)) & (home > 0), home - 1) if after > 0 else F.lit(None).cast("long"),
        )
    )
    return indexed.withColumn("_home_chunk", home).withColumn("_chunk", F.explode(targets)).withColumn(
        "_home", F.col("_chunk") == F.col("_home_chunk")
    ).drop("_home_chunk")


def by_chunk(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by (series, chunk) into ``spark.sql.shuffle.partitions`` parts.

    This is the exchange the chunk windows need anyway; giving the count
    keeps adaptive execution from merging it into a few partitions when the
    input is small, since the window and scan work that follows is CPU-bound.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys, "_chunk")


def chunk_window(keys: Sequence[str]):
    """The window every chunked computation uses: per series and chunk, by position."""
    return Window.partitionBy(*keys, "_chunk").orderBy("rn")


def keep_home(df: DataFrame) -> DataFrame:
    return df.where(F.col("_home")).drop("_home")


def dense_global_index(
    df: DataFrame,
    order: Sequence[str],
    time_ms: str,
    fine_ms: int = 60_000,
    coarse_ms: int = 86_400_000,
    name: str = "row_index",
    total: str | None = None,
) -> DataFrame:
    """Number all rows from 0 by ``order`` (whose first column is the time ``time_ms``).

    Rows are counted per fine time bucket; fine buckets are prefix-summed
    within their coarse bucket, coarse buckets over the small table of
    coarse totals (one row per day by default). Only one fine bucket's rows
    are ever sorted together. With ``total``, the overall row count is added
    under that name.
    """
    fine = F.floor(F.col(time_ms) / F.lit(fine_ms)).cast("long")
    bucketed = df.withColumn("_fine", fine).withColumn(
        "_coarse", F.floor(F.col(time_ms) / F.lit(coarse_ms)).cast("long")
    )
    fine_counts = bucketed.groupBy("_coarse", "_fine").agg(F.count(F.lit(1)).alias("_cnt"))
    coarse_counts = fine_counts.groupBy("_coarse").agg(F.sum("_cnt").alias("_ccnt"))
    coarse_offsets = coarse_counts.select(
        "_coarse",
        (
            F.sum("_ccnt").over(Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_ccnt")
        ).alias("_coff"),
        F.sum("_ccnt").over(Window.partitionBy()).alias("_total"),
    )
    fine_offsets = fine_counts.select(
        "_coarse",
        "_fine",
        (
            F.sum("_cnt").over(
                Window.partitionBy("_coarse").orderBy("_fine").rowsBetween(Window.unboundedPreceding, 0)
            )
            - F.col("_cnt")
        ).alias("_foff"),
    ).join(coarse_offsets, "_coarse")
    joined = bucketed.join(fine_offsets, ["_coarse", "_fine"])
    in_fine = Window.partitionBy("_fine").orderBy(*order)
    out = joined.withColumn(name, F.col("_coff") + F.col("_foff") + F.row_number().over(in_fine) - 1)
    if total:
        out = out.withColumnRenamed("_total", total)
    return out.drop("_fine", "_coarse", "_coff", "_foff", "_total")


def per_series_windows(
    df: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int,
    compute,
    order: str = "open_time_ms",
    chunk_rows: int = CHUNK_ROWS,
    bucket_width: Column | None = None,
    first_by: str | None = None,
) -> DataFrame:
    """Evaluate row-offset windows per series without gathering a series in one task.

    ``compute(frame, window)`` adds columns using ``window`` (per series and
    chunk, ordered by position) and may look at most ``before`` rows back and
    ``after`` rows ahead. The result has one row per input row (per
    (series, order) with ``first_by``, see ``index_series``), with ``rn``,
    ``n`` and ``_chunk`` added.
    """
    keys = list(keys)
    indexed = index_series(df, keys, order, bucket_width, first_by)
    ctx = by_chunk(with_context(indexed, before, after, chunk_rows), keys)
    return keep_home(compute(ctx, chunk_window(keys)))


def running_sum(chunked: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Running sum of ``value`` over each whole series, in position order.

    ``chunked`` has ``rn`` and ``_chunk`` (one row per position). Chunk totals
    are prefix-summed over the small per-chunk table and added to the
    running sum inside each chunk. NULL values add nothing.
    """
    keys = list(keys)
    totals = chunked.groupBy(*keys, "_chunk").agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", F.coalesce(F.sum("_tot").over(before), F.lit(0.0)).alias("_off"))
    inside = chunk_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = F.coalesce(F.sum(value).over(inside), F.lit(0.0))
    return chunked.join(offsets, [*keys, "_chunk"]).withColumn(out, F.col("_off") + local).drop("_off")


def running_drawdown(chunked: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Per row, the drop of the cumulative sum of ``value`` below its running peak (peak starts at 0)."""
    keys = list(keys)
    inside = chunk_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumn("_lcum", F.coalesce(F.sum(value).over(inside), F.lit(0.0)))
    summary = local.groupBy(*keys, "_chunk").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("_tot"), F.max("_lcum").alias("_lmax")
    )
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    with_off = summary.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0.0)))
    carry = with_off.select(
        *keys,
        "_chunk",
        "_off",
        F.greatest(F.lit(0.0), F.coalesce(F.max(F.col("_off") + F.col("_lmax")).over(before), F.lit(0.0))).alias(
            "_peak_in"
        ),
    )
    joined = local.join(carry, [*keys, "_chunk"]).withColumn("_cum", F.col("_off") + F.col("_lcum"))
    peak = F.greatest(F.col("_peak_in"), F.max("_cum").over(inside))
    return joined.withColumn(out, peak - F.col("_cum")).drop("_lcum", "_off", "_peak_in", "_cum")

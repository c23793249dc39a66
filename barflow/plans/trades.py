"""Jobs on archived trades: check the feed's one-minute bars against them, and repair the bar table.

Both build one-minute bars from the trades once and meet the feed on (exchange, symbol, minute), so
the most traded market is spread over as many tasks as it has minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.columns import finite, floor_ms, ms_to_timestamp
from barflow.operators.bars import bars_from_ticks, first_arrivals
from barflow.plans.bar_reports import split_bad_bars
from barflow.plans.history import write_bars
from barflow.schema import BAR_VALUES, PRICE_COLUMNS, SERIES
from barflow.session import work_path
from barflow.sources import tables

MINUTE_MS = 60_000
VOLUME_TOLERANCE = 1e-6
MINUTE = ["exchange", "symbol", "timestamp"]

# ---------------------------------------------------------------- reconciliation


def _unequal(name: str) -> Column:
    """Whether the feed's value is missing, not finite or different from the trades'."""
    feed, trade = finite(f"feed_{name}"), F.col(f"trade_{name}")
    same = feed == trade if name in PRICE_COLUMNS else F.abs(feed - trade) <= F.lit(VOLUME_TOLERANCE) * trade
    return ~F.coalesce(same, F.lit(False))


def reconcile_trades_of(feed: DataFrame, trades: DataFrame) -> DataFrame:
    """Minutes in which the feed's one-minute bar and the bar made from trades disagree.

    Only markets with trades are compared. A feed bar without volume needs no trades.
    """
    made = bars_from_ticks(trades).select(*MINUTE, *[F.col(c).alias(f"trade_{c}") for c in BAR_VALUES])
    markets = trades.select("exchange", "symbol").distinct()
    minutes = feed.where(F.col("timeframe") == "1m").join(markets, ["exchange", "symbol"], "left_semi")
    minutes = minutes.withColumn("timestamp", ms_to_timestamp(floor_ms("open_time_ms", MINUTE_MS)))
    held = first_arrivals(minutes.select(*MINUTE, *BAR_VALUES, "recv_seq"), MINUTE)
    held = held.select(*MINUTE, *[F.col(c).alias(f"feed_{c}") for c in BAR_VALUES], F.lit(True).alias("_held"))
    both = made.withColumn("_made", F.lit(True)).join(held, MINUTE, "full")
    changed = F.array_compact(F.array(*[F.when(_unequal(c), F.lit(c)) for c in sorted(BAR_VALUES)]))
    silent = F.coalesce(F.col("feed_volume") == 0, F.lit(False))
    issue = (
        F.when(F.col("_held").isNull(), "no_bar")
        .when(F.col("_made").isNull(), F.when(~silent, "no_trades"))
        .when(F.size("_changed") > 0, "differs")
    )
    judged = both.withColumn("_changed", changed).withColumn("issue", issue).where(F.col("issue").isNotNull())
    return judged.select(
        *MINUTE,
        "issue",
        F.when(F.col("issue") == "differs", F.col("_changed")).alias("changed"),
        "trade_close",
        "feed_close",
        "trade_volume",
        "feed_volume",
    )


def reconcile_trades_vs_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes whose feed bar is missing, has no trades behind it, or differs from its trades."""
    return reconcile_trades_of(tables.bar_feed(spark, base_dir), tables.trade_archive(spark, base_dir))


_TRADE_BARS_CTE = """
trade_bars AS (
    SELECT exchange, symbol, make_timestamp(bucket) AS "timestamp",
        arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
        arg_max(price, (ts, trade_id)) AS close, sum(qty) AS volume
    FROM (
        SELECT *, CAST(floor(epoch_us(ts) / 60000000) * 60000000 AS BIGINT) AS bucket FROM (
            SELECT *, row_number() OVER (PARTITION BY exchange, trade_id ORDER BY ts) AS k FROM trade_archive)
        WHERE k = 1 AND isfinite(price) AND isfinite(qty) AND qty >= 0)
    GROUP BY exchange, symbol, bucket
)"""

RECONCILE_TRADES_VS_FEED_SQL = (
    "WITH"
    + _TRADE_BARS_CTE
    + """,
feed_bars AS (
    SELECT * FROM (
        SELECT exchange, symbol, make_timestamp(CAST(floor(open_time_ms / 60000) * 60000000 AS BIGINT)) AS "timestamp",
            open, high, low, close, volume,
            row_number() OVER (PARTITION BY exchange, symbol, floor(open_time_ms / 60000) ORDER BY recv_seq) AS k
        FROM bar_feed
        WHERE timeframe = '1m' AND (exchange, symbol) IN (SELECT (exchange, symbol) FROM trade_archive))
    WHERE k = 1
),
compared AS (
    SELECT coalesce(t.exchange, f.exchange) AS exchange, coalesce(t.symbol, f.symbol) AS symbol,
        coalesce(t."timestamp", f."timestamp") AS "timestamp", t.exchange IS NOT NULL AS made, f.k IS NOT NULL AS held,
        t.close AS trade_close, f.close AS feed_close, t.volume AS trade_volume, f.volume AS feed_volume,
        list_filter([
            CASE WHEN NOT coalesce(isfinite(f.close) AND f.close = t.close, false) THEN 'close' END,
            CASE WHEN NOT coalesce(isfinite(f.high) AND f.high = t.high, false) THEN 'high' END,
            CASE WHEN NOT coalesce(isfinite(f.low) AND f.low = t.low, false) THEN 'low' END,
            CASE WHEN NOT coalesce(isfinite(f.open) AND f.open = t.open, false) THEN 'open' END,
            CASE WHEN NOT coalesce(isfinite(f.volume) AND abs(f.volume - t.volume) <= 1e-6 * t.volume, false)
                 THEN 'volume' END], lambda x: x IS NOT NULL) AS fields
    FROM trade_bars t FULL JOIN feed_bars f
      ON t.exchange = f.exchange AND t.symbol = f.symbol AND t."timestamp" = f."timestamp"
),
judged AS (
    SELECT *, CASE WHEN NOT held THEN 'no_bar'
                   WHEN NOT made THEN CASE WHEN feed_volume IS DISTINCT FROM 0 THEN 'no_trades' END
                   WHEN len(fields) > 0 THEN 'differs' END AS issue
    FROM compared
)
SELECT exchange, symbol, "timestamp", issue, CASE WHEN issue = 'differs' THEN fields END AS changed,
    trade_close, feed_close, trade_volume, feed_volume
FROM judged WHERE issue IS NOT NULL
"""
)

# ---------------------------------------------------------------- repair

REPAIRED_COLUMNS = [*SERIES, "timestamp", *BAR_VALUES, "source"]
REPAIRED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SERIES]
    + [T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in BAR_VALUES]
    + [T.StructField("source", T.StringType())]
)


def repaired_bars_of(feed: DataFrame, trades: DataFrame) -> DataFrame:
    """Valid feed bars, and bars made from trades for the minutes that have no valid one-minute bar."""
    valid, _ = split_bad_bars(feed)
    kept = valid.withColumn("timestamp", ms_to_timestamp("open_time_ms")).withColumn("source", F.lit("feed"))
    kept = kept.select(*REPAIRED_COLUMNS)
    made = bars_from_ticks(trades).withColumn("timeframe", F.lit("1m")).withColumn("source", F.lit("trades"))
    held = kept.where(F.col("timeframe") == "1m").select(*MINUTE)
    return kept.unionByName(made.join(held, MINUTE, "left_anti").select(*REPAIRED_COLUMNS))


def run_repair(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the repaired bar table, partitioned by series, and return it as written."""
    write_bars(repaired_bars_of(tables.bar_feed(spark, base_dir), tables.trade_archive(spark, base_dir)), out_path)
    return tables.read_parquet(spark, out_path, REPAIRED_SCHEMA).select(*REPAIRED_COLUMNS)


def repair_bars_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bar table with missing and bad one-minute bars replaced by bars made from trades."""
    return run_repair(spark, base_dir, work_path(spark, "repaired-bars", fresh=True))

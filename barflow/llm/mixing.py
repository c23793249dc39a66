"""Mix sources to target weights by weighted fair queueing.

Every source is shuffled and may be read up to three times over. A document's virtual finish time is
the number of words its source has sent when the document ends, divided by the source's target. All
documents of all sources are then taken in order of that time until the budget, the size of the whole
table in words, is used up. Because the clocks of all sources run at the speed of their targets, each
source ends near its own.

Running sums are taken within slices of a source's shuffled order, on top of the sums of the slices
before, so a source that holds most of the table is spread over many tasks. A null source is a source
of its own; documents without words are never taken; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
SEED = 40_009
SLICE_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Targets in words for a table of (source, source_size).

    Sources in code point order, null last, get the weights in turn. The targets share the total size
    by weight, but none exceeds most_copies times its source's size; what such a source can't take
    goes to the others by weight. That fills all sources to one level per unit of weight, which is
    the highest level reached when the sources are filled up in order of their cap per weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights))) + 1)
    caps = sizes.withColumn("number", number).withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_copies))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    upto, rest, every = (rising.rowsBetween(*x) for x in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing), (Window.unboundedPreceding, Window.unboundedFollowing)))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))
    levels = caps.withColumn("level", left / F.sum("weight").over(rest))
    return levels.select("source", "source_size", "number", F.least("cap", F.max("level").over(every) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, and the copies the mix takes of it."""
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    rows, budget = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)

    # 31 bits of a seeded hash give the order; its leading part names the slice.
    slices = rows // SLICE_ROWS + 1
    drawn = F.xxhash64(F.lit(seed), "doc_id", "size").bitwiseAND((1 << 31) - 1)
    queued = (
        sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
        .select("doc_id", "size", "source_size", "number", "target", drawn.alias("drawn"))
        .withColumn("slice", F.shiftright(F.col("drawn") * slices, 31))
    )
    sums = queued.groupBy("number", "slice").agg(F.sum("size").alias("held"))
    before = sums.select("number", "slice", (F.sum("held").over(Window.partitionBy("number").orderBy("slice")) - F.col("held")).alias("before"))
    within = Window.partitionBy("number", "slice").orderBy("drawn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sent = queued.join(before, ["number", "slice"]).withColumn("sent", F.col("before") + F.sum("size").over(within))
    finish = F.transform(F.sequence(F.lit(0), F.lit(most_copies - 1)), lambda copy: (F.col("sent") + copy * F.col("source_size")) / F.col("target"))
    timed = sent.select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, finish).alias("finish")).checkpoint()
    end = _closing_time(timed, budget, slices)
    return timed.select("doc_id", "size", "source_size", "target", F.coalesce(F.size(F.filter("finish", lambda x: x <= end)), F.lit(0)).alias("copies"))


def _closing_time(timed: DataFrame, budget: int, slices: int) -> float:
    """The latest finish time up to which all documents together stay within the budget."""
    entries = timed.select("size", F.explode("finish").alias("finish")).withColumn("span", F.floor(F.col("finish") * slices * 16))
    spans = entries.groupBy("span").agg(F.sum("size").alias("held"))
    total = F.sum("held").over(Window.orderBy("span"))
    last = spans.select("span", "held", total.alias("total")).where(F.col("total") >= budget).orderBy("span").first()
    if last is None:
        return float("inf")
    taken = last["total"] - last["held"]
    closing = entries.where(F.col("span") == last["span"]).groupBy("finish").agg(F.sum("size").alias("held"))
    upto = closing.select("finish", (F.sum("held").over(Window.orderBy("finish")) + taken).alias("total"))
    end = upto.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    return end if end is not None else last["span"] / (slices * 16)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every taken document with all its columns, once for each copy."""
    copies = mix(docs, **options).where("copies > 0").select(F.col("doc_id").alias("_taken_id"), F.col("copies").alias("_copies"))
    taken = docs.join(copies, F.col("doc_id") == F.col("_taken_id"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def mixed_to_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mix(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

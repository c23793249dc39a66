"""Shuffle a document table into equally large training shards.

The shuffle takes two passes, like an external shuffle on disk. The first scatters the documents over
buckets that fit in one task's memory, by a seeded hash of their id. The second permutes each bucket
with Spark's `shuffle` function (Fisher-Yates) and cuts the resulting global order into shards of
consecutive positions, so every bucket is written to one shard, or two where a border falls in it.

Shards hold equally many rows, or one more. Every attempt of a task makes the same order, since a
bucket is sorted by id before it is permuted with a seed. Null and empty texts are documents like any
others; rows with the same id share a bucket; an empty table gives no shards. Columns named `shard` or
`slot` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.session import work_path

SHARDS = 8
SEED = 20_011
BUCKET_BYTES = 16 << 20


def _size(text: str = "text"):
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All columns of docs, with the shard each row goes to and its slot (from 0) within it."""
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.agg(F.coalesce(F.sum(_size()), F.lit(0)).alias("bytes"), F.count("*").alias("rows")).first()
    buckets = total["bytes"] // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).alias("bucket")

    counts = docs.groupBy(bucket).agg(F.count("*").alias("n"))
    starts = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    keyed = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), row.alias("row"))
    scattered = docs.groupBy(bucket).agg(F.collect_list(keyed).alias("held"))
    permuted = scattered.select("bucket", F.shuffle(F.sort_array("held"), seed).alias("held"))
    placed = permuted.join(starts, "bucket").select("start", F.posexplode("held").alias("pos", "item"))
    at = placed.select((F.col("start") + F.col("pos")).alias("at"), "item.row")

    # Shard s holds the positions from ceil(s * rows / shards) up to the next shard's first.
    shard = F.expr(f"at * {shards} div {max(total['rows'], 1)}")
    first = F.expr(f"(shard * {total['rows']} + {shards - 1}) div {shards}")
    return at.withColumn("shard", shard).select(
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)],
        F.col("shard").cast("int").alias("shard"),
        (F.col("at") - first).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write one folder of Parquet files per shard; slots give the order within a shard."""
    shuffle_into_shards(docs, **options).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents into eight shards and describe every row as the shards hold it."""
    path = work_path(spark, "shards", fresh=True)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    write_shards(docs, path)
    schema = docs.select("doc_id", "text").schema.add("slot", "long").add("shard", "integer")
    return spark.read.schema(schema).parquet(path).select(
        "doc_id",
        _size().alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""A Merkle manifest of a dataset: one digest for the whole, and a short proof for every document.

A document's leaf is the digest of its columns. The leaves of a source, in order of doc_id, form a tree in
which every run of RUN neighbours has their digest as parent; the last run of a level may be shorter. The
sources' roots form a tree in the same way, whose root names the dataset.

Trees are built from the bottom in aligned blocks of WIDTH leaves, so that no task holds a whole source. A
block's builder appends nodes to its log as they are completed, which is postorder. Where a node stands
then follows from the sizes of the subtrees before it, so a proof reads its siblings from the log without
any index or pointers. The roots of the blocks are the leaves of the next tier, up to the root of all.

Texts and ids that are null count as such and differ from empty ones. A null source is a source of its
own, the first. Documents that repeat an id are ordered by their digests. The manifest of an empty table
has no root, and nothing is verified against it. Columns other than COLUMNS play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from barflow.llm.tables import numbered, runs, written
from barflow.session import work_path

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
HEIGHT = 6
WIDTH = RUN**HEIGHT
DIGEST = 64


def leaves(docs: DataFrame) -> DataFrame:
    """(doc_id, source, digest) of every document."""
    values = [F.col(c).cast("string") for c in COLUMNS]
    coded = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return docs.select("doc_id", "source", F.sha2(F.concat(*coded), 256).alias("digest"))


def height_of(size: int) -> int:
    """Levels above the leaves in a block of a tree with `size` leaves."""
    return next(h for h in range(HEIGHT + 1) if h == HEIGHT or RUN**h >= size)


def append_log(digests: list[str], height: int) -> list[str]:
    """All nodes over the digests, each written as soon as its children are complete."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        if level < height:
            open_runs[level].append(digest)
            if len(open_runs[level]) == RUN:
                close(level)

    def close(level: int) -> None:
        children, open_runs[level] = open_runs[level], []
        add(level + 1, sha256("".join(children).encode()).hexdigest())

    for digest in digests:
        add(0, digest)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return log


def position(level: int, index: int, size: int, height: int) -> int:
    """Where the node `index` of a level stands in the log of a block with `size` leaves.

    When its last leaf has been added, the levels up to its own hold it and all before it; the levels
    above hold only what earlier leaves completed.
    """
    end = min((index + 1) * RUN**level, size)
    upto = sum(-(-end // RUN**below) for below in range(level + 1))
    return upto + sum((end - 1) // RUN**above for above in range(level + 1, height + 1)) - 1


def siblings(log: str, slot: int, size: int, height: int) -> tuple[list[str], list[str]]:
    """For each level from the leaf at `slot` up: the digests left of the node in its run, and those right of it."""
    left, right = [], []
    for level in range(height):
        node, last = slot // RUN**level, -(-size // RUN**level)
        first = node - node % RUN
        run = [DIGEST * position(level, i, size, height) for i in range(first, min(first + RUN, last))]
        digests = [log[at : at + DIGEST] for at in run]
        left.append("".join(digests[: node - first]))
        right.append("".join(digests[node - first + 1 :]))
    return left, right


def _tier(nodes: DataFrame) -> DataFrame:
    """(tree, block, size, log) for the blocks of trees given as (tree, at, size, digest), size being the whole tree's."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["tree", "block"]):
            log = append_log([r["digest"] for r in rows], height_of(rows[0]["size"]))
            yield pa.RecordBatch.from_pylist([{**{k: rows[0][k] for k in ("tree", "block", "size")}, "log": "".join(log)}])

    dealt = nodes.withColumn("block", F.floor(F.col("at") / WIDTH)).repartition("tree", "block")
    return dealt.sortWithinPartitions("tree", "block", "at").mapInArrow(build, "tree long, block long, size long, log string")


def _top(log: str = "log"):
    """The last node of a log is its root."""
    return F.right(log, F.lit(DIGEST))


class Manifest:
    """A manifest in the folder `path`: its entries (doc_id, source, tree, at, size, digest) and logs by tier.

    Each log names its root's place as a leaf of the next tier: (up_tree, up_at).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.entries = spark.read.parquet(f"{path}/entries")
        logs = spark.read.parquet(f"{path}/logs")
        self.tiers = [logs.where(F.col("tier") == t).drop("tier") for t in range((logs.agg(F.max("tier")).first()[0] or 0) + 1)]
        top = self.tiers[-1].select(_top().alias("root")).first()
        self.root = top["root"] if top else None


def build_manifest(docs: DataFrame, path: str) -> Manifest:
    """Write the manifest of docs to a new folder."""
    spark = docs.sparkSession
    ordered = numbered(written(leaves(docs), "leaves"), ["source", "doc_id", "digest"], "place")
    sources = written(ordered.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "sources")
    named = sources.withColumnRenamed("source", "of")
    entries = ordered.join(named, F.col("source").eqNullSafe(F.col("of"))).withColumn("at", F.col("place") - F.col("tree"))
    entries.select("doc_id", "source", "tree", "at", "size", "digest").write.parquet(f"{path}/entries")

    tier = 0

    def grow(nodes: DataFrame, above: DataFrame | None) -> DataFrame:
        """Write tiers until every tree has one root; above gives the roots' places in the tree over them."""
        nonlocal tier
        while True:
            logs = written(_tier(nodes), "logs")
            done = logs.where("block > 0").isEmpty()
            up = logs.join(above, "tree", "left") if done and above is not None else logs.withColumns({"up_tree": F.col("tree"), "up_at": F.col("block")})
            up.write.parquet(f"{path}/logs/tier={tier}")
            tier += 1
            if done:
                return logs.select("tree", _top().alias("digest"))
            nodes = logs.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / WIDTH).alias("size"), _top().alias("digest"))

    rank = numbered(sources.select("tree"), ["tree"], "up_at").select("tree", F.lit(-1).cast("long").alias("up_tree"), "up_at")
    roots = grow(spark.read.parquet(f"{path}/entries").select("tree", "at", "size", "digest"), rank)
    grow(roots.join(rank, "tree").select(F.col("up_tree").alias("tree"), F.col("up_at").alias("at"), F.lit(sources.count()).alias("size"), "digest"), None)
    return Manifest(spark, path)


def _with_siblings(rows: DataFrame, logs: DataFrame) -> DataFrame:
    """Rows (tree, at, ...) with left and right from leaf `at` up to the root of all, and the root of their source.

    logs are those of the rows' tier, with left, right and subroot from their own roots on. Each log comes
    before the rows of its block, so rows are dealt with one after the other, however many there are.
    """
    names = rows.columns
    added = StructType([StructField("left", ArrayType(StringType())), StructField("right", ArrayType(StringType())), StructField("subroot", StringType())])
    block = F.floor(F.col("at") / WIDTH)
    headers = logs.select("tree", "block", F.lit(-1).cast("long").alias("at"), F.struct("size", "log", "left", "right", "subroot").alias("_log"))
    dealt = rows.withColumn("block", block).unionByName(headers, allowMissingColumns=True).repartition("tree", "block")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, height = {}, 0, 0
        for batch in batches:
            out, places = [], []
            logs = batch.column("_log")
            for i, at in enumerate(batch.column("at").to_pylist()):
                if at < 0:
                    held = logs[i].as_py()
                    height, base = height_of(held["size"]), batch.column("block")[i].as_py() * WIDTH
                    size = min(held["size"] - base, WIDTH)
                else:
                    left, right = siblings(held["log"], at % WIDTH, size, height)
                    out.append((left + held["left"], right + held["right"], held["subroot"]))
                    places.append(i)
            if out:
                kept = batch.select(names).take(pa.array(places))
                lists = pa.list_(pa.string())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*out), (lists, lists, pa.string()))]
                yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*names, *added.names])

    return dealt.sortWithinPartitions("tree", "block", "at").mapInArrow(read, StructType([*rows.schema.fields, *added.fields]))


def _rooted_logs(manifest: Manifest) -> DataFrame:
    """The logs of the lowest tier with the siblings from their roots up to the root of all."""
    none = F.array().cast("array<string>")
    *lower, top = manifest.tiers
    above = top.withColumns({"left": none, "right": none, "subroot": F.lit(None).cast("string")})
    for tier in reversed(lower):
        roots = tier.select(F.col("up_tree").alias("tree"), F.col("up_at").alias("at"), F.col("tree").alias("low_tree"), F.col("block").alias("low_block"), _top().alias("digest"))
        paths = _with_siblings(roots, above).withColumn("subroot", F.coalesce("subroot", F.when((F.col("tree") < 0) & (F.col("low_tree") >= 0), F.col("digest"))))
        paths = paths.select(F.col("low_tree").alias("tree"), F.col("low_block").alias("block"), "left", "right", "subroot")
        above = written(tier.join(paths, ["tree", "block"]), "rooted-logs")
    return above


def prove(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Entries of the manifest, whatever further columns they have, with their proofs.

    left and right hold, level by level up to the root, the digests beside the node on either side.
    """
    return _with_siblings(entries, _rooted_logs(manifest))


def folded(leaf: str):
    """The root that follows from a leaf and the siblings in left and right."""
    return F.aggregate(F.arrays_zip("left", "right"), F.col(leaf), lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def audit(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check documents against a manifest: one row per document, with the proof of its entry.

    folded_root is what the document as it is now leads to; it is verified if that is the manifest's
    root. A document without an entry has no proof and isn't verified. Documents that repeat an id are
    compared in the order of their digests.
    """

    def copies(df: DataFrame) -> DataFrame:
        return df.withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))

    now = copies(leaves(docs)).select(F.col("doc_id").alias("_id"), F.col("digest").alias("now"), "_copy")
    then = copies(manifest.entries.select("doc_id", "tree", "at", "digest"))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (now["_copy"] == then["_copy"])
    rows = written(now.join(then, same, "left").select(F.col("_id").alias("doc_id"), "tree", "at", "digest", "now"), "audited")
    known = prove(manifest, rows.where("tree is not null")).withColumn("folded_root", folded("now"))
    new = rows.where("tree is null")
    root = F.lit(manifest.root).cast("string")
    return known.unionByName(new, allowMissingColumns=True).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        "left",
        "right",
        "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )


def proof_digests(docs: DataFrame, claimed: DataFrame) -> DataFrame:
    """Build the manifest of docs and check the claimed documents against it, with each proof as one digest."""
    manifest = build_manifest(docs, work_path(docs.sparkSession, "manifest", fresh=True))
    proof = F.array_join(F.zip_with("left", "right", lambda left, right: F.concat(left, right)), "")
    return audit(claimed, manifest).select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root", "verified")

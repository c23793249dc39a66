"""Group items whose sets overlap, given keys that any two similar items share.

Callers bring the keys: bands of a MinHash signature, or the rarest members of each set. Comparing all
pairs under a key would grow with the square of its items, so each key names a hub, the item that meets
most others over all its keys. Everything that shares a key with a hub forms the hub's family, and two
items that share a key are always in a family together.

Families are cut into chunks of bounded size, each with the hub in it. Within a chunk all sets are
compared exactly. What a chunk finds linked to the hub needs no further comparison with the other
chunks' items that are linked to it too; only the items left apart go on to meet the other chunks.
Links come out as a few edges per item, never as pairs, and are joined into components by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import broadcast_if_small, runs, written

CHUNK_ITEMS = 256


def overlaps(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every two sets of distinct values, whether 100 * shared >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[item] > 1
    place = np.cumsum(times > 1) - 1
    shared = np.zeros((len(sets), len(sets)), np.int64)
    item, owner = place[item[common]], owner[common]
    order = np.argsort(item, kind="stable")
    item, owner = item[order], owner[order]
    width = max(1, (1 << 22) // len(sets))
    for start in range(0, int((times > 1).sum()), width):
        part = slice(*np.searchsorted(item, [start, start + width]))
        held = np.zeros((len(sets), min(width, int((times > 1).sum()) - start)), np.float32)
        held[owner[part], item[part] - start] = 1
        shared += (held @ held.T).astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected with."""
    label = np.arange(len(linked))
    while True:
        best = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        best = best[best]
        if (best == label).all():
            return label
        label = best


def _compare(grouped: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) within each group of (hub, id, items, side) rows, and the members apart from the hub.

    A group with both sides, left and right, is only searched for links between them.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for rows in runs(batches, keys):
            linked = overlaps([np.frombuffer(r["items"], np.uint64) for r in rows], percent)
            side = np.array([r["side"] for r in rows])
            if side.any():
                linked &= side[:, None] != side[None, :]
            label = lowest_reachable(linked)
            hub = next((label[i] for i, r in enumerate(rows) if r["id"] == r["hub"]), -1)
            out += [{"hub": r["hub"], "a": rows[label[i]]["id"], "b": r["id"], "apart": bool(label[i] != hub)} for i, r in enumerate(rows)]
            if len(out) > 10_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("hub", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("apart", pa.bool_())])
    dealt = grouped.repartition(*keys).sortWithinPartitions(*keys, "id")
    return dealt.mapInArrow(search, "hub long, a long, b long, apart boolean")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for all ids in links (a, b); the component is the smallest id reachable.

    Alternates two steps until nothing changes: every id's larger neighbours are linked to its smallest
    neighbour, then its smaller ones are. Both keep components as they are and shorten all paths.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = written(large.where("a != b").distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        moved = small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = written(moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            roots = after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
        edges = after


def _families(keys: DataFrame) -> DataFrame:
    """(hub, id): for each hub, itself and all items that share one of its keys."""
    spans = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    repeated = written(spans.where("low < high").select("key"), "repeated-keys")
    shared = written(keys.join(broadcast_if_small(repeated), "key").select("key", "id").distinct(), "shared-keys")
    counted = shared.groupBy("key").agg(F.count("*").alias("n"))
    met = shared.join(counted, "key").groupBy("id").agg(F.sum("n").alias("met"))
    hubs = shared.join(met, "id").groupBy("key").agg(F.min(F.struct((-F.col("met")).alias("met"), "id"))["id"].alias("hub"))
    return written(shared.join(hubs, "key").select("hub", "id").distinct(), "families")


def _everywhere():
    """Every chunk of a family."""
    return F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))


def _dealt(family: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Families dealt out to chunks: with the hub in one chunk, and with the hub in all of them."""
    sizes = family.groupBy("hub").agg(F.ceil(F.count("*") / CHUNK_ITEMS).cast("int").alias("chunks"))
    dealt = family.join(sizes, "hub").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    return dealt, dealt.where("id != hub").unionByName(dealt.where("id = hub").withColumn("chunk", _everywhere()))


def similar_groups(keys: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(id, component) of all items linked with another one.

    keys holds (key, id) rows, which may repeat; sets_of returns (id, items) for a table of ids, where
    items are the distinct 64-bit members of the item's set, as bytes.
    """
    family = _families(keys)
    sets = written(sets_of(broadcast_if_small(written(family.select("id").distinct(), "ids"))), "sets")
    dealt, members = _dealt(family)
    first = written(_compare(members.join(sets, "id").withColumn("side", F.lit(0)), ["hub", "chunk"], percent), "compared")

    # Families of one chunk are done. In larger ones, items apart from the hub meet all other chunks.
    large = dealt.where("chunks > 1")
    apart = large.join(first.where("apart").select("hub", F.col("b").alias("id")), ["hub", "id"])
    parts = apart.groupBy("hub").agg(F.ceil(F.count("*") / CHUNK_ITEMS).cast("int").alias("parts"))
    left = apart.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    left = left.withColumn("chunk", _everywhere()).select("hub", "id", "part", "chunk", F.lit(1).alias("side"))
    right = large.join(parts, "hub").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    right = right.select("hub", "id", "part", "chunk", F.lit(2).alias("side"))
    rest = _compare(left.unionByName(right).join(sets, "id"), ["hub", "part", "chunk"], percent)
    return components(first.select("a", "b").unionByName(rest.select("a", "b")))

"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each set if more than half of the text's three-word shingles have it set in
their XXH64. Two documents are linked if their fingerprints differ in at most two bits.

Equal fingerprints are one item from the start. Different ones meet through fuzzy keys: a fingerprint is
cut into three segments, and if two bits differ at most, some segment is equal in both and the next one
has at most two errors. That one is decoded with the binary Golay code, in which every word lies within
three errors of just one codeword. All codewords within four errors are taken, which are one or six; two
segments that differ in two bits always share one, since the word half-way between them has a codeword
within three errors. So each item has 3 to 18 keys of an exact segment and a codeword.

Items that share a key are compared. A key with more than MOST items, as a large family of texts has, is
not compared pair by pair: its items are grouped by the values that lie one bit or none away from them.
Two items have such a value in common exactly if they differ in at most two bits, so each group is linked
to its lowest item, without further checks, and Spark finds the groups by partial aggregation.

Words are lower-cased (A-Z only) and counted with repeats. A text with fewer than three words is one
shingle. A null text or one without words has fingerprint 0 and is linked like any other. Documents that
repeat an id are each fingerprinted; their group's name is its smallest id, and null if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barflow.llm.similar import components
from barflow.llm.tables import documents, written
from barflow.llm.words import texts_in

WORDS = 3
SEED = 42
ERRORS = 2
MOST = 1000
# First bit and width of the three segments; the code's words have 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
LENGTH = 23
CHECKS = 11
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
GENERATOR = 0b101011100011


def fingerprint(text: str | None) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(WORDS, len(words))
    made = len(words) - width + 1
    shingles = map(b" ".join, zip(*[islice(words, first, None) for first in range(width)]))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, made)
    counts = np.zeros(64, np.int64)
    for start in range(0, made, 1 << 14):
        held = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(held, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > made, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is a long with the same 64 bits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text) for text in texts_in(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, fingerprint long")


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words by the generator; codewords have none."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECKS), 0)
    return rest


def _error_table() -> np.ndarray:
    """For each syndrome the errors of weight four at most that cause it: one or six, the first repeated to fill up."""
    errors = [sum(1 << bit for bit in bits) for weight in range(5) for bits in combinations(range(LENGTH), weight)]
    causes: list[list[int]] = [[] for _ in range(1 << CHECKS)]
    for error, syndrome in zip(errors, syndromes(np.array(errors)).tolist()):
        causes[syndrome].append(error)
    return np.array([(found * 6)[:6] for found in causes])


ERROR_TABLE = _error_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Six columns with the numbers of all codewords within four errors of each word, some of them repeated."""
    return (words[:, None] ^ ERROR_TABLE[syndromes(words)]) >> CHECKS


def fuzzy_keys(bits: np.ndarray) -> np.ndarray:
    """Eighteen keys for each fingerprint; fingerprints with at most ERRORS different bits share one."""
    parts = [(bits >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64) for start, width in SEGMENTS]
    keys = [(nearby_codewords(parts[(i + 1) % 3]) << LENGTH | parts[i][:, None]) << 2 | i for i in range(3)]
    return np.concatenate(keys, axis=1)


def _keyed(items: DataFrame) -> DataFrame:
    """(key, bits) for the fuzzy keys of each item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            keys = np.sort(fuzzy_keys(bits.view(np.uint64)), axis=1)
            fresh = np.diff(keys, axis=1, prepend=-1) != 0
            owner = np.nonzero(fresh)[0]
            yield pa.RecordBatch.from_arrays([pa.array(keys[fresh]), pa.array(bits[owner])], ["key", "bits"])

    return items.select("bits").mapInArrow(read, "key long, bits long")


def _links_by_key(keyed: DataFrame) -> DataFrame:
    """Links (a, b) between the items of each key, which are at most MOST."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column("key").to_numpy(), batch.column("bits").to_numpy()])], axis=1)
            whole = np.searchsorted(held[0], held[0, -1]) if held.size else 0
            yield linked(held[:, :whole])
            held = held[:, whole:]
        yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        """Compares each item with the next one of its key, then with the one after that, and so on."""
        keys, bits = rows
        pairs, at = [np.empty((2, 0), np.int64)], np.arange(len(keys))
        for step in range(1, MOST):
            at = at[at + step < len(keys)]
            at = at[keys[at] == keys[at + step]]
            if not len(at):
                break
            near = at[np.bitwise_count((bits[at] ^ bits[at + step]).view(np.uint64)) <= ERRORS]
            pairs.append(np.stack([bits[near], bits[near + step]]))
        found = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long")


def _links_by_neighbour(items: DataFrame) -> DataFrame:
    """Links (a, b) that join all items with at most two different bits, however many there are."""
    masks = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)])
    around = items.select("bits", F.explode(F.transform(masks, lambda mask: F.col("bits").bitwiseXOR(mask))).alias("value"))
    lowest = around.groupBy("value").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high")
    return around.join(lowest, "value").where("bits > low").select(F.col("low").alias("a"), F.col("bits").alias("b")).distinct()


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links."""
    marked = written(fingerprints(docs), "fingerprints")
    items = written(marked.groupBy(F.col("fingerprint").alias("bits")).agg(F.min("doc_id").alias("first")), "items")
    keyed = written(_keyed(items), "fuzzy-keys")
    sizes = written(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    few = keyed.join(sizes.where(F.col("n") <= MOST), "key", "left_semi")
    crowded = keyed.join(sizes.where(F.col("n") > MOST), "key", "left_semi").select("bits").distinct()
    links = _links_by_key(few).unionByName(_links_by_neighbour(written(crowded, "crowded")))
    groups = written(components(links), "fingerprint-groups")
    # A component is named by its lowest fingerprint first, then by its smallest document.
    grouped = items.join(groups, items["bits"] == groups["id"], "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written(grouped.join(names, "component").select("bits", "component_id"), "named-fingerprints")
    return marked.join(named, marked["fingerprint"] == named["bits"]).select("doc_id", "fingerprint", "component_id")


def fingerprinted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal digits, and its group."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return similar_fingerprints(documents(spark, base_dir)).withColumn("fingerprint", digits)

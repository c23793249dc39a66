"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

A document's set holds its distinct five-word shingles, of lower-cased words; a shorter text is one
shingle. Signatures are circulant: a first permutation spreads the shingles, a second one ranks them,
and signature coordinate k is the lowest rank after shifting the spread values by k. Bands of the
signature bring candidates together; only documents whose full sets reach the threshold are linked.
With 32 bands of 4 coordinates, two documents at the threshold of 0.75 are missed once in 190,000 times.

Documents with equal sets are one class from the start, so thousands of copies cost no comparison.
Texts that are null or have no words have an empty set and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.similar import similar_groups
from barflow.llm.tables import documents, written
from barflow.llm.words import mix64, shingle_hashes, text_blocks, texts_in, word_hashes

WORDS = 5
PERCENT = 75
BANDS = 32
ROWS = 4


def _rank(values: np.ndarray) -> np.ndarray:
    """The second permutation, a bijection on 32-bit values."""
    values ^= values >> np.uint32(16)
    values *= np.uint32(0x7FEB352D)
    values ^= values >> np.uint32(15)
    values *= np.uint32(0x846CA68B)
    values ^= values >> np.uint32(16)
    return values


def signatures(items: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """A signature for each non-empty run of items; runs are given by offsets and must not be empty."""
    spread = (mix64(items) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, length), np.uint32)
    for k in range(length):
        out[:, k] = np.minimum.reduceat(_rank(spread + np.uint32(k)), offsets[:-1])
    return out


def _shingles(texts) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, block in text_blocks(texts):
        yield first, len(block), *shingle_hashes(*word_hashes(block), WORDS)


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, the size of its set, a 128-bit digest of the set, and the signature's bands."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, items, offsets in _shingles(texts_in(batch.column("text"))):
                size = np.diff(offsets)
                full = np.flatnonzero(size)
                sums, keys = np.zeros((2, count), np.uint64), np.empty(0, np.int64)
                if len(full):
                    ends = np.append(offsets[full], offsets[-1])
                    for row, salt in zip(sums, (1, 2)):
                        row[full] = np.add.reduceat(mix64(items + np.uint64(salt)), ends[:-1])
                    banded = signatures(items, ends, BANDS * ROWS).reshape(len(full), BANDS, ROWS).astype(np.uint64)
                    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), 1))
                    for r in range(ROWS):
                        key = mix64(key * np.uint64(31) + banded[:, :, r])
                    keys = key.view(np.int64).ravel()
                bands = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.where(size > 0, BANDS, 0)]), pa.int32()), pa.array(keys))
                columns = [batch.column("doc_id")[first : first + count], pa.array(size), *map(pa.array, sums.view(np.int64)), bands]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "low", "high", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(digest, "doc_id long, n_shingles long, low long, high long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, items): each document's set as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, items, offsets in _shingles(texts_in(batch.column("text"))):
                rows = [items[a:b].tobytes() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first : first + count], pa.array(rows, pa.binary())], ["id", "items"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(collect, "id long, items binary")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id reachable over links) and whether it is the one kept."""
    described = written(describe(docs), "signatures")
    filled = described.where("n_shingles > 0")
    classes = written(filled.groupBy("low", "high").agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")), "classes")
    keys = written(classes.select(F.explode("bands").alias("key"), F.col("first").alias("id")), "bands")

    def sets_of(ids: DataFrame) -> DataFrame:
        return shingle_sets(docs.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")).dropDuplicates(["id"])

    groups = similar_groups(keys, sets_of, percent)
    labels = classes.join(groups, classes["first"] == groups["id"], "left").select("low", "high", F.coalesce("component", "first").alias("component"))
    joined = described.drop("bands").join(written(labels, "labels"), ["low", "high"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns; rows that repeat an id are dropped."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, base_dir))

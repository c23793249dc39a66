"""Remove lines that repeat, exactly or nearly, a line that stands earlier in the corpus.

A line's set holds its distinct lower-cased words. Lines with equal sets are one class, found by grouping,
and its first line stands for it. Between classes an exact set-similarity join runs. Every line orders its
words by rarity, with counts over the whole corpus, and offers only as many of the rarest as must contain a
common one if two sets are similar enough (the prefix filter). Lines that share such a word are candidates
if neither is too long for the other (length filter), enough words can still follow the shared one
(positional filter), and sketches of their sets don't differ in too many bits. What remains is
checked on the full sets.

A line needs one earlier match to go, so of each line only the FIRST_TRIES likeliest candidates per word are
checked first. Lines that find no match among them, and whose other candidates were left out, are compared
with all lines that share a word. Words that very many lines offer are dealt out to slices, which then
meet in pairs, so no task holds all lines of a word.

A line goes if its set is similar enough to that of a line before it, by doc_id and position, whether or
not that one stays. A line that is only linked to earlier ones over others stays. Lines without words
always stay. Null texts stay null. Documents are told apart by doc_id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barflow.llm.tables import broadcast_if_small, documents, written
from barflow.llm.words import mix64, text_blocks, texts_in, word_hashes

PERCENT = 75
COUNTER_BITS = 22
SLICES = 64
FIRST_TRIES = 16
SLICE_LINES = 2000
SHORT = 48
PLACE = ["doc_id", "line"]


def _line_words(texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Number of the text and of the line for every line of a block, hashes of its words, and their offsets."""
    for first, block in text_blocks(texts):
        split = [text.split(b"\n") for text in block]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words, offsets = word_hashes([line for lines in split for line in lines])
        text = np.repeat(np.arange(first, first + len(split)), counts)
        yield text, np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts), words, offsets


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often words occur in the corpus, in a table of fixed size indexed by the first bits of their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, _, words, _ in _line_words(texts_in(batch.column("text"))):
                np.add.at(total, (words >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        for part, counts in enumerate(np.split(total, SLICES)):
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"slice": [part], "at": [at.astype(np.int32).tobytes()], "counts": [counts[at].tobytes()]}, schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, at, counts in zip(*batch.columns):
                total = sums.setdefault(part.as_py(), np.zeros((1 << COUNTER_BITS) // SLICES, np.int64))
                total[np.frombuffer(at.as_buffer(), np.int32)] += np.frombuffer(counts.as_buffer(), np.int64)
        for part, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"slice": [part], "at": [at.astype(np.int32).tobytes()], "counts": [total[at].tobytes()]}, schema)

    schema = pa.schema([("slice", pa.int32()), ("at", pa.binary()), ("counts", pa.binary())])
    kind = "slice int, at binary, counts binary"
    # Each task counts on its own and passes on what it has met; the counts are added up slice by slice.
    parts = docs.select("text").mapInArrow(count, kind).repartition(SLICES, "slice").mapInArrow(add, kind).collect()
    table = np.zeros((SLICES, (1 << COUNTER_BITS) // SLICES), np.int64)
    for row in parts:
        table[row["slice"], np.frombuffer(row["at"], np.int32)] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()


def _level(counts):
    """How common words with these counts are, in steps of a quarter of a doubling."""
    return np.ceil(4 * np.log2(counts + 1.0)).astype(np.uint8)


class Rarity:
    """Turns word hashes into numbers that put rare words first; equal words keep equal numbers."""

    def __init__(self, docs: DataFrame):
        self.levels = docs.sparkSession.sparkContext.broadcast(_level(word_counts(docs)))

    def line_sets(self, texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For lines with words: number of the text, number of the line, distinct words in order of rarity, their offsets."""
        for text, line, words, offsets in _line_words(texts):
            items = self.levels.value[(words >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56) | mix64(words) >> np.uint64(8)
            bounds = offsets.tolist()
            for begin, end in zip(bounds, bounds[1:]):
                items[begin:end].sort()
            owner = np.repeat(np.arange(len(line)), np.diff(offsets))
            fresh = np.ones(len(items), bool)
            fresh[1:] = (owner[1:] != owner[:-1]) | (items[1:] != items[:-1])
            ends = np.cumsum(np.bincount(owner[fresh], minlength=len(line)))
            filled = np.diff(ends, prepend=0) > 0
            yield text[filled], line[filled], items[fresh], np.append(0, ends[filled])


def _signatures(words: np.ndarray, offsets: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity sketches of sets: every word flips one of 64 bits, or of 128 in sets with more than SHORT words."""
    upper = (words & np.uint64(64) != 0) & np.repeat(size > SHORT, size)
    flips = np.uint64(1) << (words & np.uint64(63))
    return tuple(np.bitwise_xor.reduceat(np.where(half, flips, np.uint64(0)), offsets[:-1]) for half in (~upper, upper))


def _bits_apart(bits: np.ndarray, more: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A lower bound on the number of words that only one of two sets has; a long set's sketch folds into a short one's."""
    low, high = bits[a] ^ bits[b], more[a] ^ more[b]
    long = np.minimum(size[a], size[b]) > SHORT
    return np.where(long, np.bitwise_count(low).astype(np.int64) + np.bitwise_count(high), np.bitwise_count(low ^ high))


def describe_lines(docs: DataFrame, rarity: Rarity, percent: int) -> DataFrame:
    """(doc_id, line, id, size, bits, more_bits, keys, common): each line's set as a digest, its size and signature, and its rarest
    words. common holds those of them that more than SLICE_LINES lines may offer."""
    crowd = _level(SLICE_LINES + 1)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for text, line, items, offsets in rarity.line_sets(texts_in(batch.column("text"))):
                if not len(line):
                    continue
                size = np.diff(offsets)
                # A set so small that one more word parts it from its like is similar to equal ones only.
                prefix = np.where(100 * size >= percent * (size + 1), size - (percent * size + 99) // 100 + 1, 0)
                at = np.arange(len(items)) - np.repeat(offsets[:-1], size) < np.repeat(prefix, size)
                mixed = mix64(items)
                keys, common = (
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(some))[np.append(offsets[:-1], len(some))], pa.int32()), pa.array((mixed[some] >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                    for some in (at, at & (items >> np.uint64(56) >= crowd))
                )
                bits, more = _signatures(mixed, offsets, size)
                columns = [ids.take(pa.array(text)), pa.array(line, pa.int32()), pa.array(np.add.reduceat(mixed, offsets[:-1]).view(np.int64)), pa.array(size, pa.int32()), pa.array(bits.view(np.int64)), pa.array(more.view(np.int64)), keys, common]
                yield pa.RecordBatch.from_arrays(columns, [*PLACE, "id", "size", "bits", "more_bits", "keys", "common"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(digest, "doc_id long, line int, id long, size int, bits long, more_bits long, keys array<int>, common array<int>")


def _candidates(offers: DataFrame, group: Column, percent: int, tries: int | None) -> DataFrame:
    """Pairs of a line and an earlier one that pass all filters, from lines with the same group, a long.

    With tries, only that many of each line's likeliest partners are given, and one row with the word, which
    is the upper half of the group, but without a partner if there were more. side 1 marks lines that look
    for a partner among those of side 2; 0 is both.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            groups = rows.column("group").to_numpy()
            whole = int(np.argmax(groups == groups[-1]))
            yield from compared(rows.slice(0, whole))
            held = rows.slice(whole)
        if held is not None:
            yield from compared(held)

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        by_size = np.lexsort((rows.column("size").to_numpy(), rows.column("group").to_numpy()))
        run, doc, line, size, pos, bits, more, side = (rows.column(c).to_numpy()[by_size] for c in ("group", *PLACE, "size", "pos", "bits", "more_bits", "side"))
        bits, more = bits.view(np.uint64), more.view(np.uint64)
        found, at, step = [], np.arange(len(rows)), 0
        while len(at):
            # Lines are in order of size: what is too short for the next one is so for all after it.
            step += 1
            at = at[at + step < len(rows)]
            other = at + step
            fits = (run[at] == run[other]) & (100 * size[at].astype(np.int64) >= percent * size[other].astype(np.int64))
            at, other = at[fits], other[fits]
            both = size[at].astype(np.int64) + size[other]
            shared = -(-percent * both // (100 + percent))
            apart = _bits_apart(bits, more, size, at, other)
            close = (np.minimum(size[at] - pos[at], size[other] - pos[other]) >= shared) & (apart <= both - 2 * shared)
            a, b, apart = at[close], other[close], apart[close]
            later = (doc[a] > doc[b]) | (doc[a] == doc[b]) & (line[a] > line[b])
            found.append(np.stack([np.where(later, a, b), np.where(later, b, a), apart]))
        if not found:
            return
        late, early, apart = np.concatenate(found, axis=1)
        wanted = (side[late] != 2) & (side[early] != 1) & ((doc[late] != doc[early]) | (line[late] != line[early]))
        late, early, apart = late[wanted], early[wanted], apart[wanted]
        if tries is not None:
            order = np.lexsort((apart, late))
            late, early = late[order], early[order]
            rank = np.arange(len(late)) - np.searchsorted(late, late)
            late, early, rank = late[rank <= tries], early[rank <= tries], rank[rank <= tries]
        else:
            rank = np.zeros(len(late))
        left_out = rank == (tries or -1)
        columns = [pa.array(doc[late]), pa.array(line[late]), pa.array(doc[early], mask=left_out), pa.array(line[early], mask=left_out), pa.array((run[late] >> 32).astype(np.int32), mask=~left_out)]
        yield pa.RecordBatch.from_arrays(columns, [*PLACE, "early_doc", "early_line", "key"])

    # Spark sorts by a single number several times faster than by several columns.
    dealt = offers.select(group.alias("group"), *PLACE, "size", "pos", "bits", "more_bits", "side").repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(search, "doc_id long, line int, early_doc long, early_line int, key int").distinct()


def _confirmed(docs: DataFrame, pairs: DataFrame, rarity: Rarity, percent: int) -> DataFrame:
    """(doc_id, line) of the lines whose full sets are similar enough to that of an earlier partner."""
    early = pairs.select(F.col("early_doc").alias("doc_id"), F.col("early_line").alias("line"))
    places = written(pairs.select(*PLACE).unionByName(early).distinct(), "line-places")
    ids = broadcast_if_small(written(places.select("doc_id").distinct(), "line-owners"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column("doc_id")
            for text, line, items, offsets in rarity.line_sets(texts_in(batch.column("text"))):
                sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items.view(np.int64)))
                yield pa.RecordBatch.from_arrays([owners.take(pa.array(text)), pa.array(line, pa.int32()), sets], [*PLACE, "items"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids, "doc_id", "left_semi")
    every = texts.mapInArrow(collect, "doc_id long, line int, items array<long>")
    sets = written(every.join(broadcast_if_small(places), PLACE, "left_semi"), "line-sets")
    partners = sets.select(F.col("doc_id").alias("early_doc"), F.col("line").alias("early_line"), F.col("items").alias("early_items"))
    joined = pairs.join(sets, PLACE).join(partners, ["early_doc", "early_line"])
    shared = F.size(F.array_intersect("items", "early_items"))
    return joined.where(100 * shared >= percent * (F.size("items") + F.size("early_items") - shared)).select(*PLACE).distinct()


def _near_repeats(docs: DataFrame, offers: DataFrame, rarity: Rarity, percent: int, common: DataFrame | None = None) -> DataFrame:
    """(doc_id, line) of the lines that are similar to an earlier one; offers has a row for each word a line offers.

    common has those of all words that more than SLICE_LINES lines may offer; without it, all offers are counted.
    """
    common = offers if common is None else common
    counted = common.groupBy("key").agg(F.count("*").alias("n"))
    crowded = written(counted.where(F.col("n") > SLICE_LINES).select("key", F.ceil(F.col("n") / SLICE_LINES).cast("int").alias("slices")), "crowded-words")
    slice_of = F.pmod(F.xxhash64(F.lit(1), *PLACE), F.coalesce("slices", F.lit(1))).cast("int")
    sliced = offers.join(broadcast_if_small(crowded), "key", "left").withColumn("slice", slice_of).withColumn("side", F.lit(0))
    word_and_slice = F.shiftleft(F.col("key").cast("long"), 32).bitwiseOR(F.col("slice").cast("long"))
    tried = written(_candidates(sliced, word_and_slice, percent, FIRST_TRIES), "line-pairs")
    near = written(_confirmed(docs, tried.where("early_doc is not null"), rarity, percent), "near-repeats")

    # What has found no match goes on to all partners that were left out, or lie in other slices.
    left_out = tried.where("early_doc is null").select("key", *PLACE)
    far = common.join(broadcast_if_small(crowded), "key").select("key", *PLACE)
    unmatched = written(left_out.unionByName(far).distinct().join(near, PLACE, "left_anti"), "unmatched-lines")
    if unmatched.isEmpty():
        return near
    seeking = written(sliced.join(broadcast_if_small(unmatched), ["key", *PLACE], "left_semi").withColumn("slices", F.coalesce("slices", F.lit(1))), "seeking-lines")
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    left = seeking.withColumn("part", F.col("slice")).withColumn("slice", every).withColumn("side", F.lit(1))
    parts = seeking.select("key", F.col("slice").alias("part")).distinct()
    right = sliced.join(broadcast_if_small(written(parts, "parts")), "key").withColumn("side", F.lit(2))
    columns = ["key", "slice", "part", *PLACE, "size", "pos", "bits", "more_bits", "side"]
    # Should two groups share a hash, more lines are compared.
    rest = written(_candidates(left.select(*columns).unionByName(right.select(*columns)), F.xxhash64("key", "slice", "part"), percent, None), "line-pairs")
    return near.unionByName(_confirmed(docs, rest, rarity, percent)).distinct()


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, lines): the numbers, from 0, of the lines to remove from each document that has any."""
    rarity = Rarity(docs)
    lines = written(describe_lines(docs, rarity, percent), "lines")
    place = F.struct(*PLACE)
    classes = lines.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = broadcast_if_small(written(classes.select("id", "first"), "repeats"))
    firsts = lines.join(repeats, "id", "left").where(F.col("first").isNull() | (place == F.col("first")))
    offers = firsts.select(F.posexplode("keys").alias("pos", "key"), *PLACE, "size", "bits", "more_bits")
    common = firsts.select(F.explode("common").alias("key"), *PLACE)
    near = written(_near_repeats(docs, offers, rarity, percent, common), "near-repeats")
    equal = lines.select("id", *PLACE).join(repeats, "id").where(place != F.col("first")).select(*PLACE)
    return written(equal.unionByName(near).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines")), "removed-lines")


@F.pandas_udf(StringType())
def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    """The text without the lines of the given numbers."""
    drop = [set(x) for x in lines]
    return pd.Series([t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in d) for t, d in zip(text, drop)])


def cleaned_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """All documents without their repeated lines; those of which no word is left are gone."""
    removed = broadcast_if_small(repeated_lines(docs, percent).withColumnRenamed("lines", "_removed"), 1_000_000)
    joined = docs.join(removed, "doc_id", "left")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    changed = joined.where("_removed is not null").withColumn("text", _without("text", "_removed")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return joined.where("_removed is null").select(*columns).unionByName(changed.select(*columns))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and the numbers of the lines removed."""
    docs = documents(spark, base_dir)
    removed = broadcast_if_small(repeated_lines(docs), 1_000_000)
    joined = docs.join(removed, "doc_id", "left").select("doc_id", "text", F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"))
    shorter = F.size("removed_lines") > 0
    # Texts that stay as they are need not pass through Python.
    text = F.when(shorter, _without(F.when(shorter, F.col("text")), "removed_lines")).otherwise(F.col("text"))
    return joined.select("doc_id", text.alias("text"), "removed_lines")

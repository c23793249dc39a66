"""Group spelling variants: words that differ from a more frequent word by one letter.

A word is a maximal run of Latin letters (A-Z, a-z and the letters of Latin-1), with A-Z lower-cased. Words
that are long and frequent enough are compared by their letter counts. The inner products of two blocks of
count vectors, one matrix product, give all squared distances between them. An edit of one letter changes
at most two counts by one, so pairs further than two apart are dropped, and the others are checked letter
by letter.

Blocks hold the words with the same number of letters of each kind in KINDS, and so of one length. One edit
leads to the same or an adjacent block, so each word is compared with its own block and with those on one
side of it. Words of large blocks are dealt out to chunks, and the words that come to be compared with
them pass by in batches; no task holds a whole block.

Each word points to the most frequent word next to it, if that is at least RATIO times as frequent. Since
counts grow along the way, every chain of such steps ends, at the word's root.

Null and empty texts have no words. Documents may repeat ids; each is read. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import broadcast_if_small, written
from barflow.llm.words import texts_in

SHORTEST = 5
FEWEST = 3
RATIO = 2
HELD_WORDS = 200_000
CHUNK_WORDS = 2048
CHUNK_LETTERS = 1 << 22
# Frequent letters that share a count; all others are the last kind.
KINDS = (b"ai", b"eo", b"nr", b"st", b"dlu")
KIND_BITS = 10
COLUMNS = 32

_LETTERS = [b for b in range(256) if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha()]
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and b in _LETTERS else b if b in _LETTERS else 32 for b in range(256))
_COLUMN = np.array([b - 97 if 97 <= b < 123 else 26 + b % (COLUMNS - 26) for b in range(256)])
_KIND = np.array([next((k for k, letters in enumerate(KINDS) if b in letters), len(KINDS)) for b in range(256)])


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text in order, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_FOLD).split()


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """(word, n) of all words with at least `shortest` letters and `fewest` occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in texts_in(batch.column("text")):
                held.update(letter_runs(text))
                if len(held) > HELD_WORDS:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    def rows(held: Counter[bytes]) -> pa.RecordBatch:
        long = [(word.decode("latin-1"), n) for word, n in held.items() if len(word) >= shortest]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letters of the words, where each word starts among them, and how long it is."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.cumsum(size) - size, size


def _counts(letters: np.ndarray, size: np.ndarray, column: np.ndarray, width: int) -> np.ndarray:
    """For each word, how many of its letters belong to each column."""
    owner = np.repeat(np.arange(len(size)), size)
    return np.bincount(owner * width + column[letters], minlength=len(size) * width).reshape(-1, width)


def _steps() -> np.ndarray:
    """Changes of the counts by kind: none, one letter more, or one more of a kind and one less of a later one."""
    unit = np.eye(len(KINDS) + 1, dtype=np.int64)
    swaps = [more - less for i, more in enumerate(unit) for less in unit[i + 1 :]]
    return np.array([0 * unit[0], *unit, *swaps])


def _in_blocks(words: DataFrame) -> DataFrame:
    """(block, guest, own, word, n): each word at home in its own block, and as a guest wherever it is one step away.

    A block's key holds its counts modulo 2 ** KIND_BITS. own marks guests of the block that is also their own.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, steps = KIND_BITS * np.arange(len(KINDS) + 1), _steps()
        for batch in batches:
            letters, _, size = _letters(batch.column("word").to_pylist())
            kinds = _counts(letters, size, _KIND, len(KINDS) + 1)
            for guest, step in [(False, steps[0]), *((True, step) for step in steps)]:
                key = (((kinds - step) & ((1 << KIND_BITS) - 1)) << fields).sum(axis=1)
                marks = [pa.array(np.full(len(key), mark)) for mark in (guest, guest and not step.any())]
                yield pa.RecordBatch.from_arrays([pa.array(key), *marks, *batch.columns], ["block", "guest", "own", "word", "n"])

    return words.select("word", "n").mapInArrow(read, "block long, guest boolean, own boolean, word string, n long")


class Words:
    """Some words with their letters, and with vectors whose product gives their distances."""

    def __init__(self, words: list[str], n: np.ndarray, own: np.ndarray):
        self.words, self.n, self.own = words, n, own
        self.letters, self.start, self.size = _letters(words)
        counts = _counts(self.letters, self.size, _COLUMN, COLUMNS).astype(float)
        square, one = (counts**2).sum(axis=1)[:, None], np.ones((len(words), 1))
        # Single precision is exact for the counts of words of up to 2,000 letters.
        kind = np.float32 if self.size.max(initial=0) <= 2000 else np.float64
        self.left = np.hstack([2 * counts, -square, -one]).astype(kind)
        self.right = np.hstack([counts, one, square]).astype(kind)


def one_edit_apart(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Whether a's words i and b's words j differ by exactly one inserted, deleted or replaced letter."""
    found = np.zeros(len(i), bool)
    longest = np.maximum(a.size[i], b.size[j])
    order = np.argsort(longest, kind="stable")
    while len(order):
        # As many pairs at once as fit, the longest first.
        width = int(longest[order[-1]])
        order, now = np.split(order, [-max(1, CHUNK_LETTERS // width)]) if len(order) * width > CHUNK_LETTERS else (order[:0], order)
        at = np.arange(width)

        def padded(words: Words, rows: np.ndarray, end: bool) -> np.ndarray:
            """Letters by row, aligned at the start or at the end of the words; 0 outside of them."""
            size = words.size[rows][:, None]
            place = at + (size - width if end else 0)
            inside = (place >= 0) & (place < size)
            return np.where(inside, words.letters[np.where(inside, words.start[rows][:, None] + place, 0)], 0)

        same = np.cumprod(padded(a, i[now], False) == padded(b, j[now], False), axis=1).sum(axis=1)
        tail = np.cumprod((padded(a, i[now], True) == padded(b, j[now], True))[:, ::-1], axis=1).sum(axis=1)
        found[now] = (same < width) & (np.abs(a.size[i[now]] - b.size[j[now]]) <= 1) & (same + tail >= longest[now] - 1)
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near): how many words are one edit away, and the most frequent of them."""
    rows = _in_blocks(words)
    homes = rows.where("not guest").groupBy("block").agg(F.count("*").alias("held"), F.sum(F.length("word")).alias("letters"))
    chunks = F.greatest(F.ceil(F.col("held") / CHUNK_WORDS), F.ceil(F.col("letters") / CHUNK_LETTERS)).cast("int")
    blocks = broadcast_if_small(written(homes.select("block", chunks.alias("chunks")), "blocks"))
    everywhere, somewhere = F.sequence(F.lit(0), F.col("chunks") - 1), F.array(F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int"))
    dealt = rows.join(blocks, "block").withColumn("chunk", F.explode(F.when(F.col("guest"), everywhere).otherwise(somewhere))).drop("chunks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, home = None, []
        for batch in batches:
            block, chunk, guest, own, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "chunk", "guest", "own", "n"))
            words = batch.column("word").to_pylist()
            edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(chunk) != 0) | (np.diff(guest) != 0)) + 1
            for first, last in zip([0, *edges.tolist()], [*edges.tolist(), len(block)]):
                if current != (block[first], chunk[first]):
                    current, home = (block[first], chunk[first]), []
                part = Words(words[first:last], n[first:last], own[first:last])
                if guest[first]:
                    for held in home:
                        yield from meet(held, part)
                else:
                    home.append(part)

    def meet(home: Words, guests: Words) -> Iterator[pa.RecordBatch]:
        close = np.flatnonzero(home.left @ guests.right.T >= -2)
        i, j = np.divmod(close, len(guests.words))
        fits = one_edit_apart(home, i, guests, j)
        i, j = i[fits].tolist(), j[fits].tolist()
        pairs = [(a, b) for a, b in zip(i, j) if not guests.own[b] or home.words[a] < guests.words[b]]
        if pairs:
            found = [(home.words[a], guests.words[b], guests.n[b]) for a, b in pairs] + [(guests.words[b], home.words[a], home.n[a]) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*found)], ["word", "near", "n"])

    ordered = dealt.repartition("block", "chunk").sortWithinPartitions("block", "chunk", "guest")
    pairs = ordered.select("block", "chunk", "guest", "own", "word", "n").mapInArrow(compare, "word string, near string, n long")
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form; each round doubles the steps that a word has gone."""
    ways = written(forms.select("word", F.col("form").alias("root")), "ways")
    while True:
        on = ways.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        moved = written(ways.join(on, F.col("root") == F.col("_at"), "left"), "ways")
        ways = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next is not null").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, ratio: float = RATIO) -> DataFrame:
    """One row per word: the more frequent form it points to, its root, and its counts."""
    words = written(word_counts(docs, shortest, fewest), "words")
    near = words.join(near_words(words), "word", "left")
    known = F.col("near_n") >= F.col("n") * ratio
    formed = written(
        near.select("word", F.when(known, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(known, F.col("near_n")).alias("form_n")),
        "forms",
    )
    roots = formed.join(_roots(formed.where("form is not null")), "word", "left")
    return roots.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

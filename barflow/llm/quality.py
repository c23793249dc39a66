"""Judge texts by their perplexity under a character model of trusted texts.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing. Its counts come from
half of the documents labelled good and not toxic, all of their text. N-grams are whole numbers (12 bits
a symbol), so contexts and shorter n-grams are shifts and masks of them, and every step of the
smoothing is a join of count tables that Spark shards by n-gram: continuation counts from the next
longer n-grams, context totals, then probabilities order by order.

The most frequent characters of these texts are one symbol each. All others are spelt with two, the upper
and the lower part of their code point, so the model tells every character of every script apart.

Every n-gram counts, however large the model. One of more than MODEL_GRAMS rows is scored in parts of
about that size, which bounds what a worker holds. All that a symbol's probability depends on lies
in the part of the two symbols before it, so the sums of the parts add up to the whole.

Half of the trusted documents train the model; the other half shows what it makes of good texts that it
hasn't seen. A language's limit comes from quantiles of their perplexities: it lies as far above their
median as SPREAD times the distance from the median to the TOP quantile. Documents in a language
without trusted texts, or in none, are held to the limit of all trusted documents together. Short texts
are judged mildly, since PRIOR characters of median quality are added to each. Texts without any
character are rejected. Without trusted documents there is nothing to compare with, and every document
that has text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import arrow_uri, broadcast_if_small, documents, written
from barflow.llm.words import texts_in
from barflow.session import work_path

ORDER = 5
BITS = 12
ALPHABET = 1900
UPPERS, LOWERS = 0x110000 >> 10, 1 << 10
MODEL_GRAMS = 4_000_000
SEED = 104_729
TOP = 0.95
SPREAD = 4.0
PRIOR = 100
FEW = 50
BLOCK_CHARS = 1 << 17


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents that some label calls good and none calls bad or toxic."""
    votes = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return votes.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


class Encoder:
    """Turns texts into n-gram numbers; characters outside the alphabet are spelt with two symbols."""

    def __init__(self, alphabet: list[int]):
        self.alphabet = alphabet
        self.symbols = len(alphabet) + UPPERS + LOWERS
        self.codes = None

    def __getstate__(self):
        return {**self.__dict__, "codes": None}

    def spell(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of characters, and their symbols; 0 is none of them."""
        if self.codes is None:
            self.codes = np.zeros(0x110000, np.int64)
            self.codes[self.alphabet] = np.arange(1, len(self.alphabet) + 1)
        chars = np.frombuffer((text if isinstance(text, str) else "").encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.codes[chars]
        rare = np.flatnonzero(codes == 0)
        if not len(rare):
            return len(chars), codes
        spelt = np.repeat(codes, 1 + (codes == 0))
        upper = rare + np.arange(len(rare))
        spelt[upper] = len(self.alphabet) + 1 + (chars[rare] >> 10)
        spelt[upper + 1] = len(self.alphabet) + 1 + UPPERS + (chars[rare] & (LOWERS - 1))
        return len(chars), spelt

    def blocks(self, texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Characters of each text, n-gram of the highest order at each symbol, and where the texts end among these."""
        chars, held, total = [], [], 0
        for n, symbols in map(self.spell, texts):
            if held and total + len(symbols) > BLOCK_CHARS:
                yield np.array(chars), *self._grams(held)
                chars, held, total = [], [], 0
            chars.append(n)
            held.append(symbols)
            total += len(symbols)
        if held:
            yield np.array(chars), *self._grams(held)

    def _grams(self, held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Texts are preceded by ORDER - 1 zeros, so no n-gram crosses from one into the next."""
        lengths = np.array([len(x) for x in held])
        gap = np.zeros(ORDER - 1, np.int64)
        codes = np.concatenate([x for symbols in held for x in (gap, symbols)])
        grams = np.zeros(len(codes), np.int64)
        for back in range(ORDER):
            grams[back:] |= codes[: len(codes) - back] << (BITS * back)
        real = np.ones(len(codes), bool)
        starts = np.cumsum(lengths + ORDER - 1) - lengths
        for back in range(1, ORDER):
            real[starts - back] = False
        return grams[real], np.cumsum(lengths)


def _alphabet(texts: DataFrame) -> list[int]:
    """The most frequent characters of the texts, at most ALPHABET."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"].dropna():
                chars, n = np.unique(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), return_counts=True)
                yield pd.DataFrame({"char": chars.astype(np.int32), "n": n})

    counts = texts.mapInPandas(count, "char int, n long").groupBy("char").agg(F.sum("n").alias("n"))
    return [row["char"] for row in counts.orderBy(F.desc("n"), "char").limit(ALPHABET).collect()]


def _discount(counts: DataFrame):
    """The modified Kneser-Ney discount for a count column `n`, from how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
    if min(n1, n2, n3, n4) == 0:
        return F.when(F.col("n") == 1, 0.5).when(F.col("n") == 2, 1.0).otherwise(1.5) * F.when(F.col("n") > 0, 0.9)
    y = n1 / (n1 + 2 * n2)
    one, two, more = (i - (i + 1) * y * b / a for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("n") == 1, max(one, 0.0)).when(F.col("n") == 2, max(two, 0.0)).otherwise(max(more, 0.0))


def train(texts: DataFrame) -> tuple[Encoder, DataFrame]:
    """The encoder and the model: rows of (grams of order, gram, logp, back), where back is the log
    weight that shorter n-grams get after the context `gram`."""
    encoder = Encoder(_alphabet(texts))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, grams, _ in encoder.blocks(batch["text"]):
                gram, n = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"gram": gram, "n": n})

    top = written(texts.mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    counts = {ORDER: top}
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << (BITS * order)) - 1).alias("gram")
        counts[order] = written(counts[order + 1].groupBy(shorter).agg(F.count("*").alias("n")), "grams")

    tables, below = [], None
    for order in range(1, ORDER + 1):
        less = _discount(counts[order])
        grams = counts[order].select("gram", "n", less.alias("less"), F.shiftright("gram", BITS).alias("context"))
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("less") / F.sum("n")).alias("gamma"))
        joined = grams.join(contexts, "context")
        own = (F.col("n") - F.col("less")) / F.col("total")
        if below is None:
            prob = joined.select("gram", (own + F.col("gamma") / F.lit(encoder.symbols)).alias("p"))
        else:
            shorter = F.col("gram").bitwiseAND((1 << (BITS * (order - 1))) - 1)
            lower = below.select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
            prob = joined.join(lower, shorter == F.col("shorter")).select("gram", (own + F.col("gamma") * F.col("lower")).alias("p"))
        below = written(prob, "probabilities")
        tables.append(below.select(F.lit(order).alias("order"), "gram", F.log("p").alias("value")))
        tables.append(contexts.select(F.lit(-order).alias("order"), F.col("context").alias("gram"), F.log("gamma").alias("value")))
    return encoder, reduce(DataFrame.unionByName, tables)


def _part_of(contexts: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that holds what follows each context; its last two symbols decide."""
    return ((contexts & ((1 << (2 * BITS)) - 1)) * 0x9E3779B1 >> 20) % parts


class Scorer:
    """Looks up the log probability of the symbols of a text in one part of a trained model."""

    loaded: dict[tuple[str, int], Scorer] = {}

    def __init__(self, encoder: Encoder, tables: dict[int, tuple[np.ndarray, np.ndarray]], part: int = 0, parts: int = 1):
        self.encoder, self.tables, self.part, self.parts = encoder, tables, part, parts

    @classmethod
    def load(cls, encoder: Encoder, uri: str, part: int, parts: int) -> Scorer:
        """The scorer of a part of a model in shared storage, kept for the worker's next tasks."""
        if (uri, part) not in cls.loaded:
            cls.loaded.clear()
            store, root = fs.FileSystem.from_uri(uri)
            held: dict[int, list] = {}
            # Read ahead, a model would be in memory twice.
            batches = dataset.dataset(root, filesystem=store, format="parquet").to_batches(columns=["order", "gram", "value"], batch_readahead=1, fragment_readahead=1)
            for batch in batches:
                order, gram, value = (batch.column(c).to_numpy() for c in ("order", "gram", "value"))
                # N-grams of one or two symbols are in every part.
                own = (np.abs(order) <= 2) | (_part_of(np.where(order > 0, gram >> BITS, gram), parts) == part)
                for k in np.unique(order[own]).tolist():
                    rows = own & (order == k)
                    held.setdefault(k, []).append((gram[rows], value[rows].astype(np.float32)))
            tables = {}
            for k in list(held):
                grams, values = (np.concatenate(x) for x in zip(*held.pop(k)))
                at = np.argsort(grams)
                tables[k] = grams[at], values[at]
            cls.loaded[uri, part] = cls(encoder, tables, part, parts)
        return cls.loaded[uri, part]

    def _find(self, order: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.tables.get(order, (np.empty(0, np.int64), np.empty(0, np.float32)))
        if not len(keys):
            return np.zeros(len(grams), bool), np.zeros(len(grams), np.float32)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return keys[at] == grams, values[at]

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Of each n-gram's last symbol; 0 if another part of the model holds it."""
        out = np.zeros(len(grams))
        left = np.flatnonzero(_part_of(grams >> BITS, self.parts) == self.part)
        for order in range(ORDER, 0, -1):
            wanted = grams[left] & ((1 << (BITS * order)) - 1)
            found, value = self._find(order, wanted)
            out[left[found]] += value[found]
            left, wanted = left[~found], wanted[~found]
            known, back = self._find(-order, wanted >> BITS)
            out[left] += np.where(known, back, 0.0)
        out[left] -= np.log(self.encoder.symbols)
        return out

    def sums(self, texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Characters and total log probability of each text, block by block."""
        for chars, grams, ends in self.encoder.blocks(texts):
            total = np.concatenate([[0.0], np.cumsum(self.log_probabilities(grams))])
            yield chars, np.diff(total[ends], prepend=0.0)


def score(docs: DataFrame, encoder: Encoder, model: DataFrame) -> DataFrame:
    """doc_id, lang, the number of characters and the total log probability of each document."""
    path = work_path(docs.sparkSession, "model", fresh=True)
    model.write.parquet(path)
    uri = arrow_uri(docs.sparkSession, path)
    parts = max(1, -(-docs.sparkSession.read.parquet(path).count() // MODEL_GRAMS))

    def rated(part: int) -> DataFrame:
        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = Scorer.load(encoder, uri, part, parts)
            for batch in batches:
                at = 0
                for n, logp in scorer.sums(texts_in(batch.column("text"))):
                    rows = batch.slice(at, len(n))
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("lang"), pa.array(n), pa.array(logp)], ["doc_id", "lang", "n_chars", "logp"])
                    at += len(n)

        return texts.mapInArrow(rate, "doc_id long, lang string, n_chars long, logp double")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
    scored = reduce(DataFrame.unionByName, map(rated, range(parts)))
    if parts == 1:
        return scored
    return scored.groupBy("doc_id").agg(F.first("lang").alias("lang"), F.first("n_chars").alias("n_chars"), F.sum("logp").alias("logp"))


def _drawn():
    """Log perplexity after PRIOR characters of median quality are added to the text."""
    return (F.col("n_chars") * F.col("bits") + PRIOR * F.col("middle")) / (F.col("n_chars") + PRIOR)


def _limits(known: DataFrame) -> DataFrame:
    """lang, middle and highest log perplexity from trusted documents; a null lang stands for all."""
    both = known.withColumn("lang", F.explode(F.array("lang", F.lit(None).cast("string")))).distinct()
    middle = both.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("bits", F.lit(0.5), F.lit(10_000)).alias("middle"))
    above = both.join(middle, F.col("lang").eqNullSafe(F.col("of"))).withColumn("above", _drawn() - F.col("middle"))
    top = F.percentile_approx("above", F.lit(TOP), F.lit(10_000))
    common = above.where("lang is not null").agg(top.alias("common"))
    tops = above.groupBy("lang").agg(F.first("middle").alias("middle"), top.alias("top"), F.count("*").alias("n")).join(common, F.lit(True), "left")
    # A language with few trusted documents leans on the spread that all languages share.
    spread = (F.col("n") * F.col("top") + FEW * F.coalesce("common", "top")) / (F.col("n") + FEW)
    return tops.select("lang", "middle", (F.col("middle") + SPREAD * spread).alias("highest"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, lang, n_chars, perplexity, the limit it is held to, and whether the document is kept."""
    half = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(2))
    trusted = written(trusted_ids(labels).withColumn("half", half), "trusted")
    texts = written(docs.join(trusted.where("half = 0"), "doc_id", "left_semi").select("text"), "trusted-texts")
    scored = written(score(docs, *train(texts)), "scores")
    bits = -F.col("logp") / F.greatest("n_chars", F.lit(1))
    limits = written(_limits(scored.where("n_chars > 0").withColumn("bits", bits).join(trusted.where("half = 1"), "doc_id", "left_semi")), "limits")
    pooled = limits.where("lang is null").select(F.col("middle").alias("any_middle"), F.col("highest").alias("any_highest"))
    judged = (
        scored.withColumn("bits", bits)
        .join(limits.where("lang is not null").select("lang", "middle", "highest"), "lang", "left")
        .join(pooled, F.lit(True), "left")
        .withColumn("middle", F.coalesce("middle", "any_middle"))
        .withColumn("highest", F.coalesce("highest", "any_highest"))
    )
    return judged.select(
        "doc_id",
        "lang",
        "n_chars",
        F.when(F.col("n_chars") > 0, F.exp(F.coalesce(_drawn(), "bits"))).alias("perplexity"),
        F.exp("highest").alias("limit"),
        ((F.col("n_chars") > 0) & F.coalesce(_drawn() <= F.col("highest"), F.lit(True))).alias("kept"),
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    kept = written(classify(docs, labels).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct(), "kept")
    # With few ids the texts stay where they are; shuffling them takes far more memory than the ids do.
    return docs.join(broadcast_if_small(kept), F.col("doc_id") == F.col("_kept_id"), "left_semi")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    return classify(documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet"))

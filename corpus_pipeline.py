"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and is written before the next one starts,
so a lost executor costs no finished stage:

1. quality: texts unlike trusted ones of their language are dropped;
2. lines: lines that repeat an earlier line are cut out;
3. near_duplicates: one document of each group of near-copies stays;
4. mix: sources are brought to their target weights, by leaving out documents or repeating them;
5. tokens: texts are encoded as SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.llm import lines, mixing, neardup, pieces, quality
from barflow.llm.tables import documents, written


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return quality.good_documents(docs, spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return lines.cleaned_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return neardup.distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("quality", keep_good_texts),
    ("lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table of base_dir."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name)
    return docs

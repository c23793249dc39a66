"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A pseudo-rotation (three rounds of random sign flips, each followed by a fast Hadamard transform) turns
a unit vector; its bucket is the signed axis it then lies nearest to. Each of several tables has its own
rotation. A query probes, in every table, the buckets of the axes nearest to it, and the vectors found
there are ranked by their exact cosine. A query that finds fewer than it asks for, as in a small table, goes
on to every bucket of one table, so to all vectors.

The work is dealt out by bucket. Buckets with many vectors, such as those of a vector that occurs very
often, are cut into chunks, and a query visits every chunk of its buckets; no pairs of ids are ever
listed. Ties go to the smaller vec_id and a query never returns its own id. Unusable vectors (null,
empty, zero, with null or non-finite parts) take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import written
from barflow.llm.vectors import best_rows, matrix, usable

K = 5
TABLES = 8
PROBES = 16
CHUNK_ROWS = 4096
SEED = 7_919


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, count: int, seed: int = SEED) -> np.ndarray:
    """The count signed axes nearest to each rotated vector, nearest first: 2 * axis, plus 1 if negative."""
    width = 1 << int(vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        turned = hadamard(turned * flips)
    both = np.stack([turned, -turned], axis=2).reshape(len(vectors), 2 * width)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _hashed(vectors: DataFrame, width: int, tables: int, probes: int) -> DataFrame:
    """One row for each vector, table and probed bucket."""

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.iloc[start : start + 4096]
                data = matrix(part["embedding"], width)
                data /= np.linalg.norm(data, axis=1)[:, None]
                axes = np.concatenate([nearest_axes(data, t, probes) + 2 * t * (1 << 20) for t in range(tables)], axis=1)
                yield part.assign(buckets=list(axes))

    hashed = vectors.mapInPandas(buckets, "vec_id long, embedding array<double>, buckets array<long>")
    return hashed.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))


def _ranked(queries: pd.DataFrame, width: int, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest of data for each query. A matrix product finds who can be among them; their
    cosines are then computed row by row, so that equal vectors have equal scores."""
    wanted, own = matrix(queries["embedding"], width), queries["vec_id"].to_numpy()
    lengths, reach = np.linalg.norm(data, axis=1), np.linalg.norm(wanted, axis=1)
    rough = (wanted @ data.T) / reach[:, None] / lengths
    rough[own[:, None] == ids[None, :]] = -np.inf
    bar = np.partition(rough, -k, axis=1)[:, -k, None] - 1e-9 if len(ids) > k else -2.0
    i, at = np.nonzero((rough >= bar) & (rough > -np.inf))
    score = (wanted[i] * data[at]).sum(axis=1) / (reach[i] * lengths[at])
    order = np.lexsort((ids[at], -score, i))
    i, at, score = i[order], at[order], score[order]
    first = np.arange(len(i)) - np.searchsorted(i, i) < k
    return pd.DataFrame({"query_id": own[i[first]], "vec_id": ids[at[first]], "score": score[first]})


def nearest(vectors: DataFrame, is_query, k: int = K, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """query_id, rank, vec_id and cosine of the k nearest vectors found for every row that is_query holds for."""
    rows = usable(vectors).where(F.exists("embedding", lambda x: x != 0))
    width = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()[0]
    held = _hashed(rows, width, tables, 1)
    sizes = held.groupBy("bucket").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    queries = rows.where(is_query)
    held = held.join(sizes, "bucket").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int")).drop("chunks")

    def rank(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or found.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        found = found.drop_duplicates("vec_id").sort_values("vec_id")
        ids, data = found["vec_id"].to_numpy(), matrix(found["embedding"], width)
        # Of equal vectors, only the first k besides the query itself can be among its k nearest.
        copies = pd.Series([row.tobytes() for row in data]).pipe(lambda x: x.groupby(x).cumcount()).to_numpy()
        ids, data = ids[copies <= k], data[copies <= k]
        parts = [_ranked(queries.iloc[start : start + 256], width, ids, data, k) for start in range(0, len(queries), 256)]
        return pd.concat(parts)

    def search(asked: DataFrame, among: DataFrame) -> DataFrame:
        keys = ["bucket", "chunk"]
        asked = asked.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")
        found = asked.groupBy(*keys).cogroup(among.groupBy(*keys)).applyInPandas(rank, "query_id long, vec_id long, score double")
        return written(best_rows(found, k), "neighbours")

    best = search(_hashed(queries, width, tables, probes).join(sizes, "bucket"), held)
    full = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = written(queries.join(full, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return best
    # Each vector lies in exactly one bucket of the first table.
    in_first = F.col("bucket") < 2 * (1 << 20)
    every = sizes.where(in_first).select(F.col("bucket").alias("bucket"), "chunks")
    rest = search(short.crossJoin(every), held.where(in_first))
    return best.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return nearest(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 50 == 0)

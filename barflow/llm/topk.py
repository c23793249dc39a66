"""Exact top-k search by inner product over an impact-ordered index.

Vectors are turned into whole numbers. The index of a block of vectors keeps their components as
postings, in segments by quantised impact: the number of bits of the component's size. Segments are
scored in descending order for all queries of a block at once, which leaves for every vector a bound on
what its remaining, smaller components can still add. Scoring stops only when these bounds prove that
few vectors can be among the k best; those are scored exactly.

Every query meets every block, in groups of bounded size. A group returns its k best rows per query,
and the k best of these are the answer. Repeated rows of one id count once, the largest vector among
them; a query never returns its own id. Unusable vectors (null, empty, with null or non-finite parts)
take no part, and vectors of different lengths are compared as if the shorter ended in zeros.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.vectors import best_rows, matrix, usable

K = 10
SCALE = 1024
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
RESCORED_PER_RESULT = 16


def _unique(block: pd.DataFrame) -> tuple[np.ndarray, pd.Series]:
    block = block.assign(key=block["vector"].map(tuple)).sort_values(["vec_id", "key"]).drop_duplicates("vec_id", keep="last")
    return block["vec_id"].to_numpy(), block["vector"]


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Exact k best rows of the block for each query: query positions, row positions, scores."""
    own = query_ids[:, None] == row_ids[None, :]
    real, left = queries.astype(np.float64), rows.astype(np.float64)
    reach = np.linalg.norm(real, axis=1)[:, None]
    slack = 1e-12 * reach * np.linalg.norm(left, axis=1)[None, :] + 1e-6
    impact = np.frexp(np.abs(left))[1] * (left != 0)
    score = np.zeros(own.shape)
    for level in np.unique(impact)[::-1]:
        segment = np.where(impact == level, left, 0.0)
        score += real @ segment.T
        left -= segment
        rest = reach * np.linalg.norm(left, axis=1)[None, :] + slack
        least = np.where(own, -np.inf, score - rest)
        bar = np.partition(least, -k, axis=1)[:, -k, None] if len(row_ids) > k else -np.inf
        possible = (score + rest >= bar) & ~own
        if possible.sum() <= RESCORED_PER_RESULT * k * len(queries):
            break
    found = []
    for i, mask in enumerate(possible):
        at = np.flatnonzero(mask)
        exact = rows[at] @ queries[i]
        order = np.lexsort((row_ids[at], -exact))[:k]
        found.append((np.full(len(order), i), at[order], exact[order]))
    return tuple(map(np.concatenate, zip(*found)))


def top_k(vectors: DataFrame, is_query, k: int = K, scale: int = SCALE) -> DataFrame:
    """query_id, rank, vec_id and score of the k best vectors for every row of vectors that is_query holds for."""
    whole = F.transform("embedding", lambda x: F.floor(x * scale))
    rows = usable(vectors).select("vec_id", whole.alias("vector"))
    queries = rows.where(is_query)
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    row_blocks, query_blocks = n_rows // BLOCK_ROWS + 1, n_queries // BLOCK_QUERIES + 1

    def block(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        (query_ids, wanted), (row_ids, given) = _unique(asked), _unique(held)
        width = max(wanted.map(len).max(), given.map(len).max())
        i, at, score = search_block(matrix(wanted, width, np.int64), query_ids, matrix(given, width, np.int64), row_ids, k)
        return pd.DataFrame({"query_id": query_ids[i], "vec_id": row_ids[at], "score": score})

    keys = ["query_block", "row_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    return best_rows(found, k)


def exact_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 100 == 0)

"""What the vector searches share: reading usable vectors, and blocks of them as arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) in double precision, without null, empty, or partly null or non-finite vectors."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def matrix(arrays: pd.Series, width: int | None = None, dtype=np.float64) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = arrays.map(len).to_numpy()
    width = max(width or 0, lengths.max(initial=0))
    if len(arrays) and (lengths == width).all():
        return np.stack(arrays.to_numpy()).astype(dtype)
    out = np.zeros((len(arrays), width), dtype)
    for row, values in zip(out, arrays):
        row[: len(values)] = values
    return out


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """The k best (query_id, vec_id, score) rows of each query, ties to the smaller vec_id, with rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Embedding tables as comparable vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) with one row per vec_id, whatever its repeats; of
    differing vectors under one id the smallest in array order stands.

    A vector that is null or holds a null or non-finite component becomes null.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < F.lit(float("inf"))))
    return (embeddings.where("vec_id IS NOT NULL")
            .select("vec_id", F.when(sound, F.col("embedding")).alias("embedding"))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as float64 rows; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths().fill_null(0), np.int64)
    flat = np.asarray(column.flatten(), np.float64)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out

"""Exact top-k search by inner product with MaxScore bounds.

Components are integers, as an inverted index stores impacts.  For a query,
each dimension has a bound on what it can add to any score in a shard.  The
dimensions with high bounds are essential: their postings are traversed for all
rows.  The others together cannot lift a row over the current k-th score, so
they are looked up only for rows still in the running, highest bound first.
Shards are searched independently and their results merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.vectors import distinct_vectors, matrix
from tabreg.sources.tables import read_table

#: Vectors of a shard, and queries searched against a shard at once.  Each block of
#: queries gets its own copy of all vectors, so blocks are as large as memory allows.
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 65_536
#: Components that a shard or block holds at most: 32 MB as integers.
MOST_COMPONENTS = 1 << 22


def search_shard(query: np.ndarray, own: int, names: np.ndarray, impacts: np.ndarray,
                 low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (names, scores) for ``query`` other than row ``own`` (-1: none).

    ``impacts`` holds one row per dimension; ``low`` and ``high`` are their
    extremes.  Equal scores go to the smaller name.
    """
    bound = np.maximum(query * low, query * high)
    order = np.argsort(-bound, kind="stable")
    rest = np.concatenate((np.cumsum(bound[order][::-1])[::-1], [0]))  # after each dimension
    score = np.zeros(impacts.shape[1], np.int64)
    opening = max(1, len(order) // 4)
    for d in order[:opening]:
        score += query[d] * impacts[d]
    if own >= 0:
        score[own] = np.iinfo(np.int64).min // 2
    sample = np.arange(len(score)) if len(score) <= 16 * k else np.argpartition(score, -16 * k)[-16 * k:]
    sample = sample[sample != own]
    exact = query @ impacts[:, sample]
    least = np.partition(exact, -k)[-k] if len(exact) >= k else np.iinfo(np.int64).min // 4
    # The dimensions from here on cannot reach the k-th score by themselves.
    essential = max(opening, int(np.argmax(rest < least)) if (rest < least).any() else len(order))
    for d in order[opening:essential]:
        score += query[d] * impacts[d]
    alive = np.flatnonzero(score + rest[essential] >= least)
    score = score[alive]
    for at, d in enumerate(order[essential:].tolist(), essential + 1):
        score = score + query[d] * impacts[d, alive]
        stays = score + rest[at] >= least
        alive, score = alive[stays], score[stays]
    if own >= 0:
        alive, score = alive[alive != own], score[alive != own]
    best = np.lexsort((names[alive], -score))[:k]
    return names[alive[best]], score[best]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Both tables hold (vec_id, embedding); components become floor(scale * x).
    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id.  Null vectors and vectors with null or non-finite components
    take no part; see :func:`tabreg.llm.vectors.distinct_vectors` for repeated
    ids.  A shorter vector counts as ending in zeros.  Scaled components beyond
    2**30 / sqrt(width) count as that, so that no score leaves the range of a long.
    """
    vectors = distinct_vectors(vectors).where("embedding IS NOT NULL")
    queries = distinct_vectors(queries).where("embedding IS NOT NULL")
    n, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    asked, wide = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 0, wide or 0, 1)
    fitting = max(1, MOST_COMPONENTS // width)
    shards, blocks = -(-n // min(SHARD_VECTORS, fitting)) or 1, -(-asked // min(BLOCK_QUERIES, fitting)) or 1
    largest = int(2 ** 30 / width ** 0.5)

    def laid_out(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {copies - 1}L)"))))

    def search(_, rows: pa.Table, asked: pa.Table) -> pa.Table:
        def ready(table):
            names = np.asarray(table.column("vec_id"))
            values = np.floor(matrix(table.column("embedding"), width) * scale)
            values = np.clip(values, -largest, largest).astype(np.int64)
            order = np.argsort(names)
            return names[order], values[order]

        out = []
        if rows.num_rows and asked.num_rows:
            (names, values), (ids, wanted) = ready(rows), ready(asked)
            impacts = np.ascontiguousarray(values.T)
            low, high = impacts.min(axis=1), impacts.max(axis=1)
            place = np.minimum(np.searchsorted(names, ids), len(names) - 1)
            for name, query, own in zip(ids, wanted, np.where(names[place] == ids, place, -1)):
                found, score = search_shard(query, own, names, impacts, low, high, k)
                out.append((np.full(len(found), name), found, score))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns],
                        names=["query_id", "vec_id", "score"])

    cells = ["shard", "block"]
    found = (laid_out(vectors, "shard", shards, "block", blocks).groupBy(*cells)
             .cogroup(laid_out(queries, "block", blocks, "shard", shards).groupBy(*cells))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector (by vec_id) among all
    ``embeddings``: a standing check of what retrieval returns."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_matches(table, table.where(F.col("vec_id") % 50 == 0), 5)

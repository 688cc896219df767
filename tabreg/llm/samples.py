"""Samples of bounded size for fitting models, and parts that many texts share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.arrays import among, mix, text_slices


def sample_limit(share: float) -> int:
    """The signed 64-bit value below which a ``share`` of all hashes lies."""
    return min(int(share * (1 << 64)), (1 << 64) - 1) - (1 << 63)


def bounded_sample(rows: DataFrame, size: int, *key: str, count: int | None = None) -> DataFrame:
    """About ``size`` of ``rows``, or all if there are fewer, chosen by the hash of
    ``key`` (default: all columns), so that a rerun takes the same ones.

    The hash is compared in full: the share is right however many rows there are.
    ``count`` is their number where it is known already.
    """
    count = rows.count() if count is None else count
    if count <= size:
        return rows
    return rows.where(F.xxhash64(*(key or rows.columns)) < F.lit(sample_limit(size / count)))


def common_parts(texts: DataFrame, text: str, documents: int, least: int,
                 parts: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Hashes of parts that at least ``least`` of every ``documents`` texts hold, and
    ``least`` texts in any case.

    ``parts`` gives, for a slice of texts (bytes and offsets), the hashes of their
    parts and the text each stands in.  All texts are read.  Only parts that two texts
    of a slice share are counted, so rare ones cost nothing and some on the edge may be
    missed.  Meant for keys that would bring too much together, where the result doesn't
    depend on knowing them all; at most parts per text * ``documents`` / ``least`` are returned.
    """

    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                hashes, row = parts(data, offsets)
                ordered = np.sort(hashes)
                again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
                chosen = among(hashes, again)
                hashes, row = hashes[chosen], row[chosen]
                once = np.unique(mix(hashes ^ mix(row.astype(np.uint64))), return_index=True)[1]
                found, held = np.unique(hashes[once], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[held > 1].view(np.int64)), pa.array(held[held > 1])], ["part", "held"])

    enough = max(least, texts.count() * least / documents)
    found = (texts.select(text).mapInArrow(count, "part long, held long")
             .groupBy("part").agg(F.sum("held").alias("held")).where(F.col("held") >= enough))
    return found.select("part").toArrow()["part"].to_numpy().astype(np.int64).view(np.uint64)

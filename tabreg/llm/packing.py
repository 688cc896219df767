"""Packing documents into training sequences of a fixed length.

Minimum bin slack: the longest piece left opens a sequence, and a subset-sum
over the lengths still available finds the fullest way to complete it.  Pieces
of equal length are interchangeable, so the search runs on the number of pieces
of each length (at most as many rows as a sequence has tokens), and a found
combination is used as often as its pieces last.  Each piece then finds its
place from its number among the pieces of its length, without any task or the
driver seeing all pieces.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.staging import small_batches, staged
from tabreg.llm.tokens import shared_encoder, tokenizer_file
from tabreg.sources.tables import read_table

SEQUENCE_TOKENS = 2048

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "task int, nth long")


def fullest(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best, as length
    to number.  Sums reachable with the first lengths are the set bits of an
    integer."""
    reach, steps = 1, []
    full = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        if length > room or not counts[length]:
            continue
        steps.append((length, reach))
        left, chunk = min(counts[length], room // length), 1
        while left:
            take = min(chunk, left)
            reach |= reach << take * length & full
            left, chunk = left - take, chunk * 2
        if reach >> room & 1:
            break
    rest, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        number = 0
        while not before >> rest & 1:
            rest, number = rest - length, number + 1
        if number:
            chosen[length] = number
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(how often, {length: pieces}) for every combination used; together they
    hold all pieces counted in ``counts``."""
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest(capacity - longest, counts)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        for k, n in chosen.items():
            counts[k] -= times * n
            if not counts[k]:
                del counts[k]
        plan.append((times, chosen))
    return plan


def placements(plan: list[tuple[int, dict[int, int]]], capacity: int) -> dict[str, np.ndarray]:
    """The plan as flat arrays: for each length and combination, the number of
    the first piece it takes, pieces per sequence, first sequence and offset."""
    rows, used, sequence = [], {}, 0
    for times, chosen in plan:
        offset = 0
        for length in sorted(chosen, reverse=True):
            n, first = chosen[length], used.get(length, 0)
            rows.append((length, first, n, sequence, offset))
            used[length] = first + times * n
            offset += n * length
        sequence += times
    rows.sort()
    names = ("length", "first", "each", "sequence", "offset")
    return dict(zip(names, np.array(rows or np.zeros((0, 5)), np.int64).T))


def token_pieces(docs: DataFrame, spec: str, end_id: int,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents (doc_id, text) as pieces of at most ``capacity`` tokens.

    ``end_id`` follows each document's ids; a null text is empty.  Only longer
    documents are cut.  ``task`` and ``nth`` number the pieces of each length,
    so the result must be written once before use.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def cut(batches):
        encoder, task = shared_encoder(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            keys = batch.column(0)
            for i, j, found, at in encoder.encode(batch.column(1)):
                ids = np.insert(found, at[1:], end_id).astype("<u4")
                size = np.diff(at) + 1
                first = np.cumsum(size) - size
                number = -(-size // capacity)
                doc = np.repeat(np.arange(j - i), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * capacity
                length = np.minimum(size[doc] - start, capacity)
                begin = first[doc] + start
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * (a + n)])
                        for a, n in zip(begin.tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                lengths, firsts, times = np.unique(length[order], return_index=True,
                                                   return_counts=True)
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - np.repeat(firsts - seen[lengths], times)
                seen[lengths] += times
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(i, j - i).take(pa.array(doc)).cast(pa.int64()),
                     pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(sums, pa.int64()),
                     pa.array(np.full(len(doc), task), pa.int32()), pa.array(nth, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (as written from :func:`token_pieces`) with sequence_id and
    offset in place of task and nth; sequences are gapless from offset 0."""
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # At most ``capacity`` rows, whatever the corpus size.
    totals = sizes.groupBy("length").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    plan = placements(plan_sequences(dict(zip(totals["length"], totals["n"])), capacity), capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    before = (Window.partitionBy("length").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "task",
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        plan, length, number = shared.value, np.asarray(length), np.asarray(number)
        scale = int(plan["first"].max(initial=0)) + 1
        kinds, kind = np.unique(np.concatenate((plan["length"], length)), return_inverse=True)
        kind, top = kind.astype(np.int64), max(scale, int(number.max(initial=0)) + 1)
        if len(kinds) * top >= 2 ** 63:
            raise OverflowError("too many pieces of one length for 64-bit places")
        row = np.searchsorted(kind[:len(plan["length"])] * top + plan["first"],
                              kind[len(plan["length"]):] * top + number, "right") - 1
        copy, slot = np.divmod(number - plan["first"][row], plan["each"][row])
        return pa.StructArray.from_arrays(
            [pa.array(plan["sequence"][row] + copy, pa.int64()),
             pa.array(plan["offset"][row] + slot * length, pa.int64())],
            ["sequence_id", "offset"])

    return (pieces.join(starts, ["length", "task"])
            .withColumn("place", place("length", F.col("nth") + F.col("earlier")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id",
                    "place.offset"))


def pack_documents(docs: DataFrame, spec: str, end_id: int = 0,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of ``docs`` with its place in a sequence.

    Columns: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32, sequence_id and offset.  Repeated rows are documents of
    their own; an empty or null text is one piece holding the end id.
    """
    return pack_pieces(staged(token_pieces(docs, spec, end_id, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into as few sequences of 2048 tokens as found."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer or tokenizer_file())

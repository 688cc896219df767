"""Removing passages that occur more than once anywhere in a corpus.

A byte goes when a string of the given length that covers it also starts
somewhere else.  Equal strings are brought together without sorting a suffix
for every byte:

1. Each string of that length has an anchor, the place in it whose next bytes
   hash lowest.  Neighbouring strings mostly share their anchor and form a run,
   and equal strings have equal anchors.  So there is one row per run, about one
   per 90 bytes, and runs whose anchor occurs once are done.
2. Runs that are equal as a whole are repeated as a whole.
3. Where runs with one anchor differ, around edits and passage ends, one copy of
   each distinct run is cut into blocks of a few strings.  What all strings of a
   block have in common must occur elsewhere, or none of them is repeated.
4. Only where such blocks differ as a whole are single strings compared.

Very common strings, counted in all texts, are anchors only where a string has no
others; so a common line in ever new surroundings doesn't bring the corpus
together in one place.

Copies of a whole text are counted, not compared: all of it is repeated.  The
steps above need one copy of each text, and what they find holds for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabreg.llm.arrays import among, mix, prefix_hashes, range_hashes, spread, text_slices
from tabreg.llm.samples import common_parts
from tabreg.llm.staging import free_name, small_batches
from tabreg.sources.tables import read_table

#: Bytes hashed at each place to choose anchors.
ANCHOR_BYTES = 24
#: A common string is held by ``COMMON`` of every ``AMONG_TEXTS`` texts.
AMONG_TEXTS = 5_000
COMMON = 50
#: Neighbouring strings in a block.
BLOCK_STRINGS = 16


def anchor_hashes(length: int):
    """Hashes of all strings that can be anchors of ``length``-byte ones, and each
    one's text, per slice."""

    def parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wide = min(ANCHOR_BYTES, length)
        place = np.arange(max(len(data) - wide + 1, 0))
        row = np.searchsorted(offsets, place, "right") - 1
        inside = place + wide <= offsets[row + 1]
        return range_hashes(prefix_hashes(data), place[inside], place[inside] + wide), row[inside]

    return parts


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int,
                common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive starts of ``length``-byte strings with one anchor:
    (text, first start, last start, the anchor's place, hash of the anchor, hash
    of the whole run).  Strings whose hashes are in ``common`` come last as anchors."""
    wide = min(ANCHOR_BYTES, length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    prefix = prefix_hashes(data)
    place = np.arange(len(data) - wide + 1)
    hashes = range_hashes(prefix, place, place + wide)
    rank = hashes >> np.uint64(1) | among(hashes, common).astype(np.uint64) << np.uint64(63)
    # The place breaks ties, so the choice depends on nothing outside the string.
    low = np.uint64(0xFFFFFFFF)
    span = length - wide + 1
    blocks = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max)
    blocks[:len(hashes)] = rank & ~low | place.astype(np.uint64)
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    anchor = (np.minimum(behind[:starts], ahead[span - 1:span - 1 + starts]) & low).astype(np.int64)
    inside = np.zeros(starts + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= length)
    inside[offsets[long]] = 1
    inside[offsets[long + 1] - length + 1] = -1
    inside = np.cumsum(inside[:-1], dtype=np.int8) == 1
    begins, ends = inside.copy(), inside.copy()
    turns = anchor[1:] != anchor[:-1]
    begins[1:] &= turns | ~inside[:-1]
    ends[:-1] &= turns | ~inside[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    text = np.searchsorted(offsets, first, "right") - 1
    whole = range_hashes(prefix, first, last + length)
    whole = mix(whole ^ mix((anchor[first] - first).astype(np.uint64)))
    begin = offsets[text]
    return (text, first - begin, last - begin, anchor[first] - begin, hashes[anchor[first]], whole)


def string_blocks(data, begin, first, last, anchor, length: int, size: int) -> tuple[np.ndarray, ...]:
    """Ranges ``first:last`` of starts cut into blocks of at most ``size`` at fixed
    distances from the anchor: (range, first start, last start, hash of what all
    strings of the block share, hash of the whole block).  ``begin`` is where each
    range's text begins in ``data``."""
    low, high = (anchor - last) // size, (anchor - first) // size
    number = high - low + 1
    row = np.repeat(np.arange(len(first)), number)
    block = low[row] + spread(number)
    end = anchor[row] - block * size
    one, two = np.maximum(first[row], end - size + 1), np.minimum(last[row], end)
    prefix, begin = prefix_hashes(data), begin[row]
    shared = range_hashes(prefix, begin + end, begin + end - size + 1 + length)
    whole = range_hashes(prefix, begin + one, begin + two + length)
    return row, one, two, shared, mix(whole ^ mix((end - one).astype(np.uint64)))


def meeting_keys(doc, first, shared, whole) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of different texts meet, and which are already seen to be repeated.

    Runs meet by ``shared``.  Of those equal here one goes there for all, and the
    others get keys of their own, so that a passage found all over the corpus does
    not send every place to one task.
    """
    _, one, of, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    seen = count[of] > 1
    apart = seen.copy()
    apart[one] = False
    return np.where(apart, mix(mix(doc.view(np.uint64)) + first.astype(np.uint64)), shared), seen


RUN = "doc long, mark int, first int, last int, anchor int, seen boolean, shared long, whole long"


def _run_rows(doc, mark, first, last, anchor, shared, whole) -> pa.RecordBatch:
    shared, seen = meeting_keys(doc, first, shared, whole)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(mark, pa.int32()),
         *(pa.array(x, pa.int32()) for x in (first, last, anchor)), pa.array(seen),
         *(pa.array(x.view(np.int64)) for x in (shared, whole))],
        ["doc", "mark", "first", "last", "anchor", "seen", "shared", "whole"])


def _one_copy(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with one row for each pair of values in its first two columns."""
    keys = np.column_stack([np.asarray(batch.column(k), np.int64) for k in range(2)])
    rows = np.unique(keys, axis=0, return_index=True)[1]
    return batch if len(rows) == batch.num_rows else batch.take(pa.array(np.sort(rows)))


def _judged(runs: DataFrame) -> DataFrame:
    """Per text the runs that are repeated as a whole, and those to look into: one
    copy of each where runs share a part but differ.

    A run may come several times if its text has copies, which does no harm: it
    is repeated then, and is listed once.
    """
    equal, alike = Window.partitionBy("shared", "whole"), Window.partitionBy("shared")
    return (runs.withColumn("nth", F.rank().over(equal.orderBy("doc", "mark", "first")))
            .withColumn("repeated", F.col("seen") | (F.count("*").over(equal) > 1))
            .withColumn("mixed", F.min("whole").over(alike) != F.max("whole").over(alike))
            .where("repeated OR mixed AND nth = 1")
            .groupBy("doc", "mark").agg(F.collect_set(F.struct(
                "first", "last", "anchor", "repeated",
                (F.col("mixed") & (F.col("nth") == 1)).alias("open"))).alias("runs")))


def repeated_starts(docs: DataFrame, rows: DataFrame, length: int, text: str) -> DataFrame:
    """Starts of repeated strings per text: (doc, mark, starts), with ``starts``
    an array of (first, last) ranges, as long for a text with many copies as for
    one with few.

    ``docs`` holds (doc, mark, text); rows equal in doc and mark have equal
    texts.  ``rows`` holds the same with each whole row as a struct; reading it
    unchanged lets Spark shuffle the texts once for this and for the caller.
    """

    def find(batches):
        for batch in map(_one_copy, batches):
            doc, mark = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for i, _, data, offsets in text_slices(batch.column(2)):
                row, *run = anchor_runs(data, offsets, length, common.value)
                yield _run_rows(doc[i + row], mark[i + row], *run)

    def blocks_of(size: int):
        def cut(batches):
            for batch in map(_one_copy, batches):
                doc, mark = np.asarray(batch.column(0)), np.asarray(batch.column(1))
                runs, texts = batch.column(3), pa.compute.struct_field(batch.column(2), text)
                ends = np.concatenate(([0], np.cumsum(np.asarray(runs.value_lengths()))))
                places = [np.asarray(runs.flatten().field(k), np.int64) for k in range(3)]
                for i, j, data, offsets in text_slices(texts):
                    first, last, anchor = (x[ends[i]:ends[j]] for x in places)
                    of = np.repeat(np.arange(j - i), np.diff(ends[i:j + 1]))
                    row, one, two, shared, whole = string_blocks(
                        data, offsets[of], first, last, anchor, length, size)
                    at = i + of[row]
                    yield _run_rows(doc[at], mark[at], one, two, anchor[row], shared, whole)
        return cut

    common = docs.sparkSession.sparkContext.broadcast(common_parts(
        docs, "text", AMONG_TEXTS, COMMON, anchor_hashes(length)))
    levels = [_judged(docs.mapInArrow(find, RUN))]
    for size in (BLOCK_STRINGS, 1):
        still = (levels[-1].select("doc", "mark", F.filter("runs", lambda r: r["open"]).alias("runs"))
                 .where(F.size("runs") > 0))
        levels.append(_judged(rows.join(still, ["doc", "mark"]).select("doc", "mark", "row", "runs")
                              .mapInArrow(blocks_of(size), RUN)))
    # Repeated rows are places of their own, so all strings of their text are repeated.
    found = (docs.groupBy("doc", "mark").agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("size"))
             .where((F.col("copies") > 1) & (F.col("size") >= length))
             .select("doc", "mark", F.array(F.struct(
                 F.lit(0).alias("first"), (F.col("size") - length).alias("last"))).alias("runs")))
    for level in levels:
        found = found.unionByName(level.select("doc", "mark", F.transform(
            F.filter("runs", lambda r: r["repeated"]),
            lambda r: F.struct(r["first"].alias("first"), r["last"].alias("last"))).alias("runs")))
    return found.groupBy("doc", "mark").agg(F.flatten(F.collect_list("runs")).alias("starts"))


def without_repeats(docs: DataFrame, length: int = 200, text: str = "text",
                    name: str = "cut", whole_characters: bool = False) -> DataFrame:
    """``docs`` with a struct column ``name``: kept (the bytes left, binary),
    n_removed (bytes) and n_spans (runs of removed bytes).  With
    ``whole_characters`` a character goes when any of its bytes does.

    Texts are UTF-8 bytes, a null text has none, and strings never cross texts.
    Whether a string is repeated is judged on the input.  Repeated rows are
    places of their own, so their texts go from ``length`` bytes on.  A column
    that has this name already is replaced.
    """
    keys = [F.xxhash64(text).alias("doc"), F.hash(text).alias("mark")]
    texts = docs.select(*keys, F.coalesce(text, F.lit("")).alias("text"))

    def cut(batches):
        for batch in batches:
            runs = batch.column(1)
            texts = pa.compute.struct_field(batch.column(0), text)
            ends = np.concatenate(([0], np.cumsum(np.asarray(runs.value_lengths().fill_null(0)))))
            first, last = (np.asarray(runs.flatten().field(k), np.int64) for k in range(2))
            for i, j, data, offsets in text_slices(texts):
                row = np.repeat(np.arange(j - i), np.diff(ends[i:j + 1]))
                here = slice(ends[i], ends[j])
                change = np.bincount(offsets[row] + first[here], minlength=len(data) + 1)
                change -= np.bincount(offsets[row] + last[here] + length, minlength=len(data) + 1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters:
                    character = np.cumsum((data & 0xC0) != 0x80)
                    gone = (np.bincount(character[gone], minlength=len(data) + 1) > 0)[character]
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                begins = offsets[:-1][np.diff(offsets) > 0]
                heads[begins] = gone[begins]
                removed, spans = (np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, heads))
                kept = pa.Array.from_buffers(pa.binary(), j - i, [
                    None, pa.py_buffer((offsets - removed).astype(np.int32)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.StructArray.from_arrays(
                        [kept, pa.array(np.diff(removed)), pa.array(np.diff(spans))],
                        ["kept", "n_removed", "n_spans"])], ["row", "cut"])

    small_batches(docs.sparkSession)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *keys)
    joined = rows.join(repeated_starts(texts, rows, length, text), ["doc", "mark"], "left")
    result = StructType.fromDDL("cut struct<kept: binary, n_removed: long, n_spans: long>")
    schema = StructType([joined.schema["row"], *result.fields])
    return joined.select("row", "starts").mapInArrow(cut, schema).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != name.lower()],
        F.col("cut").alias(name))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, columns unchanged.

    A character goes when any of its bytes does.  A column ``n_chars`` is brought
    up to date; null texts stay null.
    """
    name = free_name(docs, "cut")
    cut = without_repeats(docs, length, name=name, whole_characters=True)
    changed = cut.withColumn("text", F.when(
        F.col(name)["n_removed"] > 0, F.col(name)["kept"].cast("string")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(
            F.col(name)["n_removed"] > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 200-byte strings does to each of the ``documents``.

    One row per row: doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))

"""Removing word passages that an earlier document holds already, by seed and extend.

A word goes when a window of consecutive words that covers it also starts in a
document with a smaller number.

1. Seeds: each window has an anchor, the short phrase in it that hashes lowest.
   Neighbouring windows mostly share theirs, so there is one seed per five words,
   and equal windows have equal anchors.  Documents meet by these.
2. Extend: a match reaches to both sides of its seed as far as windows hold the
   anchor.  One hash tells whether two documents agree over the whole reach.
   Where they don't, it is extended word by word, one window at a time.
3. Matches that touch or overlap merge into maximal repeats, whatever their
   length, and all of these are at least one window long.

Very common phrases, counted in all documents, are anchors only where a
window has no others.  So a common line in ever new surroundings does not bring
the whole corpus together in one place, and where all of a common passage is
equal, one document of each slice of texts looks for others on behalf of all.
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
from tabreg.llm.staging import small_batches
from tabreg.sources.tables import read_table

#: Words of an anchor.
ANCHOR_WORDS = 4
#: A common phrase is held by ``COMMON`` of every ``AMONG_DOCUMENTS`` documents.
AMONG_DOCUMENTS = 20_000
COMMON = 20
WINDOW_WORDS = 13
#: Number of documents without one: they come after all others.
LAST = (1 << 63) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class SpacedTexts:
    """A slice of texts with one space after each word: ``data``, where words
    ``start`` and ``end``, and each text's first word (one more at the end)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        solid = np.append(~_SPACE[data], False)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins = solid[:-1].copy()
        begins[1:] &= ~solid[:-2] | edge[1:-1]
        ends = solid[:-1] & (~solid[1:] | edge[1:])
        first, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.firsts = np.searchsorted(first, offsets)
        length = end - first
        self.start = np.concatenate(([0], np.cumsum(length + 1)))[:-1].astype(np.int64)
        self.end = self.start + length
        self.data = np.full(int(length.sum()) + len(length), 32, np.uint8)
        taken = np.ones(len(self.data), bool)
        taken[self.end] = False
        self.data[taken] = data[solid[:-1]]

    def hashes(self, first: np.ndarray, words: np.ndarray | int) -> np.ndarray:
        """Hashes of the ``words`` words from each place ``first`` on."""
        if not hasattr(self, "_prefix"):
            self._prefix = prefix_hashes(self.data)
        return range_hashes(self._prefix, self.start[first], self.end[first + words - 1])


def seeds(texts: SpacedTexts, window: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text, first window, last window, hash of
    the anchor, hash of the whole run), windows named by their first word.
    Phrases whose hashes are in ``common`` come last as anchors."""
    short = min(ANCHOR_WORDS, window)
    count = len(texts.start)
    if count < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    place = np.arange(count - short + 1)
    phrases = texts.hashes(place, short)
    rank = phrases >> np.uint64(1) | among(phrases, common).astype(np.uint64) << np.uint64(63)
    # The place breaks ties, so the choice depends on nothing outside the window.
    lowest = rank & np.uint64(0xFFFFFFFF00000000) | place.astype(np.uint64)
    wide, reach = 1, window - short + 1
    while wide < reach:
        more = min(wide, reach - wide)
        lowest = np.minimum(lowest[:len(lowest) - more], lowest[more:])
        wide += more
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(texts.firsts, np.arange(len(anchor)), "right") - 1
    inside = np.arange(len(anchor)) + window <= texts.firsts[text + 1]
    turns = anchor[1:] != anchor[:-1]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= turns | ~inside[:-1]
    ends[:-1] &= turns | ~inside[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    whole = texts.hashes(first, last - first + window)
    whole = mix(whole ^ mix((anchor[first] - first).astype(np.uint64)))
    begin = texts.firsts[text[first]]
    return text[first], first - begin, last - begin, phrases[anchor[first]], whole


SEED = "doc long, mark long, first int, last int, seen boolean, seed long, whole long"


def _seed_rows(doc, mark, first, last, seed, whole) -> pa.RecordBatch:
    """Rows of :data:`SEED`.  Of equal runs here the one of the earliest document
    stands for all; later ones are seen to be repeated and get seeds of their own."""
    order = np.lexsort((doc, whole))
    new = np.ones(len(order), bool)
    new[1:] = whole[order][1:] != whole[order][:-1]
    least = np.empty(len(order), np.int64)
    least[order] = doc[order][new][np.cumsum(new) - 1] if len(order) else doc
    seen = doc > least
    own = mix(mix(mark.view(np.uint64)) + first.astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(mark, pa.int64()), pa.array(first, pa.int32()),
         pa.array(last, pa.int32()), pa.array(seen),
         pa.array(np.where(seen, own, seed).view(np.int64)), pa.array(whole.view(np.int64))],
        ["doc", "mark", "first", "last", "seen", "seed", "whole"])


def _matched(places: DataFrame) -> DataFrame:
    """Per text the runs of ``places`` (rows of :data:`SEED`) that an earlier document
    holds, marked as repeated, and those to extend word by word: the earliest
    of equal runs, where documents share a seed but differ around it."""
    alike, equal = Window.partitionBy("seed"), Window.partitionBy("seed", "whole")
    return (places
            .withColumn("mixed", (F.min("whole").over(alike) != F.max("whole").over(alike))
                        & (F.min("doc").over(alike) != F.max("doc").over(alike)))
            .withColumn("repeated", F.col("seen") | (F.col("doc") > F.min("doc").over(equal)))
            .where("repeated OR mixed")
            .groupBy("doc", "mark").agg(F.collect_set(F.struct("first", "last", "repeated")).alias("places")))


def phrase_hashes(words: int):
    """Hashes of all phrases of ``words`` words, and each one's text, per slice."""

    def parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = SpacedTexts(data, offsets)
        place = np.arange(max(len(texts.start) - words + 1, 0))
        row = np.searchsorted(texts.firsts, place, "right") - 1
        inside = place + words <= texts.firsts[row + 1]
        return texts.hashes(place[inside], words), row[inside]

    return parts


def _ranges(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's ranges begin (one more at the end), and their two ends."""
    ends = np.concatenate(([0], np.cumsum(np.asarray(column.value_lengths().fill_null(0)))))
    first, last = (np.asarray(column.flatten().field(k), np.int64) for k in range(2))
    return ends, first, last


def repeated_windows(rows: DataFrame, text: str, window: int) -> DataFrame:
    """(doc, mark, places): ranges (first, last) of windows that an earlier document
    holds.  ``rows`` has a struct ``row`` with the texts, and doc and mark, which
    name a text: rows equal in both are equal in text and number."""

    def find(batches):
        for batch in batches:
            doc, mark = np.asarray(batch.column(1)), np.asarray(batch.column(2))
            for i, _, data, offsets in text_slices(batch.column(0)):
                of, first, last, seed, whole = seeds(SpacedTexts(data, offsets), window, common.value)
                yield _seed_rows(doc[i + of], mark[i + of], first, last, seed, whole)

    def extend(batches):
        for batch in batches:
            doc, mark = np.asarray(batch.column(1)), np.asarray(batch.column(2))
            ends, first, last = _ranges(batch.column(3))
            for i, j, data, offsets in text_slices(pa.compute.struct_field(batch.column(0), text)):
                texts = SpacedTexts(data, offsets)
                here = slice(ends[i], ends[j])
                steps = last[here] - first[here] + 1
                of = np.repeat(np.repeat(np.arange(j - i), np.diff(ends[i:j + 1])), steps)
                place = np.repeat(first[here], steps) + spread(steps)
                whole = texts.hashes(texts.firsts[of] + place, window)
                yield _seed_rows(doc[i + of], mark[i + of], place, place, whole, whole)

    texts = rows.select(F.col("row").getField(text).alias(text), "doc", "mark")
    common = rows.sparkSession.sparkContext.broadcast(common_parts(
        texts, text, AMONG_DOCUMENTS, COMMON, phrase_hashes(min(ANCHOR_WORDS, window))))
    runs = _matched(texts.mapInArrow(find, SEED))
    differing = (runs.withColumn("places", F.filter("places", lambda p: ~p["repeated"]))
                 .where(F.size("places") > 0))
    single = _matched(rows.join(differing, ["doc", "mark"])
                      .select("row", "doc", "mark", "places").mapInArrow(extend, SEED))
    return (runs.unionByName(single).groupBy("doc", "mark")
            .agg(F.flatten(F.collect_list(F.filter("places", lambda p: p["repeated"]))).alias("places")))


def without_shared_windows(docs: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
                           number: str = "doc_id", name: str = "cut") -> DataFrame:
    """``docs`` with a struct column ``name``: n_words and n_removed, and kept, the
    words left over, joined by one space.

    Words stand between ASCII white space and are compared as they are; a null
    text has none.  Windows are judged on the input and never cross documents.
    ``number`` is an integer column.  Rows without a number come after all others;
    rows that share one don't take words from each other.  A column called
    ``name`` is replaced, and all others stay.
    """

    def cut(batches):
        for batch in batches:
            ends, first, last = _ranges(batch.column(1))
            for i, j, data, offsets in text_slices(pa.compute.struct_field(batch.column(0), text)):
                texts = SpacedTexts(data, offsets)
                here, count = slice(ends[i], ends[j]), len(texts.start)
                begin = texts.firsts[np.repeat(np.arange(j - i), np.diff(ends[i:j + 1]))]
                change = np.bincount(begin + first[here], minlength=count + 1)
                change -= np.bincount(begin + last[here] + window, minlength=count + 1)
                stays = np.cumsum(change[:-1]) == 0
                before = np.concatenate(([0], np.cumsum(stays)))
                left = np.diff(before[texts.firsts])
                size = texts.end - texts.start + 1
                # A text's last word is not followed by a space.
                final = np.flatnonzero(stays)[before[texts.firsts[1:]][left > 0] - 1]
                keep = np.repeat(stays, size)
                keep[texts.end[final]] = False
                size[final] -= 1
                places = np.concatenate(([0], np.cumsum(size * stays)))[texts.firsts]
                kept = pa.Array.from_buffers(pa.string(), j - i, [
                    None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(texts.data[keep])])
                words = np.diff(texts.firsts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.StructArray.from_arrays(
                        [pa.array(words), pa.array(words - left), kept],
                        ["n_words", "n_removed", "kept"])], ["row", "cut"])

    small_batches(docs.sparkSession)
    doc = F.coalesce(F.col(number).cast("long"), F.lit(LAST))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), doc.alias("doc"),
                       F.xxhash64(text, number).alias("mark"))
    joined = rows.join(repeated_windows(rows, text, window), ["doc", "mark"], "left")
    result = StructType.fromDDL("cut struct<n_words: long, n_removed: long, kept: string>")
    schema = StructType([joined.schema["row"], *result.fields])
    return joined.select("row", "places").mapInArrow(cut, schema).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != name.lower()],
        F.col("cut").alias(name))


def window_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing shared windows of 13 words does to each of the ``documents``.

    One row per row: doc_id, n_words, n_removed and kept_sha256.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_shared_windows(docs).select(
        "doc_id", "cut.n_words", "cut.n_removed",
        F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256"))

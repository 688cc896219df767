"""Documents joined by the Jaccard similarity of their word n-grams.

The join is exact and has three steps.

1. Rare n-grams.  Two sets as similar as asked share most elements, so they
   also share one of the rarest few of either (a prefix filter).  Only sets that
   meet on such an element can be similar; common passages bring none together.
   Sets with enough elements that no other set has are out after counting a
   fixed share of all elements.
2. Signature trees.  Sets connected by rare elements meet in one task.  Tree nodes hold
   the OR of their sets' bitmaps and the range of their sizes; two trees are
   traversed together and node pairs that cannot reach the overlap are pruned.
   So are pairs that are connected already.
3. The pairs that remain are checked on the sets themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.arrays import Sets, mix, spaced_words, spread, text_slices, whole_groups
from tabreg.llm.components import components
from tabreg.llm.staging import small_batches, staged
from tabreg.sources.tables import read_table

#: Text bytes and documents compared in one step; larger groups are split into
#: blocks, and each pair of blocks is a step of its own.
BLOCK_BYTES = 32_000_000
BLOCK_DOCUMENTS = 4_096
LEAF = 8
FANOUT = 4
BITMAP_WORDS = 64  # of 64 bits

_STEPS = mix(np.arange(101, 165, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int):
    """(first row, end row, elements, offsets) per slice of texts: each text's
    distinct ``words``-grams as sorted 64-bit hashes.

    A text with fewer words has the whole sequence as its one element; a text
    without words has none.
    """
    for i, j, data, offsets in text_slices(column):
        hashes, row, firsts = spaced_words(data, offsets)
        count = np.diff(firsts)
        padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
        grams = np.zeros(len(hashes), np.uint64)
        left = np.repeat(firsts[1:], count) - np.arange(len(hashes))  # words to the text's end
        for k in range(words):
            grams += np.where(left > k, padded[k:k + len(hashes)], 0) * _STEPS[k]
        grams = mix(grams ^ np.minimum(left, words).astype(np.uint64))
        whole = np.minimum(np.maximum(count - words + 1, 1), count)
        grams = grams[np.repeat(firsts[:-1], whole) + spread(whole)]
        ends = np.concatenate(([0], np.cumsum(whole)))
        sets = [np.unique(grams[a:b]) for a, b in zip(ends, ends[1:])]
        size = np.fromiter(map(len, sets), np.int64, len(sets))
        yield i, j, np.concatenate(sets), np.concatenate(([0], np.cumsum(size)))


class Likeness:
    """When two sets are alike: 100 * intersection >= percent * union."""

    def __init__(self, percent: int):
        self.percent = percent

    def overlap(self, sizes):
        """Least intersection of two alike sets with ``sizes`` elements together."""
        return -(-self.percent * sizes // (100 + self.percent))

    @property
    def counted(self) -> int:
        """One in so many elements is counted to find sets that are like no other:
        well over the share in which alike sets may differ."""
        return max(1, 60 // (100 - self.percent)) if self.percent < 100 else 60

    def shared(self, size: Column) -> Column:
        """How many of a set's ``size`` elements any set alike to it has too."""
        return F.ceil(size * self.percent / 100)


class SignatureTree:
    """Sets of one group under nodes of OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.fromiter(map(len, sets), np.int64, len(sets))
        owner = np.repeat(np.arange(len(sets)), self.size)
        bit = np.concatenate(sets) >> np.uint64(64 - 12)
        bits = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
        bits[owner, bit % np.uint64(BITMAP_WORDS * 64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        #: Elements beyond one per set bit: how far a bitmap can understate.
        hidden = self.size - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        at = np.append(np.arange(0, len(sets), LEAF), len(sets))
        self.starts = [np.arange(len(sets))]  # first set of each node, by level
        self.levels = [(maps, self.size, self.size, hidden, np.arange(len(sets) + 1))]
        while True:
            maps, low, high, hidden, _ = self.levels[-1]
            first = at[:-1]
            self.starts.append(self.starts[-1][first])
            self.levels.append((np.bitwise_or.reduceat(maps, first, axis=0),
                                np.minimum.reduceat(low, first), np.maximum.reduceat(high, first),
                                np.maximum.reduceat(hidden, first), at))
            if len(first) == 1:
                break
            at = np.append(np.arange(0, len(first), FANOUT), len(first))

    def possible(self, level: int, left: np.ndarray, right: np.ndarray, alike: Likeness) -> np.ndarray:
        """Which node pairs may hold alike sets."""
        maps, low, high, hidden, _ = self.levels[level]
        fits = ((high[left] * 100 >= alike.percent * low[right])
                & (high[right] * 100 >= alike.percent * low[left]))
        left, right, out = left[fits], right[fits], fits
        common = np.bitwise_count(maps[left] & maps[right]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(hidden[left], hidden[right])
        out[np.flatnonzero(fits)[most < alike.overlap(low[left] + low[right])]] = False
        return out


def connect(sets: list[np.ndarray], side: np.ndarray | None, alike: Likeness) -> np.ndarray:
    """The smallest position each set is connected to by alike sets.

    With ``side``, only pairs of differing sides are compared.  Sets should come
    in order of size, so that nodes hold similar sizes.
    """
    tree, joined = SignatureTree(sets), Sets(len(sets))
    stack = [(len(tree.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left, right = stack.pop()
        if len(left) > 1024:
            stack.append((level, left[1024:], right[1024:]))
            left, right = left[:1024], right[:1024]
        root = joined.roots()
        low = np.minimum.reduceat(root, tree.starts[level])
        high = np.maximum.reduceat(root, tree.starts[level])
        open_pairs = (low[left] != high[left]) | (low[right] != high[right]) | (low[left] != low[right])
        if level == 0 and side is not None:
            open_pairs &= side[left] != side[right]
        left, right = left[open_pairs], right[open_pairs]
        fits = tree.possible(level, left, right, alike)
        left, right = left[fits], right[fits]
        if level == 0:
            for i, j in zip(left.tolist(), right.tolist()):
                if joined.find(i) != joined.find(j):
                    both = len(sets[i]) + len(sets[j])
                    common = both - len(np.union1d(sets[i], sets[j]))
                    if common >= alike.overlap(both):
                        joined.join(i, j)
            continue
        at = tree.levels[level][4]
        wide, high = np.diff(at)[left], np.diff(at)[right]
        pair = np.repeat(np.arange(len(left)), wide * high)
        step = spread(wide * high)
        a, b = at[left[pair]] + step // high[pair], at[right[pair]] + step % high[pair]
        keep = a <= b
        if len(a):
            stack.append((level - 1, a[keep], b[keep]))
    return joined.roots()


def similar_classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Classes of documents connected by n-gram similarity.

    ``docs`` holds (doc_id, text).  Two documents link when 100 times the common
    ``words``-grams of their lower-cased (A-Z) texts reach ``percent`` times all
    of theirs.  One row per doc_id: doc_id, n_shingles and component_id, the
    smallest doc_id reachable.  Texts that are null, empty or without words have
    no n-grams and link with nothing.  Rows without doc_id are left out; rows
    that share one are one document in their links, and n_shingles is that of
    the largest.
    """
    alike = Likeness(percent)

    def describe(batches):
        for batch in batches:
            keys = batch.column(0)
            for i, j, elements, at in shingle_sets(batch.column(1), words):
                counted = elements % np.uint64(alike.counted) == 0
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(i, j - i), pa.array(np.diff(at), pa.int64()),
                     *_marks(elements, at), _lists(elements[counted], _running(counted)[at])],
                    ["doc_id", "n_shingles", "mark", "check", "counted"])

    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    described = staged(docs.mapInArrow(
        describe, "doc_id long, n_shingles long, mark long, check long, counted array<long>"), "sets")
    full = described.where("n_shingles > 0")
    # Documents with equal sets are one class; its smallest doc_id stands for it.
    equal = ["n_shingles", "mark", "check"]
    first = full.groupBy(*equal).agg(F.min("doc_id").alias("peer"))
    copies = (full.select("doc_id", *equal).join(first, equal)
              .where("doc_id <> peer").select("doc_id", "peer"))
    # Elements of one class only, and how many each class has of them.
    own = (full.select(F.explode("counted").alias("element"), "mark").groupBy("element")
           .agg(F.min("mark").alias("mark"), F.max("mark").alias("last")).where("mark = last")
           .groupBy("mark").agg(F.count("*").alias("own")))
    size = F.col("n_shingles")
    open_sets = (first.join(own, "mark", "left")
                 .where(F.coalesce("own", F.lit(0)) <= size - alike.shared(size))
                 .select(F.col("peer").alias("doc_id")).distinct())
    texts = staged(docs.join(open_sets, "doc_id"), "texts")
    found = copies.unionByName(_compared(texts, _meeting(texts, words, alike), words, alike))
    reached = components(found)
    return (described.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(reached, F.col("doc_id") == reached["id"], "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id")))


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, .. values."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))


def _marks(elements: np.ndarray, at: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Two hashes of each set; equal sets have equal ones."""
    sums = (_running(mix(x))[at] for x in (elements, ~elements))
    return tuple(pa.array((s[1:] - s[:-1]).view(np.int64)) for s in sums)


def _lists(elements: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(at.astype(np.int32), elements.view(np.int64))


def _meeting(texts: DataFrame, words: int, alike: Likeness) -> DataFrame:
    """Links (doc_id, peer) that connect all ``texts`` sharing a rare element."""

    def take(batches):
        for batch in batches:
            for i, j, elements, at in shingle_sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(np.diff(at), pa.int64()),
                     _lists(elements, at)], ["doc_id", "size", "elements"])

    rows = (texts.mapInArrow(take, "doc_id long, size long, elements array<long>")
            .select("doc_id", "size", F.explode("elements").alias("element")))
    common = rows.groupBy("element").agg(F.count("*").alias("sets")).where("sets > 1")
    # Counted from the commonest element; those no other set has would come last.
    # Where rows share a doc_id, their places only rise, and more elements stay.
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("sets"), "element"))
    rare = staged(rows.join(common, "element").withColumn("place", place)
                  .where(F.col("place") >= alike.shared(F.col("size")))
                  .select("element", "doc_id"), "rare")
    least = rare.groupBy("element").agg(F.min("doc_id").alias("peer"))
    return rare.join(least, "element").where("doc_id <> peer").select("doc_id", "peer").distinct()


def _compared(docs: DataFrame, meeting: DataFrame, words: int, alike: Likeness) -> DataFrame:
    """Links (doc_id, peer) between alike documents among those that ``meeting``
    connects."""
    reached = components(meeting)
    groups = staged(reached.unionByName(
        reached.select(F.col("component").alias("id"), "component").distinct()), "groups")
    texts = groups.join(docs, groups["id"] == docs["doc_id"]).select("component", "id", "text")
    size = texts.groupBy("component").agg(F.greatest(
        F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES),
        F.ceil(F.count("*") / BLOCK_DOCUMENTS)).alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1)))
    placed = (texts.join(size, "component", "left").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
              .select("component", F.least("own", "other").alias("first"),
                      F.greatest("own", "other").alias("second"), "own", "id", "text"))

    def compare(batches):
        for rows, bounds in whole_groups(batches, 3):
            sets = [elements[a:b] for _, _, elements, at in shingle_sets(rows.column(5), words)
                    for a, b in zip(at, at[1:])]
            first, second, own, names = (np.asarray(rows.column(k)) for k in range(1, 5))
            out = []
            for a, b in zip(bounds, bounds[1:]):
                order = a + np.argsort([len(s) for s in sets[a:b]], kind="stable")
                root = connect([sets[i] for i in order],
                               own[order] if first[a] != second[a] else None, alike)
                ids = names[order]
                out.append((ids[root != np.arange(len(root))],
                            ids[root[root != np.arange(len(root))]]))
            doc, peer = (np.concatenate(c) for c in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(peer, pa.int64())],
                                             ["doc_id", "peer"])

    return (placed.repartition("component", "first", "second")
            .sortWithinPartitions("component", "first", "second")
            .mapInArrow(compare, "doc_id long, peer long"))


def text_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``: 4-word shingles, similarity
    0.85 or more."""
    return similar_classes(read_table(spark, folder, "documents"), 4, 85)


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class of similar ones, columns unchanged.

    The document with the smallest doc_id stays, and one row of it.  Rows without
    doc_id stay all.
    """
    classes = similar_classes(docs, words, percent)
    kept = classes.where("doc_id = component_id").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
    return named.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))

"""Near-duplicate embeddings through spherical-cap filters.

A filter is a direction; a vector passes it when it lies in the cap around it.
Directions are a product code: each half of the (randomly rotated) space has a
few hundred code words, and every pair of them is a direction.  So a vector is
decoded to all of the many directions it passes from a few hundred products.
Close vectors pass common filters; they meet there and their cosine is checked.

The more vectors there are, the finer the code, so that a filter holds few that have
nothing to do with each other.  Which filters hold two vectors or more is found from
ids alone; only what meets there is sent on with its components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.arrays import Sets, whole_groups
from tabreg.llm.components import components
from tabreg.llm.staging import staged
from tabreg.llm.vectors import distinct_vectors, matrix
from tabreg.sources.tables import read_table

#: Vectors of one filter compared in one step; larger filters are split into
#: blocks, and each pair of blocks is a step of its own.
BLOCK_VECTORS = 1024

#: Vectors with fewer components are compared in a space of this many, where the
#: directions are spread finely enough.
LEAST_WIDTH = 64


@dataclass(frozen=True)
class CapCode:
    """Independent rotations, code words per half, and how many filters of a
    rotation a vector passes on average, which fixes the size of the caps.
    """

    rotations: int = 4
    words: int = 256
    passed: float = 6.0
    seed: int = 7

    @classmethod
    def for_rows(cls, rows: int) -> CapCode:
        """The code for ``rows`` vectors: as many words as leave a filter half an
        unrelated vector on average.  From 4096 words on, decoding would cost more
        than the comparisons it saves, even for billions of vectors.

        Caps of a finer code are smaller and part close vectors more often, so a vector
        passes more of them.  In 64 and 256 dimensions a pair of cosine 0.95 then meets
        with probability 0.97 at every size, closer pairs more often.
        """
        words = cls.words
        while words < 4096 and cls.passed * rows > words ** 2 / 2:
            words *= 2
        return cls(words=words, passed=cls.passed * (words / cls.words) ** 0.2)

    def cap(self, width: int) -> float:
        """The least cosine of a cap: random directions in ``width`` dimensions
        exceed it with probability ``passed / words**2``."""
        cosine = np.linspace(-1, 1, 200_001)
        density = np.maximum(1 - cosine ** 2, 0) ** ((width - 3) / 2)
        above = np.cumsum(density[::-1])[::-1] / density.sum()
        return float(cosine[np.argmax(above < self.passed / self.words ** 2)])

    def directions(self, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per rotation, matrices that give a vector's products with the code
        words of either half."""
        random, out = np.random.default_rng(self.seed), []
        for _ in range(self.rotations):
            turn = np.linalg.qr(random.standard_normal((width, width)))[0]
            halves = []
            for part in (turn[:, :(width + 1) // 2], turn[:, (width + 1) // 2:]):
                code = random.standard_normal((self.words, part.shape[1]))
                code /= np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-300)
                halves.append((part @ code.T / np.sqrt(2)).astype(np.float32))
            out.append((halves[0], halves[1]))
        return out

    def decode(self, units: np.ndarray, directions) -> list[np.ndarray]:
        """For each unit vector the sorted numbers of all filters it passes."""
        found: list[list[np.ndarray]] = [[] for _ in units]
        cap, units = np.float32(self.cap(units.shape[1])), units.astype(np.float32)
        for turn, (left, right) in enumerate(directions):
            a, b = units @ left, units @ right
            near_a = a >= cap - b.max(axis=1, keepdims=True)
            near_b = b >= cap - a.max(axis=1, keepdims=True)
            for i in np.flatnonzero(near_a.any(axis=1)):
                u, v = np.flatnonzero(near_a[i]), np.flatnonzero(near_b[i])
                x, y = np.nonzero(np.add.outer(a[i, u], b[i, v]) >= cap)
                found[i].append((turn * self.words + u[x]) * self.words + v[y])
        return [np.sort(np.concatenate(f)) if f else np.zeros(0, np.int64) for f in found]


def _units(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest part first keeps very
    large and very small vectors finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _first_meeting(lists: pa.Array, which: int) -> np.ndarray:
    """For each pair of vectors whether they share no filter before ``which``,
    so that a pair counts once however many filters it shares."""
    size = np.asarray(lists.value_lengths(), np.int64)
    flat = np.asarray(lists.flatten())
    row = np.repeat(np.arange(len(size)), size)[flat < which]
    kinds, kind = np.unique(flat[flat < which], return_inverse=True)
    passed = np.zeros((len(size), len(kinds)), np.float32)
    passed[row, kind] = 1
    return passed @ passed.T == 0


def cap_links(vectors: DataFrame, width: int, least: float, code: CapCode) -> DataFrame:
    """Links of distinct ``vectors`` (vec_id, embedding, copies).

    Returns rows (vec_id, n_links, peer): linked vectors with their copies found
    in one step, and the smallest vec_id connected there.
    """
    directions = code.directions(width)

    def decode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                filters = code.decode(_units(matrix(rows.column(1), width)), directions)
                size = np.fromiter(map(len, filters), np.int64, len(filters))
                lists = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(size))).astype(np.int32),
                    np.concatenate([np.zeros(0, np.int32), *filters]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists],
                                                 ["vec_id", "embedding", "copies", "filters"])

    passed = staged(vectors.select("vec_id", "embedding", "copies").mapInArrow(
        decode, "vec_id long, embedding array<float>, copies long, filters array<int>"), "caps")
    members = passed.select("vec_id", F.explode("filters").alias("filter"))
    shared = members.groupBy("filter").agg(F.count("*").alias("n")).where(F.col("n") > 1).select(
        "filter", F.ceil(F.col("n") / BLOCK_VECTORS).alias("blocks"))
    meeting = members.join(shared, "filter").groupBy("vec_id").agg(
        F.sort_array(F.collect_list(F.struct("filter", "blocks"))).alias("met"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("at.blocks"))
    placed = (passed.drop("filters").join(meeting, "vec_id")
              .withColumn("filters", F.col("met.filter")).withColumn("at", F.explode("met"))
              .withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, at.blocks - 1)")))
              .select(F.col("at.filter").cast("long").alias("filter"), F.least("own", "other").alias("first"),
                      F.greatest("own", "other").alias("second"), "own", "vec_id", "copies",
                      "embedding", "filters"))

    def compare(batches):
        for rows, bounds in whole_groups(batches, 3):
            which, first, second, own, names, copies = (np.asarray(rows.column(k)) for k in range(6))
            units = _units(matrix(rows.column(6), width))
            out = []
            for a, b in zip(bounds, bounds[1:]):
                if b - a < 2:
                    continue
                linked = units[a:b] @ units[a:b].T >= least
                np.fill_diagonal(linked, False)
                if first[a] != second[a]:
                    linked &= own[a:b, None] != own[a:b]
                if not linked.any():
                    continue
                linked &= _first_meeting(rows.column(7).slice(a, b - a), which[a])
                hit = np.flatnonzero(linked.any(axis=1))
                if not len(hit):
                    continue
                hit = hit[np.argsort(names[a:b][hit], kind="stable")]
                linked = linked[np.ix_(hit, hit)]
                sets = Sets(len(hit))
                nearest = linked.argmax(axis=1)
                for i, j in enumerate(nearest.tolist()):
                    sets.join(i, j)
                root = sets.roots()
                if len(np.unique(root)) > 1:  # links between the sets found so far
                    for i, j in zip(*np.nonzero(linked & (root[:, None] > root))):
                        sets.join(int(i), int(j))
                    root = sets.roots()
                ids = names[a:b][hit]
                out.append((ids, linked @ copies[a:b][hit], ids[root]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)],
                    ["vec_id", "n_links", "peer"])

    return (placed.repartition("filter", "first", "second")
            .sortWithinPartitions("filter", "first", "second")
            .mapInArrow(compare, "vec_id long, n_links long, peer long"))


def near_duplicates(embeddings: DataFrame, least: float = 0.95,
                    code: CapCode | None = None) -> DataFrame:
    """Classes of vectors connected by cosines of at least ``least``.

    One row per vec_id: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (whether that is its own).
    Vectors that are null, zero or hold null or non-finite components link with
    nothing.  Rows without vec_id are left out; see
    :func:`tabreg.llm.vectors.distinct_vectors` for repeated ids.  A shorter
    vector counts as ending in zeros.  Equal vectors are compared once.  Without a
    ``code``, the number of vectors chooses it.
    """
    vectors = staged(distinct_vectors(embeddings), "vectors")
    classes = (vectors.where(F.exists("embedding", lambda x: x != 0)).groupBy("embedding")
               .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    width, rows = vectors.agg(F.max(F.size("embedding")), F.count("embedding")).first()
    found = staged(cap_links(classes.withColumnRenamed("first", "vec_id"), max(width or 1, LEAST_WIDTH),
                             least, code or CapCode.for_rows(rows)), "near")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    reached = components(found.select("vec_id", "peer"))
    own = (classes.join(links, classes["first"] == links["vec_id"], "left").drop("vec_id")
           .join(reached, F.col("first") == reached["id"], "left")
           .select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                   F.coalesce("component", "first").alias("component_id")))
    return (vectors.join(own, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all ``embeddings``, whatever their labels."""
    return near_duplicates(read_table(spark, folder, "embeddings"))

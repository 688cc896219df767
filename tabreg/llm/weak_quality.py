"""Document quality learned from heuristics instead of labels.

Several simple labellers look at a text's form and vote good, bad or not at
all.  They overlap and err; expectation-maximisation estimates from their
agreement alone how often each is right.  The resulting chances of being good
label the training rows of a linear scorer over hashed words and form features,
which then scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.arrays import spaced_words, text_slices
from tabreg.llm.samples import bounded_sample
from tabreg.llm.staging import small_batches
from tabreg.sources.tables import read_table

#: About so many rows fit the scorer, chosen by hash.
TRAINING_ROWS = 10_000
#: Hashed word features.
BUCKETS = 1 << 14

#: What the labellers look at, one number per text: from the first value on it
#: speaks for a bad text.  A last labeller votes good where all numbers are at
#: most the second value.  Otherwise a labeller has no vote.
LABELLERS = {
    "marks": (0.20, 0.08),            # share of ASCII marks among characters other than spaces
    "capitals": (0.40, 0.10),         # share of capitals among ASCII letters
    "bare_marks": (0.15, 0.02),       # share of words without a letter or digit
    "same_neighbours": (0.30, 0.10),  # share of words equal to the one before
    "repeated_words": (0.55, 0.40),   # share of words seen before, less for long texts
    "digits": (0.70, 0.20),           # share of digits among characters other than spaces
}

_KINDS = np.zeros(256, np.uint8)  # 0 other, 1 space, 2 mark, 3 small letter, 4 capital, 5 digit
_KINDS[33:127] = 2
_KINDS[[9, 10, 11, 12, 13, 32]] = 1
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58] = 3, 4, 5
_KINDS[128:] = 3


def form_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The labellers' numbers of each text, and its words' hashes and rows."""
    texts = len(offsets) - 1
    kinds = _KINDS[data]

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[at])

    space, marks, small, capital, digits = (per_text(kinds == k, offsets) for k in range(1, 6))
    solid = np.diff(offsets) - space
    words, row, firsts = spaced_words(data, offsets)
    count = np.diff(firsts)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    # Words of marks only: no letter or digit between the spaces around them.
    named = np.concatenate(([0], np.cumsum(kinds >= 3)))
    begins = kinds != 1
    begins[1:] &= kinds[:-1] == 1
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = kinds[edges] != 1
    start = np.flatnonzero(begins)
    bare = named[np.append(start[1:], len(data))] == named[start] if len(start) else np.zeros(0, bool)
    order = np.lexsort((words, row))
    seen = np.zeros(len(words), bool)
    seen[1:] = (words[order][1:] == words[order][:-1]) & (row[order][1:] == row[order][:-1])
    expected = 1 - 1 / np.sqrt(1 + count / 200)
    return np.stack([
        share(marks, solid), share(capital, small + capital), share(per_text(bare, firsts), count),
        share(per_text(same, firsts), count),
        share(per_text(seen, firsts), count) * (1 - expected / 2), share(digits, solid)],
        axis=1).reshape(texts, len(LABELLERS)), words, row


def votes(numbers: np.ndarray) -> np.ndarray:
    """1 for good, -1 for bad, 0 for no vote, one column per labeller."""
    bad, good = np.array(list(LABELLERS.values())).T
    plain = (numbers <= good).all(axis=1)
    return np.column_stack((-1 * (numbers >= bad), plain)).astype(np.int8)


def label_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100
                     ) -> tuple[np.ndarray, np.ndarray, float]:
    """Expectation-maximisation over vote patterns and how often they occur.

    Returns each pattern's chance of being good, how often each labeller votes on
    good and on bad texts (class x labeller), and the share of good texts.
    """
    counts, voted = counts.astype(float), (patterns != 0).astype(float)
    good = np.where((patterns == -1).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        prior = np.clip((good @ counts) / max(counts.sum(), 1), 1e-3, 1 - 1e-3)
        rates = np.stack([((w * counts) @ voted + 0.5) / ((w * counts).sum() + 1)
                          for w in (good, 1 - good)])
        odds = (np.log(prior / (1 - prior)) + voted @ np.log(rates[0] / rates[1])
                + (1 - voted) @ np.log((1 - rates[0]) / (1 - rates[1])))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good, rates, float(prior)


def row_features(numbers: np.ndarray, words: np.ndarray, row: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of a text's hashed words, scaled to one
    length, and its form numbers."""
    bucket = (words >> np.uint64(40)).astype(np.int64) % BUCKETS
    key, times = np.unique(row * BUCKETS + bucket, return_counts=True)
    at, feature = np.divmod(key, BUCKETS)
    value = 0.5 * np.sqrt(times / np.maximum(np.bincount(row, minlength=len(numbers)), 1)[at])
    texts, kinds = numbers.shape
    return (np.concatenate((at, np.repeat(np.arange(texts), kinds))),
            np.concatenate((feature, np.tile(BUCKETS + np.arange(kinds), texts))),
            np.concatenate((value, 4 * numbers.ravel())))


def fit_linear(row, feature, value, target: np.ndarray, size: int, rounds: int = 150,
               shrink: float = 1e-3) -> np.ndarray:
    """Weights and (last) intercept of a logistic model of ``target`` (0 to 1)."""
    weights, pace, speed = np.zeros(size + 1), np.full(size + 1, 1e-8), 0.3
    for _ in range(rounds):
        score = np.bincount(row, value * weights[feature], len(target)) + weights[-1]
        error = (1 / (1 + np.exp(-score)) - target) / len(target)
        slope = np.append(np.bincount(feature, value * error[row], size), error.sum())
        slope[:-1] += shrink * weights[:-1]
        pace += slope ** 2
        weights -= speed * slope / np.sqrt(pace)
    return weights


@dataclass
class QualityModel:
    """A fitted scorer: its weights, and what the labellers were found to do."""

    weights: np.ndarray
    rates: np.ndarray
    good_share: float

    def score(self, text: Column | str) -> Column:
        """The chance that ``text`` is a good one; 0 for a text without words."""
        weights = self.weights

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            out = [np.zeros(0)]
            for i, j, data, offsets in text_slices(texts):
                numbers, words, row = form_features(data, offsets)
                at, feature, value = row_features(numbers, words, row)
                total = np.bincount(at, value * weights[feature], j - i) + weights[-1]
                out.append(np.where(np.bincount(row, minlength=j - i) > 0,
                                    1 / (1 + np.exp(-total)), 0))
            return pa.array(np.concatenate(out))

        return score(text)


def fit_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learns from ``docs`` (doc_id, text) without labels.

    The labellers' accuracies come from the votes on all texts; the scorer is
    fitted on about ``training_rows`` of them, chosen by hash.
    """
    small_batches(docs.sparkSession)
    kinds = len(LABELLERS)

    def vote(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                found, times = np.unique(votes(form_features(data, offsets)[0]), axis=0,
                                         return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v.tobytes() for v in found], pa.binary()), pa.array(times)],
                    ["votes", "n"])

    # At most 2 ** labellers rows.
    found = (docs.select("text").mapInArrow(vote, "votes binary, n long").groupBy("votes")
             .agg(F.sum("n").alias("n")).toArrow().to_pydict())
    patterns = np.array([np.frombuffer(v, np.int8) for v in found["votes"]], np.int8).reshape(
        -1, kinds + 1)
    good, rates, share = label_accuracies(patterns, np.array(found["n"]))
    chance = dict(zip(found["votes"], good.tolist()))

    def features(batches):
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(0)):
                numbers, words, row = form_features(data, offsets)
                at, feature, value = row_features(numbers, words, row)
                order = np.argsort(at, kind="stable")
                ends = np.concatenate(([0], np.cumsum(np.bincount(at, minlength=j - i)))).astype(np.int32)
                target = [chance[v.tobytes()] for v in votes(numbers)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(target, pa.float64()),
                     pa.ListArray.from_arrays(ends, feature[order].astype(np.int32)),
                     pa.ListArray.from_arrays(ends, value[order].astype(np.float32))],
                    ["target", "feature", "value"])

    total = sum(found["n"])
    rows = (bounded_sample(docs.select("doc_id", "text"), training_rows, count=total).select("text")
            .mapInArrow(features, "target double, feature array<int>, value array<float>").toArrow())
    if total and not rows.num_rows:
        raise ValueError(f"none of {total} documents was chosen to fit the quality model on")
    size = np.asarray(pa.compute.list_value_length(rows.column("feature")), np.int64)
    weights = fit_linear(
        np.repeat(np.arange(len(size)), size), np.asarray(pa.compute.list_flatten(rows.column("feature"))),
        np.asarray(pa.compute.list_flatten(rows.column("value")), np.float64),
        np.asarray(rows.column("target")), BUCKETS + kinds)
    return QualityModel(weights, rates, share)


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, columns unchanged.

    The scorer is fitted on ``docs`` itself.  Null, empty and wordless texts go.
    """
    return docs.where(fit_quality(docs).score("text") >= least)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, quality (the chance of being a good text) and kept for every row of
    ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", fit_quality(docs).score("text").alias("quality")).withColumn(
        "kept", F.col("quality") >= 0.5)

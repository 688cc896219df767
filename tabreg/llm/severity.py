"""How toxic documents are, by cumulative-link ordinal regression.

Severity comes in ordered grades.  One weight per word is shared by all grades;
each grade has a threshold, and a document reaches the grade with the chance
that its summed weights pass the threshold.  The expected severity is the sum
of these chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.arrays import text_slices
from tabreg.llm.samples import bounded_sample
from tabreg.llm.staging import small_batches
from tabreg.llm.tokens import Words
from tabreg.sources.tables import read_table

#: About so many labelled documents fit the model, chosen by hash.
TRAINING_ROWS = 20_000
#: Hashed word features.
BUCKETS = 1 << 18
#: How clearly a word must go with toxic documents to get a weight: the
#: log-likelihood ratio of its counts, 13 for about one chance in 3,000.
LEAST_EVIDENCE = 13.0
#: A toxic document has grade 1, and one more for each of these numbers of
#: distinct telling words that it reaches.
GRADE_STEPS = (2, 4)


def word_sets(column: pa.Array):
    """(first row, end row, feature, row) per slice: each text's distinct words."""
    for i, j, data, offsets in text_slices(column):
        words = Words(data, offsets)
        row = np.repeat(np.arange(j - i), np.diff(words.firsts))
        keys = np.unique(row * BUCKETS + (words.hashes >> np.uint64(40)).astype(np.int64) % BUCKETS)
        yield i, j, keys % BUCKETS, keys // BUCKETS


def telling_words(feature: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features occur in toxic documents clearly more often than chance has it."""
    bad = np.bincount(feature, toxic[row], BUCKETS)
    seen = np.bincount(feature, minlength=BUCKETS)
    share = toxic.mean() if len(toxic) else 0.0
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(bad > 0, bad * np.log(bad / (seen * share)), 0)
                     + np.where(seen > bad, (seen - bad) * np.log((seen - bad) / (seen * (1 - share))), 0))
    return (bad > seen * share) & (ratio >= LEAST_EVIDENCE)


def fit_thresholds(feature: np.ndarray, row: np.ndarray, grade: np.ndarray, rounds: int = 300,
                   shrink: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds that make ``grade`` likely."""
    top = int(grade.max(initial=0))
    if not top:
        return np.zeros(BUCKETS), np.full(1, 30.0)
    reached = [(grade >= k).mean() for k in range(1, top + 1)]
    # Thresholds are a first one and positive steps, which keeps them in order.
    start = np.log((1 - np.array(reached)) / np.maximum(reached, 1e-9))
    shape = np.append(start[0], np.log(np.maximum(np.diff(start), 0.05)))
    weights, pace, pace_shape = np.zeros(BUCKETS), np.full(BUCKETS, 1e-10), np.full(top, 1e-10)
    ends = np.arange(1, top + 1)
    for _ in range(rounds):
        threshold = np.cumsum(np.append(shape[0], np.exp(shape[1:])))
        score = np.bincount(row, weights[feature], len(grade))
        chance = 1 / (1 + np.exp(-np.clip(score[:, None] - threshold, -35, 35)))
        edges = np.column_stack((np.ones(len(grade)), chance, np.zeros(len(grade))))
        likely = np.maximum(edges[np.arange(len(grade)), grade] - edges[np.arange(len(grade)), grade + 1], 1e-12)
        steep = np.column_stack((np.zeros(len(grade)), chance * (1 - chance), np.zeros(len(grade))))
        low, high = (steep[np.arange(len(grade)), grade + k] / likely for k in (0, 1))
        slope = (high - low) / len(grade)  # of minus the log-likelihood, by score
        change = np.bincount(feature, slope[row], BUCKETS) + shrink * weights
        lift = np.array([(low[grade == k].sum() - high[grade == k - 1].sum()) / len(grade) for k in ends])
        lift = np.cumsum(lift[::-1])[::-1] * np.append(1, np.exp(shape[1:]))
        pace, pace_shape = pace + change ** 2, pace_shape + lift ** 2
        weights -= 0.3 * change / np.sqrt(pace)
        shape -= 0.1 * lift / np.sqrt(pace_shape)
    return weights, np.cumsum(np.append(shape[0], np.exp(shape[1:])))


@dataclass
class SeverityModel:
    """Shared word weights and the grades' thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Struct of ``severity`` (expected grade) and ``toxic`` (the chance of
        grade 1 or more); a text without words has the same as an empty one."""
        shared = (self.weights.astype(np.float32), self.thresholds)

        @F.arrow_udf("struct<severity: double, toxic: double>")
        def score(texts: pa.Array) -> pa.Array:
            weights, thresholds = shared
            chances = [np.zeros((0, len(thresholds)))]
            for i, j, feature, row in word_sets(texts):
                total = np.bincount(row, weights[feature], j - i)
                chances.append(1 / (1 + np.exp(-np.clip(total[:, None] - thresholds, -35, 35))))
            chance = np.concatenate(chances)
            return pa.StructArray.from_arrays(
                [pa.array(chance.sum(axis=1)), pa.array(chance[:, 0])], ["severity", "toxic"])

        return score(text)


def fit_severity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> SeverityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    The labels know no grades, so toxic documents are graded by how many distinct
    telling words they hold (:data:`GRADE_STEPS`); severity is an estimate of that
    number, not of anybody's judgement.  Null labels are ignored, and a document
    with both labels counts as toxic.  Without toxic examples all documents get
    severity 0.
    """
    small_batches(docs.sparkSession)
    labels = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    count = labels.count()
    # A bounded number of short rows.
    chosen = bounded_sample(labels, training_rows, "doc_id", count=count)

    def features(batches):
        for batch in batches:
            toxic = batch.column(1)
            for i, j, feature, row in word_sets(batch.column(0)):
                ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=j - i))))
                yield pa.RecordBatch.from_arrays(
                    [toxic.slice(i, j - i), pa.ListArray.from_arrays(
                        ends.astype(np.int32), feature.astype(np.int32))], ["toxic", "feature"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(features, "toxic int, feature array<int>").toArrow())
    if count > training_rows and not rows.num_rows:
        raise ValueError(f"none of {count} labelled documents was found to fit the severity model on")
    toxic = np.asarray(rows.column("toxic")) > 0
    size = np.asarray(pa.compute.list_value_length(rows.column("feature")), np.int64)
    feature = np.asarray(pa.compute.list_flatten(rows.column("feature")), np.int64)
    row = np.repeat(np.arange(len(size)), size)
    telling = telling_words(feature, row, toxic)[feature]
    feature, row = feature[telling], row[telling]
    told = np.bincount(row, minlength=len(size))
    grade = np.where(toxic, 1 + sum(told >= n for n in GRADE_STEPS), 0).astype(np.int64)
    return SeverityModel(*fit_thresholds(feature, row, grade))


def keep_civil(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose chance of being toxic is below ``most``, columns
    unchanged; null and empty texts stay."""
    return docs.where(fit_severity(docs, labels).score("text").getField("toxic") < most)


def severity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, severity (expected grade), toxic (chance of grade 1 or more) and kept
    for every row of ``documents``; ``labels`` holds the examples."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    score = fit_severity(docs, read_table(spark, folder, "labels")).score("text")
    return docs.select("doc_id", score.alias("score")).select(
        "doc_id", "score.*", (F.col("score.toxic") < 0.5).alias("kept"))

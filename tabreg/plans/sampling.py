"""Samples, peeks, splits and folds of the flight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators import sampling
from tabreg.plans.common import model_rows, prepared_table, raw_table

SAMPLE_FRACTION = 0.0001
SAMPLE_SEED = 7
PEEK_ROWS = 1000
SPLIT_SEED = 17
FOLD_SEED = 29


def sample_fraction(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable Bernoulli sample of raw flight rows (fraction 0.0001 by default)."""
    return sampling.bernoulli_sample(raw_table(spark, folder), fraction, seed)


def limit_rows(spark: SparkSession, folder: str, n: int = PEEK_ROWS) -> DataFrame:
    """Any 1000 raw flight rows, for a peek or a small manual run."""
    return sampling.limit_rows(raw_table(spark, folder), n)


def train_test_split(spark: SparkSession, folder: str, train_share: float = 0.8,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Model-ready rows, each labelled train (about 80%) or test, repeatably."""
    return sampling.train_test_split(model_rows(prepared_table(spark, folder)),
                                     train_share, seed)


def kfold_assign(spark: SparkSession, folder: str, folds: int = 3,
                 seed: int = FOLD_SEED) -> DataFrame:
    """Model-ready rows, each assigned to one of three repeatable folds."""
    return sampling.kfold_assign(model_rows(prepared_table(spark, folder)), folds, seed)

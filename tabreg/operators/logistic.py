"""Logistic regression on standardised columns, kept as a table of terms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.operators.features import assemble_vector
from tabreg.operators.linear import LinearModel, collect_moments


def chance(model: LinearModel) -> Column:
    """The chance that ``model``, whose prediction is the log-odds, gives a row."""
    return 1 / (1 + F.exp(-model.prediction()))


def fit_logistic(rows: DataFrame, features: Sequence[str], outcome: str, reg_param: float) -> LinearModel:
    """The log-odds of ``outcome`` (0 or 1) as a linear model of ``features``.

    Minimises the mean log loss plus ``reg_param / 2`` times the sum of squared
    weights, where the weights belong to the features less their mean and divided
    by their population standard deviation.  A constant feature has no effect.  If
    all outcomes are equal, the model gives that outcome with certainty.
    """
    m = collect_moments(rows, [*features, outcome])
    share = float(m.mean[m.index(outcome)])
    if share in (0.0, 1.0):
        return LinearModel(tuple(features), (0.0,) * len(features), math.copysign(math.inf, share - 0.5))
    mean = [float(m.mean[m.index(f)]) for f in features]
    spread = [math.sqrt(m.cov[m.index(f), m.index(f)]) for f in features]
    scaled = rows.select(F.col(outcome).cast("double").alias(outcome), *[
        ((F.col(f) - F.lit(c)) / F.lit(s) if s > 0 else F.lit(0.0)).alias(f)
        for f, c, s in zip(features, mean, spread)])
    data = assemble_vector(scaled, features, outcome).select("features", outcome).persist()
    try:
        fit = LogisticRegression(labelCol=outcome, regParam=reg_param, standardization=False,
                                 maxIter=1000, tol=1e-12).fit(data)
    finally:
        data.unpersist()
    weights = [float(w) / s if s > 0 else 0.0 for w, s in zip(fit.coefficients, spread)]
    return LinearModel(tuple(features), tuple(weights),
                       float(fit.intercept) - sum(w * c for w, c in zip(weights, mean)))

"""Ranges, segments and late chances against plain numpy computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators.linear import LinearModel
from tabreg.operators.logistic import chance, fit_logistic
from tabreg.operators.quantiles import value_at
from tabreg.plans import outlook
from tabreg.plans.common import HOLDOUT_TABLE, model_rows, prepared_table
from tabreg.spec import FLIGHTS
from tabreg.workspace import job_folder


def plain_fit(spark, folder):
    """Least squares of the training year: a function from features to predictions,
    and the training errors (label - prediction)."""
    train = model_rows(prepared_table(spark, folder)).toPandas()
    x = np.column_stack([np.ones(len(train)), train[list(FLIGHTS.features)]]).astype(float)
    weights = np.linalg.lstsq(x, train.label.to_numpy(float), rcond=None)[0]
    return (lambda rows: weights[0] + rows[list(FLIGHTS.features)].to_numpy(float) @ weights[1:],
            train.label.to_numpy(float) - x @ weights)


@pytest.mark.parametrize("values", [
    [3.5], [2.0] * 50, [1e-300, 1.0, 1e300, -1e300, 1.0, 1.0 + 2 ** -52],
    [random.Random(2).gauss(0, 30) for _ in range(3000)] + [0.25] * 900 + [1e9]])
def test_value_at_equals_sorting(spark, values):
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "x double").repartition(4)
    for position in {1, (len(values) + 1) // 2, -(-19 * len(values) // 20), len(values)}:
        assert value_at(rows, "x", position) == sorted(values)[position - 1]
    assert value_at(rows, "x", len(values) + 1) is None and value_at(rows, "x", 0) is None


def test_ranges(spark, sf0001):
    predict, errors = plain_fit(spark, sf0001)
    errors.sort()
    n = len(errors)
    below, above = errors[-(-n // 20) - 1], errors[-(-19 * n // 20) - 1]
    got = outlook.delay_prediction_ranges(spark, sf0001).toPandas()
    holdout = prepared_table(spark, sf0001, HOLDOUT_TABLE).dropna(subset=list(FLIGHTS.features))
    assert len(got) == holdout.count() and got.label.isna().sum() == holdout.where("label IS NULL").count()
    assert np.allclose(got.prediction, predict(got)) and np.allclose(got.low, predict(got) + below)
    assert np.allclose(got.high, predict(got) + above)
    known = got[got.label.notna()]
    assert (known.inside.astype(bool) == ((known.low <= known.label) & (known.label <= known.high))).all()
    assert got[got.label.isna()].inside.isna().all()
    coverage = spark.read.parquet(job_folder(spark, "delay_prediction_ranges", sf0001) + "/coverage").first()
    assert tuple(coverage) == (len(known), pytest.approx(known.inside.mean()))


def test_segments(spark, data_root):
    folder = f"{data_root}/odd"
    got = outlook.errors_by_segment(spark, folder).toPandas()
    predict, _ = plain_fit(spark, folder)
    scored = prepared_table(spark, folder, HOLDOUT_TABLE, keep_categorical=True).dropna(
        subset=list(FLIGHTS.model_columns)).toPandas()
    error = predict(scored) - scored.label
    for column, part in got.groupby("column"):
        assert part.rows.sum() == len(scored) and part.error_share.sum() == pytest.approx(1)
        assert not part.value.duplicated().any()
        if column == "UniqueCarrier":
            continue
        want = error.groupby(scored[column]).agg([
            "count", "mean", lambda e: e.abs().mean(), lambda e: math.sqrt((e ** 2).mean())])
        part = part.set_index("value").loc[want.index]
        assert np.allclose(part[["rows", "mean_error", "mae", "rmse"]].to_numpy(float), want)
        assert np.allclose(part.error_share, (error ** 2).groupby(scored[column]).sum() / (error ** 2).sum())


def test_segments_keep_odd_values_apart(spark):
    rows = spark.createDataFrame([("a", 0.0), ("A", 0.0), ("a ", 0.0), ("a ", 0.0), (None, 0.0), (None, 0.0)],
                                 "s string, e double")
    got = outlook.segment_errors(rows, ("s",), "e").collect()
    assert sorted((r["rows"], r.error_share) for r in got) == [(1, None)] * 4 + [(2, None)]


def test_logistic_fit_is_the_minimum(spark):
    """Made-up rows with a constant feature: the penalised loss has no slope at the fit."""
    dice = np.random.default_rng(3)
    x = np.column_stack([dice.normal(50, 20, 600), dice.normal(0, 1, 600), np.full(600, 7.0)])
    y = (dice.random(600) < 1 / (1 + np.exp(-(x[:, 0] - 60) / 10))).astype(float)
    rows = spark.createDataFrame(np.column_stack([x, y]).tolist(), "a double, b double, c double, y double")
    model = fit_logistic(rows, ("a", "b", "c"), "y", 0.01)
    assert model.coefficients[2] == 0
    z = (x[:, :2] - x[:, :2].mean(axis=0)) / x[:, :2].std(axis=0)
    w = np.array(model.coefficients[:2]) * x[:, :2].std(axis=0)
    p = 1 / (1 + np.exp(-(x @ np.array(model.coefficients) + model.intercept)))
    assert np.abs(z.T @ (p - y) / 600 + 0.01 * w).max() < 1e-6 and abs((p - y).mean()) < 1e-6
    for outcome in (0.0, 1.0):
        sure = fit_logistic(rows.withColumn("y", F.lit(outcome)), ("a", "b", "c"), "y", 0.01)
        assert {r[0] for r in rows.select(chance(sure)).collect()} == {outcome}


def test_late_chances(spark, sf0001):
    got = outlook.late_arrival_chance(spark, sf0001).first()
    out = job_folder(spark, "late_arrival_chance", sf0001)
    scored = spark.read.parquet(f"{out}/chances")
    assert scored.count() == prepared_table(spark, sf0001, HOLDOUT_TABLE).dropna(subset=list(FLIGHTS.features)).count()
    again = scored.select("chance", chance(LinearModel.load(spark, f"{out}/model"))).toPandas()
    assert np.allclose(again.iloc[:, 0], again.iloc[:, 1])
    known = scored.where("label IS NOT NULL").toPandas()
    late, p = (known.label >= 15).to_numpy(), known.chance.to_numpy()
    pairs = p[late][:, None] - p[~late]
    assert (got.train_rows, got.test_rows) == (model_rows(prepared_table(spark, sf0001)).count(), len(known))
    assert (got.late_share, got.mean_chance, got.brier, got.auc) == pytest.approx(
        (late.mean(), p.mean(), np.mean((p - late) ** 2), np.mean((pairs > 0) + (pairs == 0) / 2)))

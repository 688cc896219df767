"""Model jobs on the sf0.01 tables against numpy and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabreg.operators.linear import t_two_sided_p
from tabreg.operators.sampling import kfold_assign
from tabreg.plans import models
from tabreg.plans.common import model_rows, prepared_table
from tabreg.plans.sampling import FOLD_SEED
from tabreg.spec import FLIGHTS


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return model_rows(prepared_table(spark, sf001)).toPandas()


def _ols(rows):
    X = np.column_stack([rows[list(FLIGHTS.features)].to_numpy(float), np.ones(len(rows))])
    y = rows["label"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return X, y, beta, resid


def test_fit_stats_match_numpy(spark, sf001, rows):
    X, y, beta, resid = _ols(rows)
    n, p = X.shape
    sse = float(resid @ resid)
    got = models.linear_fit_stats(spark, sf001).first()
    assert got["rows"] == n
    assert got["deviance"] == pytest.approx(sse, rel=1e-8)
    assert got["null_deviance"] == pytest.approx(float(((y - y.mean()) ** 2).sum()), rel=1e-10)
    assert got["dispersion"] == pytest.approx(sse / (n - p), rel=1e-8)
    assert (got["residual_df"], got["null_df"]) == (n - p, n - 1)
    assert got["aic"] == pytest.approx(n * (math.log(2 * math.pi * sse / n) + 1) + 2 + 2 * p,
                                       rel=1e-9)


def test_inference_matches_numpy(spark, sf001, rows):
    X, y, beta, resid = _ols(rows)
    n, p = X.shape
    se = np.sqrt(resid @ resid / (n - p) * np.diag(np.linalg.inv(X.T @ X)))
    got = {r["term"]: r for r in models.linear_inference(spark, sf001).collect()}
    names = [*FLIGHTS.features, "intercept"]
    for name, b, s in zip(names, beta, se):
        assert got[name]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[name]["std_error"] == pytest.approx(s, rel=1e-6)
        assert got[name]["p_value"] == pytest.approx(t_two_sided_p(b / s, n - p), rel=1e-4,
                                                     abs=1e-12)


def test_cross_validated_baseline_by_brute_force(spark, sf001):
    folded = kfold_assign(model_rows(prepared_table(spark, sf001)), 3, FOLD_SEED).toPandas()
    got = {r["fold"]: r for r in models.cross_validated_baseline(spark, sf001).collect()}
    for k in range(3):
        train = folded[folded["fold"] != k]
        test = folded[folded["fold"] == k]
        x, y = train["DepDelay"].to_numpy(float), train["label"].to_numpy(float)
        sx, sy = x.std(), y.std()
        z = np.mean((x - x.mean()) * (y - y.mean())) / sx
        slope = math.copysign(max(abs(z) - 0.24, 0.0), z) / (1 + 0.06 / sy) / sx
        intercept = y.mean() - slope * x.mean()
        err = test["label"].to_numpy(float) - (intercept + slope * test["DepDelay"].to_numpy(float))
        assert got[k]["test_rows"] == len(test) and got[k]["train_rows"] == len(train)
        assert got[k]["slope"] == pytest.approx(slope, rel=1e-6)
        assert got[k]["rmse"] == pytest.approx(math.sqrt(np.mean(err ** 2)), rel=1e-6)


def test_linear_fit_beats_the_mean(spark, sf001, rows):
    est = {r["term"]: r["estimate"] for r in models.linear_fit(spark, sf001).collect()}
    X, y, *_ = _ols(rows)
    pred = X @ np.array([est[n] for n in (*FLIGHTS.features, "intercept")])
    assert np.mean((y - pred) ** 2) < np.var(y)


def test_encoded_fit_names_every_slot(spark, sf001):
    terms = [r["term"] for r in models.encoded_linear_fit(spark, sf001).collect()]
    assert terms[:4] == list(FLIGHTS.features) and terms[-1] == "intercept"
    assert all("=" in t for t in terms[4:-1])
    assert len(set(terms)) == len(terms)

"""Linear fits from moments against MLlib, numpy and closed forms."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tabreg.operators import linear


def _planted(spark, n=3000, seed=4):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(10, 3, n)
    x2 = rng.normal(-2, 5, n)
    x3 = rng.integers(0, 50, n).astype(float)
    y = 2.0 * x1 - 0.5 * x2 + 0.1 * x3 + 7 + rng.normal(0, 1, n)
    rows = [tuple(map(float, r)) for r in zip(x1, x2, x3, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")


@pytest.mark.parametrize("reg,alpha", [(0.0, 0.0), (0.3, 0.8), (0.1, 1.0), (1.0, 0.0),
                                        (10.0, 0.5)])
def test_elastic_net_matches_mllib(spark, reg, alpha):
    df = _planted(spark)
    m = linear.collect_moments(df, ["x1", "x2", "x3", "y"])
    ours = linear.elastic_net(m, ["x1", "x2", "x3"], "y", reg, alpha, max_iter=100_000,
                              tol=1e-13)
    data = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="f").transform(df)
    mllib = LinearRegression(featuresCol="f", labelCol="y", regParam=reg, elasticNetParam=alpha,
                             solver="normal", maxIter=1000, tol=1e-12).fit(data)
    assert ours.coefficients == pytest.approx(list(mllib.coefficients), rel=1e-5, abs=1e-6)
    assert ours.intercept == pytest.approx(mllib.intercept, rel=1e-5, abs=1e-5)


def test_ols_matches_numpy_and_recovers_planted_coefficients(spark):
    df = _planted(spark)
    m = linear.collect_moments(df, ["x1", "x2", "x3", "y"])
    fit = linear.ols(m, ["x1", "x2", "x3"], "y")
    pdf = df.toPandas()
    X = np.column_stack([pdf[["x1", "x2", "x3"]].to_numpy(), np.ones(len(pdf))])
    beta, *_ = np.linalg.lstsq(X, pdf["y"].to_numpy(), rcond=None)
    assert [*fit.model.coefficients, fit.model.intercept] == pytest.approx(list(beta), rel=1e-8)
    assert fit.model.coefficients == pytest.approx([2.0, -0.5, 0.1], abs=0.02)
    resid = pdf["y"].to_numpy() - X @ beta
    sigma2 = resid @ resid / (len(pdf) - 4)
    se = np.sqrt(sigma2 * np.diag(np.linalg.inv(X.T @ X)))
    assert list(fit.std_errors) == pytest.approx(list(se), rel=1e-6)


def test_moments_merge_like_one_pass(spark):
    df = _planted(spark)
    cols = ["x1", "x2", "y"]
    whole = linear.collect_moments(df, cols)
    parts = linear.collect_group_moments(df.selectExpr("*", "CAST(x3 AS INT) % 3 AS g"), cols, "g")
    merged = parts[0].combine(parts[1]).combine(parts[2])
    assert merged.n == whole.n
    assert np.allclose(merged.mean, whole.mean) and np.allclose(merged.cov, whole.cov)


def test_one_feature_closed_form_matches_coordinate_descent(spark):
    df = _planted(spark)
    row = linear.one_feature_elastic_net(df, "x1", "y", 0.3, 0.8).first()
    m = linear.collect_moments(df, ["x1", "y"])
    cd = linear.elastic_net(m, ["x1"], "y", 0.3, 0.8, max_iter=1000, tol=1e-15)
    assert row["slope"] == pytest.approx(cd.coefficients[0], rel=1e-10)
    assert row["intercept"] == pytest.approx(cd.intercept, rel=1e-10)


def test_constant_label_and_constant_feature(spark):
    df = spark.createDataFrame([(float(i), 1.0, 5.0) for i in range(10)], "x double, c double, y double")
    m = linear.collect_moments(df, ["x", "c", "y"])
    model = linear.elastic_net(m, ["x", "c"], "y", 0.1, 0.5)
    assert model.coefficients == (0.0, 0.0) and model.intercept == 5.0


def test_mse_from_moments_equals_direct_error(spark):
    df = _planted(spark)
    m = linear.collect_moments(df, ["x1", "x2", "x3", "y"])
    model = linear.elastic_net(m, ["x1", "x2", "x3"], "y", 0.5, 0.5)
    direct = model.predict(df).selectExpr("avg((y - prediction) * (y - prediction))").first()[0]
    assert model.mse(m, "y") == pytest.approx(direct, rel=1e-9)


@pytest.mark.parametrize("t,dof,p", [(2.0, 10, 0.07338803477074), (1.0, 1, 0.5),
                                      (0.0, 5, 1.0), (3.5, 100, 0.00069642772)])
def test_student_t_tail(t, dof, p):
    assert linear.t_two_sided_p(t, dof) == pytest.approx(p, rel=1e-5)


def test_f_tail_with_one_numerator_degree_equals_t_squared():
    for t, dof in [(1.5, 20), (2.2, 7)]:
        assert linear.f_upper_tail(t * t, 1, dof) == pytest.approx(linear.t_two_sided_p(t, dof))


def test_label_free_prediction_stays_in_codegen(spark, capsys):
    df = _planted(spark, n=10)
    model = linear.LinearModel(("x1", "x2"), (1.0, 2.0), 3.0)
    model.predict(df).explain()
    assert "EvalPython" not in capsys.readouterr().out
    first = df.first()
    got = model.predict(df).first()["prediction"]
    assert got == pytest.approx(3.0 + first["x1"] + 2.0 * first["x2"])
    assert math.isfinite(got)

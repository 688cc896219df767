"""Linear regression from sufficient statistics.

A least-squares or elastic-net fit over a few columns depends on the data only
through the row count, the column means and the covariance matrix.  One
aggregate pass computes those moments (per group when folds are wanted); every
fit, standard error, deviance and held-out error after that is model-sized
arithmetic on the driver.  Cross-validating 165 candidates over three folds
therefore costs one scan of the data instead of 495.

Moments use Spark's numerically stable ``avg`` and ``covar_pop`` aggregates,
and per-group moments are merged with the pairwise (Chan) update, so sums of
large squared values never lose precision.

The elastic net follows the usual standardised objective: with features and
label scaled by their population standard deviations, minimise
``(1/2n) * sum(resid^2) + (lam/sy) * (alpha*|w|_1 + (1-alpha)/2*|w|_2^2)`` by
cyclic coordinate descent, then map the weights back to original units.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariance of columns ``names``."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def combine(self, other: "Moments") -> "Moments":
        """Moments of the union of two disjoint row sets."""
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        scatter = (self.cov * self.n + other.cov * other.n
                   + np.outer(delta, delta) * (self.n * other.n / n))
        return Moments(self.names, n, mean, scatter / n)

    def index(self, name: str) -> int:
        return self.names.index(name)

    def subset(self, names) -> "Moments":
        """Moments of some of the columns."""
        idx = [self.index(n) for n in names]
        return Moments(tuple(names), self.n, self.mean[idx], self.cov[np.ix_(idx, idx)])

    def correlation(self, a: str, b: str):
        """Pearson r of two columns, or None when either is constant."""
        i, j = self.index(a), self.index(b)
        den = math.sqrt(max(self.cov[i, i], 0.0) * max(self.cov[j, j], 0.0))
        if self.n < 2 or den == 0.0:
            return None
        return max(-1.0, min(1.0, float(self.cov[i, j] / den)))


def _pairs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def moment_aggregates(cols: Sequence[str]) -> list[Column]:
    """Aggregates for :func:`collect_moments` over rows with no null in ``cols``."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    x = [F.when(ok, F.col(c).cast("double")) for c in cols]
    aggs = [F.count_if(ok).alias("__n")]
    aggs += [F.avg(x[i]).alias(f"__m{i}") for i in range(len(cols))]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"__c{i}_{j}") for i, j in _pairs(len(cols))]
    return aggs


def _moments_from_row(row, cols: Sequence[str]) -> Moments:
    k = len(cols)
    n = int(row["__n"])
    mean = np.array([row[f"__m{i}"] or 0.0 for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i, j in _pairs(k):
        v = row[f"__c{i}_{j}"] or 0.0
        cov[i, j] = cov[j, i] = v
    return Moments(tuple(cols), n, mean, cov)


def collect_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Moments of ``cols`` over rows where none of them is null (one pass)."""
    row = df.agg(*moment_aggregates(cols)).first()
    return _moments_from_row(row, cols)


def collect_group_moments(df: DataFrame, cols: Sequence[str], by: str) -> dict:
    """Moments per value of ``by`` (one pass; one small row per group)."""
    return {key: m for (key,), m in group_moments(df, cols, [by]).items()}


def group_moments(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> dict[tuple, Moments]:
    """Moments per combination of values of ``by``."""
    rows = df.groupBy(*by).agg(*moment_aggregates(cols)).collect()
    return {tuple(r[b] for b in by): _moments_from_row(r, cols) for r in rows}


@dataclass(frozen=True)
class LinearModel:
    """Coefficients in original units and an intercept."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    params: dict = field(default_factory=dict, compare=False)

    def prediction(self) -> Column:
        """The prediction as a built-in column expression (stays in codegen)."""
        expr = F.lit(float(self.intercept))
        for name, c in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(c)) * F.col(name).cast("double")
        return expr

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def terms(self) -> list[tuple[str, float]]:
        return list(zip(self.features, map(float, self.coefficients))) + [
            ("intercept", float(self.intercept))]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per term: ``term``, ``estimate``; the intercept comes last."""
        return spark.createDataFrame(self.terms(), "term string, estimate double")

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Write the terms table to ``path``; an existing path is an error
        unless ``mode`` says otherwise."""
        self.to_frame(spark).coalesce(1).write.mode(mode).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """The model that :meth:`save` wrote, ready to score other tables."""
        terms = {r["term"]: r["estimate"] for r in spark.read.parquet(path).collect()}
        intercept = terms.pop("intercept")
        return cls(tuple(terms), tuple(terms.values()), intercept)

    def sse(self, m: Moments, label: str) -> float:
        """Sum of squared errors on rows summarised by ``m``, from moments only."""
        return float(m.n * self.mse(m, label))

    def mse(self, m: Moments, label: str) -> float:
        if m.n == 0:
            return float("nan")
        xi = [m.index(f) for f in self.features]
        yi = m.index(label)
        w = np.array(self.coefficients, dtype=float)
        bias = m.mean[yi] - self.intercept - float(w @ m.mean[xi])
        var = (m.cov[yi, yi] - 2.0 * float(w @ m.cov[xi, yi])
               + float(w @ m.cov[np.ix_(xi, xi)] @ w))
        return float(max(var, 0.0) + bias * bias)


def elastic_net(m: Moments, features: Sequence[str], label: str,
                reg_param: float, elastic_net_param: float,
                max_iter: int = 100, tol: float = 1e-6,
                standardize: bool = True) -> LinearModel:
    """Elastic-net fit with an intercept, from moments.

    ``max_iter`` bounds the coordinate-descent sweeps and ``tol`` stops early
    once no standardised weight moves by more than ``tol``.  A constant
    feature gets a zero coefficient; a constant label gives all zeros and the
    label mean as intercept.
    """
    xi = [m.index(f) for f in features]
    yi = m.index(label)
    k = len(xi)
    sx = np.sqrt(np.maximum(np.diag(m.cov)[xi], 0.0))
    sy = math.sqrt(max(m.cov[yi, yi], 0.0))
    params = {"reg_param": reg_param, "elastic_net_param": elastic_net_param,
              "max_iter": max_iter}
    if sy == 0.0 or m.n == 0:
        return LinearModel(tuple(features), (0.0,) * k, float(m.mean[yi]), params)
    live = sx > 0.0
    scale = np.where(live, sx, 1.0) if standardize else np.ones(k)
    # Covariances of the scaled features with each other and with the scaled label.
    gram = m.cov[np.ix_(xi, xi)] / np.outer(scale, scale)
    rhs = m.cov[xi, yi] / scale / sy
    lam = reg_param / sy
    l1 = lam * elastic_net_param
    l2 = lam * (1.0 - elastic_net_param)
    w = np.zeros(k)
    for _ in range(max(int(max_iter), 1)):
        biggest = 0.0
        for j in range(k):
            if not live[j] or gram[j, j] <= 0.0:
                continue
            z = rhs[j] - float(gram[j] @ w) + gram[j, j] * w[j]
            new = math.copysign(max(abs(z) - l1, 0.0), z) / (gram[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol:
            break
    # Adding 0.0 turns a -0.0 left by soft-thresholding into 0.0.
    coef = np.where(live, w * sy / scale, 0.0) + 0.0
    intercept = float(m.mean[yi] - coef @ m.mean[xi])
    return LinearModel(tuple(features), tuple(float(c) for c in coef), intercept, params)


def one_feature_elastic_net(df: DataFrame, x: str, y: str, reg_param: float,
                            elastic_net_param: float) -> DataFrame:
    """Closed-form one-feature elastic net as a one-row DataFrame.

    Columns: ``n``, ``slope``, ``intercept``, computed in one aggregate from the
    population means, standard deviations and covariance of rows where both
    ``x`` and ``y`` are present.
    """
    ok = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(ok, F.col(x).cast("double"))
    yv = F.when(ok, F.col(y).cast("double"))
    stats = df.agg(F.count_if(ok).alias("n"), F.avg(xv).alias("mx"), F.avg(yv).alias("my"),
                   F.stddev_pop(xv).alias("sx"), F.stddev_pop(yv).alias("sy"),
                   F.covar_pop(xv, yv).alias("c"))
    z = F.try_divide(F.col("c"), F.col("sx"))
    shrunk = F.signum(z) * F.greatest(F.abs(z) - F.lit(reg_param * elastic_net_param), F.lit(0.0))
    slope = F.try_divide(
        F.try_divide(shrunk, F.lit(1.0) + F.try_divide(
            F.lit(reg_param * (1.0 - elastic_net_param)), F.col("sy"))),
        F.col("sx"))
    slope = F.coalesce(slope, F.lit(0.0))
    return (stats.withColumn("slope", slope)
                 .select("n", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept")))


# --- ordinary least squares and its diagnostics -------------------------------

@dataclass(frozen=True)
class OlsFit:
    model: LinearModel
    n: int
    p: int
    sse: float
    sst: float
    std_errors: tuple[float, ...]


def ols(m: Moments, features: Sequence[str], label: str) -> OlsFit:
    """Unpenalised least squares with an intercept, with standard errors.

    The intercept's error comes last.  The covariance of the estimates is
    ``SSE/(n-p) * inverse(X'X)``, built from the centred moments.
    """
    xi = [m.index(f) for f in features]
    yi = m.index(label)
    sxx = m.cov[np.ix_(xi, xi)]
    sxy = m.cov[xi, yi]
    beta = np.linalg.solve(sxx, sxy)
    intercept = float(m.mean[yi] - beta @ m.mean[xi])
    model = LinearModel(tuple(features), tuple(float(b) for b in beta), intercept)
    n = m.n
    p = len(xi) + 1
    sse = n * max(m.cov[yi, yi] - float(beta @ sxy), 0.0)
    sst = n * m.cov[yi, yi]
    sigma2 = sse / (n - p) if n > p else float("nan")
    inv = np.linalg.inv(sxx)
    var_beta = sigma2 / n * np.diag(inv)
    var_icpt = sigma2 * (1.0 / n + float(m.mean[xi] @ inv @ m.mean[xi]) / n)
    errs = tuple(float(math.sqrt(v)) for v in list(var_beta) + [var_icpt])
    return OlsFit(model, n, p, float(sse), float(sst), errs)


def _betacf(a: float, b: float, x: float) -> float:
    # Continued fraction of the regularised incomplete beta function (Lentz).
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
          + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """Upper tail probability of the F distribution at ``f``."""
    if math.isnan(f) or d2 <= 0:
        return float("nan")
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return incomplete_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))

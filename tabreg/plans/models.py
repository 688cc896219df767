"""Model jobs on the four chosen predictors: linear fits and their
diagnostics, trees, forests, the exact stump and fold-wise baseline scores.

Linear jobs need one aggregate pass for the moments of the five model
columns; everything after that is model-sized.  Tree and forest fits use
MLlib on the cached, deterministically laid-out model rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import features as feats
from tabreg.operators.linear import (Moments, collect_moments, elastic_net, ols,
                                     t_two_sided_p)
from tabreg.operators.metrics import metric_aggregates
from tabreg.operators.sampling import kfold_assign
from tabreg.operators.trees import best_stump, forest_regressor, tree_nodes, tree_regressor
from tabreg.operators.tuning import fold_moments
from tabreg.plans.baseline import (BASELINE_ELASTIC_NET, BASELINE_FEATURE,
                                   BASELINE_REG_PARAM)
from tabreg.plans.common import model_rows, not_null, prepared_table, training_frame
from tabreg.plans.sampling import FOLD_SEED
from tabreg.spec import FLIGHTS
from tabreg.workspace import job_folder

# The elastic net the delay model starts from: regParam, elasticNetParam, maxIter.
DEFAULT_LINEAR = {"reg_param": 0.3, "elastic_net_param": 0.8, "max_iter": 10}
# The tuned setting reported for the encoded model.
ENCODED_LINEAR = {"reg_param": 0.1, "elastic_net_param": 1.0, "max_iter": 100}
STUMP_FEATURE = "DayofMonth"
FOLDS = 3


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(prepared_table(spark, folder))


def _moments(spark: SparkSession, folder: str) -> Moments:
    return collect_moments(_model_rows(spark, folder), FLIGHTS.model_columns)


def fitted_linear(rows: DataFrame):
    """MLlib's elastic net with :data:`DEFAULT_LINEAR` on the model rows.

    The normal-equation solver aggregates the feature Gram matrix in one pass
    and iterates on the driver; no random draws are involved, so the rows
    need no particular layout.
    """
    # MLlib passes over its input more than once; keep the narrow vectors so
    # the raw text is parsed once.
    data = (feats.assemble_vector(rows, FLIGHTS.features, FLIGHTS.label)
            .select("features", FLIGHTS.label).persist())
    lr = LinearRegression(featuresCol="features", labelCol=FLIGHTS.label,
                          regParam=DEFAULT_LINEAR["reg_param"],
                          elasticNetParam=DEFAULT_LINEAR["elastic_net_param"],
                          maxIter=DEFAULT_LINEAR["max_iter"], solver="normal")
    try:
        return lr.fit(data)
    finally:
        data.unpersist()


def _fitted(regressor, rows: DataFrame):
    data = training_frame(rows).persist()
    try:
        return regressor.fit(data)
    finally:
        data.unpersist()


def fitted_tree(rows: DataFrame):
    """MLlib's regression tree with default settings on the model rows."""
    return _fitted(tree_regressor(), rows)


def fitted_forest(rows: DataFrame):
    """MLlib's random forest with default settings on the model rows."""
    return _fitted(forest_regressor(), rows)


def linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """MLlib elastic net (regParam 0.3, elasticNetParam 0.8, maxIter 10) on the
    four predictors; one row per term with its estimate, intercept last.  The
    fitted model is saved for scoring."""
    model = fitted_linear(_model_rows(spark, folder))
    model.write().overwrite().save(job_folder(spark, "linear_fit", folder) + "/model")
    terms = [(n, float(c)) for n, c in zip(FLIGHTS.features, model.coefficients)]
    terms.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(terms, "term string, estimate double")


def linear_fit_converged(spark: SparkSession, folder: str) -> DataFrame:
    """The same elastic net solved to convergence from the moments."""
    m = _moments(spark, folder)
    model = elastic_net(m, FLIGHTS.features, FLIGHTS.label,
                        DEFAULT_LINEAR["reg_param"], DEFAULT_LINEAR["elastic_net_param"],
                        max_iter=1_000_000, tol=1e-15)
    return model.to_frame(spark)


def linear_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares with standard errors, t values and two-sided p-values."""
    fit = ols(_moments(spark, folder), FLIGHTS.features, FLIGHTS.label)
    dof = fit.n - fit.p
    rows = []
    for (term, est), se in zip(fit.model.terms(), fit.std_errors):
        t = est / se if se > 0 else float("nan")
        rows.append((term, est, se, t, t_two_sided_p(t, dof)))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, p_value double")


def linear_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Deviance, null deviance, dispersion, degrees of freedom and AIC of the
    Gaussian (least-squares) model."""
    fit = ols(_moments(spark, folder), FLIGHTS.features, FLIGHTS.label)
    n, p = fit.n, fit.p
    aic = n * (math.log(2 * math.pi * fit.sse / n) + 1) + 2 + 2 * p
    row = (n, fit.sse, fit.sst, fit.sse / (n - p), n - p, n - 1, aic)
    return spark.createDataFrame(
        [row], "rows bigint, deviance double, null_deviance double, dispersion double, "
               "residual_df bigint, null_df bigint, aic double")


def linear_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Every model row with the least-squares prediction and its residual."""
    rows = _model_rows(spark, folder)
    fit = ols(collect_moments(rows, FLIGHTS.model_columns), FLIGHTS.features, FLIGHTS.label)
    return (fit.model.predict(rows)
            .withColumn("residual", F.col(FLIGHTS.label) - F.col("prediction")))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MSE, R squared, MAE and explained variance of the least-squares
    fit on its own rows, in one pass."""
    return linear_residuals(spark, folder).agg(*metric_aggregates())


def tree_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A regression tree with MLlib's defaults (depth 5, 32 bins, 1 row per
    node, variance splits, fixed seed), exported one row per node."""
    model = fitted_tree(_model_rows(spark, folder))
    path = job_folder(spark, "tree_fit", folder) + "/model"
    model.write().overwrite().save(path)
    return tree_nodes(spark, path, FLIGHTS.features)


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A random forest with MLlib's defaults (20 bootstrapped trees, depth 5,
    32 bins); one row per feature with its importance, plus forest size."""
    model = fitted_forest(_model_rows(spark, folder))
    model.write().overwrite().save(job_folder(spark, "forest_fit", folder) + "/model")
    imp = model.featureImportances.toArray()
    trees = model.getNumTrees
    nodes = int(model.totalNumNodes)
    rows = [(n, float(v), trees, nodes) for n, v in zip(FLIGHTS.features, imp)]
    return spark.createDataFrame(
        rows, "feature string, importance double, trees int, total_nodes int")


def stump_on_day_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """The exact best depth-one split of the label on DayofMonth."""
    prepared = prepared_table(spark, folder)
    return best_stump(prepared, STUMP_FEATURE, FLIGHTS.label)


def cross_validated_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fold-wise scores of the departure-delay baseline on model rows.

    Folds as in kfold_assign.  One aggregate yields per-fold moments of
    DepDelay and label; each fold is scored by the closed-form fit on the
    other two.
    """
    folded = kfold_assign(_model_rows(spark, folder), FOLDS, FOLD_SEED)
    moments = fold_moments(folded, [BASELINE_FEATURE, FLIGHTS.label])
    total = sum(m.n for m in moments.values())
    rows = []
    for k in range(FOLDS):
        test = moments.get(k)
        train = None
        for j, m in sorted(moments.items()):
            if j != k:
                train = m if train is None else train.combine(m)
        test_rows = test.n if test else 0
        model = elastic_net(train, [BASELINE_FEATURE], FLIGHTS.label, BASELINE_REG_PARAM,
                            BASELINE_ELASTIC_NET, max_iter=100)
        rmse = math.sqrt(model.mse(test, FLIGHTS.label)) if test_rows else None
        rows.append((k, total - test_rows, test_rows, model.coefficients[0],
                     model.intercept, rmse))
    return spark.createDataFrame(
        rows, "fold int, train_rows bigint, test_rows bigint, slope double, "
              "intercept double, rmse double")


def encoded_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic net (regParam 0.1, elasticNetParam 1, maxIter 100) on the four
    predictors plus one-hot Origin, Dest, DayOfWeek and Month.

    Categories are indexed by frequency on the kept rows; each column's last
    index has no slot.  One row per term: numeric names, ``<column>=<value>``
    per slot, and the intercept.
    """
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler

    kept = prepared_table(spark, folder, keep_categorical=True)
    path = job_folder(spark, "encoded_linear_fit", folder) + "/index"
    feats.string_index(kept, FLIGHTS.categorical).write.mode("overwrite").parquet(path)
    index = spark.read.parquet(path)
    sizes, index_bytes = feats.index_sizes(index)
    encoded = feats.one_hot_slots(kept, index, FLIGHTS.categorical, suffix="_idx", index_bytes=index_bytes)
    rows = encoded.where(not_null(*FLIGHTS.model_columns))
    idx_cols = [c + "_idx" for c in FLIGHTS.categorical]
    # The last index of a column has a null slot; give it index k-1 so that
    # dropLast leaves it all zeros.
    rows = rows.withColumns({c + "_idx": F.coalesce(F.col(c + "_idx"), F.lit(sizes[c] - 1))
                             .cast("double") for c in FLIGHTS.categorical})
    enc = OneHotEncoder(inputCols=idx_cols, outputCols=[c + "_vec" for c in FLIGHTS.categorical],
                        dropLast=True)
    # Size each encoder from the index (k categories, k - 1 slots), not from
    # the indexes that happen to occur among the model rows.
    largest = spark.createDataFrame([tuple(float(sizes[c] - 1) for c in FLIGHTS.categorical)],
                                    ", ".join(f"{c} double" for c in idx_cols))
    enc_model = enc.fit(largest)
    vec = enc_model.transform(rows)
    assembler = VectorAssembler(inputCols=[*FLIGHTS.features, *[c + "_vec" for c in FLIGHTS.categorical]],
                                outputCol="features", handleInvalid="skip")
    data = assembler.transform(vec).select("features", FLIGHTS.label).persist()
    try:
        # One solver at any width: it passes over the cached rows per iteration,
        # where the normal equations would need a matrix of all features.
        lr = LinearRegression(featuresCol="features", labelCol=FLIGHTS.label,
                              regParam=ENCODED_LINEAR["reg_param"],
                              elasticNetParam=ENCODED_LINEAR["elastic_net_param"],
                              maxIter=ENCODED_LINEAR["max_iter"],
                              solver="l-bfgs")
        model = lr.fit(data)
    finally:
        data.unpersist()
    model.write().overwrite().save(job_folder(spark, "encoded_linear_fit", folder) + "/model")
    # The fitted weights are on the driver anyway; their names come from the index.
    coefficients = model.coefficients.toArray()
    estimates = spark.createDataFrame(pa.table(
        {"position": np.arange(len(coefficients), dtype=np.int32), "estimate": coefficients}))
    numeric = spark.createDataFrame(list(enumerate(FLIGHTS.features)), "position int, term string")
    terms = numeric.unionByName(feats.slot_terms(index, FLIGHTS.categorical, sizes, len(FLIGHTS.features)))
    intercept = spark.createDataFrame([("intercept", float(model.intercept))], "term string, estimate double")
    return terms.join(estimates, "position").select("term", "estimate").unionByName(intercept)


def _stump_sql() -> str:
    from tabreg.plans.sqltext import prepared_sql
    x = STUMP_FEATURE
    return f"""WITH p AS ({prepared_sql('flights')}),
v AS (SELECT {x} AS v, COUNT(*) AS n, CAST(SUM(label) AS DOUBLE) AS s FROM p
      WHERE {x} IS NOT NULL AND label IS NOT NULL GROUP BY {x}),
r AS (SELECT v, SUM(n) OVER (ORDER BY v) AS nl, SUM(s) OVER (ORDER BY v) AS sl,
             SUM(n) OVER () AS nt, SUM(s) OVER () AS st, LEAD(v) OVER (ORDER BY v) AS nv FROM v),
c AS (SELECT (v + nv) / 2.0 AS threshold, nl, sl, nt - nl AS nr, st - sl AS sr FROM r
      WHERE nv IS NOT NULL)
SELECT '{x}' AS feature, threshold, CAST(nl AS BIGINT) AS left_rows, CAST(nr AS BIGINT) AS right_rows,
       sl / nl AS left_prediction, sr / nr AS right_prediction
FROM c ORDER BY sl * sl / nl + sr * sr / nr DESC, threshold ASC LIMIT 1"""


# What stump_on_day_of_month returns, in SQL over the raw tables.
STUMP_ON_DAY_OF_MONTH_SQL = _stump_sql()

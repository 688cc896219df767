"""The departure-delay baseline: how well does departure delay alone predict
arrival delay?

A one-feature elastic net (regParam 0.3, elasticNetParam 0.8) has a closed form
in the population moments of the two columns, so the fit is one aggregate over
the training year and scoring is one projection over the holdout year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.linear import LinearModel, one_feature_elastic_net
from tabreg.operators.metrics import metric_aggregates
from tabreg.plans.common import (HOLDOUT_TABLE, TRAIN_TABLE, not_null, prepared_table,
                                 raw_table)
from tabreg.spec import FLIGHTS
from tabreg.workspace import job_folder

BASELINE_FEATURE = "DepDelay"
BASELINE_REG_PARAM = 0.3
BASELINE_ELASTIC_NET = 0.8


def fit_baseline(train_prepared: DataFrame, feature: str = BASELINE_FEATURE,
                 label: str = FLIGHTS.label) -> tuple[LinearModel, int]:
    """Fit the baseline on prepared rows; returns the model and its row count."""
    row = one_feature_elastic_net(train_prepared, feature, label,
                                  BASELINE_REG_PARAM, BASELINE_ELASTIC_NET).first()
    model = LinearModel((feature,), (float(row["slope"]),), float(row["intercept"] or 0.0),
                        {"reg_param": BASELINE_REG_PARAM,
                         "elastic_net_param": BASELINE_ELASTIC_NET})
    return model, int(row["n"])


def baseline_model(spark: SparkSession, folder: str) -> tuple[LinearModel, int]:
    """The baseline fitted on the prepared training year."""
    return fit_baseline(prepared_table(spark, folder, TRAIN_TABLE))


def predict_holdout_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Every holdout row with a departure delay, with the baseline's prediction.

    Columns: DepDelay, label (may be null), prediction.
    """
    raw_table(spark, folder, HOLDOUT_TABLE)
    model, _ = baseline_model(spark, folder)
    holdout = prepared_table(spark, folder, HOLDOUT_TABLE)
    return (holdout.where(F.col(BASELINE_FEATURE).isNotNull())
                   .select(BASELINE_FEATURE, FLIGHTS.label)
                   .withColumn("prediction", model.prediction()))


def departure_delay_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the baseline on the training year and score it on the holdout year.

    Both inputs are validated before the fit.  The holdout predictions are
    written to the job folder; the metrics are computed from that table.
    One row: slope, intercept, train_rows, test_rows, rmse, mse, r2, mae,
    explained_variance.
    """
    raw_table(spark, folder, TRAIN_TABLE)
    raw_table(spark, folder, HOLDOUT_TABLE)
    model, train_rows = baseline_model(spark, folder)
    holdout = prepared_table(spark, folder, HOLDOUT_TABLE)
    scored = (holdout.where(not_null(BASELINE_FEATURE, FLIGHTS.label))
                     .select(BASELINE_FEATURE, FLIGHTS.label)
                     .withColumn("prediction", model.prediction()))
    out = job_folder(spark, "departure_delay_baseline", folder) + "/holdout_predictions"
    scored.write.mode("overwrite").parquet(out)
    metrics = spark.read.parquet(out).agg(*metric_aggregates())
    return metrics.select(
        F.lit(model.coefficients[0]).alias("slope"),
        F.lit(model.intercept).alias("intercept"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "rmse", "mse", "r2", "mae", "explained_variance")


def _baseline_sql() -> str:
    from tabreg.plans.sqltext import prepared_sql
    lam, alpha = BASELINE_REG_PARAM, BASELINE_ELASTIC_NET
    return f"""
WITH tr AS (SELECT CAST(DepDelay AS DOUBLE) x, CAST(label AS DOUBLE) y
            FROM ({prepared_sql('flights')}) WHERE DepDelay IS NOT NULL AND label IS NOT NULL),
m AS (SELECT COUNT(*) n, AVG(x) mx, AVG(y) my, STDDEV_POP(x) sx, STDDEV_POP(y) sy,
             COVAR_POP(x, y) c FROM tr),
f AS (SELECT n, mx, my,
             SIGN(c / sx) * GREATEST(ABS(c / sx) - {lam * alpha}, 0) / (1 + {lam * (1 - alpha)} / sy) / sx AS slope
      FROM m),
g AS (SELECT n, slope, my - slope * mx AS intercept FROM f),
te AS (SELECT CAST(label AS DOUBLE) y, g.intercept + g.slope * DepDelay AS p
       FROM ({prepared_sql('flights_holdout')}) h, g
       WHERE DepDelay IS NOT NULL AND label IS NOT NULL)
SELECT g.slope, g.intercept, CAST(g.n AS BIGINT) AS train_rows, CAST(COUNT(*) AS BIGINT) AS test_rows,
       SQRT(AVG((y - p) * (y - p))) AS rmse, AVG((y - p) * (y - p)) AS mse,
       1 - SUM((y - p) * (y - p)) / (VAR_POP(y) * COUNT(*)) AS r2,
       AVG(ABS(y - p)) AS mae,
       VAR_POP(p) + (AVG(p) - AVG(y)) * (AVG(p) - AVG(y)) AS explained_variance
FROM te, g GROUP BY g.slope, g.intercept, g.n
"""


# What departure_delay_baseline returns, in SQL over the raw tables.
DEPARTURE_DELAY_BASELINE_SQL = _baseline_sql()


def _baseline_model_cte(name: str, table: str) -> str:
    """A CTE ``name`` holding the baseline's slope and intercept fitted on raw ``table``."""
    from tabreg.plans.sqltext import prepared_sql
    lam, alpha = BASELINE_REG_PARAM, BASELINE_ELASTIC_NET
    return f"""{name} AS (
  SELECT slope, my - slope * mx AS intercept FROM (
    SELECT mx, my,
           SIGN(c / sx) * GREATEST(ABS(c / sx) - {lam * alpha}, 0) / (1 + {lam * (1 - alpha)} / sy) / sx AS slope
    FROM (SELECT AVG(x) mx, AVG(y) my, STDDEV_POP(x) sx, STDDEV_POP(y) sy, COVAR_POP(x, y) c
          FROM (SELECT CAST(DepDelay AS DOUBLE) x, CAST(label AS DOUBLE) y
                FROM ({prepared_sql(table)}) p
                WHERE DepDelay IS NOT NULL AND label IS NOT NULL) tr) m) f)"""


def _predict_sql() -> str:
    from tabreg.plans.sqltext import prepared_sql
    lam, alpha = BASELINE_REG_PARAM, BASELINE_ELASTIC_NET
    return f"""
WITH tr AS (SELECT CAST(DepDelay AS DOUBLE) x, CAST(label AS DOUBLE) y
            FROM ({prepared_sql('flights')}) WHERE DepDelay IS NOT NULL AND label IS NOT NULL),
m AS (SELECT AVG(x) mx, AVG(y) my, STDDEV_POP(x) sx, STDDEV_POP(y) sy, COVAR_POP(x, y) c FROM tr),
f AS (SELECT mx, my,
             SIGN(c / sx) * GREATEST(ABS(c / sx) - {lam * alpha}, 0) / (1 + {lam * (1 - alpha)} / sy) / sx AS slope
      FROM m)
SELECT h.DepDelay, h.label, (f.my - f.slope * f.mx) + f.slope * h.DepDelay AS prediction
FROM ({prepared_sql('flights_holdout')}) h, f WHERE h.DepDelay IS NOT NULL
"""


# What predict_holdout_baseline returns, in SQL over the raw tables.
PREDICT_HOLDOUT_BASELINE_SQL = _predict_sql()

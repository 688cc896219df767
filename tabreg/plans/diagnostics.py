"""Checks of the linear delay model before it is trusted: how it would have done
month by month, which predictors it needs, and what the dropped columns know.

All fits come from moments of the prepared columns, so each job reads the tables
once for its fits and once more for absolute errors, however many fits it makes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.casts import lenient_int
from tabreg.operators.cleaning import kept_rows
from tabreg.operators.linear import (LinearModel, Moments, collect_moments, elastic_net, f_upper_tail,
                                     group_moments, ols)
from tabreg.plans.common import HOLDOUT_TABLE, complete_rows, not_null, prepared_table, raw_table
from tabreg.plans.models import DEFAULT_LINEAR
from tabreg.spec import FLIGHTS

#: Columns that the delay model drops or would have to encode.
CATEGORY_COLUMNS = ("Month", "DayOfWeek", "DayofMonth", "Origin", "Dest", "UniqueCarrier", "FlightNum", "TailNum")


def monthly_models(moments: dict[tuple[int, int], Moments]) -> list[tuple[int, int, int, LinearModel]]:
    """(year, month, rows fitted on, model) for every month but the first, each
    fitted to convergence on the moments of all earlier months together."""
    found, before = [], None
    for (year, month), here in sorted(moments.items()):
        if before is not None:
            found.append((year, month, before.n, elastic_net(
                before, FLIGHTS.features, FLIGHTS.label, DEFAULT_LINEAR["reg_param"],
                DEFAULT_LINEAR["elastic_net_param"], max_iter=1_000_000, tol=1e-15)))
        before = here if before is None else before.combine(here)
    return found


def backtest(rows: DataFrame) -> DataFrame:
    """Scores each month's rows (year, month and the model columns, none null) with
    the model of all earlier months; the first month has no row."""
    fitted = monthly_models(group_moments(rows, FLIGHTS.model_columns, ["year", "month"]))
    weights = [f"w{i}" for i in range(len(FLIGHTS.features))]
    # One short row per month.
    models = rows.sparkSession.createDataFrame(
        [(year, month, n, *model.coefficients, model.intercept) for year, month, n, model in fitted],
        f"year int, month int, train_rows long, {', '.join(f'{w} double' for w in weights)}, intercept double")
    prediction = sum((F.col(w) * F.col(f) for w, f in zip(weights, FLIGHTS.features)), F.col("intercept"))
    error = prediction - F.col(FLIGHTS.label)
    return (rows.join(F.broadcast(models), ["year", "month"])
            .groupBy("year", "month", "train_rows").agg(
                F.count("*").alias("test_rows"), F.sqrt(F.avg(error * error)).alias("rmse"),
                F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("mean_error")))


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How the linear model would have predicted each month of both years, had it
    been refitted on all earlier months just before.  Late rows count in the month
    they are about."""
    both = [prepared_table(spark, folder, table, keep_categorical=True)
            for table in ("flights", HOLDOUT_TABLE)]
    rows = both[0].unionByName(both[1]).select(
        F.col("Year").alias("year"), lenient_int("Month").alias("month"), *FLIGHTS.model_columns)
    return backtest(rows.where(not_null("year", *FLIGHTS.model_columns) & F.col("month").between(1, 12)))


def predictor_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares with all nine predictors, the chosen four, and all but one, fitted
    on the training year and scored on it and on the next.

    A predictor that is constant over the training rows has no effect.
    """
    train, test = (complete_rows(prepared_table(spark, folder, table)) for table in ("flights", HOLDOUT_TABLE))
    fitted_on, scored_on = (collect_moments(rows, FLIGHTS.prepared) for rows in (train, test))
    sets = {"all": FLIGHTS.predictors, "chosen": FLIGHTS.features} | {
        f"without_{p}": tuple(q for q in FLIGHTS.predictors if q != p) for p in FLIGHTS.predictors}
    varying = {p for p in FLIGHTS.predictors if fitted_on.cov[fitted_on.index(p), fitted_on.index(p)] > 0}
    models = {name: ols(fitted_on, [p for p in chosen if p in varying], FLIGHTS.label).model
              for name, chosen in sets.items()}
    errors = test.agg(*[F.avg(F.abs(m.prediction() - F.col(FLIGHTS.label))).alias(name)
                        for name, m in models.items()]).first()
    at = scored_on.index(FLIGHTS.label)
    rows = []
    for name, model in models.items():
        mse = model.mse(scored_on, FLIGHTS.label) if scored_on.n else None
        spread = float(scored_on.cov[at, at])
        rows.append((name, fitted_on.n, scored_on.n, math.sqrt(model.mse(fitted_on, FLIGHTS.label)),
                     None if mse is None else math.sqrt(mse), errors[name],
                     None if mse is None or not spread else 1 - mse / spread))
    return spark.createDataFrame(rows, "model string, train_rows long, test_rows long, train_rmse double, "
                                       "rmse double, mae double, r2 double")


def variance_explained(rows: DataFrame, columns: tuple[str, ...], y: str) -> DataFrame:
    """One-way analysis of variance of the integer ``y`` for each of ``columns``.

    Values are compared as exact strings, and a null leaves its row out for that
    column only.  One row per column: rows, categories, eta_squared (the share of
    the variance that lies between categories; null where ``y`` is constant), f_stat
    and p_value (null without two categories or without variance inside them).

    One pass reduces the rows to one record per column and value, combined before
    the shuffle; the sums over these are taken in Spark too.
    """
    stacked = rows.select(y, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))
    groups = (stacked.where(F.col("value").isNotNull() & F.col(y).isNotNull())
              .groupBy("column", "value").agg(
                  F.count("*").alias("n"), F.avg(y).alias("mean"), F.var_pop(F.col(y).cast("double")).alias("var"),
                  F.sum(F.col(y).cast("decimal(20,0)")).alias("total"), F.min(y).alias("low"), F.max(y).alias("high")))
    whole = groups.groupBy("column").agg(
        F.sum("n").alias("rows"), F.count("*").alias("categories"), F.sum(F.col("n") * F.col("var")).alias("within"),
        (F.sum("total").cast("double") / F.sum("n")).alias("centre"),
        (F.min("low") == F.max("high")).alias("constant"))
    between = (groups.join(F.broadcast(whole.select("column", "centre")), "column").groupBy("column")
               .agg(F.sum(F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2)).alias("between")))
    found = {r["column"]: r for r in whole.join(between, "column").collect()}
    out = []
    for column in columns:
        r = found.get(column)
        if r is None:
            out.append((column, 0, 0, None, None, None))
            continue
        n, k = r["rows"], r["categories"]
        eta = f = p = None
        if not r["constant"]:
            eta = r["between"] / (r["between"] + r["within"])
            if k > 1 and n > k and r["within"] > 0:
                f = (r["between"] / (k - 1)) / (r["within"] / (n - k))
                p = f_upper_tail(f, k - 1, n - k)
        out.append((column, n, k, eta, f, p))
    return rows.sparkSession.createDataFrame(
        out, "column string, rows long, categories long, eta_squared double, f_stat double, p_value double")


def categorical_delay_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each categorical or identifier column separates arrival delays, to
    decide which to encode and which to drop."""
    raw = raw_table(spark, folder)
    rows = raw.where(kept_rows(raw, FLIGHTS)).select(
        *CATEGORY_COLUMNS, lenient_int(FLIGHTS.target).alias("delay"))
    return variance_explained(rows, CATEGORY_COLUMNS, "delay")

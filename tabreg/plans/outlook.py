"""What a model of the training year is worth in the next: ranges that should hold
the delay, where the errors lie, and chances of arriving late.

Holdout rows are only scored; they never change a model.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.casts import lenient_int
from tabreg.operators.cleaning import kept_rows
from tabreg.operators.linear import LinearModel, collect_moments, ols
from tabreg.operators.logistic import chance, fit_logistic
from tabreg.operators.quantiles import value_at
from tabreg.plans.common import HOLDOUT_TABLE, model_rows, not_null, prepared_table, raw_table
from tabreg.spec import FLIGHTS
from tabreg.workspace import job_folder

#: Columns by which errors are split up; the delay model uses none of them.
SEGMENTS = ("Month", "DayOfWeek", "Origin", "Dest", "UniqueCarrier")

#: A flight is late from this many minutes on.
LATE_MINUTES = 15
LATE_REG_PARAM = 0.01


def least_squares(rows: DataFrame) -> LinearModel:
    """The unpenalised linear model of the delay on model rows."""
    return ols(collect_moments(rows, FLIGHTS.model_columns), FLIGHTS.features, FLIGHTS.label).model


def residual_bounds(rows: DataFrame, model: LinearModel, path: str) -> tuple[float, float]:
    """Between which errors (label - prediction) nine of ten ``rows`` lie, a
    twentieth being left out on either side.  The errors are written to ``path``,
    since finding their order takes several passes."""
    rows.select((F.col(FLIGHTS.label) - model.prediction()).alias("error")).write.mode("overwrite").parquet(path)
    errors = rows.sparkSession.read.parquet(path)
    n = errors.count()
    return value_at(errors, "error", -(-n // 20)), value_at(errors, "error", -(-19 * n // 20))


def delay_prediction_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight of the next year with a range that should hold its delay nine times
    in ten, and whether it did (null where the delay is unknown).

    The range is as wide as that of the linear model's errors in the training year.
    Writes the ``ranges``, and to ``coverage`` the share of known delays inside theirs.
    """
    holdout = prepared_table(spark, folder, HOLDOUT_TABLE)
    train = model_rows(prepared_table(spark, folder))
    model = least_squares(train)
    out = job_folder(spark, "delay_prediction_ranges", folder)
    below, above = residual_bounds(train, model, f"{out}/errors")
    (model.predict(holdout.where(not_null(*FLIGHTS.features)).select(*FLIGHTS.model_columns))
     .withColumn("low", F.col("prediction") + F.lit(below))
     .withColumn("high", F.col("prediction") + F.lit(above))
     .withColumn("inside", F.col(FLIGHTS.label).between(F.col("low"), F.col("high")))
     .write.mode("overwrite").parquet(f"{out}/ranges"))
    ranges = spark.read.parquet(f"{out}/ranges")
    (ranges.agg(F.count("inside").alias("rows"), F.avg(F.col("inside").cast("int")).alias("share_inside"))
     .write.mode("overwrite").parquet(f"{out}/coverage"))
    return ranges


def segment_errors(rows: DataFrame, segments: tuple[str, ...], error: str) -> DataFrame:
    """Size and errors of every value of each of ``segments``.

    Values are compared as exact strings; null is a value too.  ``error_share`` is the
    value's part of the sum of squared errors.  Rows are reduced to one record per
    column and value before the shuffle, so a frequent value costs no more than others.
    """
    e = F.col(error)
    stacked = rows.select(error, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in segments])))
    sums = stacked.groupBy("column", "value").agg(
        F.count("*").alias("rows"), F.avg(e).alias("mean_error"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(e * e).alias("squares"))
    whole = F.sum("squares").over(Window.partitionBy("column"))
    return sums.withColumn("error_share", F.try_divide(F.col("squares"), whole)).drop("squares")


def errors_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """For which months, weekdays, airports and carriers the linear model errs in the
    next year, to see where a column that it lacks is missed."""
    raw = raw_table(spark, folder, HOLDOUT_TABLE)
    model = least_squares(model_rows(prepared_table(spark, folder)))
    known = raw.where(kept_rows(raw, FLIGHTS)).select(
        *SEGMENTS, *[lenient_int(c).alias(c) for c in FLIGHTS.features],
        lenient_int(FLIGHTS.target).alias(FLIGHTS.label)).where(not_null(*FLIGHTS.model_columns))
    return segment_errors(known.select(*SEGMENTS, (model.prediction() - F.col(FLIGHTS.label)).alias("error")),
                          SEGMENTS, "error")


def late_arrival_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a model's chances of arriving 15 or more minutes late hold in the next year.

    One row: rows of both years, the share of late flights and the mean chance, the
    Brier score, and how often a late flight has a higher chance than a punctual one
    (``auc``; null without such pairs).  Writes the fitted ``model``, which
    :meth:`tabreg.operators.linear.LinearModel.load` reads, and the ``chances`` of all
    holdout rows whose features are known.
    """
    late = (F.col(FLIGHTS.label) >= LATE_MINUTES).cast("double")
    holdout = prepared_table(spark, folder, HOLDOUT_TABLE)
    train = model_rows(prepared_table(spark, folder)).withColumn("late", late)
    model = fit_logistic(train, FLIGHTS.features, "late", LATE_REG_PARAM)
    out = job_folder(spark, "late_arrival_chance", folder)
    model.save(spark, f"{out}/model", mode="overwrite")
    (holdout.where(not_null(*FLIGHTS.features)).select(*FLIGHTS.model_columns)
     .withColumn("chance", chance(model)).write.mode("overwrite").parquet(f"{out}/chances"))
    known = spark.read.parquet(f"{out}/chances").where(not_null(FLIGHTS.label)).select("chance", late.alias("late"))
    found = known.agg(F.count("*").alias("test_rows"), F.avg("late").alias("late_share"),
                      F.avg("chance").alias("mean_chance"),
                      F.avg(F.pow(F.col("chance") - F.col("late"), 2)).alias("brier"))
    share = found.first()["late_share"]
    auc = None
    if share is not None and 0 < share < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="chance", labelCol="late", numBins=0).evaluate(known)
    return found.select(F.lit(train.count()).cast("long").alias("train_rows"), "*",
                        F.lit(auc).cast("double").alias("auc"))

"""A validation report of the raw input years, for a caller that wants to see
every problem at once instead of stopping at the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.validation import missing_columns
from tabreg.plans.common import HOLDOUT_TABLE, TRAIN_TABLE
from tabreg.sources.tables import read_table
from tabreg.spec import FLIGHTS


def table_report(df: DataFrame, name: str, required) -> DataFrame:
    """One row: table, rows, missing required columns (in the order required) and
    status ``empty`` (wins), ``missing_columns`` or ``ok``.

    The column check reads only the schema; the row count is one aggregate.
    """
    missing = missing_columns(df, required)
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    status = (F.when(F.col("rows") == 0, F.lit("empty"))
              .when(F.lit(bool(missing)), F.lit("missing_columns"))
              .otherwise(F.lit("ok")))
    return counted.select(
        F.lit(name).alias("table"), F.col("rows").cast("bigint").alias("rows"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing"),
        status.alias("status"))


def validate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing required columns and status of the training and holdout years."""
    parts = [table_report(read_table(spark, folder, t), t, FLIGHTS.required)
             for t in (TRAIN_TABLE, HOLDOUT_TABLE)]
    return parts[0].unionByName(parts[1])


# What validate_raw_tables returns, in SQL over the raw tables (both carry all
# the required columns).
VALIDATE_RAW_TABLES_SQL = """
SELECT 'flights' AS "table", CAST(COUNT(*) AS BIGINT) AS "rows", CAST([] AS VARCHAR[]) AS missing,
       CASE WHEN COUNT(*) = 0 THEN 'empty' ELSE 'ok' END AS status FROM flights
UNION ALL
SELECT 'flights_holdout', CAST(COUNT(*) AS BIGINT), CAST([] AS VARCHAR[]),
       CASE WHEN COUNT(*) = 0 THEN 'empty' ELSE 'ok' END FROM flights_holdout
"""

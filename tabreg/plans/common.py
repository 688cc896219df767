"""Inputs shared by the flight jobs: validated raw tables and their prepared forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.cleaning import prepare
from tabreg.operators.validation import validate_table
from tabreg.sources.tables import read_table
from tabreg.spec import FLIGHTS, TableSpec

TRAIN_TABLE = "flights"
HOLDOUT_TABLE = "flights_holdout"


def raw_table(spark: SparkSession, folder: str, table: str = TRAIN_TABLE,
              spec: TableSpec = FLIGHTS) -> DataFrame:
    """Read a raw table and reject it when empty or lacking required columns."""
    return validate_table(read_table(spark, folder, table), spec, table)


def prepared_table(spark: SparkSession, folder: str, table: str = TRAIN_TABLE,
                   spec: TableSpec = FLIGHTS, keep_categorical: bool = False) -> DataFrame:
    """The validated raw table, prepared."""
    return prepare(raw_table(spark, folder, table, spec), spec, keep_categorical)


def not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def model_rows(prepared: DataFrame, spec: TableSpec = FLIGHTS) -> DataFrame:
    """Prepared rows with every feature and the label present, model columns only."""
    return prepared.where(not_null(*spec.model_columns)).select(*spec.model_columns)


def complete_rows(prepared: DataFrame, spec: TableSpec = FLIGHTS) -> DataFrame:
    """Prepared rows with none of the prepared columns null."""
    return prepared.where(not_null(*spec.prepared)).select(*spec.prepared)


def training_frame(rows: DataFrame, spec: TableSpec = FLIGHTS,
                   partitions: int | None = None) -> DataFrame:
    """Model rows laid out the same way whatever the input's file layout.

    Seeded MLlib steps draw per partition (a forest's bootstrap samples, the
    row sample that places a tree's candidate thresholds), so the same rows
    must land in the same partitions in the same order.  Rows are
    hash-partitioned on their content and copy number and sorted within each
    partition; the copy number spreads a row repeated very many times over
    all partitions instead of one.  Rows from
    :func:`tabreg.operators.sampling.kfold_assign` with ``keep_copy`` already
    carry it; otherwise it is derived here.  The partition count is fixed by
    the data, not by adaptive execution: ``partitions`` when given, else one
    per :data:`ROWS_PER_PARTITION` rows (a small table is one partition, so the
    many small jobs of a tree fit are one task each).  The features are packed into a vector for
    MLlib; the other columns stay.
    """
    from tabreg.operators.features import assemble_vector
    from tabreg.operators.sampling import COPY_COLUMN, row_occurrences
    if COPY_COLUMN not in rows.columns:
        rows = row_occurrences(rows)
    cols = rows.columns
    n = partitions or layout_partitions(rows)
    laid_out = rows.repartition(n, *cols).sortWithinPartitions(*cols)
    return assemble_vector(laid_out, spec.features, spec.label).drop(COPY_COLUMN)


# Rows of model input per partition when laying it out for MLlib: a few
# narrow numeric columns, so about 50 MB of cached vectors.
ROWS_PER_PARTITION = 1_000_000


def layout_partitions(rows: DataFrame) -> int:
    """Partitions for ``rows``: one per :data:`ROWS_PER_PARTITION`, whatever the
    session's settings, so the same rows and seed give the same model.  Costs one
    count."""
    return max(1, -(-rows.count() // ROWS_PER_PARTITION))

"""Intermediate tables written to the shared folder, which cut lineage.

A table written there survives the loss of any executor and is computed once,
whatever reads it later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabreg.workspace import job_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder, and read back."""
    path = f"{job_folder(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Sends rows to Python in batches of 8 MB instead of Spark's default 64 MB,
    of which an executor holds several per core.  A session that has set
    ``spark.sql.execution.arrow.maxBytesPerBatch`` itself keeps its value."""
    if spark.conf.get(BATCH_SETTING) in ("67108864b", "64MB", "67108864"):
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))

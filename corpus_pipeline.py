"""From raw documents to packed training sequences.

Each stage takes the Spark session, the documents its predecessor kept and the
folder of input tables.  All but the last return documents with the columns
they came with; the last returns the place of every piece in a sequence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabreg.llm import packing, repeated_passages, severity, similar_texts, weak_quality
from tabreg.llm.tokens import tokenizer_file
from tabreg.sources.tables import read_table
from tabreg.workspace import job_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that read like junk."""
    return weak_quality.keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents, as learned from the ``labels`` table."""
    return severity.keep_civil(docs, read_table(spark, folder, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each class of documents that share 80% of their 5-word shingles."""
    return similar_texts.drop_near_copies(docs)


def repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of 200 bytes and more that occur elsewhere in the corpus."""
    return repeated_passages.remove_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [("quality classifier", quality), ("toxicity", toxicity),
          ("n-gram Jaccard join", near_copies), ("suffix-array dedup", repeats),
          ("best-fit packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` in ``folder``; each stage's result is
    written to the shared folder before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    base = f"{job_folder(spark, 'corpus-pipeline', folder)}/{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs

"""Connected components of a link table, by star contraction.

Every round links each node to the smallest node it knows, first for its larger
neighbours and then for its smaller ones, until each component is one star
around its smallest member.  The rounds grow with the logarithm of the longest
path.  Minima are combined before the shuffle, so a node with very many links
costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (two long columns) that is
    not the smallest of its component; nodes missing here are their own.

    Null ends and links of a node to itself are ignored.
    """
    a, b = links.columns
    edges = staged(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
                   "links")
    while not _stars(edges):
        edges = staged(_inward(_outward(edges)), "links")
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))


def _outward(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy(F.col("hi").alias("node")).agg(
        F.least(F.min("lo"), F.min("hi")).alias("least"))
    return (edges.join(least, edges["lo"] == least["node"])
            .select("hi", F.col("least").alias("lo")).distinct())


def _inward(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    moved = edges.join(least, edges["hi"] == least["node"])
    return (moved.select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _stars(edges: DataFrame) -> bool:
    """Whether every larger end has one link and is no link's smaller end."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    counts = ends.select("col.*").groupBy("node").agg(F.sum("up").alias("up"),
                                                      F.max("down").alias("down"))
    return counts.where((F.col("up") > 1) | (F.col("up") > 0) & (F.col("down") > 0)).isEmpty()

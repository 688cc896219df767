"""What each of several document filters takes away, in every order of applying them.

A filter set is usually applied in one order, and then the first filters seem to
do all the work.  Here each document is judged by every filter once.  Documents
that fail the same filters and have the same labels form one cell, and every
cell is followed through all orders at once; the rest is adding up.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.sources.tables import read_table

#: The filters by letter, as applied by :func:`failures`; E is the search for copies.
FILTERS = "ABCDE"
SPACES = "[\\x20\\x09-\\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(text: Column) -> list[Column]:
    """Whether ``text`` is too short, repeats few words, shouts, or holds symbols."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, CAPITALS, ""))
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 2 * F.char_length(text),
            text.rlike("[#$%&*|]")]


def later_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, first, second, ..) with a column ``copy``: whether a row
    with a smaller doc_id has the same hashes ``first`` and ``second``.

    Only each text's smallest number is looked up, so that a text with very many
    copies is counted before it is shuffled and joined by numbers of its own.
    """
    order = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id")
    leads = (docs.groupBy(F.col("first").alias("one"), F.col("second").alias("two"))
             .agg(F.min(order).alias("lead")))
    same = ((F.col("first") == F.col("one")) & (F.col("second") == F.col("two"))
            & F.col("doc_id").eqNullSafe(F.col("lead.doc_id")))
    return docs.join(leads, same, "left").select(*docs.columns, F.col("lead").isNull().alias("copy"))


def followed(mask: Column, documents: Column, good: Column, toxic: Column,
             orders: list[tuple[int, ...]]) -> Column:
    """One struct of counts for every step of every order: what becomes there of
    ``documents`` alike documents that fail the filters whose bits ``mask`` has."""
    steps = F.array(*[F.array(*[F.lit(1 << f) for f in order]) for order in orders])

    def step(state: Column, bit: Column) -> Column:
        fails, alive = mask.bitwiseAND(bit) != 0, state["alive"]
        here = F.struct(
            F.when(alive & ~fails, documents).otherwise(0).alias("kept"),
            F.when(alive & fails, documents).otherwise(0).alias("removed"),
            F.when(~alive & fails, documents).otherwise(0).alias("redundant"),
            F.when(mask == bit, documents).otherwise(0).alias("unique_fails"),
            F.when(alive & fails, good).otherwise(0).alias("good_lost"),
            F.when(alive & fails, toxic).otherwise(0).alias("toxic_lost"))
        return F.struct((alive & ~fails).alias("alive"),
                        F.concat(state["steps"], F.array(here)).alias("steps"))

    nothing = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
    start = F.struct(F.lit(True).alias("alive"), nothing.alias("steps"))
    return F.flatten(F.transform(steps, lambda order: F.aggregate(
        order, start, step, lambda state: state["steps"])))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part, order of filters and step.

    ``docs`` needs doc_id, text and source; a null text is empty, a null source
    is the part ''.  Rows without doc_id come after all others when copies are
    sought, and rows that share a doc_id are not copies of each other.  Of
    ``labels`` (doc_id, quality, toxic) the larger value counts where a document
    has several.  Other columns are ignored.  Without documents there is no row.

    Columns: part, filter_order, step (from 1), :data:`COUNTS`, and shapley, the
    documents that the step's filter removes, summed over all orders.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures(text))), F.lit(0))
    judged = later_copies(docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(text).alias("first"),
        F.hash(text).alias("second"), mask.alias("mask")))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).cast("long").alias("good"),
                                         (F.max("toxic") == 1).cast("long").alias("toxic"))
    cells = (judged.join(marks, "doc_id", "left")
             .groupBy("part", (F.col("mask") + F.when(F.col("copy"), 1 << 4).otherwise(0)).alias("mask"))
             .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    orders = list(itertools.permutations(range(len(FILTERS))))
    names = F.array(*[F.lit("".join(FILTERS[f] for f in order)) for order in orders])
    folded = cells.select("part", F.posexplode(followed(
        F.col("mask"), F.col("documents"), F.col("good"), F.col("toxic"), orders)).alias("place", "counts"))
    totals = folded.groupBy("part", "place").agg(*[F.sum(f"counts.{c}").alias(c) for c in COUNTS])
    size = len(FILTERS)
    steps = totals.select(
        "part", names[F.floor(F.col("place") / size).cast("int")].alias("filter_order"),
        (F.col("place") % size + 1).cast("int").alias("step"), *COUNTS)
    applied = F.substring("filter_order", F.col("step"), F.lit(1))
    whole = steps.groupBy("part", applied.alias("applied")).agg(F.sum("removed").alias("shapley"))
    return (steps.withColumn("applied", applied).join(whole, ["part", "applied"])
            .select("part", "filter_order", "step", *COUNTS, "shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters of ``documents`` overlap, per source and order of filters."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


#: The same counts, following every document through every order on its own.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents),
marks AS (SELECT doc_id, max(quality) = 1 AS good, max(toxic) = 1 AS toxic FROM labels GROUP BY doc_id),
judged AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
           MAP {'A': len(words) < 200,
                'B': 100 * len(list_distinct(words)) < 50 * len(words),
                'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
                'D': regexp_matches(text, '[#$%&*|]'),
                'E': coalesce(texts.doc_id > min(texts.doc_id) OVER (PARTITION BY text),
                              min(texts.doc_id) OVER (PARTITION BY text) IS NOT NULL)} AS fails
    FROM texts LEFT JOIN marks ON texts.doc_id = marks.doc_id),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
steps AS (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
placed AS (
    SELECT part, filter_order, step, good, toxic, filter_order[step] AS f, fails[filter_order[step]] AS here,
           len(list_filter(string_split(filter_order[1:step - 1], ''), lambda x: x <> '' AND fails[x])) > 0 AS gone,
           len(list_filter(map_values(fails), lambda x: x)) = 1 AS once
    FROM judged, steps),
counted AS (
    SELECT part, filter_order, step, f,
           count(*) FILTER (NOT gone AND NOT here) AS kept, count(*) FILTER (NOT gone AND here) AS removed,
           count(*) FILTER (gone AND here) AS redundant, count(*) FILTER (here AND once) AS unique_fails,
           count(*) FILTER (NOT gone AND here AND good) AS good_lost,
           count(*) FILTER (NOT gone AND here AND toxic) AS toxic_lost
    FROM placed GROUP BY ALL)
SELECT part, filter_order, CAST(step AS INT) AS step, kept, removed, redundant, unique_fails, good_lost,
       toxic_lost, CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM counted
"""

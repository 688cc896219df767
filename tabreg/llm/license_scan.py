"""Finding license names and notices in documents by diagonal voting.

Every pair of neighbouring words in a text is joined to the places where the
templates have the same pair.  A passage that follows a template has its pairs
on one diagonal: text place minus template place stays the same.  Votes are
counted per diagonal; diagonals a few words apart are merged, since a word put
in or left out shifts the rest of the passage.

Names (a few words) count where all their words stand in a row.  Notices (a
sentence or more) count where enough of their pairs lie close together.  The
whole scan is DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.sources.tables import read_table

#: License names and the labels they give.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of common license notices and the labels they give.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit-notice",
    "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software": "mit-notice",
    "you may not use this file except in compliance with the license you may obtain a copy of "
    "the license at": "apache-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd-notice",
    "this work is licensed under a creative commons attribution": "cc-notice",
}

#: Characters between words: ASCII other than digits and letters.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Diagonals at most so many words apart belong to one passage.
SLACK = 3
#: Share of a notice's word pairs that must be found.
LEAST_SHARE = 0.6

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def template_pairs(spark: SparkSession, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """The word pairs of all templates, one row per distinct pair: its hash, the
    two words and the places where templates have it."""
    rows = []
    for exact, templates in ((True, names), (False, notices)):
        for phrase, label in templates.items():
            words = re.findall(WORDS, phrase.lower())
            if len(words) < 2:
                raise ValueError(f"a template needs two words or more: {phrase!r}")
            rows += [(a, b, phrase, at, len(words) - 1, label, exact)
                     for at, (a, b) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(rows, "one string, two string, phrase string, place int, "
                                        "pairs int, label string, exact boolean")
    return table.groupBy("one", "two", F.xxhash64("one", "two").alias("pair")).agg(
        F.collect_list(F.struct("phrase", "place", "pairs", "label", "exact")).alias("places"))


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """License passages per document.

    ``docs`` holds (doc_id, text), read from storage.  One row per row: doc_id,
    n_words, n_base (places of names), first_word and last_word (their smallest
    and largest start, else null), base_labels, labels (of notices too; both
    distinct, sorted and joined by commas) and score (the largest share of a
    template found: 1 for a name, 0 for nothing).  A null text is empty.
    """
    templates = F.broadcast(template_pairs(docs.sparkSession, names, notices))
    lowered = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.regexp_extract_all(lowered, F.lit(WORDS), F.lit(0)).alias("words"))
    # The last word's row stays whatever it matches, and tells the word count.
    pairs = words.select("doc_id", "row", "words", F.posexplode_outer("words").alias("at", "first")).select(
        "doc_id", "row", "at", "first", F.get("words", F.col("at") + 1).alias("second"),
        (F.coalesce("at", F.lit(-1)) >= F.size("words") - 1).alias("last"))
    found = (pairs.join(templates, (F.xxhash64("first", "second") == F.col("pair"))
                        & (F.col("first") == F.col("one")) & (F.col("second") == F.col("two")), "left")
             .where("last OR pair IS NOT NULL")
             .select("doc_id", "row", "at", "last", "places").repartition("row"))
    votes = found.select("doc_id", "row", "at", "last", F.explode_outer("places").alias("place"))
    # One row per diagonal of a template; the rows without a template keep the count.
    template = ["place.phrase", "place.pairs", "place.label", "place.exact"]
    diagonals = votes.groupBy("doc_id", "row", *template,
                              (F.col("at") - F.col("place.place")).alias("diagonal")).agg(
        F.count("place").alias("votes"), F.min("at").alias("start"), F.max("at").alias("end"),
        F.max(F.when(F.col("last"), F.col("at") + 1)).alias("words"))
    along = Window.partitionBy("row", "phrase").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > SLACK
    # Names must stand word by word, so their diagonals are not merged.
    merged = (diagonals.withColumn("new", (F.coalesce("exact", F.lit(True)) | F.coalesce(apart, F.lit(True))))
              .withColumn("passage", F.sum(F.col("new").cast("int")).over(along))
              .groupBy("doc_id", "row", "phrase", "pairs", "label", "exact", "passage").agg(
                  F.sum("votes").alias("votes"), F.min("diagonal").alias("diagonal"),
                  (F.max("end") - F.min("start") + 1).alias("span"), F.max("words").alias("words")))
    # A passage is verified by how much of its template it holds, and how densely.
    share = F.least(F.lit(1.0), F.col("votes") / F.greatest("pairs", "span"))
    name = F.col("exact") & (F.col("votes") == F.col("pairs"))
    notice = ~F.col("exact") & (share >= LEAST_SHARE)
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return merged.groupBy("row", "doc_id").agg(
        F.coalesce(F.max("words"), F.lit(0)).cast("long").alias("n_words"),
        F.count_if(name).alias("n_base"),
        F.min(F.when(name, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(name, F.col("diagonal"))).cast("long").alias("last_word"),
        labels(name).alias("base_labels"), labels(name | notice).alias("labels"),
        F.coalesce(F.max(F.when(name | notice, share)), F.lit(0.0)).alias("score")).drop("row")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in all ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))

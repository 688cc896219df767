"""Exact order statistics of a column of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges that one pass counts; the driver gets one short row for each.
RANGES = 4096


def value_at(rows: DataFrame, column: str, position: int) -> float | None:
    """The value of the finite double ``column`` at ``position`` (from 1) in ascending
    order, repeats counted; nulls are left out, and None stands for no such position.

    Nothing is sorted.  Each pass counts the values of equal ranges and goes on in
    the one that holds the position, until that holds a single value: four or five
    passes at most, each with an aggregate of at most ``RANGES`` rows.
    """
    x = F.col(column)
    low, high, count = rows.agg(F.min(x), F.max(x), F.count(x)).first()
    if not 1 <= position <= count:
        return None
    while low < high:
        share = (x - F.lit(low)) / F.lit(high - low)
        counts = (rows.where(x.between(low, high)).groupBy(F.floor(share * (RANGES - 1)).alias("range"))
                  .agg(F.count("*").alias("n"), F.min(x).alias("low"), F.max(x).alias("high"))
                  .orderBy("range").collect())
        for r in counts:
            if position <= r["n"]:
                low, high = r["low"], r["high"]
                break
            position -= r["n"]
    return low

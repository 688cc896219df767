"""Feature vectors, category indexes, one-hot slots and univariate selection.

Category indexes are built with one aggregate over all categorical columns at
once (the columns are stacked into (column, value) pairs, counted with
map-side combining, then ranked per column).  Encoding another table joins its
values to that index table; the index has one row per distinct category, and
adaptive execution broadcasts it only when its measured size allows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.operators.linear import f_upper_tail
from tabreg.operators.profiling import pearson


def assemble_vector(df: DataFrame, features: Sequence[str], label: str = "label",
                    output: str = "features") -> DataFrame:
    """Pack ``features`` (in order) into one ML vector, keeping the other columns.

    The label is never packed, even when listed.  Rows with a null or NaN in a
    packed column are skipped; a null label keeps its row.
    """
    inputs = [c for c in features if c != label]
    assembler = VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="skip")
    return assembler.transform(df)


def vector_to_columns(df: DataFrame, vector: str, names: Sequence[str]) -> DataFrame:
    """Unpack the first ``len(names)`` positions of a vector into named doubles."""
    arr = vector_to_array(F.col(vector))
    return df.withColumns({n: arr[i] for i, n in enumerate(names)})


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column, value), values compared as exact strings; one pass."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("cv")).select("cv.column", "cv.value")
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def string_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency index per column: 0 for the most frequent value, ties by value.

    One row per (column, value): rows, index.  Values are ordered by falling
    count, then ascending code points; indexes run 0..k-1 within a column.
    """
    counts = category_counts(df, cols)
    order = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


#: Bytes of category values and their indexes up to which an index table is sent
#: to every task; larger ones are joined with a shuffle, where adaptive execution
#: splits the partitions of very frequent categories.
BROADCAST_INDEX_BYTES = 64 << 20


def index_sizes(index: DataFrame) -> tuple[dict[str, int], int]:
    """Categories per column, and the bytes that all rows of ``index`` take."""
    rows = index.groupBy("column").agg(
        F.count("*").alias("size"), F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + 48).alias("bytes")).collect()
    return {r["column"]: r["size"] for r in rows}, sum(r["bytes"] for r in rows)


def one_hot_slots(df: DataFrame, index: DataFrame, cols: Sequence[str],
                  suffix: str = "_slot", index_bytes: int | None = None) -> DataFrame:
    """Add ``<col>_slot``: the category's index, or null for the last index.

    A column with k categories has k - 1 slots; the last index sets none, as in
    dummy coding.  Values missing from the index get null.  The index is
    broadcast when it takes at most :data:`BROADCAST_INDEX_BYTES`
    (``index_bytes``, measured here when not given).
    """
    size = index_sizes(index)[1] if index_bytes is None else index_bytes
    sizes = index.groupBy("column").agg(F.max("index").alias("last"))
    slots = (index.join(sizes, "column")
                  .select("column", "value",
                          F.when(F.col("index") < F.col("last"), F.col("index")).alias("slot")))
    out = df
    for c in cols:
        lookup = slots.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(f"__v_{c}"), F.col("slot").alias(c + suffix))
        if size <= BROADCAST_INDEX_BYTES:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, out[c].cast("string") == lookup[f"__v_{c}"], "left").drop(f"__v_{c}")
    return out


def slot_terms(index: DataFrame, cols: Sequence[str], sizes: dict[str, int], first: int) -> DataFrame:
    """(position, term) of the one-hot slots, ``<column>=<value>``, in a vector whose
    slots begin at ``first`` and follow the order of ``cols``."""
    begin, at = {}, first
    for c in cols:
        begin[c], at = at, at + max(sizes.get(c, 0) - 1, 0)
    place = F.create_map(*[F.lit(x) for c in cols for x in (c, begin[c])])
    last = F.create_map(*[F.lit(x) for c in cols for x in (c, sizes.get(c, 0) - 1)])
    return index.where(F.col("index") < last[F.col("column")]).select(
        (place[F.col("column")] + F.col("index")).alias("position"),
        F.concat("column", F.lit("="), "value").alias("term"))


def univariate_f_ranking(spark: SparkSession, df: DataFrame, predictors: Sequence[str],
                         label: str = "label", top: int = 4) -> DataFrame:
    """Rank predictors by the F statistic of a one-feature regression on the label.

    One aggregate computes every Pearson r and the row count; then
    ``F = r^2 (n-2) / (1 - r^2)`` and its upper-tail p-value with 1 and n-2
    degrees of freedom.  A constant predictor has null r, F and p.  Rank is by
    F descending, ties by position, nulls last; the first ``top`` are selected.
    Rows with a null in any listed column are left out (listwise).
    """
    ok = F.lit(True)
    for c in [*predictors, label]:
        ok = ok & F.col(c).isNotNull()
    complete = df.where(ok)
    y = F.col(label).cast("double")
    row = complete.agg(F.count(F.lit(1)).alias("n"),
                       *[pearson(F.col(c).cast("double"), y).alias(f"r{i}")
                         for i, c in enumerate(predictors)]).first()
    n = int(row["n"])
    rows = f_ranking_rows(n, [row[f"r{i}"] for i in range(len(predictors))], predictors, top)
    return spark.createDataFrame(
        rows, "feature string, r double, f_stat double, p_value double, rank int, selected boolean")


def f_ranking_rows(n: int, correlations, predictors: Sequence[str], top: int):
    """(feature, r, f_stat, p_value, rank, selected) for each predictor.

    ``F = r^2 (n-2) / (1 - r^2)``; rank by F descending, ties by position,
    nulls (constant predictors) last.
    """
    stats = []
    for i, (c, r) in enumerate(zip(predictors, correlations)):
        if r is None or n < 3:
            stats.append((c, r, None, None, i))
            continue
        r2 = r * r
        f = math.inf if r2 >= 1.0 else r2 * (n - 2) / (1.0 - r2)
        stats.append((c, float(r), float(f), float(f_upper_tail(f, 1.0, n - 2.0)), i))
    ordered = sorted(stats, key=lambda s: (s[2] is None, -(s[2] or 0.0), s[4]))
    rank = {s[0]: k + 1 for k, s in enumerate(ordered)}
    return [(c, r, f, p, rank[c], rank[c] <= top) for c, r, f, p, _ in stats]

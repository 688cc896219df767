"""Repeatable samples, splits and folds.

Spark's ``sample`` and ``randomSplit`` draw from a per-partition random stream,
so the same seed gives different rows once the input is partitioned or laid
out differently.  Here every row occurrence gets uniforms that depend only on
its content, its copy number among identical rows, and the seed:

1. identical rows are counted with a map-side-combined aggregate, so a row
   repeated a billion times is one partial record per task, not a hot key;
2. groups with more copies than ``chunk`` are cut into chunks that are spread
   over tasks before the copies are generated again, so no single task
   regenerates a third of the table;
3. each copy ``i`` gets ``u = xxhash64(row, i, seed)`` scaled to [0, 1).

The result is the same multiset for the same input and seed whatever the
partitioning or file layout, and copies of one row are drawn independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.workspace import cut_lineage

COPY_CHUNK = 1 << 20
# Name of the optional output column holding a row's copy number.
COPY_COLUMN = "__copy"
_TWO_53 = 9007199254740992


def unit_hash(cols: Sequence[Column | str], seed: int) -> Column:
    """A uniform value in [0, 1) from a 53-bit slice of ``xxhash64(cols, seed)``."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(*exprs, F.lit(int(seed)))
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / F.lit(float(_TWO_53))


def row_occurrences(df: DataFrame, cols: Sequence[str] | None = None,
                    chunk: int = COPY_CHUNK) -> DataFrame:
    """Every row of ``df`` again, with ``__copy``: its number among identical rows.

    Only the columns ``cols`` (default: all) are kept; they define identity.
    """
    cols = list(cols or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__k"))
    small = counted.where(F.col("__k") <= chunk).withColumn("__lo", F.lit(0).cast("bigint"))
    big = (counted.where(F.col("__k") > chunk)
                  .withColumn("__part", F.explode(F.sequence(
                      F.lit(0).cast("bigint"), F.floor((F.col("__k") - 1) / chunk))))
                  .repartition("__part", *cols)
                  .withColumn("__lo", F.col("__part") * chunk)
                  .drop("__part"))
    groups = small.unionByName(big)
    hi = F.least(F.col("__k"), F.col("__lo") + chunk) - 1
    return (groups.withColumn(COPY_COLUMN, F.explode(F.sequence(F.col("__lo"), hi)))
                  .drop("__k", "__lo"))


def with_uniforms(df: DataFrame, names_seeds: dict[str, int],
                  cols: Sequence[str] | None = None,
                  chunk: int = COPY_CHUNK, keep_copy: bool = False) -> DataFrame:
    """Each row occurrence with one uniform column per (name, seed).

    With ``keep_copy`` the copy number stays as :data:`COPY_COLUMN`, so a
    later step can tell identical rows apart (for example to spread them over
    tasks).
    """
    cols = list(cols or df.columns)
    occ = row_occurrences(df, cols, chunk)
    key = [*cols, COPY_COLUMN]
    occ = occ.withColumns({name: unit_hash(key, seed) for name, seed in names_seeds.items()})
    return occ if keep_copy else occ.drop(COPY_COLUMN)


#: Rows drawn (three 8-byte numbers each) up to which they are sent to every task.
BROADCAST_DRAWN = 1 << 20


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     chunk: int = COPY_CHUNK) -> DataFrame:
    """Keep each row occurrence with probability ``fraction``, independently.

    Copies are numbered by a 128-bit hash of the row, so the whole table is
    shuffled as hashes and counts only.  What was drawn is written to the
    checkpoint folder and joined back to the rows.
    """
    cols = df.columns
    one, two, times = "__one", "__two", "__times"
    # A hash skips nulls, so the second one also says where they are.
    hashes = {one: F.xxhash64(*cols), two: F.xxhash64(*[F.col(c).isNull() for c in cols], *reversed(cols))}
    drawn = (with_uniforms(df.select(*[h.alias(n) for n, h in hashes.items()]), {"__u": seed}, chunk=chunk)
             .where(F.col("__u") < F.lit(float(fraction)))
             .groupBy(one, two).agg(F.count("*").alias(times)))
    drawn = cut_lineage(drawn)
    if drawn.count() <= BROADCAST_DRAWN:
        drawn = F.broadcast(drawn)
    # One of each set of equal rows, as often as it was drawn.
    return (df.withColumns(hashes).join(drawn, [one, two]).dropDuplicates([one, two])
            .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*cols))


def limit_rows(df: DataFrame, n: int = 1000) -> DataFrame:
    """Any ``n`` rows; Spark stops reading once it has them."""
    return df.limit(n)


def train_test_split(df: DataFrame, train_share: float = 0.8, seed: int = 17,
                     split_col: str = "split", chunk: int = COPY_CHUNK) -> DataFrame:
    """Every row occurrence once, labelled ``train`` (about ``train_share``) or ``test``."""
    cols = df.columns
    u = with_uniforms(df, {"__u": seed}, cols, chunk)
    return u.select(*cols, F.when(F.col("__u") < F.lit(float(train_share)), F.lit("train"))
                    .otherwise(F.lit("test")).alias(split_col))


def kfold_assign(df: DataFrame, folds: int = 3, seed: int = 29,
                 fold_col: str = "fold", chunk: int = COPY_CHUNK,
                 keep_copy: bool = False) -> DataFrame:
    """Every row occurrence once with a fold number in ``0 .. folds-1``.

    ``keep_copy`` also keeps the copy number (:data:`COPY_COLUMN`).
    """
    cols = df.columns
    u = with_uniforms(df, {"__u": seed}, cols, chunk, keep_copy)
    extra = [COPY_COLUMN] if keep_copy else []
    return u.select(*cols, F.least(F.floor(F.col("__u") * folds), F.lit(folds - 1))
                    .cast("int").alias(fold_col), *extra)


def split_and_folds(df: DataFrame, train_share: float = 0.8, folds: int = 3,
                    split_seed: int = 17, fold_seed: int = 29,
                    chunk: int = COPY_CHUNK, keep_copy: bool = False) -> DataFrame:
    """Both a train/test label and a fold number per row occurrence, one pass.

    The two come from independent hashes, so folds inside the training part
    are as balanced as folds over all rows.  ``keep_copy`` also keeps the
    copy number (:data:`COPY_COLUMN`).
    """
    cols = df.columns
    u = with_uniforms(df, {"__u": split_seed, "__v": fold_seed}, cols, chunk, keep_copy)
    extra = [COPY_COLUMN] if keep_copy else []
    return u.select(
        *cols,
        F.when(F.col("__u") < F.lit(float(train_share)), F.lit("train"))
         .otherwise(F.lit("test")).alias("split"),
        F.least(F.floor(F.col("__v") * folds), F.lit(folds - 1)).cast("int").alias("fold"),
        *extra)

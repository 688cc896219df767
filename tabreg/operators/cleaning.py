"""Turning a raw all-string table into the prepared integer table.

The steps run in a fixed order that changes the result: leakage columns go
first, the target is renamed, rows that are not kept by the status flag are
filtered, status and identifier columns are removed, rows with a real null in
any remaining column are dropped, the numeric columns are cast, and the
categorical columns go last.  Because identifiers are removed before the null
drop, a null tail number keeps its row; because categoricals are removed after
it, a null airport loses its row; and because the casts come after it, text
such as ``NA`` survives the null drop and becomes a null integer.

Every step is a narrow projection or filter: Catalyst collapses the chain into
one scan, one filter and one projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.casts import lenient_int, text_kind
from tabreg.spec import TableSpec


def drop_leakage_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Remove the columns that are only known once the outcome is known."""
    return df.drop(*spec.leakage)


def rename_label(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Name the target column ``label``."""
    return df.withColumnRenamed(spec.target, spec.label)


def kept_by_flag(spec: TableSpec) -> Column:
    """True when the status flag reads as the integer 0; null otherwise drops."""
    return lenient_int(spec.keep_flag) == F.lit(0)


def filter_kept(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep rows whose status flag reads as 0 (null, ``NA`` and junk go)."""
    return df.where(kept_by_flag(spec))


def drop_status_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Remove the status and identifier columns."""
    return df.drop(*spec.status)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows holding a real null in any column (``NA`` is not null)."""
    return df.dropna(how="any")


def cast_int_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read each listed text column as a 32-bit integer, in one projection."""
    return df.withColumns({c: lenient_int(c) for c in columns})


def drop_categorical_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Remove the categorical columns."""
    return df.drop(*spec.categorical)


def prepare(df: DataFrame, spec: TableSpec, keep_categorical: bool = False) -> DataFrame:
    """Clean a raw table into the prepared table.

    Output columns are the prepared integer columns in header order (target
    renamed to ``label``), then any extra input columns, then, when
    ``keep_categorical`` is set, the categorical columns as raw strings.
    """
    cast_cols = [c for c in spec.prepared]
    out = (df.transform(drop_leakage_columns, spec)
             .transform(rename_label, spec)
             .transform(filter_kept, spec)
             .transform(drop_status_columns, spec)
             .transform(drop_null_rows)
             .transform(cast_int_columns, cast_cols))
    if not keep_categorical:
        out = out.transform(drop_categorical_columns, spec)
    known = set(cast_cols) | set(spec.categorical)
    extras = [c for c in out.columns if c not in known]
    tail = list(spec.categorical) if keep_categorical else []
    return out.select(*cast_cols, *extras, *tail)


def kept_rows(df: DataFrame, spec: TableSpec) -> Column:
    """Predicate of raw rows that :func:`prepare` keeps (flag and null drop)."""
    not_null = [F.col(c).isNotNull() for c in spec.null_checked]
    cond = kept_by_flag(spec)
    for p in not_null:
        cond = cond & p
    return F.coalesce(cond, F.lit(False))


def quarantine_dropped(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows that preparation drops, each with the reason.

    ``reason`` is ``cancelled`` when the flag does not read as 0 (null
    included), else ``null_value`` when a null-checked column is null.  Rows
    here plus prepared rows equal the input rows.
    """
    any_null = F.lit(False)
    for c in spec.null_checked:
        any_null = any_null | F.col(c).isNull()
    flag_ok = F.coalesce(kept_by_flag(spec), F.lit(False))
    reason = (F.when(~flag_ok, F.lit("cancelled"))
              .when(any_null, F.lit("null_value")))
    return (df.withColumn("reason", reason)
              .where(F.col("reason").isNotNull()))


def stage_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows left at each cleaning stage, from one scan of the raw table.

    Stages: ``raw``, ``not_cancelled``, ``prepared``, ``label_known``,
    ``complete`` (no prepared column null) and ``model_ready`` (features and
    label not null).  Returns one row per stage with its count.  Each text is
    read as an integer once, in a projection ahead of the aggregate.
    """
    ints = {c: lenient_int(spec.target if c == spec.label else c) for c in spec.prepared}
    flags = df.select(
        F.coalesce(kept_by_flag(spec), F.lit(False)).alias("__flag"),
        kept_rows(df, spec).alias("__prepared"),
        *[v.isNotNull().alias(f"__known_{c}") for c, v in ints.items()])

    def all_known(cols):
        cond = F.col("__prepared")
        for c in cols:
            cond = cond & F.col(f"__known_{c}")
        return cond

    stages = [
        ("raw", F.lit(True)),
        ("not_cancelled", F.col("__flag")),
        ("prepared", F.col("__prepared")),
        ("label_known", all_known([spec.label])),
        ("complete", all_known(spec.prepared)),
        ("model_ready", all_known(spec.model_columns)),
    ]
    counts = flags.agg(*[F.count_if(cond).alias(name) for name, cond in stages])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).alias("rows"))
        for name, _ in stages])))


def numeric_text_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How the values of each numeric text column read, in one scan.

    One row per column: ``rows`` and the counts of ``nulls``, ``na``,
    ``clean``, ``loose`` and ``bad`` values (see :func:`text_kind`).  Each
    value is read once and classified once, in projections ahead of the
    aggregate, so the patterns are not matched again for every count.
    """
    kinds = ["null", "na", "clean", "loose", "bad"]
    names = {"null": "nulls"}
    values = df.select(*[F.col(c).alias(f"__x{i}") for i, c in enumerate(columns)],
                       *[lenient_int(c).alias(f"__v{i}") for i, c in enumerate(columns)])
    classified = values.select(*[text_kind(f"__x{i}", F.col(f"__v{i}")).alias(f"__k{i}")
                                 for i in range(len(columns))])
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i in range(len(columns)):
        aggs += [F.count_if(F.col(f"__k{i}") == F.lit(kind)).alias(f"__{i}_{kind}")
                 for kind in kinds]
    wide = classified.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("__rows").alias("rows"),
                 *[F.col(f"__{i}_{kind}").alias(names.get(kind, kind)) for kind in kinds])
        for i, c in enumerate(columns)])))

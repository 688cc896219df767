"""Checks a raw table must pass before any work is done on it.

An empty table is reported ahead of missing columns, and both are raised as
exceptions that carry the cause, so a caller can stop before any model is fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabreg.spec import TableSpec


class TableValidationError(ValueError):
    """A raw table is empty or lacks required columns."""

    def __init__(self, message: str, *, empty: bool = False,
                 missing: Sequence[str] = ()):
        super().__init__(message)
        self.empty = empty
        self.missing = list(missing)


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required names absent from the schema, in the order of ``required``.

    Matching is exact and case-sensitive; extra or reordered columns are fine.
    Only the schema is read, so this costs no Spark job.
    """
    present = set(df.columns)
    return [c for c in required if c not in present]


def check_non_empty(df: DataFrame, name: str = "input") -> None:
    """Raise when ``df`` has no rows; stops at the first row found."""
    if df.isEmpty():
        raise TableValidationError(f"{name} has no rows", empty=True)


def check_required_columns(df: DataFrame, required: Sequence[str],
                           name: str = "input") -> None:
    """Raise when ``df`` lacks any required column, listing them in order."""
    missing = missing_columns(df, required)
    if missing:
        raise TableValidationError(
            f"{name} is missing required columns: {', '.join(missing)}",
            missing=missing)


def validate_table(df: DataFrame, spec: TableSpec, name: str = "input") -> DataFrame:
    """Check emptiness first, then the required columns; return ``df`` unchanged."""
    check_non_empty(df, name)
    check_required_columns(df, spec.required, name)
    return df

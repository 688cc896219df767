"""Building blocks of the SQL statements that state what the flight jobs return.

Each job module keeps, beside its code, a SQL statement of its result over the
raw tables (views named ``flights``, ``flights_holdout``, ``flight_feed`` and
``flight_csv_lines``), written for DuckDB, so the Spark jobs can be checked
against an engine that shares none of their code.  The tolerant integer
reading here matches :func:`tabreg.functions.casts.lenient_int`.
"""

from __future__ import annotations

from tabreg.spec import FLIGHTS


def int_sql(col: str) -> str:
    """SQL for the tolerant integer reading of text column ``col``."""
    return (f"TRY_CAST(regexp_extract({col}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)")


def kept_sql() -> str:
    """SQL predicate of the raw rows that preparation keeps."""
    nn = " AND ".join(f"{c} IS NOT NULL" for c in FLIGHTS.null_checked)
    return f"{int_sql(FLIGHTS.keep_flag)} = 0 AND {nn}"


def prepared_sql(table: str, keep_categorical: bool = False) -> str:
    """SELECT producing the prepared table from raw ``table``."""
    cols = []
    for c in FLIGHTS.prepared:
        src = FLIGHTS.target if c == FLIGHTS.label else c
        cols.append(f"{int_sql(src)} AS {c}")
    if keep_categorical:
        cols += list(FLIGHTS.categorical)
    return f"SELECT {', '.join(cols)} FROM {table} WHERE {kept_sql()}"


def union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)


def pearson_sql(x: str, y: str) -> str:
    """Pearson r from population covariances; null for a constant side."""
    den = f"SQRT(COVAR_POP({x}, {x}) * COVAR_POP({y}, {y}))"
    return (f"CASE WHEN {den} = 0 OR {den} IS NULL THEN NULL "
            f"ELSE GREATEST(LEAST(COVAR_POP({x}, {y}) / {den}, 1.0), -1.0) END")

"""Tolerant reading of numbers written as text.

Raw flight files write integers loosely: `` 15 ``, ``+7``, ``0007``, ``15.0`` and
``12.5`` all occur next to junk such as ``NA``, ``1e2`` or ``?``.  The readers
here turn such text into 32-bit integers with built-in Spark expressions, so they
stay inside whole-stage code generation and behave the same whether or not the
session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits, then optionally a point and more digits,
# with spaces allowed around the number.  Group 1 is the integer part.
# ``\z`` is the very end; ``$`` would also match before a final line break.
LOOSE_INT_PATTERN = r"^ *([+-]?[0-9]+)([.][0-9]*)? *\z"

# A clean integer: an optional minus sign and ASCII digits, nothing else.
CLEAN_INT_PATTERN = r"^-?[0-9]+\z"

# The marker raw files use for a missing value.
MISSING_MARKER = "NA"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Integer part of a loosely written number, or null.

    Surrounding spaces are ignored; the text must be an optional sign, ASCII
    digits and an optional decimal part.  Anything else, and any value outside
    the 32-bit range, gives null.
    """
    text = _col(c).cast("string")
    digits = F.regexp_extract(text, LOOSE_INT_PATTERN, 1)
    # Nearly all values read back as they were written, or are the missing marker;
    # only the others are matched with the pattern, which takes far longer.
    plain = text.try_cast("int")
    # try_cast yields null for the empty string left by a failed match and for
    # values outside the INT range, in ANSI and non-ANSI sessions alike.
    return (F.when(plain.cast("string") == text, plain)
            .when(text == F.lit(MISSING_MARKER), F.lit(None).cast("int"))
            .otherwise(digits.try_cast("int")))


def text_kind(c: str | Column, value: Column | None = None) -> Column:
    """Classify how a raw numeric text reads.

    Returns one of ``null``, ``na`` (exactly the missing marker), ``clean`` (an
    optional minus and ASCII digits that fit an INT), ``loose`` (readable by
    :func:`lenient_int` otherwise) and ``bad`` (everything else).  ``value``
    may pass :func:`lenient_int` of the same text when it is already computed,
    so the pattern is not matched twice.
    """
    x = _col(c)
    value = lenient_int(x) if value is None else value
    return (F.when(x.isNull(), F.lit("null"))
            .when(x == F.lit(MISSING_MARKER), F.lit("na"))
            .when(value.isNull(), F.lit("bad"))
            .when(x.rlike(CLEAN_INT_PATTERN), F.lit("clean"))
            .otherwise(F.lit("loose")))

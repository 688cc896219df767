"""Column expressions shared by the operators (built-in Spark functions only)."""

from tabreg.functions.casts import lenient_int, text_kind

__all__ = ["lenient_int", "text_kind"]

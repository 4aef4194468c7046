"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(" "))


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL, empty or made only of U+0020 spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def strip_whitespace(col: Column | str) -> Column:
    """Strip any leading and trailing white space, including no-break and other Unicode spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")

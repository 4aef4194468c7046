"""Readable labels for coded columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(col: Column | str, mapping: Mapping[object, str], default: str) -> Column:
    """CASE expression mapping each code to its label; other values, NULL included, get ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def at_least(col: Column | str, cut: float) -> Column:
    """1 when ``col >= cut`` (inclusive), otherwise 0, NULL included.

    NaN compares greater than every number in Spark, so a NaN score counts
    as at or above the cut.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c >= F.lit(cut), F.lit(1)).otherwise(F.lit(0))

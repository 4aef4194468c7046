"""Exact arithmetic on aggregated parts.

Means and percentages are reported rounded half away from zero to two
decimals. Computing them as ``round(avg(x), 2)`` on doubles lets
floating-point error move a value across a rounding tie once sums get
long, so the aggregates keep exact parts (integer counts, decimal sums)
and the rounding is done with integer division on those parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type used to sum scores: up to 13 integer digits and 10 decimals per value, the most
# that ``round_ratio`` can take without losing digits.
SCORE_SUM_TYPE = "decimal(23,10)"


def round_ratio(num: str, den: str) -> Column:
    """``num / den`` rounded half away from zero to two decimals, as a double.

    ``num`` is an SQL expression of an exact (integral or decimal) value and
    ``den`` one of a positive integral value. The quotient is formed with
    ``div`` (exact integer division), so no floating-point step precedes
    the rounding. NULL when ``den`` is NULL or not positive.
    """
    return F.expr(
        f"CASE WHEN ({den}) > 0 THEN "
        f"CAST(sign({num}) * ((abs({num}) * 200 + ({den})) div (({den}) * 2)) AS DOUBLE) / 100 "
        f"END"
    )


def round2(col: Column) -> Column:
    """Half-away-from-zero rounding of a double to two decimals."""
    return F.round(col, 2)


def is_special(col: Column) -> Column:
    """True for NaN and infinite doubles, which have no exact decimal value."""
    return F.isnan(col) | (F.abs(col) == F.lit(float("inf")))

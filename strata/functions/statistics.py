"""Statistics that Spark has no function for, as expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of t**0, t**1, ... in the exponent of a published rational Chebyshev fit to
# erfc(x), t = 1 / (1 + x / 2); its relative error is below 1.2e-7 for every x >= 0.
_ERFC = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)


def two_sided_normal_tail(z: Column) -> Column:
    """Probability that a standard normal value lies at least as far from 0 as ``z``.

    The relative error stays below 1.2e-7, also far out in the tail, so the
    value may be multiplied by the number of tests afterwards.
    """
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + x / 2)
    power = F.lit(0.0)
    for c in reversed(_ERFC):
        power = power * t + c
    return F.least(F.lit(1.0), t * F.exp(-x * x + power))

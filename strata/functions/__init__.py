"""Column expressions shared by the operators."""

from strata.functions.labels import at_least, decode
from strata.functions.numeric import SCORE_SUM_TYPE, is_special, round2, round_ratio
from strata.functions.text import is_blank, strip_whitespace, trim_spaces

__all__ = [
    "SCORE_SUM_TYPE",
    "at_least",
    "decode",
    "is_blank",
    "is_special",
    "round2",
    "round_ratio",
    "strip_whitespace",
    "trim_spaces",
]

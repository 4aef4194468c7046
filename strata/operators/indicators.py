"""Literacy indicators at any grain, and their change against the previous period.

Indicators are built in two steps. ``measure_parts`` aggregates the rows of
the finest grain needed into additive parts (counts and exact sums); any
coarser grain is a ``rollup`` of those parts, so one scan of the row-level
table serves every grain and the rolled-up aggregates are tiny.
``finish`` turns parts into the reported measures:

* ``total_alunos``: rows in the group, repeats included;
* ``media_proficiencia_lp``: mean score;
* ``percentual_alfabetizados``: 100 x mean of the flag over rows where it is set;
* ``percentual_nao_alfabetizados``: 100 x rows flagged 0 / all rows, so the
  two percentages need not add up to 100.

The three ratios are exact values rounded half away from zero to two
decimals. A NaN or infinite score makes the group's mean NaN or infinite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import SCORE_SUM_TYPE, round2, round_ratio
from strata.preset import COUNT_CHANGE, DIFFERENCES, FLAG, MEASURES, PREVIOUS_SUFFIX, SCORE
from strata.sources.schema import ident, quoted

# Additive parts kept per group.
PARTS = (
    "n_rows",
    "score_n",
    "score_sum",
    "score_special_n",
    "score_special_sum",
    "flag_n",
    "flag_sum",
    "flag_zero",
)


def measure_parts(df: DataFrame, keys: Sequence[str], score: str = SCORE, flag: str = FLAG) -> DataFrame:
    """Additive parts of the four measures per ``keys`` group (one hash aggregate)."""
    s, f = ident(score), ident(flag)
    special = f"(isnan({s}) OR abs({s}) = double('inf'))"
    parts = [
        "count(1) AS n_rows",
        f"count(CASE WHEN NOT {special} THEN {s} END) AS score_n",
        f"sum(CAST(CASE WHEN NOT {special} THEN {s} END AS {SCORE_SUM_TYPE})) AS score_sum",
        f"count_if({special}) AS score_special_n",
        f"sum(CASE WHEN {special} THEN {s} END) AS score_special_sum",
        f"count({f}) AS flag_n",
        f"sum(CAST({f} AS bigint)) AS flag_sum",
        f"count_if({f} = 0) AS flag_zero",
    ]
    return df.groupBy(*[quoted(k) for k in keys]).agg(*[F.expr(p) for p in parts])


def rollup(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parts of a coarser grain: the sum of each part over the ``keys`` groups."""
    return parts.groupBy(*[quoted(k) for k in keys]).agg(*[F.expr(f"sum({p}) AS {p}") for p in PARTS])


def mean_score():
    return (
        F.when(F.col("score_special_n") > 0, F.col("score_special_sum"))
        .otherwise(round_ratio("score_sum", "score_n"))
    )


def literate_pct():
    return round_ratio("flag_sum * 100", "flag_n")


def not_literate_pct():
    return round_ratio("flag_zero * 100", "n_rows")


def finish(parts: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """``keys`` followed by the requested measures, computed from the parts."""
    exprs = {
        "total_alunos": F.col("n_rows").cast("bigint"),
        "media_proficiencia_lp": mean_score(),
        "percentual_alfabetizados": literate_pct(),
        "percentual_nao_alfabetizados": not_literate_pct(),
    }
    return parts.select(*[quoted(k) for k in keys], *[exprs[m].alias(m) for m in measures])


def indicators(df: DataFrame, keys: Sequence[str], score: str = SCORE, flag: str = FLAG) -> DataFrame:
    """The four measures per ``keys`` group of row-level ``df``."""
    return finish(measure_parts(df, keys, score, flag), keys)


def series_window(series: Sequence[str], order: str):
    """Window over one series ordered by ``order``; no keys means one series for all rows.

    A keyless window runs in a single task, which is only meant for inputs
    with one row per period (for example national figures per year).
    """
    if series:
        return Window.partitionBy(*[quoted(k) for k in series]).orderBy(quoted(order))
    return Window.orderBy(quoted(order))


def with_previous(
    df: DataFrame,
    series: Sequence[str],
    order: str,
    measures: Sequence[str] = MEASURES,
    suffix: str = PREVIOUS_SUFFIX,
) -> DataFrame:
    """Add ``<measure><suffix>``: the measure of the previous existing row of the series.

    The first row of a series gets NULL; after a gap the previous row is the
    older one. All lags share one window, so one sort serves them all.
    """
    w = series_window(series, order)
    return df.withColumns({f"{m}{suffix}": F.lag(quoted(m)).over(w) for m in measures})


def with_diff(df: DataFrame, measure: str, out: str, suffix: str = PREVIOUS_SUFFIX) -> DataFrame:
    """Add ``out`` = current minus previous value of ``measure``, rounded to two decimals."""
    return df.withColumn(out, round2(quoted(measure) - quoted(f"{measure}{suffix}")))


def with_pct_change(df: DataFrame, measure: str, out: str, suffix: str = PREVIOUS_SUFFIX) -> DataFrame:
    """Add ``out`` = 100 x (current - previous) / previous of an integral ``measure``, rounded exactly.

    NULL when there is no previous value or it is 0.
    """
    prev = f"`{measure}{suffix}`"
    return df.withColumn(out, round_ratio(f"(`{measure}` - {prev}) * 100", prev))


def with_year_over_year(df: DataFrame, series: Sequence[str], order: str) -> DataFrame:
    """Previous-period values of the four measures, their differences and the count change."""
    out = with_previous(df, series, order)
    for measure, name in DIFFERENCES.items():
        out = with_diff(out, measure, name)
    count, change = COUNT_CHANGE
    return with_pct_change(out, count, change)


def indicator_table(parts: DataFrame, keys: Sequence[str], series: Sequence[str], order: str) -> DataFrame:
    """Indicators per ``keys`` from finer-grained parts, with year-over-year columns.

    ``parts`` may be at ``keys`` grain or finer; a finer one is rolled up first.
    """
    grain = [c for c in parts.columns if c not in PARTS]
    if sorted(grain) != sorted(keys):
        parts = rollup(parts, keys)
    return with_year_over_year(finish(parts, keys), series, order)

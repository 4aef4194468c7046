"""Data-quality audits returned as DataFrames, so they run as Spark jobs like any query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.schema import quoted


class EmptyInput(ValueError):
    """A quality gate found no rows."""


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Raise ``EmptyInput(message)`` when ``df`` has no rows, else return it unchanged.

    ``isEmpty`` stops at the first row found, so the check is cheap.
    """
    if df.isEmpty():
        raise EmptyInput(message)
    return df


def row_count(df: DataFrame, out: str = "n_linhas") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(out))


def null_profile(df: DataFrame) -> DataFrame:
    """One row with, under each column's own name, the number of rows where it is NULL.

    NaN and empty strings are values, not NULL. A single aggregate pass.
    """
    return df.agg(*[F.count_if(quoted(c).isNull()).alias(c) for c in df.columns])


def null_profile_metrics(df: DataFrame) -> list[Column]:
    """The NULL counts of ``null_profile`` as metric expressions for ``DataFrame.observe``."""
    return [F.count_if(quoted(c).isNull()).alias(c) for c in df.columns]


def funnel(
    df: DataFrame,
    dedupe_keys: Sequence[str],
    steps: Sequence[tuple[str, Column]],
    first: str = "bronze",
    dedupe: str = "dedupe",
) -> DataFrame:
    """Rows surviving each cleaning step, as ``(step, stage, n_rows)``.

    Step 1 counts all rows, step 2 the rows left after merging rows equal
    in ``dedupe_keys``, and each later step the deduplicated rows that also
    satisfy its condition and all earlier ones. One aggregation over the
    keys (with a map-side partial step) then one global aggregate.
    """
    groups = df.groupBy(*[quoted(k) for k in dedupe_keys]).agg(F.count(F.lit(1)).alias("_n"))
    cumulative = None
    metrics = [F.sum("_n").alias("s1"), F.count(F.lit(1)).alias("s2")]
    for i, (_, cond) in enumerate(steps):
        cumulative = cond if cumulative is None else cumulative & cond
        metrics.append(F.count_if(F.coalesce(cumulative, F.lit(False))).alias(f"s{i + 3}"))
    counts = groups.agg(*metrics)
    names = [first, dedupe] + [name for name, _ in steps]
    rows = [
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), F.coalesce(F.col(f"s{i + 1}"), F.lit(0)).cast("bigint").alias("n_rows"))
        for i, name in enumerate(names)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def reconcile(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``linhas_antes`` and ``linhas_depois``, the row counts of the two inputs.

    Both inputs are tagged and counted in a single aggregate over their union.
    """
    side = "_side"
    tagged = before.select(F.lit(1).alias(side)).unionByName(after.select(F.lit(2).alias(side)))
    return tagged.agg(
        F.count_if(F.col(side) == 1).alias("linhas_antes"),
        F.count_if(F.col(side) == 2).alias("linhas_depois"),
    )

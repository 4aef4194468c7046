"""Projection, filtering, trimming and deduplication of stored rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schema import ident, lowercase_columns, quoted

# Rows that one task merges at a time; each takes about 400 bytes of its memory.
TASK_ROWS = 250_000
# The most rows that a task merges where more tasks would make dealing the rows out costlier.
MAX_TASK_ROWS = 2_500_000

__all__ = [
    "dedupe",
    "dedupe_by",
    "distinct_keys",
    "keep_equal",
    "keep_not_null",
    "lowercase_columns",
    "merge_tasks",
    "project",
    "trim_strings",
]


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in that order."""
    return df.selectExpr(*[ident(c) for c in cols])


def keep_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value``; NULL never matches."""
    return df.filter(quoted(col) == F.lit(value))


def keep_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every one of ``cols`` is not NULL (NaN is a value, so it stays)."""
    cond = None
    for c in cols:
        cond = quoted(c).isNotNull() if cond is None else cond & quoted(c).isNotNull()
    return df if cond is None else df.filter(cond)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim U+0020 spaces around every top-level string column, in one projection."""
    if not any(isinstance(f.dataType, T.StringType) for f in df.schema.fields):
        return df
    exprs = [
        f"trim(BOTH ' ' FROM {ident(f.name)}) AS {ident(f.name)}" if isinstance(f.dataType, T.StringType) else ident(f.name)
        for f in df.schema.fields
    ]
    return df.selectExpr(*exprs)


def merge_tasks(spark: SparkSession, rows: int) -> int:
    """The number of tasks that ``rows`` rows are dealt to before repeats are merged.

    Up to a number of target tasks that the session sets, Spark writes each row
    out as it comes; with more targets, a task first collects all rows it read
    in memory. So that number is passed only when tasks would get too large.
    """
    context = spark.sparkContext
    uncollected = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return max(min(rows // TASK_ROWS + 1, uncollected), rows // MAX_TASK_ROWS + 1, context.defaultParallelism)


def dedupe(df: DataFrame, ignore: Sequence[str] = (), labels: Mapping[str, Sequence[str]] | None = None, rows: int = 0) -> DataFrame:
    """Keep one row of each group of rows equal in every column but ``ignore``.

    NULLs compare equal. An ignored column takes its greatest value within
    the group, so the result does not depend on partitioning.

    Repeated rows are merged before they are shuffled, in tasks as large as the
    files are. For tables with few repeats and many rows, give their number in
    ``rows``: they are then dealt out first, so that no task's memory grows with
    the table.

    Spark sorts all rows to find the greatest string. ``labels`` gives all
    values of ignored string columns that have few; these are compared by
    their rank, which keeps the step a hash aggregate.
    """
    if labels:
        ranked = {c: F.array(*[F.lit(v) for v in sorted(values)]).cast("array<string>") for c, values in labels.items()}
        ranks = df.withColumns({c: F.array_position(known, quoted(c)).cast("int") for c, known in ranked.items()})
        return dedupe(ranks, ignore, rows=rows).withColumns({c: F.element_at(known, quoted(c)) for c, known in ranked.items()})
    ignored = [c for c in df.columns if c in set(ignore)]
    keys = [c for c in df.columns if c not in set(ignore)]
    if not ignored:
        return df.dropDuplicates()
    # Spark groups numbers with a fraction by a normal form, which would need another shuffle
    dealt_by = [quoted(f.name) for f in df.schema if f.name in keys and not isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if rows > TASK_ROWS and dealt_by:
        df = df.repartition(merge_tasks(df.sparkSession, rows), *dealt_by)
    out = df.groupBy(*[quoted(k) for k in keys]).agg(
        *[F.expr(f"max({ident(c)}) AS {ident(c)}") for c in ignored]
    )
    return out.selectExpr(*[ident(c) for c in df.columns])


def dedupe_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``cols`` from the greatest ``order_by`` tuple.

    Ties in the ordering are broken by the values themselves, greatest
    first, and NULL ranks below every value, so the pick is deterministic.
    One aggregate with a partial step per map task; no sort.
    """
    order = [(quoted(o) if isinstance(o, str) else o).alias(f"_order{i}") for i, o in enumerate(order_by)]
    best = F.max(F.struct(*order, *[quoted(c).alias(c) for c in cols])).alias("_best")
    out = df.groupBy(*[quoted(k) for k in keys]).agg(best)
    return out.select(*[quoted(k) for k in keys], *[F.col("_best").getField(c).alias(c) for c in cols])


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return project(df, cols).distinct()

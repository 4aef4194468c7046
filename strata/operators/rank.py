"""Previews, top-k lists and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.schema import quoted


def preview(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Up to ``n`` rows; any rows unless ``order_by`` fixes which."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_n(df: DataFrame, n: int, order: Sequence[Column], position: str = "posicao") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n in ``position`` (first column).

    ``orderBy().limit()`` is planned as a distributed top-k (each task keeps
    its own best ``n``); only those ``n`` rows are numbered in one task.
    """
    best = df.orderBy(*order).limit(n)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(quoted(position), *[quoted(c) for c in df.columns])


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    n: int,
    order: Sequence[Column],
    position: str = "posicao",
) -> DataFrame:
    """The first ``n`` rows of each ``group`` in ``order``, numbered 1..n in ``position``.

    The ``row_number() <= n`` filter lets Spark cut each partition to its
    best ``n`` rows per group before the shuffle.
    """
    w = Window.partitionBy(*[quoted(g) for g in group]).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


def competition_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "posicao") -> DataFrame:
    """Standard competition rank within ``group``: ties share a rank and the next one skips."""
    w = Window.partitionBy(*[quoted(g) for g in group]).orderBy(*order)
    return df.withColumn(out, F.rank().over(w))


def latest(df: DataFrame, time: str, n: int, tie_break: str, position: str = "posicao") -> DataFrame:
    """The ``n`` rows with the greatest ``time``, ties broken by ``tie_break`` ascending."""
    return top_n(df, n, [F.col(time).desc(), F.col(tie_break).asc()], position)

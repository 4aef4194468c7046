"""Dimension lookups, default values and derived label columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.labels import at_least, decode
from strata.functions.text import is_blank
from strata.sources.schema import quoted

# Largest lookup, in rows, that is copied to every executor instead of shuffling the fact table.
MAX_BROADCAST_ROWS = 1_000_000


def fill_codes(df: DataFrame, cols: Sequence[str], value: int = 0) -> DataFrame:
    """Replace NULL in ``cols`` with ``value``."""
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(value)) for c in cols})


def fill_labels(df: DataFrame, cols: Sequence[str], default: str) -> DataFrame:
    """Replace NULL, empty or all-space values of ``cols`` with ``default``; others stay as they are."""
    return df.withColumns(
        {c: F.when(is_blank(quoted(c)), F.lit(default)).otherwise(quoted(c)) for c in cols}
    )


def decode_column(df: DataFrame, col: str, mapping: Mapping[object, str], default: str, out: str) -> DataFrame:
    """Add ``out`` holding the label of ``col``'s code (``default`` for other values and NULL)."""
    return df.withColumn(out, decode(quoted(col), mapping, default))


def flag_at_least(df: DataFrame, col: str, cut: float, out: str) -> DataFrame:
    """Add ``out``: 1 when ``col >= cut`` (inclusive), else 0 (NULL included)."""
    return df.withColumn(out, at_least(quoted(col), cut))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is at most ``max_rows``.

    The count is taken on the (small) lookup itself, so the broadcast is
    only chosen for data of a checked size; above the bound the join is
    left to the planner, which shuffles both sides by key.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left equi-join of ``fact`` to ``dim`` on column ``on``.

    Every fact row is kept, once when ``dim`` holds one row per key, and the
    fact's own key value and type are kept. A NULL key never matches.
    Keys compare as numbers regardless of integer width.

    By default the planner chooses the join: it broadcasts ``dim`` when its
    size estimate (an upper bound for scans, filters and aggregates of files)
    is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides
    otherwise, which suits lookups built from small dimension files. Pass
    ``max_broadcast_rows`` to decide on a counted row bound instead, for
    lookups derived from large inputs.
    """
    dim_key = f"__{on}"
    right = dim.withColumnRenamed(on, dim_key)
    if max_broadcast_rows is not None:
        right = broadcast_if_small(right, max_broadcast_rows)
    joined = fact.join(right, quoted(on) == F.col(dim_key), "left")
    return joined.drop(dim_key)

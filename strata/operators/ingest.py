"""Consolidating per-period deliveries into one table with lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.preset import INGESTED_AT, ORIGIN, PERIOD
from strata.sources.deliveries import Delivery
from strata.sources.schema import conform, lowercase_columns, unify


def stamp(df: DataFrame, source: str, at: Column | None = None, period: int | None = None) -> DataFrame:
    """Add the load time ``dt_ingestao``, the source label ``origem`` and, when given, ``periodo_origem``.

    ``at`` defaults to ``current_timestamp()``, which Spark fixes once per
    query (or per micro-batch in a stream), so all rows of one write share it.
    """
    cols = {
        INGESTED_AT: at if at is not None else F.current_timestamp(),
        ORIGIN: F.lit(source),
    }
    if period is not None:
        cols[PERIOD] = F.lit(period).cast("int")
    return df.withColumns(cols)


def union_periods(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a frame reads as NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def consolidate(deliveries: Sequence[Delivery], source: str, at: Column | None = None) -> DataFrame:
    """All rows of all ``deliveries`` under one lower-case, widened schema, with lineage.

    Column names are matched without case; a column absent from a period
    is NULL in its rows; numeric types widen and any other type conflict
    fails before any data is read. Rows are copied unchanged, repeats
    included.
    """
    frames = [lowercase_columns(d.frame) for d in deliveries]
    schema = unify([f.schema for f in frames])
    stamped = [
        stamp(conform(f, schema), source, at=at, period=d.period) for f, d in zip(frames, deliveries)
    ]
    return union_periods(stamped)

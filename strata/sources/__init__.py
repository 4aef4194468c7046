"""Reading deliveries, reconciling their schemas and storing tables."""

from strata.sources.deliveries import (
    CatalogTables,
    Delivery,
    ParquetFolder,
    SourceMissing,
    delivery_name,
    resolve,
    resolve_all,
)
from strata.sources.lakehouse import CatalogLakehouse, Lakehouse
from strata.sources.schema import SchemaConflict, conform, lowercase_columns, unify, widen

__all__ = [
    "CatalogLakehouse",
    "CatalogTables",
    "Delivery",
    "Lakehouse",
    "ParquetFolder",
    "SchemaConflict",
    "SourceMissing",
    "conform",
    "delivery_name",
    "lowercase_columns",
    "resolve",
    "resolve_all",
    "unify",
    "widen",
]

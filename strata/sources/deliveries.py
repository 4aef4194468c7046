"""Finding the per-period source tables of an entity.

A delivery is one source table holding one entity for one period, named
``df_<entity>_<yy>`` where ``yy`` is the last two digits of the period.
Sources can be Parquet files in a folder or tables in a Spark catalog.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strata.session import run_together


class SourceMissing(LookupError):
    """A delivery the job needs does not exist."""


def _text(value: str) -> str:
    """``value`` as an SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def delivery_name(entity: str, period: int) -> str:
    """Source table name of ``entity`` for ``period`` (a four-digit year)."""
    return f"df_{entity}_{period % 100:02d}"


class ParquetFolder:
    """Source tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        try:
            df = self.spark.read.parquet(self.path(name))
            df.schema  # resolve now so a missing file fails here
            return df
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            raise SourceMissing(f"source table {name!r} not found at {self.path(name)}") from exc

    def stream(self, name: str, max_files_per_trigger: int) -> DataFrame:
        """The append-only table ``name`` as a stream, whether it is one file or a folder of files."""
        schema = self.table(name).schema
        reader = self.spark.readStream.format("parquet").schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(f"{self.folder}/{{{name}.parquet}}")


class CatalogTables:
    """Source tables registered in the session catalog, optionally under a namespace."""

    def __init__(self, spark: SparkSession, namespace: str | None = None):
        self.spark = spark
        self.namespace = namespace

    def table(self, name: str) -> DataFrame:
        full = f"{self.namespace}.{name}" if self.namespace else name
        if not self.spark.catalog.tableExists(full):
            raise SourceMissing(f"source table {full!r} not found")
        return self.spark.table(full)

    def stream(self, name: str, max_files_per_trigger: int) -> DataFrame:
        """The append-only table ``name`` as a stream."""
        self.table(name)
        full = f"{self.namespace}.{name}" if self.namespace else name
        return self.spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).table(full)

    def register(self, folder: str, names: Iterable[str]) -> CatalogTables:
        """Make the Parquet tables of ``folder`` known to the catalog under their names; their files stay where they are."""
        if self.namespace:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        for name in names:
            full = f"{self.namespace}.{name}" if self.namespace else name
            path = ParquetFolder(self.spark, folder).path(name)
            self.spark.sql(f"CREATE TABLE {full} USING parquet OPTIONS (path {_text(path)})")
        return self


@dataclass(frozen=True)
class Delivery:
    """One period's source table of one entity."""

    entity: str
    period: int
    name: str
    frame: DataFrame


def resolve(source, entity: str, periods: Iterable[int]) -> list[Delivery]:
    """All deliveries of ``entity``; any missing one fails before anything is read."""
    return resolve_all(source, [entity], periods)[entity]


def resolve_all(source, entities: Sequence[str], periods: Sequence[int]) -> dict[str, list[Delivery]]:
    """Deliveries of every entity, resolved together so a missing one stops the whole job.

    The tables are opened concurrently (each open lists files and reads
    Parquet footers on the driver), then grouped by entity in period order.
    """
    pairs = [(entity, period) for entity in entities for period in periods]
    frames = run_together((lambda e=e, p=p: source.table(delivery_name(e, p))) for e, p in pairs)
    found: dict[str, list[Delivery]] = {entity: [] for entity in entities}
    for (entity, period), frame in zip(pairs, frames):
        found[entity].append(Delivery(entity, period, delivery_name(entity, period), frame))
    return found

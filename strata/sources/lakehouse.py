"""Named tables stored as folders under one shared root.

The layers hand data to each other only through these tables, which also
cuts the lineage of long plans: a table written here is re-read from
storage, so a lost executor never forces a recompute back to the sources.
The default format is Parquet; any file format Spark writes can be used.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import new_run_dir, stable_root, write_unsorted
from strata.sources.schema import SchemaConflict, conform, ident, unify, widen


class Lakehouse:
    """A set of stored tables under ``root``.

    Written schemas are remembered so a read returns the columns in the
    order and with the types they were written with (partition columns
    otherwise move to the end and get re-inferred types).
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._schemas: dict[str, T.StructType] = {}
        self._evolved: set[str] = set()
        self._in_parts: set[str] = set()

    @classmethod
    def for_run(cls, spark: SparkSession, label: str, fmt: str = "parquet") -> "Lakehouse":
        """A lakehouse in a fresh folder under the session's shared root."""
        return cls(spark, new_run_dir(spark, label), fmt)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        if name in self._schemas:
            return True
        try:
            self.spark.read.format(self.fmt).load(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def _schema_of_parts(self, name: str) -> T.StructType | None:
        """The schema stored beside a table whose parts are replaced one by one; None for other tables."""
        if name in self._schemas:
            return self._schemas[name] if name in self._in_parts else None
        try:
            stored = self.spark.read.text(f"{self.path(name)}/_schema").first()
        except AnalysisException:
            return None
        self._in_parts.add(name)
        self._schemas[name] = T.StructType.fromJson(json.loads(stored[0]))
        return self._schemas[name]

    def _load(self, name: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema := self._schema_of_parts(name):
            # parts of different age may differ in their columns and number widths
            return reader.schema(schema).load(self.path(name))
        # A table this object did not write, or one that gained columns, may hold files with
        # different column sets; merging their schemas keeps every column visible.
        if name in self._evolved or name not in self._schemas:
            reader = reader.option("mergeSchema", "true")
        return reader.load(self.path(name))

    def _save(self, writer, name: str) -> None:
        writer.save(self.path(name))

    def _add_columns(self, name: str, fields: Sequence[T.StructField]) -> None:
        """Make room for new columns before an append; files read them as NULL when merged."""
        self._evolved.add(name)

    def read(self, name: str) -> DataFrame:
        """The stored rows of ``name`` (scan; filters and projections push down)."""
        df = self._load(name)
        schema = self._schemas.get(name)
        if schema is None:
            return df
        stored = {f.name: f.dataType for f in df.schema.fields}
        exprs = [
            ident(f.name)
            if stored[f.name] == f.dataType
            else f"CAST({ident(f.name)} AS {f.dataType.simpleString()}) AS {ident(f.name)}"
            for f in schema.fields
        ]
        return df.selectExpr(*exprs)

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        """Replace data and schema of ``name`` with ``df``; reruns add nothing twice.

        ``partition_by`` lays the table out in one folder per value so that
        filters on those columns read only matching folders. The whole table
        is replaced even when the session prefers dynamic partition overwrite.
        """
        writer = df.write.format(self.fmt).mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            write_unsorted(self.spark)
            writer = writer.partitionBy(*partition_by)
        self._save(writer, name)
        self._schemas[name] = df.schema
        self._evolved.discard(name)
        self._in_parts.discard(name)
        return name

    def schema_with(self, df: DataFrame, name: str) -> T.StructType:
        """The columns of table ``name`` and of ``df`` together; fails on types that don't fit."""
        if not self.exists(name):
            return df.schema
        stored = self.read(name).schema
        # columns that come with ``df`` keep their place there
        return unify([stored, df.schema] if set(df.columns) <= set(stored.names) else [df.schema, stored])

    def replace_parts(self, df: DataFrame, name: str, by: Sequence[str]) -> str:
        """Replace the parts of ``name`` that ``df`` has values of ``by`` for; all other parts stay.

        The table is laid out by ``by`` and created on first use. Repeating a
        call changes nothing. New columns are added and numbers widened; stored
        rows of other parts are not rewritten for it.
        """
        write_unsorted(self.spark)
        schema = self.schema_with(df, name)
        writer = conform(df, schema).write.format(self.fmt).mode("overwrite").partitionBy(*by)
        writer.option("partitionOverwriteMode", "dynamic").save(self.path(name))
        if name not in self._in_parts or self._schemas[name] != schema:
            note = self.spark.createDataFrame([(schema.json(),)], "value string").coalesce(1)
            note.write.mode("overwrite").text(f"{self.path(name)}/_schema")
            self._schemas[name] = schema
            self._in_parts.add(name)
        return name

    def append(self, df: DataFrame, name: str, evolve: bool = False) -> str:
        """Append ``df`` to ``name``, creating it on first use.

        Rows keep the stored schema: missing columns become NULL and values
        are cast to the stored types. New columns are refused unless
        ``evolve`` is set, in which case they are added and older rows read
        them as NULL.
        """
        if not self.exists(name):
            self._save(df.write.format(self.fmt).mode("append"), name)
            self._schemas[name] = df.schema
            return name
        stored = self.read(name).schema
        stored_names = {f.name.lower() for f in stored.fields}
        extra = [f for f in df.schema.fields if f.name.lower() not in stored_names]
        if extra and not evolve:
            raise SchemaConflict(
                f"table {name!r} has no column(s) {[f.name for f in extra]}; append with evolve=True"
            )
        incoming = {f.name.lower(): f.dataType for f in df.schema.fields}
        fields = []
        for field in stored.fields:
            target = field.dataType
            if field.name.lower() in incoming:
                if widen(target, incoming[field.name.lower()], field.name) != target:
                    raise SchemaConflict(
                        f"column {field.name!r} of {name!r} is {target.simpleString()}; "
                        f"incoming {incoming[field.name.lower()].simpleString()} does not fit"
                    )
            fields.append(T.StructField(field.name, target, True))
        fields.extend(T.StructField(f.name, f.dataType, True) for f in extra)
        schema = T.StructType(fields)
        if extra:
            self._add_columns(name, extra)
        self._save(conform(df, schema).write.format(self.fmt).mode("append"), name)
        self._schemas[name] = schema
        return name

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """One row per table: ``tabela`` and its stored row count ``n_linhas``."""
        frames = [
            self.read(n).agg(F.count(F.lit(1)).alias("n_linhas")).select(
                F.lit(n).alias("tabela"), F.col("n_linhas")
            )
            for n in names
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


class CatalogLakehouse(Lakehouse):
    """Tables registered in the session catalog, optionally under ``namespace``.

    Each table is a managed table written with ``saveAsTable``; schema
    evolution on append is ``ALTER TABLE ... ADD COLUMNS`` followed by the
    append. Stream checkpoints of this store live under the configured
    ``spark.checkpoint.dir``, keyed by namespace, so they outlive the
    application.
    """

    def __init__(self, spark: SparkSession, namespace: str | None = None, fmt: str = "parquet"):
        root = f"{stable_root(spark)}/catalog/{namespace or 'default'}"
        super().__init__(spark, root, fmt)
        self.namespace = namespace

    def table_name(self, name: str) -> str:
        return f"{self.namespace}.{name}" if self.namespace else name

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(name))

    def _load(self, name: str) -> DataFrame:
        return self.spark.table(self.table_name(name))

    def _save(self, writer, name: str) -> None:
        writer.saveAsTable(self.table_name(name))

    def replace_parts(self, df: DataFrame, name: str, by: Sequence[str]) -> str:
        """As for folders; a change of the schema rewrites the table, since the catalog can't widen its types."""
        if not self.exists(name):
            return self.overwrite(df, name, by)
        schema, stored = self.schema_with(df, name), self.spark.table(self.table_name(name)).schema
        write_unsorted(self.spark)
        if {f.name: f.dataType for f in schema} == {f.name: f.dataType for f in stored}:
            location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(name)}").where("col_name = 'Location'").first()["data_type"]
            writer = conform(df, stored).write.format(self.fmt).mode("overwrite").partitionBy(*by)
            writer.option("partitionOverwriteMode", "dynamic").save(location)
            self.spark.sql(f"ALTER TABLE {self.table_name(name)} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(self.table_name(name))
            return name
        parts = df.select(*by).distinct()
        kept = conform(self.read(name).join(parts, list(by), "left_anti"), schema)
        staged = f"{name}__{uuid.uuid4().hex[:8]}"
        self.overwrite(kept.unionByName(conform(df, schema)), staged, by)
        self.overwrite(self.read(staged), name, by)
        self.spark.sql(f"DROP TABLE {self.table_name(staged)}")
        return name

    def _add_columns(self, name: str, fields: Sequence[T.StructField]) -> None:
        cols = ", ".join(f"{ident(f.name)} {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"ALTER TABLE {self.table_name(name)} ADD COLUMNS ({cols})")

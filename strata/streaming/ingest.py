"""Checkpointed incremental ingestion of the append-only event table.

The source is read as a file stream, each micro-batch is stamped with its
processing time and the stream's source label, and rows are appended to
the streaming bronze table. Progress lives in a checkpoint folder, so a
rerun picks up only files that arrived since the last run, and the file
sink's commit log makes every run exactly-once even if executors are lost.
Nothing is deduplicated and no watermark is applied: late events and
redeliveries are stored as they come.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import preset as P
from strata.operators.ingest import stamp
from strata.operators.rank import latest
from strata.plans.gold import gold_student_frame
from strata.sources.deliveries import CatalogTables, ParquetFolder
from strata.sources.lakehouse import CatalogLakehouse, Lakehouse
from strata.streaming.events import EVENT_COLUMNS, to_events


# Files read per micro-batch: a large backlog is drained in bounded batches, each committed
# to the checkpoint, instead of one batch as large as the whole backlog.
MAX_FILES_PER_TRIGGER = 1000

_PROGRESS_CONF = "spark.sql.streaming.numRecentProgressUpdates"
_PROGRESS_KEPT = 1_000_000


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str = P.EVENT_SCHEMA_DDL,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """The event files under ``folder`` as a streaming DataFrame with a fixed schema."""
    reader = spark.readStream.format("parquet").schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stamp_stream(events: DataFrame, origin: str = P.STREAM_ORIGIN) -> DataFrame:
    """Add ``dt_ingestao`` (processing time, one per micro-batch) and ``origem``; stateless."""
    return stamp(events, origin)


@dataclass
class IngestRun:
    """What one ingest run did."""

    batches: int
    rows: int


def ingest_stream(
    events: DataFrame,
    sink_path: str | None,
    checkpoint: str,
    name: str = P.STREAM_QUERY_NAME,
    fmt: str = "parquet",
    table: str | None = None,
) -> IngestRun:
    """Append ``events`` to the table at ``sink_path`` until the backlog is drained, then stop.

    With ``table`` the sink is that catalog table instead (created on first use).

    Uses the available-now trigger: everything present when the run starts
    is processed (in as many micro-batches as the source limits allow), the
    query stops by itself and this call blocks until it has finished.
    """
    writer = (
        events.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
    )
    conf = events.sparkSession.conf
    retained = conf.get(_PROGRESS_CONF)
    # the counts below need the progress of every batch of the backlog
    conf.set(_PROGRESS_CONF, str(_PROGRESS_KEPT))
    try:
        query = writer.toTable(table) if table else writer.start(sink_path)
    finally:
        conf.set(_PROGRESS_CONF, retained)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {name} failed") from exc
    progress = [p for p in query.recentProgress if p.get("batchId") is not None]
    rows = sum(int(p.get("numInputRows", 0)) for p in progress)
    return IngestRun(batches=sum(1 for p in progress if int(p.get("numInputRows", 0)) > 0), rows=rows)


class EventIngest:
    """The event ingest of one lakehouse: source, sink table and checkpoint.

    ``source`` is a folder of event files, or deliveries (``ParquetFolder``,
    ``CatalogTables``) that hold the event table under its name.
    """

    def __init__(self, lake: Lakehouse, source: str | ParquetFolder | CatalogTables):
        self.lake = lake
        self.source = source
        self.checkpoint = f"{lake.root}/_checkpoints/{P.STREAM_QUERY_NAME}"

    def run(self) -> IngestRun:
        """Ingest every source file not yet processed under this checkpoint, then stop."""
        if isinstance(self.source, str):
            events = read_stream(self.lake.spark, self.source)
        else:
            events = self.source.stream(P.EVENT_SOURCE, MAX_FILES_PER_TRIGGER)
        stream = stamp_stream(events.select(*EVENT_COLUMNS))
        if isinstance(self.lake, CatalogLakehouse):
            return ingest_stream(stream, None, self.checkpoint, table=self.lake.table_name(P.EVENT_SINK))
        return ingest_stream(stream, self.lake.path(P.EVENT_SINK), self.checkpoint)

    def stored(self) -> DataFrame:
        """The sink's rows (only files committed by the stream are read)."""
        if isinstance(self.lake, CatalogLakehouse):
            return self.lake.read(P.EVENT_SINK)
        return self.lake.spark.read.parquet(self.lake.path(P.EVENT_SINK))

    def follow(self) -> DataFrame:
        """The sink's rows as a stream, for the tables that build on it."""
        if isinstance(self.lake, CatalogLakehouse):
            return CatalogTables(self.lake.spark, self.lake.namespace).stream(P.EVENT_SINK, MAX_FILES_PER_TRIGGER)
        return read_stream(self.lake.spark, self.lake.path(P.EVENT_SINK))


def _ingested(spark: SparkSession, sf_dir: str, label: str) -> EventIngest:
    lake = Lakehouse.for_run(spark, label)
    ingest = EventIngest(lake, ParquetFolder(spark, sf_dir))
    ingest.run()
    return ingest


def sink_columns(df: DataFrame) -> DataFrame:
    return df.select(*EVENT_COLUMNS, P.INGESTED_AT, P.ORIGIN)


# ---------------------------------------------------------------- named queries


def event_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the event source into the streaming bronze table once and return the stored rows."""
    return sink_columns(_ingested(spark, sf_dir, "event_stream_ingest").stored())


def latest_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The thirty most recent stored events (newest first, ties by event id)."""
    stored = _ingested(spark, sf_dir, "latest_events").stored()
    top = latest(stored.select(*EVENT_COLUMNS, P.ORIGIN), "dt_evento", 30, "id_evento")
    return top


def event_sink_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of events stored by the ingest."""
    stored = _ingested(spark, sf_dir, "event_sink_total").stored()
    return stored.agg(F.count(F.lit(1)).alias("total_eventos"))


def students_as_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append enriched pupil results to the event source as new measurement events."""
    lake = Lakehouse.for_run(spark, "students_as_events")
    events = to_events(gold_student_frame(ParquetFolder(spark, sf_dir)))
    lake.append(events, P.EVENT_SOURCE)
    return lake.read(P.EVENT_SOURCE)


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_EVENT_COLUMNS_SQL = ", ".join(
    "CAST(dt_evento AS TIMESTAMP) AS dt_evento" if c == "dt_evento" else c for c in EVENT_COLUMNS
)

LATEST_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dt_evento DESC, id_evento) AS INTEGER) AS posicao, {_EVENT_COLUMNS_SQL},
       'simulacao_streaming' AS origem
FROM eventos_streaming_origem ORDER BY dt_evento DESC, id_evento LIMIT 30
"""

EVENT_SINK_TOTAL_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_eventos FROM eventos_streaming_origem"

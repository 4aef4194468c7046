"""Measurement events: shaping rows into the event schema and batch views over events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import preset as P
from strata.functions.labels import at_least
from strata.functions.text import strip_whitespace
from strata.sources.deliveries import ParquetFolder

EVENT_COLUMNS = tuple(part.split()[0] for part in P.EVENT_SCHEMA_DDL.split(", "))


def to_events(
    df: DataFrame,
    kind: str = P.NEW_MEASUREMENT,
    event_id: Column | None = None,
    at: Column | None = None,
) -> DataFrame:
    """Rows of ``df`` (enriched pupil results) as measurement events in the stream's schema.

    ``event_id`` defaults to a random UUID per row and ``at`` to one
    timestamp for the whole run; pass fixed expressions for reproducible
    output. Presence is 1 and the weight 1.0; the literacy flag is
    recomputed from the score with the inclusive cut.
    """
    score = F.col(P.SCORE).cast("double")
    return df.select(
        (event_id if event_id is not None else F.expr("uuid()")).cast("string").alias("id_evento"),
        (at if at is not None else F.current_timestamp()).alias("dt_evento"),
        F.lit(kind).alias("tipo_evento"),
        F.col(P.YEAR).cast("int").alias(P.YEAR),
        F.col(P.STATE).cast("int").alias(P.STATE),
        F.col(P.STATE_NAME).cast("string").alias(P.STATE_NAME),
        F.col(P.MUNICIPALITY).cast("int").alias(P.MUNICIPALITY),
        F.col(P.MUNICIPALITY_NAME).cast("string").alias(P.MUNICIPALITY_NAME),
        F.col(P.ADMINISTRATION).cast("int").alias(P.ADMINISTRATION),
        F.lit(1).alias(P.PRESENCE),
        score.alias(P.SCORE),
        at_least(score, P.LITERACY_CUT).alias(P.FLAG),
        F.lit(1.0).alias("vl_peso_aluno_lp"),
    )


def literacy_flags(events: DataFrame) -> DataFrame:
    """Each event with the producer's flag and the flag recomputed from its score (inclusive cut)."""
    return events.select(
        "id_evento",
        "dt_evento",
        P.SCORE,
        F.col(P.FLAG).alias("in_alfabetizado_origem"),
        at_least(P.SCORE, P.LITERACY_CUT).alias(P.FLAG),
    )


def normalised_kind(col: str = "tipo_evento") -> Column:
    """Event kind with surrounding white space removed and letters in lower case."""
    return F.lower(strip_whitespace(F.col(col)))


def kind_counts(events: DataFrame) -> DataFrame:
    """Events and distinct event ids per normalised event kind."""
    return events.groupBy(normalised_kind().alias("tipo_evento")).agg(
        F.count(F.lit(1)).alias("n_eventos"),
        F.count_distinct("id_evento").alias("n_ids"),
    )


def repeated_ids(events: DataFrame) -> DataFrame:
    """Event ids stored more than once, with their copy count and first and last event time."""
    per_id = events.groupBy("id_evento").agg(
        F.count(F.lit(1)).alias("n_copias"),
        F.min("dt_evento").alias("primeiro_dt_evento"),
        F.max("dt_evento").alias("ultimo_dt_evento"),
    )
    return per_id.filter(F.col("n_copias") >= 2)


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ParquetFolder(spark, sf_dir).table(P.EVENT_SOURCE)


# ---------------------------------------------------------------- named queries


def event_literacy_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every source event with its delivered flag next to the flag recomputed from the score."""
    return literacy_flags(_events(spark, sf_dir))


def event_kind_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source events per event kind, ignoring case and surrounding spaces."""
    return kind_counts(_events(spark, sf_dir))


def repeated_event_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event ids that arrived more than once in the source."""
    return repeated_ids(_events(spark, sf_dir))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

EVENT_LITERACY_FLAGS_SQL = """
SELECT id_evento, CAST(dt_evento AS TIMESTAMP) AS dt_evento, vl_proficiencia_lp, in_alfabetizado AS in_alfabetizado_origem,
       CASE WHEN vl_proficiencia_lp >= 743 THEN 1 ELSE 0 END AS in_alfabetizado
FROM eventos_streaming_origem
"""

EVENT_KIND_COUNTS_SQL = r"""
SELECT lower(regexp_replace(tipo_evento, '^\s+|\s+$', '', 'g')) AS tipo_evento,
       CAST(count(*) AS BIGINT) AS n_eventos, CAST(count(DISTINCT id_evento) AS BIGINT) AS n_ids
FROM eventos_streaming_origem GROUP BY 1
"""

REPEATED_EVENT_IDS_SQL = """
SELECT id_evento, CAST(count(*) AS BIGINT) AS n_copias, CAST(min(dt_evento) AS TIMESTAMP) AS primeiro_dt_evento,
       CAST(max(dt_evento) AS TIMESTAMP) AS ultimo_dt_evento
FROM eventos_streaming_origem GROUP BY id_evento HAVING count(*) >= 2
"""

"""Silver and gold tables of measurement events, kept up to date by a stream.

The stream follows the streaming bronze table. Each micro-batch adds the events
it is first to bring to the silver table and refreshes the indicators. What a
batch wrote carries its number, so a batch that is repeated after a failure
replaces its own rows and every event counts once. Redeliveries are recognised
however late they come: copies of an event share its time, so only stored events
of the same months are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import preset as P
from strata.operators.enrich import fill_labels, lookup
from strata.operators.indicators import finish, measure_parts, rollup
from strata.plans.gold import MEASURES_SQL, coded_students
from strata.plans.silver import RESOLVED_ABBREVIATIONS_SQL, SILVER_STUDENTS_SQL, resolve_abbreviations, silver_frames
from strata.sources.deliveries import CatalogTables, ParquetFolder
from strata.sources.lakehouse import Lakehouse
from strata.streaming.events import EVENT_COLUMNS, normalised_kind
from strata.streaming.ingest import EventIngest

EVENT_PARTS = "gold_eventos_partes"


class EventLayers:
    """Bronze, silver and gold event tables of one lakehouse."""

    def __init__(self, lake: Lakehouse, source: str | ParquetFolder | CatalogTables):
        self.lake = lake
        self.ingest = EventIngest(lake, source)
        self.checkpoint = f"{lake.root}/_checkpoints/{P.SILVER_EVENTS}"

    def run(self) -> None:
        """Bring every table up to date with the events that have arrived, then stop.

        A run without new events changes no table.
        """
        self.ingest.run()
        query = (
            self.ingest.follow()
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", self.checkpoint)
            .queryName(P.SILVER_EVENTS)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _take(self, batch: DataFrame, number: int) -> None:
        lake = self.lake
        scored = batch.where(f"{P.PRESENCE} = 1 AND {P.SCORE} IS NOT NULL").select(*EVENT_COLUMNS)
        scored = scored.withColumn(P.EVENT_MONTH, F.date_format("dt_evento", "yyyyMM").cast("int")).dropDuplicates(["id_evento"])
        if lake.exists(P.SILVER_EVENTS):
            months = [r[0] for r in scored.select(P.EVENT_MONTH).distinct().collect()]
            stored = lake.read(P.SILVER_EVENTS).where(F.col(P.EVENT_MONTH).isin(months) & (F.col(P.BATCH) != number))
            scored = scored.join(stored.select("id_evento"), "id_evento", "left_anti").select(scored.columns)
        lake.replace_parts(scored.withColumn(P.BATCH, F.lit(number).cast("bigint")), P.SILVER_EVENTS, [P.EVENT_MONTH, P.BATCH])
        own = lake.read(P.SILVER_EVENTS).where((F.col(P.BATCH) == number) & (normalised_kind() == P.NEW_MEASUREMENT))
        lake.replace_parts(measure_parts(own, P.TERRITORY_KEYS).withColumn(P.BATCH, F.lit(number).cast("bigint")), EVENT_PARTS, [P.BATCH])
        lake.overwrite(finish(rollup(self.parts(), P.TERRITORY_KEYS), P.TERRITORY_KEYS), P.GOLD_EVENTS)

    def parts(self) -> DataFrame:
        """Exact measure parts of the new measurements, per territory and micro-batch."""
        return self.lake.read(EVENT_PARTS)

    def indicators(self) -> DataFrame:
        """The gold event table."""
        return self.lake.read(P.GOLD_EVENTS)


def with_new_measurements(students: DataFrame, event_parts: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """State indicators over pupil rows and new measurements together, next to those of the pupil rows alone.

    Each pupil row and each event counts as one result; means come from the
    exact sums of both, never from two means.
    """
    keys = [P.YEAR, P.STATE]
    measures = ["media_proficiencia_lp", "percentual_alfabetizados"]
    pupils, events = measure_parts(students, keys), rollup(event_parts, keys)
    both = pupils.withColumn("total_eventos", F.lit(0).cast("bigint")).unionByName(events.withColumn("total_eventos", F.col("n_rows")))
    counts = both.groupBy(*keys).agg(F.sum("total_eventos").cast("bigint").alias("total_eventos"))
    now = finish(rollup(both, keys), keys, ["total_alunos", *measures])
    before = finish(pupils, keys, measures).withColumnsRenamed({m: f"{m}_lote" for m in measures})
    out = now.join(counts, keys).join(before, keys, "left")
    out = fill_labels(lookup(out, abbreviations.select(P.STATE, P.STATE_NAME), P.STATE), [P.STATE_NAME], P.NOT_INFORMED)
    return out.select(*keys, P.STATE_NAME, "total_alunos", "total_eventos", *measures, *[f"{m}_lote" for m in measures])


# ---------------------------------------------------------------- named queries


def _layers(spark: SparkSession, sf_dir: str, label: str) -> EventLayers:
    layers = EventLayers(Lakehouse.for_run(spark, label), ParquetFolder(spark, sf_dir))
    layers.run()
    return layers


def event_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Indicators of the streamed measurements per year, state, municipality and administration type."""
    return _layers(spark, sf_dir, "event_layers").indicators()


def hybrid_state_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current state indicators: batch results and streamed new measurements in one table."""
    source = ParquetFolder(spark, sf_dir)
    states = silver_frames(source, ["estado"])["estado"]
    return with_new_measurements(coded_students(source), _layers(spark, sf_dir, "hybrid_state_indicators").parts(), resolve_abbreviations(states))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_NEW_MEASUREMENTS_SQL = r"""
SELECT DISTINCT ON (id_evento) * FROM eventos_streaming_origem
WHERE in_presenca_lp = 1 AND vl_proficiencia_lp IS NOT NULL
  AND lower(regexp_replace(tipo_evento, '^\s+|\s+$', '', 'g')) = 'nova_medicao_desempenho'
"""

EVENT_INDICATORS_SQL = f"""
SELECT nu_ano_avaliacao, co_uf, co_municipio, tp_dependencia, {MEASURES_SQL}
FROM ({_NEW_MEASUREMENTS_SQL}) GROUP BY nu_ano_avaliacao, co_uf, co_municipio, tp_dependencia
"""

HYBRID_STATE_INDICATORS_SQL = f"""
WITH r AS (
  SELECT nu_ano_avaliacao, coalesce(co_uf, 0) AS co_uf, vl_proficiencia_lp, in_alfabetizado, 0 AS evento FROM ({SILVER_STUDENTS_SQL})
  UNION ALL
  SELECT nu_ano_avaliacao, co_uf, vl_proficiencia_lp, in_alfabetizado, 1 FROM ({_NEW_MEASUREMENTS_SQL})
), a AS (SELECT nu_ano_avaliacao, co_uf, CAST(sum(evento) AS BIGINT) AS total_eventos, {MEASURES_SQL} FROM r GROUP BY nu_ano_avaliacao, co_uf),
   b AS (SELECT nu_ano_avaliacao, co_uf, {MEASURES_SQL} FROM r WHERE evento = 0 GROUP BY nu_ano_avaliacao, co_uf)
SELECT a.nu_ano_avaliacao, CAST(a.co_uf AS INTEGER) AS co_uf,
       CASE WHEN e.sg_uf IS NULL OR trim(e.sg_uf, ' ') = '' THEN 'Não Informado' ELSE e.sg_uf END AS sg_uf,
       a.total_alunos, a.total_eventos, a.media_proficiencia_lp, a.percentual_alfabetizados,
       b.media_proficiencia_lp AS media_proficiencia_lp_lote, b.percentual_alfabetizados AS percentual_alfabetizados_lote
FROM a LEFT JOIN b USING (nu_ano_avaliacao, co_uf) LEFT JOIN ({RESOLVED_ABBREVIATIONS_SQL}) e ON a.co_uf = e.co_uf
"""

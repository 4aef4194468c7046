"""Bronze layer: one table per entity consolidating every period's delivery.

Rows are copied unchanged, repeats included, under a lower-case schema
that is the widened union of the periods' columns, and stamped with the
load time, the source label and the delivery period. All deliveries of
all entities are resolved and type-checked before the first write, so a
missing or incompatible source leaves nothing half written. Each table
is replaced as a whole, so a rerun never adds rows twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import preset as P
from strata.functions.labels import decode
from strata.functions.numeric import round_ratio
from strata.operators.clean import dedupe
from strata.operators.ingest import consolidate
from strata.sources.deliveries import ParquetFolder, resolve, resolve_all
from strata.session import run_together
from strata.sources.lakehouse import Lakehouse
from strata.sources.schema import lowercase_columns, unify, widen


def bronze_frame(source, entity: str, periods: Sequence[int] = P.PERIODS, origin: str = P.BATCH_ORIGIN) -> DataFrame:
    """The bronze rows of ``entity`` as a lazy plan over its deliveries (nothing written)."""
    return consolidate(resolve(source, entity, periods), origin)


def build_bronze(
    lake: Lakehouse,
    source,
    entities: Sequence[str] = P.ENTITIES,
    periods: Sequence[int] = P.PERIODS,
    origin: str = P.BATCH_ORIGIN,
) -> DataFrame:
    """Write ``bronze_<entity>`` for each entity and return ``(tabela, n_linhas)`` per table."""
    deliveries = resolve_all(source, entities, periods)
    frames = {e: consolidate(deliveries[e], origin) for e in entities}
    names = run_together(lambda e=e: lake.overwrite(frames[e], P.BRONZE_TABLES[e], [P.PERIOD]) for e in entities)
    return lake.row_counts(names)


def update_bronze(
    lake: Lakehouse,
    source,
    periods: Sequence[int],
    entities: Sequence[str] = P.ENTITIES,
    origin: str = P.BATCH_ORIGIN,
) -> DataFrame:
    """Load ``periods`` into the stored bronze tables; ``(tabela, n_linhas)`` per table.

    A period that was loaded before is replaced; stored rows of other periods
    keep their files and load time. All deliveries are found and checked
    against the stored columns before the first write.
    """
    deliveries = resolve_all(source, entities, periods)
    frames = {e: consolidate(deliveries[e], origin) for e in entities}
    for e in entities:
        lake.schema_with(frames[e], P.BRONZE_TABLES[e])
    names = run_together(lambda e=e: lake.replace_parts(frames[e], P.BRONZE_TABLES[e], [P.PERIOD]) for e in entities)
    return lake.row_counts(names)


def schema_audit_rows(source, entities: Sequence[str] = P.ENTITIES, periods: Sequence[int] = P.PERIODS) -> list[tuple]:
    """``(entity, column, type per period..., unified type)`` for every source column.

    Fails on case-only name collisions inside one delivery and on
    numeric-versus-text conflicts between deliveries.
    """
    rows = []
    deliveries = resolve_all(source, entities, periods)
    for entity in entities:
        schemas = [lowercase_columns(d.frame).schema for d in deliveries[entity]]
        final = unify(schemas)
        for field in final.fields:
            per_period = []
            for schema in schemas:
                per_period.append(schema[field.name].dataType if field.name in schema.names else None)
            unified = None
            for t in per_period:
                unified = widen(unified, t, field.name) if t is not None else unified
            rows.append(
                (entity, field.name, *[t.simpleString() if t else None for t in per_period], unified.simpleString())
            )
    return rows


# ---------------------------------------------------------------- named queries


def bronze_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the four bronze tables and report rows written per table."""
    lake = Lakehouse.for_run(spark, "bronze_layer")
    return build_bronze(lake, ParquetFolder(spark, sf_dir))


def _one_bronze_table(spark: SparkSession, sf_dir: str, entity: str) -> DataFrame:
    lake = Lakehouse.for_run(spark, f"bronze_{entity}")
    build_bronze(lake, ParquetFolder(spark, sf_dir), [entity])
    return lake.read(P.BRONZE_TABLES[entity])


def bronze_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored bronze pupil results of both deliveries, with lineage and the evolved schema."""
    return _one_bronze_table(spark, sf_dir, "aluno")


def bronze_municipalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored bronze municipality lookup rows of both deliveries."""
    return _one_bronze_table(spark, sf_dir, "municipio")


def bronze_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored bronze state lookup rows of both deliveries."""
    return _one_bronze_table(spark, sf_dir, "estado")


def bronze_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored bronze test-item rows of both deliveries, with the later extra column."""
    return _one_bronze_table(spark, sf_dir, "item")


def source_schema_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per entity and column: its type in each delivery and the type bronze will use."""
    rows = schema_audit_rows(ParquetFolder(spark, sf_dir))
    schema = T.StructType(
        [
            T.StructField("entidade", T.StringType()),
            T.StructField("coluna", T.StringType()),
            *[T.StructField(f"tipo_{p}", T.StringType()) for p in P.PERIODS],
            T.StructField("tipo_final", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _distinct_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze pupil rows with rows equal in all source columns and period kept once."""
    rows = bronze_frame(ParquetFolder(spark, sf_dir), "aluno")
    return dedupe(rows, ignore=P.DEDUPE_IGNORED, rows=rows.count())


def participation_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attendance per year and state before the presence filter, after removing exact repeats."""
    rows = _distinct_students(spark, sf_dir)
    presence = F.col(P.PRESENCE)
    out = rows.groupBy(P.YEAR, P.STATE).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(presence == 1).alias("presentes"),
        F.count_if(presence == 0).alias("ausentes"),
    )
    return out.select(
        P.YEAR,
        P.STATE,
        "total",
        "presentes",
        "ausentes",
        (F.col("total") - F.col("presentes") - F.col("ausentes")).alias("sem_informacao"),
        round_ratio("presentes * 100", "total").alias("percentual_presenca"),
    )


def presence_status_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per year and presence label, before the presence filter removes the distinction."""
    rows = _distinct_students(spark, sf_dir)
    labelled = rows.select(P.YEAR, decode(P.PRESENCE, P.PRESENCE_LABELS, P.NOT_INFORMED).alias("status_presenca_lp"))
    return labelled.groupBy(P.YEAR, "status_presenca_lp").agg(F.count(F.lit(1)).alias("total"))


def late_period_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows whose own assessment year differs from the period of the delivery that brought them."""
    rows = bronze_frame(ParquetFolder(spark, sf_dir), "aluno")
    differs = F.col(P.YEAR).isNull() | (F.col(P.YEAR) != F.col(P.PERIOD))
    return rows.filter(differs).groupBy(P.PERIOD, P.YEAR).agg(F.count(F.lit(1)).alias("n_linhas"))


def cross_period_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pupil results delivered unchanged in both periods, per assessment year.

    One aggregation over the nine delivered columns counts each content's
    rows per delivery; contents seen in both are then counted per year.
    """
    first, second = P.PERIODS
    rows = bronze_frame(ParquetFolder(spark, sf_dir), "aluno")
    period = F.col(P.PERIOD)
    contents = rows.groupBy(*P.STUDENT_COLUMNS).agg(
        F.count_if(period == first).alias("_first"),
        F.count_if(period == second).alias("_second"),
    )
    both = contents.filter((F.col("_first") > 0) & (F.col("_second") > 0))
    return both.groupBy(P.YEAR).agg(
        F.count(F.lit(1)).alias("n_conteudos"),
        F.sum(F.col("_first") + F.col("_second")).cast("bigint").alias("n_linhas"),
    )



# ---------------------------------------------------------------- cross-check SQL (DuckDB)
# Independent statements of what the bronze-level queries return, over the
# source tables registered as views under their own names. The load time is
# left out: it is only fixed within one run.

BRONZE_STUDENTS_SQL = """
SELECT id_aluno, id_escola, nu_ano_avaliacao, co_uf, CAST(co_municipio AS BIGINT) AS co_municipio,
       tp_dependencia, vl_proficiencia_lp, in_alfabetizado, in_presenca_lp,
       CAST(NULL AS DOUBLE) AS vl_peso_aluno_lp, 'BigQuery' AS origem, 2024 AS periodo_origem
FROM df_aluno_24
UNION ALL
SELECT id_aluno, id_escola, nu_ano_avaliacao, co_uf, CAST(co_municipio AS BIGINT), tp_dependencia,
       vl_proficiencia_lp, in_alfabetizado, in_presenca_lp, vl_peso_aluno_lp, 'BigQuery', 2025
FROM df_aluno_25
"""

BRONZE_MUNICIPALITIES_SQL = """
SELECT co_municipio, no_municipio, co_uf, 'BigQuery' AS origem, 2024 AS periodo_origem FROM df_municipio_24
UNION ALL
SELECT co_municipio, no_municipio, co_uf, 'BigQuery', 2025 FROM df_municipio_25
"""

BRONZE_STATES_SQL = """
SELECT co_uf, sg_uf, no_uf, 'BigQuery' AS origem, 2024 AS periodo_origem FROM df_estado_24
UNION ALL
SELECT co_uf, sg_uf, no_uf, 'BigQuery', 2025 FROM df_estado_25
"""

BRONZE_ITEMS_SQL = """
SELECT co_item, co_habilidade, tx_descritor, vl_param_a, vl_param_b, vl_param_c, in_item_anulado,
       CAST(NULL AS VARCHAR) AS tp_formato, 'BigQuery' AS origem, 2024 AS periodo_origem
FROM df_item_24
UNION ALL
SELECT co_item, co_habilidade, tx_descritor, vl_param_a, vl_param_b, vl_param_c, in_item_anulado,
       tp_formato, 'BigQuery', 2025
FROM df_item_25
"""

BRONZE_LAYER_COUNTS_SQL = """
SELECT 'bronze_aluno' AS tabela, CAST((SELECT count(*) FROM df_aluno_24) + (SELECT count(*) FROM df_aluno_25) AS BIGINT) AS n_linhas
UNION ALL SELECT 'bronze_municipio', CAST((SELECT count(*) FROM df_municipio_24) + (SELECT count(*) FROM df_municipio_25) AS BIGINT)
UNION ALL SELECT 'bronze_estado', CAST((SELECT count(*) FROM df_estado_24) + (SELECT count(*) FROM df_estado_25) AS BIGINT)
UNION ALL SELECT 'bronze_item', CAST((SELECT count(*) FROM df_item_24) + (SELECT count(*) FROM df_item_25) AS BIGINT)
"""

PARTICIPATION_BY_STATE_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM ({BRONZE_STUDENTS_SQL}))
SELECT nu_ano_avaliacao, co_uf,
       CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE in_presenca_lp = 1) AS BIGINT) AS presentes,
       CAST(count(*) FILTER (WHERE in_presenca_lp = 0) AS BIGINT) AS ausentes,
       CAST(count(*) - count(*) FILTER (WHERE in_presenca_lp = 1) - count(*) FILTER (WHERE in_presenca_lp = 0) AS BIGINT) AS sem_informacao,
       CAST((2 * 10000 * count(*) FILTER (WHERE in_presenca_lp = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
           AS percentual_presenca
FROM rows GROUP BY nu_ano_avaliacao, co_uf
"""

PRESENCE_STATUS_LABELS_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM ({BRONZE_STUDENTS_SQL}))
SELECT nu_ano_avaliacao,
       CASE in_presenca_lp WHEN 1 THEN 'Presente' WHEN 0 THEN 'Ausente' ELSE 'Não Informado' END
           AS status_presenca_lp,
       CAST(count(*) AS BIGINT) AS total
FROM rows GROUP BY ALL
"""

LATE_PERIOD_ROWS_SQL = f"""
SELECT periodo_origem, nu_ano_avaliacao, CAST(count(*) AS BIGINT) AS n_linhas
FROM ({BRONZE_STUDENTS_SQL})
WHERE nu_ano_avaliacao IS NULL OR nu_ano_avaliacao <> periodo_origem
GROUP BY ALL
"""

CROSS_PERIOD_REPEATS_SQL = f"""
WITH c AS (
  SELECT id_aluno, id_escola, nu_ano_avaliacao, co_uf, co_municipio, tp_dependencia,
         vl_proficiencia_lp, in_alfabetizado, in_presenca_lp,
         count(*) FILTER (WHERE periodo_origem = 2024) AS a, count(*) FILTER (WHERE periodo_origem = 2025) AS b
  FROM ({BRONZE_STUDENTS_SQL}) GROUP BY ALL
)
SELECT nu_ano_avaliacao, CAST(count(*) AS BIGINT) AS n_conteudos, CAST(sum(a + b) AS BIGINT) AS n_linhas
FROM c WHERE a > 0 AND b > 0 GROUP BY nu_ano_avaliacao
"""

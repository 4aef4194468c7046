"""Silver layer: cleaned copies of the bronze tables.

Cleaning runs in a fixed order: column names to lower case; rows equal in
every column but the load time and source label kept once (the delivery
period counts, NULLs compare equal); for pupils, only rows present at the
test and with a score; finally every string column trimmed of U+0020
spaces. Deduplication precedes trimming, so rows that differ only in
padding both survive.

The layer job records the cleaning funnel and the NULL profile with
``DataFrame.observe`` while it writes, so the audits cost no extra pass.
Observed metrics are for monitoring: if Spark re-runs a finished stage
after losing an executor, they can count those rows twice. The exact
audits are the ``cleaning_funnel`` and ``silver_null_profile`` queries.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata import preset as P
from strata.operators.audit import funnel, null_profile, null_profile_metrics
from strata.operators.clean import (
    dedupe,
    dedupe_by,
    keep_equal,
    keep_not_null,
    lowercase_columns,
    project,
    trim_strings,
)
from strata.plans.bronze import (
    BRONZE_ITEMS_SQL,
    BRONZE_MUNICIPALITIES_SQL,
    BRONZE_STATES_SQL,
    BRONZE_STUDENTS_SQL,
    bronze_frame,
    build_bronze,
)
from strata.operators.ingest import consolidate
from strata.sources.deliveries import ParquetFolder, resolve_all
from strata.session import run_together
from strata.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def student_steps() -> list[tuple[str, Column]]:
    """``(stage, condition)`` of the pupil row filters, in the order they apply."""
    return [
        ("presence", F.col(P.PRESENCE) == F.lit(1)),
        ("score", F.col(P.SCORE).isNotNull()),
    ]


def clean(bronze: DataFrame, entity: str) -> DataFrame:
    """Silver rows of ``entity`` from its bronze rows, as a lazy plan."""
    df = dedupe(lowercase_columns(bronze), ignore=P.DEDUPE_IGNORED, rows=bronze.count() if entity == "aluno" else 0)
    if entity == "aluno":
        df = keep_not_null(keep_equal(df, P.PRESENCE, 1), [P.SCORE])
    return trim_strings(df)


def assessed_rows(source) -> DataFrame:
    """Delivered pupil rows that were present and scored, repeats included: enough for distinct counts."""
    return keep_not_null(keep_equal(bronze_frame(source, "aluno"), P.PRESENCE, 1), [P.SCORE])


def silver_frame(source, entity: str) -> DataFrame:
    """Silver rows of ``entity`` straight from its deliveries (nothing written)."""
    return clean(bronze_frame(source, entity), entity)


def silver_frames(source, entities, periods=P.PERIODS, origin: str = P.BATCH_ORIGIN) -> dict[str, DataFrame]:
    """Silver rows of several entities straight from their deliveries, opened together."""
    deliveries = resolve_all(source, entities, periods)
    return {e: clean(consolidate(deliveries[e], origin), e) for e in entities}


@dataclass
class SilverReport:
    """Counts recorded while a silver table was written."""

    table: str
    funnel: dict[str, int] = field(default_factory=dict)
    nulls: dict[str, int] = field(default_factory=dict)


def write_silver_table(lake: Lakehouse, entity: str) -> SilverReport:
    """Clean ``bronze_<entity>`` into ``silver_<entity>`` (data and schema replaced).

    Row counts before and after deduplication (and after each pupil filter)
    and the NULL count of every output column are observed during the write.
    """
    source_table = P.BRONZE_TABLES[entity]
    target = P.SILVER_TABLES[entity]
    seen_in = Observation(f"{target}_in")
    seen_dedupe = Observation(f"{target}_dedupe")
    seen_out = Observation(f"{target}_nulls")

    stored = lowercase_columns(lake.read(source_table))
    # one label per kind of load, whatever the number of rows
    labels = [r[0] for r in stored.select(P.ORIGIN).where(F.col(P.ORIGIN).isNotNull()).distinct().collect()]
    bronze = stored.observe(seen_in, F.count(F.lit(1)).alias("bronze"))
    deduped = dedupe(bronze, ignore=P.DEDUPE_IGNORED, labels={P.ORIGIN: labels}, rows=stored.count() if entity == "aluno" else 0)
    metrics = [F.count(F.lit(1)).alias("dedupe")]
    if entity == "aluno":
        cumulative = None
        for name, cond in student_steps():
            cumulative = cond if cumulative is None else cumulative & cond
            metrics.append(F.count_if(cumulative).alias(name))
    # Observing after the dedupe keeps the row filters above it, so the counts are exact.
    deduped = deduped.observe(seen_dedupe, *metrics)
    if entity == "aluno":
        deduped = keep_not_null(keep_equal(deduped, P.PRESENCE, 1), [P.SCORE])
    cleaned = trim_strings(deduped)
    cleaned = cleaned.observe(seen_out, *null_profile_metrics(cleaned))
    lake.overwrite(cleaned, target)

    report = SilverReport(target)
    report.funnel = {**seen_in.get, **seen_dedupe.get}
    report.nulls = dict(seen_out.get)
    log.info("%s funnel %s", target, report.funnel)
    log.info("%s NULL counts %s", target, report.nulls)
    return report


def build_silver(lake: Lakehouse, entities: Sequence[str] = P.ENTITIES) -> tuple[DataFrame, list[SilverReport]]:
    """Write every ``silver_<entity>``; return ``(tabela, n_linhas)`` per table and the audits."""
    reports = run_together(lambda e=e: write_silver_table(lake, e) for e in entities)
    return lake.row_counts([r.table for r in reports]), reports


def resolve_names(municipalities: DataFrame) -> DataFrame:
    """One ``(co_municipio, no_municipio)`` per code: latest delivery first, then greatest name.

    Names compare by Unicode code point and a NULL name ranks below every
    string. One aggregate over a lookup of fixed size.
    """
    return dedupe_by(municipalities, [P.MUNICIPALITY], [P.PERIOD, P.MUNICIPALITY_NAME], [P.MUNICIPALITY_NAME])


def resolve_abbreviations(states: DataFrame) -> DataFrame:
    """One ``(co_uf, sg_uf)`` per code: latest delivery first, then greatest abbreviation."""
    return dedupe_by(states, [P.STATE], [P.PERIOD, P.STATE_NAME], [P.STATE_NAME])


# ---------------------------------------------------------------- named queries


def silver_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild bronze, then the four silver tables from it; rows written per silver table."""
    lake = Lakehouse.for_run(spark, "silver_layer")
    build_bronze(lake, ParquetFolder(spark, sf_dir))
    counts, _ = build_silver(lake)
    return counts


def _silver_table(spark: SparkSession, sf_dir: str, entity: str) -> DataFrame:
    lake = Lakehouse.for_run(spark, f"silver_{entity}")
    build_bronze(lake, ParquetFolder(spark, sf_dir), [entity])
    write_silver_table(lake, entity)
    return lake.read(P.SILVER_TABLES[entity])


def silver_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored silver pupil rows: deduplicated, present, scored and trimmed."""
    return _silver_table(spark, sf_dir, "aluno")


def silver_municipalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored silver municipality lookup rows: deduplicated and trimmed."""
    return _silver_table(spark, sf_dir, "municipio")


def silver_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored silver state lookup rows: deduplicated and trimmed."""
    return _silver_table(spark, sf_dir, "estado")


def silver_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored silver test-item rows: deduplicated and trimmed."""
    return _silver_table(spark, sf_dir, "item")


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pupil rows surviving each cleaning step: all, deduplicated, present, scored."""
    bronze = bronze_frame(ParquetFolder(spark, sf_dir), "aluno")
    keys = [c for c in bronze.columns if c not in P.DEDUPE_IGNORED]
    return funnel(bronze, keys, student_steps())


def silver_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL count of every column of the cleaned pupil rows, as one row."""
    return null_profile(silver_frame(ParquetFolder(spark, sf_dir), "aluno"))


def conflicting_student_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pupils whose cleaned results for one year disagree (two or more versions).

    Two aggregates, each combined per task before its shuffle: one row per
    version, then one row per pupil and year. A pupil id holding a large
    share of the rows is thus reduced to one row per task at every step and
    never gathered raw into one task.
    """
    rows = project(silver_frame(ParquetFolder(spark, sf_dir), "aluno"), P.STUDENT_COLUMNS)
    versions = rows.groupBy(*P.STUDENT_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    per_pupil = versions.groupBy(P.STUDENT, P.YEAR).agg(
        F.count(F.lit(1)).alias("n_versoes"),
        F.sum("_rows").cast("bigint").alias("n_linhas"),
        F.min(P.SCORE).alias("min_proficiencia"),
        F.max(P.SCORE).alias("max_proficiencia"),
    )
    return per_pupil.filter(F.col("n_versoes") >= 2)


def flag_score_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per year, cleaned rows whose delivered flag disagrees with the inclusive 743 cut."""
    rows = silver_frame(ParquetFolder(spark, sf_dir), "aluno")
    flag, score = F.col(P.FLAG), F.col(P.SCORE)
    cut = F.lit(P.LITERACY_CUT)
    return rows.groupBy(P.YEAR).agg(
        F.count(flag).alias("n_com_indicador"),
        F.count_if((flag == 1) & (score < cut)).alias("n_1_abaixo"),
        F.count_if((flag == 0) & (score >= cut)).alias("n_0_acima"),
    )


def resolve_municipality_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The one name per municipality code used for enrichment."""
    return resolve_names(silver_frame(ParquetFolder(spark, sf_dir), "municipio"))


def resolve_state_abbreviations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The one abbreviation per state code used for enrichment."""
    return resolve_abbreviations(silver_frame(ParquetFolder(spark, sf_dir), "estado"))


def unmatched_territory_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipality codes of cleaned pupil rows that the lookup does not know, with row counts.

    Pupil rows are first reduced to one count per code (partial aggregation
    before the shuffle), then anti-joined with the lookup's codes.
    """
    source = ParquetFolder(spark, sf_dir)
    students = silver_frame(source, "aluno").filter(F.col(P.MUNICIPALITY).isNotNull())
    per_code = students.groupBy(P.MUNICIPALITY).agg(F.count(F.lit(1)).alias("n_alunos"))
    known = silver_frame(source, "municipio").select(F.col(P.MUNICIPALITY).cast("bigint").alias("_code")).distinct()
    return per_code.join(known, per_code[P.MUNICIPALITY] == known["_code"], "left_anti")


def municipality_name_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipality codes whose cleaned name differs between the two deliveries."""
    first, second = P.PERIODS
    rows = silver_frame(ParquetFolder(spark, sf_dir), "municipio")
    name = F.col(P.MUNICIPALITY_NAME)
    usable = name.isNotNull() & (name != F.lit(""))
    per_code = rows.groupBy(P.MUNICIPALITY).agg(
        F.max(F.when(usable & (F.col(P.PERIOD) == first), name)).alias(f"no_municipio_{first}"),
        F.max(F.when(usable & (F.col(P.PERIOD) == second), name)).alias(f"no_municipio_{second}"),
    )
    a, b = F.col(f"no_municipio_{first}"), F.col(f"no_municipio_{second}")
    return per_code.filter(a.isNotNull() & b.isNotNull() & (a != b))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)
# Independent statements of the silver-level results over the source views.
# The load time is left out: it is only fixed within one run.

SILVER_STUDENTS_SQL = f"""
SELECT DISTINCT * FROM ({BRONZE_STUDENTS_SQL})
WHERE in_presenca_lp = 1 AND vl_proficiencia_lp IS NOT NULL
"""

SILVER_MUNICIPALITIES_SQL = f"""
SELECT co_municipio, trim(no_municipio, ' ') AS no_municipio, co_uf, origem, periodo_origem
FROM (SELECT DISTINCT * FROM ({BRONZE_MUNICIPALITIES_SQL}))
"""

SILVER_STATES_SQL = f"""
SELECT co_uf, trim(sg_uf, ' ') AS sg_uf, trim(no_uf, ' ') AS no_uf, origem, periodo_origem
FROM (SELECT DISTINCT * FROM ({BRONZE_STATES_SQL}))
"""

SILVER_ITEMS_SQL = f"""
SELECT co_item, trim(co_habilidade, ' ') AS co_habilidade, trim(tx_descritor, ' ') AS tx_descritor,
       vl_param_a, vl_param_b, vl_param_c, in_item_anulado, trim(tp_formato, ' ') AS tp_formato,
       origem, periodo_origem
FROM (SELECT DISTINCT * FROM ({BRONZE_ITEMS_SQL}))
"""

SILVER_LAYER_COUNTS_SQL = f"""
SELECT 'silver_aluno' AS tabela, CAST(count(*) AS BIGINT) AS n_linhas FROM ({SILVER_STUDENTS_SQL})
UNION ALL SELECT 'silver_municipio', CAST(count(*) AS BIGINT) FROM ({SILVER_MUNICIPALITIES_SQL})
UNION ALL SELECT 'silver_estado', CAST(count(*) AS BIGINT) FROM ({SILVER_STATES_SQL})
UNION ALL SELECT 'silver_item', CAST(count(*) AS BIGINT) FROM ({SILVER_ITEMS_SQL})
"""

CLEANING_FUNNEL_SQL = f"""
WITH b AS ({BRONZE_STUDENTS_SQL}), d AS (SELECT DISTINCT * FROM b)
SELECT CAST(1 AS INTEGER) AS step, 'bronze' AS stage, CAST((SELECT count(*) FROM b) AS BIGINT) AS n_rows
UNION ALL SELECT 2, 'dedupe', (SELECT count(*) FROM d)
UNION ALL SELECT 3, 'presence', (SELECT count(*) FROM d WHERE in_presenca_lp = 1)
UNION ALL SELECT 4, 'score', (SELECT count(*) FROM d WHERE in_presenca_lp = 1 AND vl_proficiencia_lp IS NOT NULL)
"""

SILVER_NULL_PROFILE_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE id_aluno IS NULL) AS BIGINT) AS id_aluno,
       CAST(count(*) FILTER (WHERE id_escola IS NULL) AS BIGINT) AS id_escola,
       CAST(count(*) FILTER (WHERE nu_ano_avaliacao IS NULL) AS BIGINT) AS nu_ano_avaliacao,
       CAST(count(*) FILTER (WHERE co_uf IS NULL) AS BIGINT) AS co_uf,
       CAST(count(*) FILTER (WHERE co_municipio IS NULL) AS BIGINT) AS co_municipio,
       CAST(count(*) FILTER (WHERE tp_dependencia IS NULL) AS BIGINT) AS tp_dependencia,
       CAST(count(*) FILTER (WHERE vl_proficiencia_lp IS NULL) AS BIGINT) AS vl_proficiencia_lp,
       CAST(count(*) FILTER (WHERE in_alfabetizado IS NULL) AS BIGINT) AS in_alfabetizado,
       CAST(count(*) FILTER (WHERE in_presenca_lp IS NULL) AS BIGINT) AS in_presenca_lp,
       CAST(count(*) FILTER (WHERE vl_peso_aluno_lp IS NULL) AS BIGINT) AS vl_peso_aluno_lp,
       CAST(0 AS BIGINT) AS dt_ingestao,
       CAST(count(*) FILTER (WHERE origem IS NULL) AS BIGINT) AS origem,
       CAST(count(*) FILTER (WHERE periodo_origem IS NULL) AS BIGINT) AS periodo_origem
FROM ({SILVER_STUDENTS_SQL})
"""

CONFLICTING_STUDENT_RECORDS_SQL = f"""
WITH v AS (
  SELECT id_aluno, id_escola, nu_ano_avaliacao, co_uf, co_municipio, tp_dependencia,
         vl_proficiencia_lp, in_alfabetizado, in_presenca_lp, count(*) AS n
  FROM ({SILVER_STUDENTS_SQL}) GROUP BY ALL
)
SELECT id_aluno, nu_ano_avaliacao, CAST(count(*) AS BIGINT) AS n_versoes, CAST(sum(n) AS BIGINT) AS n_linhas,
       min(vl_proficiencia_lp) AS min_proficiencia, max(vl_proficiencia_lp) AS max_proficiencia
FROM v GROUP BY id_aluno, nu_ano_avaliacao HAVING count(*) >= 2
"""

FLAG_SCORE_DISAGREEMENT_SQL = f"""
SELECT nu_ano_avaliacao,
       CAST(count(in_alfabetizado) AS BIGINT) AS n_com_indicador,
       CAST(count(*) FILTER (WHERE in_alfabetizado = 1 AND vl_proficiencia_lp < 743) AS BIGINT) AS n_1_abaixo,
       CAST(count(*) FILTER (WHERE in_alfabetizado = 0 AND vl_proficiencia_lp >= 743) AS BIGINT) AS n_0_acima
FROM ({SILVER_STUDENTS_SQL}) GROUP BY nu_ano_avaliacao
"""

RESOLVED_NAMES_SQL = f"""
SELECT co_municipio, no_municipio FROM (
  SELECT co_municipio, no_municipio,
         row_number() OVER (PARTITION BY co_municipio ORDER BY periodo_origem DESC, no_municipio DESC NULLS LAST) AS rn
  FROM ({SILVER_MUNICIPALITIES_SQL})
) WHERE rn = 1
"""

RESOLVED_ABBREVIATIONS_SQL = f"""
SELECT co_uf, sg_uf FROM (
  SELECT co_uf, sg_uf,
         row_number() OVER (PARTITION BY co_uf ORDER BY periodo_origem DESC, sg_uf DESC NULLS LAST) AS rn
  FROM ({SILVER_STATES_SQL})
) WHERE rn = 1
"""

UNMATCHED_TERRITORY_CODES_SQL = f"""
WITH m AS ({SILVER_MUNICIPALITIES_SQL})
SELECT co_municipio, CAST(count(*) AS BIGINT) AS n_alunos
FROM ({SILVER_STUDENTS_SQL}) s
WHERE co_municipio IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m WHERE m.co_municipio = s.co_municipio)
GROUP BY co_municipio
"""

MUNICIPALITY_NAME_DRIFT_SQL = f"""
SELECT * FROM (
  SELECT co_municipio,
         max(no_municipio) FILTER (WHERE periodo_origem = 2024 AND no_municipio <> '') AS no_municipio_2024,
         max(no_municipio) FILTER (WHERE periodo_origem = 2025 AND no_municipio <> '') AS no_municipio_2025
  FROM ({SILVER_MUNICIPALITIES_SQL}) GROUP BY co_municipio
) WHERE no_municipio_2024 IS NOT NULL AND no_municipio_2025 IS NOT NULL AND no_municipio_2024 <> no_municipio_2025
"""

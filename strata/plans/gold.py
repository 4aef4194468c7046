"""Gold layer: enriched pupil rows and literacy indicators at three grains.

Enrichment left-joins each cleaned pupil row to one municipality name and
one state abbreviation per code (latest delivery wins), then replaces NULL
codes with 0 and blank names with ``Não Informado``, and adds readable
labels. The lookups are of fixed size, so they are broadcast once their
row count has been checked and the pupil table is never shuffled for them.

Indicators come from one aggregation of the pupil rows into exact parts
at the finest grain (year, state, municipality, administration type);
the state and national tables roll those parts up, so the pupil table is
scanned once for all three. Every gold table is laid out by assessment
year, so a year filter reads only that year's folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata import preset as P
from strata.functions.labels import decode
from strata.operators.audit import reconcile, require_rows, row_count
from strata.operators.clean import distinct_keys, project
from strata.operators.enrich import fill_codes, fill_labels, lookup
from strata.operators.indicators import PARTS, indicator_table, measure_parts, series_window
from strata.plans.bronze import build_bronze
from strata.plans.silver import (
    RESOLVED_ABBREVIATIONS_SQL,
    RESOLVED_NAMES_SQL,
    SILVER_STUDENTS_SQL,
    build_silver,
    resolve_abbreviations,
    resolve_names,
    silver_frames,
)
from strata.session import cut_lineage, run_together
from strata.sources.deliveries import ParquetFolder
from strata.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def enrich_students(students: DataFrame, names: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Gold pupil rows: silver rows with territory names, defaults and status labels.

    ``names`` and ``abbreviations`` hold one row per code, so no pupil row is
    dropped or repeated. Unmatched codes keep their value and get the
    default name; NULL codes become 0. The literacy flag is never recomputed.
    """
    facts = project(students, P.STUDENT_COLUMNS)
    out = lookup(facts, names.select(P.MUNICIPALITY, P.MUNICIPALITY_NAME), P.MUNICIPALITY)
    out = lookup(out, abbreviations.select(P.STATE, P.STATE_NAME), P.STATE)
    out = fill_codes(out, [P.MUNICIPALITY, P.STATE, P.ADMINISTRATION], 0)
    out = fill_labels(out, [P.MUNICIPALITY_NAME, P.STATE_NAME], P.NOT_INFORMED)
    out = out.withColumns(
        {
            "status_alfabetizacao": decode(P.FLAG, P.LITERATE_LABELS, P.NOT_LITERATE_LABEL),
            "status_presenca_lp": decode(P.PRESENCE, P.PRESENCE_LABELS, P.NOT_INFORMED),
            P.ADMINISTRATION_LABEL: decode(P.ADMINISTRATION, P.ADMINISTRATION_LABELS, P.NOT_INFORMED),
        }
    )
    return project(out, P.GOLD_STUDENT_COLUMNS)


def coded_students(source) -> DataFrame:
    """The gold pupil rows without names and labels: silver rows whose missing codes are 0 (nothing written)."""
    return _with_codes(silver_frames(source, ["aluno"])["aluno"])


def _with_codes(students: DataFrame) -> DataFrame:
    return fill_codes(project(students, P.STUDENT_COLUMNS), [P.MUNICIPALITY, P.STATE, P.ADMINISTRATION], 0)


def gold_student_frame(source) -> DataFrame:
    """Gold pupil rows straight from the deliveries, as one lazy plan (nothing written)."""
    silver = silver_frames(source, ("aluno", "municipio", "estado"))
    return enrich_students(
        silver["aluno"],
        resolve_names(silver["municipio"]),
        resolve_abbreviations(silver["estado"]),
    )


def student_parts(students: DataFrame) -> DataFrame:
    """Exact measure parts of gold pupil rows per (year, state, municipality, administration type) with names.

    A code has one name: should a lookup name code 0, that name also holds for
    the pupils whose missing code became 0.
    """
    parts = measure_parts(students, P.MUNICIPAL_KEYS)
    name = lambda c: F.max(F.struct(F.col(c) != P.NOT_INFORMED, F.col(c).alias("name")))["name"].alias(c)
    merged = parts.groupBy(*P.TERRITORY_KEYS).agg(name(P.STATE_NAME), name(P.MUNICIPALITY_NAME), *[F.sum(p).alias(p) for p in PARTS])
    return project(merged, [*P.MUNICIPAL_KEYS, *PARTS])


def territory_parts(source) -> DataFrame:
    """The same parts straight from the deliveries; names are looked up for territories, not for pupils."""
    silver = silver_frames(source, ("aluno", "municipio", "estado"))
    parts = measure_parts(_with_codes(silver["aluno"]), P.TERRITORY_KEYS)
    parts = lookup(parts, resolve_names(silver["municipio"]), P.MUNICIPALITY)
    parts = lookup(parts, resolve_abbreviations(silver["estado"]), P.STATE)
    return project(fill_labels(parts, [P.MUNICIPALITY_NAME, P.STATE_NAME], P.NOT_INFORMED), [*P.MUNICIPAL_KEYS, *PARTS])


def municipal_indicators(parts: DataFrame) -> DataFrame:
    """Indicators per year, state, municipality and administration type, with year-over-year change."""
    return indicator_table(parts, P.MUNICIPAL_KEYS, P.MUNICIPAL_SERIES, P.YEAR)


def state_indicators(parts: DataFrame) -> DataFrame:
    """Indicators per year and state, with change against the state's previous assessed year."""
    return indicator_table(parts, P.STATE_KEYS, P.STATE_SERIES, P.YEAR)


def national_indicators(parts: DataFrame) -> DataFrame:
    """Indicators per year, with change against the previous assessed year."""
    return indicator_table(parts, P.NATIONAL_KEYS, P.NATIONAL_SERIES, P.YEAR)


INDICATOR_TABLES = {
    P.GOLD_MUNICIPAL: municipal_indicators,
    P.GOLD_STATE: state_indicators,
    P.GOLD_NATIONAL: national_indicators,
}


@dataclass
class GoldReport:
    """Row counts recorded while the gold tables were written."""

    rows_before: int = 0
    rows_after: int = 0
    tables: list[str] = field(default_factory=list)


def write_gold_students(lake: Lakehouse, students: DataFrame, names: DataFrame, abbreviations: DataFrame) -> GoldReport:
    """Write ``gold_aluno`` laid out by year; pupil rows before and after enrichment are observed."""
    before, after = Observation("gold_rows_before"), Observation("gold_rows_after")
    students = students.observe(before, F.count(F.lit(1)).alias("n"))
    gold = enrich_students(students, names, abbreviations).observe(after, F.count(F.lit(1)).alias("n"))
    lake.overwrite(gold, P.GOLD_STUDENTS, partition_by=[P.YEAR])
    report = GoldReport(before.get["n"], after.get["n"], [P.GOLD_STUDENTS])
    log.info("pupil rows before enrichment %d, after %d", report.rows_before, report.rows_after)
    return report


def write_indicator_tables(lake: Lakehouse, tables=tuple(INDICATOR_TABLES)) -> list[str]:
    """Write the requested indicator tables from one scan of the stored ``gold_aluno``."""
    parts = cut_lineage(student_parts(lake.read(P.GOLD_STUDENTS)))
    return run_together(
        lambda name=name: lake.overwrite(INDICATOR_TABLES[name](parts), name, partition_by=[P.YEAR]) for name in tables
    )


def build_gold(lake: Lakehouse) -> tuple[DataFrame, GoldReport]:
    """Write the four gold tables from the stored silver tables; ``(tabela, n_linhas)`` per table."""
    report = write_gold_students(
        lake,
        lake.read(P.SILVER_TABLES["aluno"]),
        resolve_names(lake.read(P.SILVER_TABLES["municipio"])),
        resolve_abbreviations(lake.read(P.SILVER_TABLES["estado"])),
    )
    report.tables += write_indicator_tables(lake)
    return lake.row_counts(report.tables), report


def _gold_students_stored(spark: SparkSession, sf_dir: str, label: str) -> Lakehouse:
    """A run lakehouse holding ``gold_aluno`` built straight from the deliveries."""
    silver = silver_frames(ParquetFolder(spark, sf_dir), ("aluno", "municipio", "estado"))
    lake = Lakehouse.for_run(spark, label)
    write_gold_students(lake, silver["aluno"], resolve_names(silver["municipio"]), resolve_abbreviations(silver["estado"]))
    return lake


# ---------------------------------------------------------------- named queries


def gold_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild bronze and silver, then the four gold tables; rows written per gold table."""
    lake = Lakehouse.for_run(spark, "gold_layer")
    build_bronze(lake, ParquetFolder(spark, sf_dir), ["aluno", "municipio", "estado"])
    build_silver(lake, ["aluno", "municipio", "estado"])
    counts, _ = build_gold(lake)
    return counts


def gold_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored gold pupil rows: enriched, defaulted and labelled."""
    lake = _gold_students_stored(spark, sf_dir, "gold_students")
    return lake.read(P.GOLD_STUDENTS)


def _one_indicator_table(spark: SparkSession, sf_dir: str, name: str, label: str) -> DataFrame:
    lake = Lakehouse.for_run(spark, label)
    parts = territory_parts(ParquetFolder(spark, sf_dir))
    lake.overwrite(INDICATOR_TABLES[name](parts), name, partition_by=[P.YEAR])
    return lake.read(name)


def gold_municipal_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored municipal indicators with year-over-year change."""
    return _one_indicator_table(spark, sf_dir, P.GOLD_MUNICIPAL, "gold_municipal_indicators")


def gold_state_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored state indicators with year-over-year change."""
    return _one_indicator_table(spark, sf_dir, P.GOLD_STATE, "gold_state_indicators")


def gold_national_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored national indicators with year-over-year change."""
    return _one_indicator_table(spark, sf_dir, P.GOLD_NATIONAL, "gold_national_indicators")


def enrichment_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pupil rows before and after enrichment, which must be equal.

    The enriched rows are counted as stored: a count of the lazy plan would
    skip lookups whose columns it does not need.
    """
    before = silver_frames(ParquetFolder(spark, sf_dir), ("aluno",))["aluno"]
    return reconcile(before, _gold_students_stored(spark, sf_dir, "enrichment_reconciliation").read(P.GOLD_STUDENTS))


def nonempty_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fail when the municipal indicator table is empty, else report its row count."""
    table = municipal_indicators(territory_parts(ParquetFolder(spark, sf_dir)))
    table = cut_lineage(table)
    require_rows(table, f"{P.GOLD_MUNICIPAL} is empty")
    return row_count(table)


def indicator_grain_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per year: pupil rows against the pupil totals of each indicator table.

    The pupil table is stored once; the indicator tables are computed from
    it independently of the row count, so lost or doubled groups show up.
    """
    lake = _gold_students_stored(spark, sf_dir, "indicator_grain_reconciliation")
    write_indicator_tables(lake)
    pupils = lake.read(P.GOLD_STUDENTS).groupBy(P.YEAR).agg(F.count(F.lit(1)).alias("n_alunos"))
    sums = [
        lake.read(name).groupBy(P.YEAR).agg(F.sum("total_alunos").cast("bigint").alias(alias))
        for name, alias in (
            (P.GOLD_MUNICIPAL, "soma_municipal"),
            (P.GOLD_STATE, "soma_estadual"),
            (P.GOLD_NATIONAL, "total_nacional"),
        )
    ]
    out = pupils
    for s in sums:
        out = out.join(s, P.YEAR, "left")
    return out


def indicator_year_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipal indicator rows whose previous assessed year is more than one year back."""
    table = municipal_indicators(territory_parts(ParquetFolder(spark, sf_dir)))
    w = series_window(P.MUNICIPAL_SERIES, P.YEAR)
    with_prev = table.select(*P.MUNICIPAL_SERIES, P.YEAR, F.lag(P.YEAR).over(w).alias("ano_anterior"))
    gaps = with_prev.filter(F.col(P.YEAR) - F.col("ano_anterior") > 1)
    return gaps.withColumn("anos_saltados", (F.col(P.YEAR) - F.col("ano_anterior") - 1).cast("int"))


def assessed_territory_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (year, state, municipality, administration) combinations that have indicators."""
    table = municipal_indicators(territory_parts(ParquetFolder(spark, sf_dir)))
    return distinct_keys(table, P.MUNICIPAL_KEYS)


# ---------------------------------------------------------------- cross-check SQL (DuckDB)
# Independent statements of the gold-level results over the source views.
# Ratios are formed on integer cents with integer division, so they are the
# exact values rounded half away from zero.

GOLD_STUDENTS_SQL = f"""
SELECT s.id_aluno, s.id_escola, s.nu_ano_avaliacao,
       CAST(coalesce(s.co_uf, 0) AS INTEGER) AS co_uf,
       CASE WHEN e.sg_uf IS NULL OR trim(e.sg_uf, ' ') = '' THEN 'Não Informado' ELSE e.sg_uf END AS sg_uf,
       CAST(coalesce(s.co_municipio, 0) AS BIGINT) AS co_municipio,
       CASE WHEN m.no_municipio IS NULL OR trim(m.no_municipio, ' ') = '' THEN 'Não Informado'
            ELSE m.no_municipio END AS no_municipio,
       CAST(coalesce(s.tp_dependencia, 0) AS INTEGER) AS tp_dependencia,
       s.vl_proficiencia_lp, s.in_alfabetizado, s.in_presenca_lp,
       CASE WHEN s.in_alfabetizado = 1 THEN 'Alfabetizado' ELSE 'Não Alfabetizado' END AS status_alfabetizacao,
       CASE s.in_presenca_lp WHEN 1 THEN 'Presente' WHEN 0 THEN 'Ausente' ELSE 'Não Informado' END
           AS status_presenca_lp,
       CASE s.tp_dependencia WHEN 1 THEN '1 - Federal' WHEN 2 THEN '2 - Estadual' WHEN 3 THEN '3 - Municipal'
            WHEN 4 THEN '4 - Privada' ELSE 'Não Informado' END AS tp_dependencia_desc
FROM ({SILVER_STUDENTS_SQL}) s
LEFT JOIN ({RESOLVED_NAMES_SQL}) m ON s.co_municipio = m.co_municipio
LEFT JOIN ({RESOLVED_ABBREVIATIONS_SQL}) e ON s.co_uf = e.co_uf
"""

# The four measures over the rows of one group.
MEASURES_SQL = """
CAST(count(*) AS BIGINT) AS total_alunos,
CASE WHEN count(vl_proficiencia_lp) > 0 THEN
  CAST((2 * sum(CAST(round(vl_proficiencia_lp * 100) AS HUGEINT)) + count(vl_proficiencia_lp))
       // (2 * count(vl_proficiencia_lp)) AS DOUBLE) / 100 END AS media_proficiencia_lp,
CASE WHEN count(in_alfabetizado) > 0 THEN
  CAST((2 * 10000 * sum(in_alfabetizado) + count(in_alfabetizado)) // (2 * count(in_alfabetizado)) AS DOUBLE) / 100
  END AS percentual_alfabetizados,
CAST((2 * 10000 * count(*) FILTER (WHERE in_alfabetizado = 0) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
  AS percentual_nao_alfabetizados
"""


def year_over_year_sql(base: str, series: str) -> str:
    """Cross-check SQL adding previous-year values, differences and count change to ``base``."""
    w = f"(PARTITION BY {series} ORDER BY nu_ano_avaliacao)" if series else "(ORDER BY nu_ano_avaliacao)"
    return f"""
SELECT *,
       round(media_proficiencia_lp - media_proficiencia_lp_ano_anterior, 2) AS dif_media_proficiencia_lp_yoy,
       round(percentual_alfabetizados - percentual_alfabetizados_ano_anterior, 2)
           AS dif_percentual_alfabetizados_pp_yoy,
       round(percentual_nao_alfabetizados - percentual_nao_alfabetizados_ano_anterior, 2)
           AS dif_percentual_nao_alfabetizados_pp_yoy,
       CASE WHEN total_alunos_ano_anterior > 0 THEN
         CAST(sign(total_alunos - total_alunos_ano_anterior)
              * ((abs(total_alunos - total_alunos_ano_anterior) * 100 * 200 + total_alunos_ano_anterior)
                 // (2 * total_alunos_ano_anterior)) AS DOUBLE) / 100 END AS var_percentual_total_alunos_yoy
FROM (
  SELECT *,
         lag(total_alunos) OVER {w} AS total_alunos_ano_anterior,
         lag(media_proficiencia_lp) OVER {w} AS media_proficiencia_lp_ano_anterior,
         lag(percentual_alfabetizados) OVER {w} AS percentual_alfabetizados_ano_anterior,
         lag(percentual_nao_alfabetizados) OVER {w} AS percentual_nao_alfabetizados_ano_anterior
  FROM ({base})
)
"""


MUNICIPAL_INDICATORS_SQL = year_over_year_sql(
    f"""SELECT nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio, tp_dependencia, {MEASURES_SQL}
    FROM ({GOLD_STUDENTS_SQL}) GROUP BY nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio, tp_dependencia""",
    "co_uf, co_municipio, tp_dependencia",
)

STATE_INDICATORS_SQL = year_over_year_sql(
    f"""SELECT nu_ano_avaliacao, co_uf, sg_uf, {MEASURES_SQL}
    FROM ({GOLD_STUDENTS_SQL}) GROUP BY nu_ano_avaliacao, co_uf, sg_uf""",
    "co_uf",
)

NATIONAL_INDICATORS_SQL = year_over_year_sql(
    f"""SELECT nu_ano_avaliacao, {MEASURES_SQL} FROM ({GOLD_STUDENTS_SQL}) GROUP BY nu_ano_avaliacao""",
    "",
)

GOLD_LAYER_COUNTS_SQL = f"""
SELECT 'gold_aluno' AS tabela, CAST(count(*) AS BIGINT) AS n_linhas FROM ({GOLD_STUDENTS_SQL})
UNION ALL SELECT 'gold_indicador_municipio', CAST(count(*) AS BIGINT) FROM ({MUNICIPAL_INDICATORS_SQL})
UNION ALL SELECT 'gold_indicador_estado', CAST(count(*) AS BIGINT) FROM ({STATE_INDICATORS_SQL})
UNION ALL SELECT 'gold_indicador_brasil', CAST(count(*) AS BIGINT) FROM ({NATIONAL_INDICATORS_SQL})
"""

ENRICHMENT_RECONCILIATION_SQL = f"""
SELECT CAST((SELECT count(*) FROM ({SILVER_STUDENTS_SQL})) AS BIGINT) AS linhas_antes,
       CAST((SELECT count(*) FROM ({GOLD_STUDENTS_SQL})) AS BIGINT) AS linhas_depois
"""

NONEMPTY_GATE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n_linhas FROM ({MUNICIPAL_INDICATORS_SQL})"

INDICATOR_GRAIN_RECONCILIATION_SQL = f"""
WITH g AS (SELECT nu_ano_avaliacao, CAST(count(*) AS BIGINT) AS n_alunos FROM ({GOLD_STUDENTS_SQL}) GROUP BY 1),
     m AS (SELECT nu_ano_avaliacao, CAST(sum(total_alunos) AS BIGINT) AS s FROM ({MUNICIPAL_INDICATORS_SQL}) GROUP BY 1),
     e AS (SELECT nu_ano_avaliacao, CAST(sum(total_alunos) AS BIGINT) AS s FROM ({STATE_INDICATORS_SQL}) GROUP BY 1),
     b AS (SELECT nu_ano_avaliacao, CAST(sum(total_alunos) AS BIGINT) AS s FROM ({NATIONAL_INDICATORS_SQL}) GROUP BY 1)
SELECT g.nu_ano_avaliacao, g.n_alunos, m.s AS soma_municipal, e.s AS soma_estadual, b.s AS total_nacional
FROM g LEFT JOIN m USING (nu_ano_avaliacao) LEFT JOIN e USING (nu_ano_avaliacao) LEFT JOIN b USING (nu_ano_avaliacao)
"""

INDICATOR_YEAR_GAPS_SQL = f"""
SELECT co_uf, co_municipio, tp_dependencia, nu_ano_avaliacao, ano_anterior,
       CAST(nu_ano_avaliacao - ano_anterior - 1 AS INTEGER) AS anos_saltados
FROM (
  SELECT co_uf, co_municipio, tp_dependencia, nu_ano_avaliacao,
         lag(nu_ano_avaliacao) OVER (PARTITION BY co_uf, co_municipio, tp_dependencia ORDER BY nu_ano_avaliacao)
             AS ano_anterior
  FROM ({MUNICIPAL_INDICATORS_SQL})
) WHERE nu_ano_avaliacao - ano_anterior > 1
"""

ASSESSED_TERRITORY_KEYS_SQL = f"""
SELECT DISTINCT nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio, tp_dependencia
FROM ({MUNICIPAL_INDICATORS_SQL})
"""

"""Dashboard figures over the enriched pupil rows.

Every figure here is a rollup of the exact measure parts that
``strata.plans.gold.student_parts`` computes per (year, state,
municipality, administration type), so a dashboard refresh scans the pupil
rows once and everything after that works on a table whose size is set by
the number of territories, not by the number of pupils. Coarser figures
are always recomputed from those parts, never averaged from finer rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import preset as P
from strata.functions.labels import decode
from strata.functions.numeric import round2
from strata.operators.indicators import PARTS, finish, rollup, with_year_over_year
from strata.operators.ingest import union_periods
from strata.operators.rank import competition_rank, top_n, top_n_per_group
from strata.plans.batch import run_batch
from strata.plans.gold import (
    GOLD_STUDENTS_SQL,
    MEASURES_SQL,
    MUNICIPAL_INDICATORS_SQL,
    STATE_INDICATORS_SQL,
    municipal_indicators,
    state_indicators,
    student_parts,
    territory_parts,
    year_over_year_sql,
)
from strata.session import cut_lineage
from strata.sources.deliveries import ParquetFolder, SourceMissing
from strata.sources.lakehouse import Lakehouse
from strata.sources.schema import conform


def _for_year(parts: DataFrame, year: int | None) -> DataFrame:
    return parts if year is None else parts.filter(F.col(P.YEAR) == F.lit(year))


def _municipalities_assessed():
    """Distinct municipality codes other than 0 (no municipality)."""
    return F.count_distinct(F.when(F.col(P.MUNICIPALITY) != 0, F.col(P.MUNICIPALITY))).alias("n_municipios")


HEADLINE = ("total_alunos", "media_proficiencia_lp", "percentual_alfabetizados")


def kpis(parts: DataFrame, year: int | None = None) -> DataFrame:
    """Headline figures in one row: pupils, mean score, literacy rate and municipalities assessed.

    ``year=None`` pools every year. Municipality code 0 (no municipality)
    is not counted; a code seen under two states counts once. One global
    aggregate over the parts.
    """
    scoped = _for_year(parts, year)
    pooled = scoped.agg(*[F.sum(p).alias(p) for p in PARTS], _municipalities_assessed())
    return finish(pooled, ["n_municipios"], HEADLINE).select(*HEADLINE, "n_municipios")


def kpis_by_year(parts: DataFrame) -> DataFrame:
    """The headline figures per assessment year, in one aggregate over the parts."""
    per_year = parts.groupBy(P.YEAR).agg(*[F.sum(p).alias(p) for p in PARTS], _municipalities_assessed())
    return finish(per_year, [P.YEAR, "n_municipios"], HEADLINE).select(P.YEAR, *HEADLINE, "n_municipios")


def breakdown(parts: DataFrame, keys: Sequence[str], measures: Sequence[str], year: int | None = None) -> DataFrame:
    """Measures per ``keys`` group, from the parts (``year=None`` pools every year)."""
    return finish(rollup(_for_year(parts, year), keys), keys, measures)


def with_administration_label(parts: DataFrame) -> DataFrame:
    """Parts with the readable administration label next to the code."""
    return parts.withColumn(
        P.ADMINISTRATION_LABEL, decode(P.ADMINISTRATION, P.ADMINISTRATION_LABELS, P.NOT_INFORMED)
    )


MUNICIPALITY_GROUP = (P.STATE, P.STATE_NAME, P.MUNICIPALITY, P.MUNICIPALITY_NAME)


def municipality_ranking(parts: DataFrame, n: int = 10, ascending: bool = False, year: int | None = None) -> DataFrame:
    """The ``n`` municipalities with the highest (or lowest) literacy rate, numbered in ``posicao``.

    Municipalities pool administration types (and years unless ``year`` is
    set); code 0 and groups without a rate are left out. Ties go to the
    smaller municipality code, then the smaller state code.
    """
    table = breakdown(parts, MUNICIPALITY_GROUP, ["total_alunos", "percentual_alfabetizados"], year)
    table = table.filter((F.col(P.MUNICIPALITY) != 0) & F.col("percentual_alfabetizados").isNotNull())
    rate = F.col("percentual_alfabetizados")
    order = [rate.asc() if ascending else rate.desc(), F.col(P.MUNICIPALITY).asc(), F.col(P.STATE).asc()]
    ranked = top_n(table, n, order)
    return ranked.select(
        "posicao", P.STATE, P.STATE_NAME, P.MUNICIPALITY, P.MUNICIPALITY_NAME, "total_alunos", "percentual_alfabetizados"
    )


def municipality_rates(parts: DataFrame) -> DataFrame:
    """Literacy rate per (year, state, municipality), pooled over administration types."""
    keys = [P.YEAR, P.STATE, P.STATE_NAME, P.MUNICIPALITY, P.MUNICIPALITY_NAME]
    return finish(rollup(parts, keys), keys, ["total_alunos", "percentual_alfabetizados"])


def below_state_average(parts: DataFrame) -> DataFrame:
    """Municipalities whose yearly literacy rate is below their state's rate that year."""
    munis = municipality_rates(parts).filter((F.col(P.STATE) != 0) & (F.col(P.MUNICIPALITY) != 0))
    states = finish(rollup(parts, [P.YEAR, P.STATE]), [P.YEAR, P.STATE], ["percentual_alfabetizados"])
    states = states.withColumnRenamed("percentual_alfabetizados", "percentual_estado")
    joined = munis.join(states, [P.YEAR, P.STATE])
    below = joined.filter(F.col("percentual_alfabetizados") < F.col("percentual_estado"))
    return below.select(
        P.YEAR,
        P.STATE,
        P.MUNICIPALITY,
        P.MUNICIPALITY_NAME,
        "total_alunos",
        "percentual_alfabetizados",
        "percentual_estado",
        round2(F.col("percentual_alfabetizados") - F.col("percentual_estado")).alias("diferenca_pp"),
    )


def rate_dispersion(parts: DataFrame) -> DataFrame:
    """Spread of municipal literacy rates within each state and year (municipalities unweighted)."""
    rates = municipality_rates(parts).filter(
        (F.col(P.STATE) != 0) & (F.col(P.MUNICIPALITY) != 0) & F.col("percentual_alfabetizados").isNotNull()
    )
    rate = F.col("percentual_alfabetizados")
    return rates.groupBy(P.YEAR, P.STATE, P.STATE_NAME).agg(
        F.count(F.lit(1)).alias("n_municipios"),
        F.min(rate).alias("min_percentual"),
        F.max(rate).alias("max_percentual"),
        F.stddev_pop(rate).alias("desvio_padrao"),
    )


def detail(indicators: DataFrame, year: int = 2025, state: int | None = None) -> DataFrame:
    """The municipal indicator rows of one year (optionally one state); a table laid out by year is pruned to it."""
    rows = indicators.filter(F.col(P.YEAR) == F.lit(year))
    return rows if state is None else rows.filter(F.col(P.STATE) == F.lit(state))


# Panel name to its figures, from the measure parts of the stored pupil rows.
PANELS = {
    "kpi_total_students": lambda parts: kpis(parts).select("total_alunos"),
    "kpi_literacy_rate": lambda parts: kpis(parts).select("percentual_alfabetizados"),
    "kpi_mean_score": lambda parts: kpis(parts).select("media_proficiencia_lp"),
    "kpi_municipality_count": lambda parts: kpis(parts).select("n_municipios"),
    "rate_by_state": lambda parts: breakdown(parts, [P.STATE, P.STATE_NAME], ["total_alunos", "percentual_alfabetizados"]),
    "score_by_state": lambda parts: breakdown(parts, [P.STATE, P.STATE_NAME], ["total_alunos", "media_proficiencia_lp"]),
    "top_municipalities": lambda parts: municipality_ranking(parts, 10, ascending=False),
    "bottom_municipalities": lambda parts: municipality_ranking(parts, 10, ascending=True),
    "rate_by_administration": lambda parts: breakdown(with_administration_label(parts), [P.ADMINISTRATION_LABEL], ["total_alunos", "percentual_alfabetizados"]),
}
PANEL_SCHEMA = (
    "painel string, nu_ano_avaliacao int, posicao int, co_uf int, sg_uf string, co_municipio bigint, no_municipio string, "
    "tp_dependencia int, tp_dependencia_desc string, n_municipios bigint, total_alunos bigint, media_proficiencia_lp double, "
    "percentual_alfabetizados double, percentual_nao_alfabetizados double, total_alunos_ano_anterior bigint, "
    "media_proficiencia_lp_ano_anterior double, percentual_alfabetizados_ano_anterior double, "
    "percentual_nao_alfabetizados_ano_anterior double, dif_media_proficiencia_lp_yoy double, "
    "dif_percentual_alfabetizados_pp_yoy double, dif_percentual_nao_alfabetizados_pp_yoy double, var_percentual_total_alunos_yoy double"
)


def refresh(lake: Lakehouse) -> DataFrame:
    """All rows of the ten dashboard panels, from the gold tables that ``lake`` holds.

    ``painel`` names the panel; columns that a panel lacks are NULL. The stored
    pupil rows are read once. Fails if a gold table is missing.
    """
    if missing := [t for t in P.GOLD_TABLES if not lake.exists(t)]:
        raise SourceMissing(f"the lake has no table {', '.join(missing)}; run the batch layers first")
    parts = cut_lineage(student_parts(lake.read(P.GOLD_STUDENTS)))
    panels = {name: panel(parts) for name, panel in PANELS.items()} | {"municipality_detail": detail(lake.read(P.GOLD_MUNICIPAL))}
    schema = T.StructType.fromDDL(PANEL_SCHEMA)
    return union_periods([conform(df.withColumn("painel", F.lit(name)), schema) for name, df in panels.items()])


def _parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return territory_parts(ParquetFolder(spark, sf_dir))


# ---------------------------------------------------------------- named queries


def kpi_total_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline: assessed pupil rows, all years."""
    return PANELS["kpi_total_students"](_parts(spark, sf_dir))


def kpi_literacy_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline: percentage of assessed pupils flagged literate, all years."""
    return PANELS["kpi_literacy_rate"](_parts(spark, sf_dir))


def kpi_mean_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline: mean reading score, all years."""
    return PANELS["kpi_mean_score"](_parts(spark, sf_dir))


def kpi_municipality_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Headline: distinct municipalities assessed, all years."""
    return PANELS["kpi_municipality_count"](_parts(spark, sf_dir))


def dashboard_kpis_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four headline figures per assessment year."""
    return kpis_by_year(_parts(spark, sf_dir))


def rate_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Panel: pupils and literacy rate per state, all years."""
    return PANELS["rate_by_state"](_parts(spark, sf_dir))


def score_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Panel: pupils and mean score per state, all years."""
    return PANELS["score_by_state"](_parts(spark, sf_dir))


def rate_by_administration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Panel: pupils and literacy rate per administration label, all years."""
    return PANELS["rate_by_administration"](_parts(spark, sf_dir))


def top_municipalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Panel: the ten municipalities with the highest literacy rate."""
    return PANELS["top_municipalities"](_parts(spark, sf_dir))


def bottom_municipalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Panel: the ten municipalities with the lowest literacy rate."""
    return PANELS["bottom_municipalities"](_parts(spark, sf_dir))


def municipality_detail(spark: SparkSession, sf_dir: str, year: int = 2025, state: int | None = None) -> DataFrame:
    """Detail table: the stored municipal indicator rows of one year (optionally one state).

    The municipal table is stored by year, so the year filter prunes the
    scan to that year's folder.
    """
    lake = Lakehouse.for_run(spark, "municipality_detail")
    lake.overwrite(municipal_indicators(_parts(spark, sf_dir)), P.GOLD_MUNICIPAL, partition_by=[P.YEAR])
    return detail(lake.read(P.GOLD_MUNICIPAL), year, state)


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ten panels of one stored batch run."""
    lake = Lakehouse.for_run(spark, "dashboard_refresh")
    run_batch(lake, ParquetFolder(spark, sf_dir), ["aluno", "municipio", "estado"])
    return refresh(lake)


def administration_indicators_yoy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National indicators per year and administration type, with change against that type's previous year."""
    parts = with_administration_label(_parts(spark, sf_dir))
    keys = [P.YEAR, P.ADMINISTRATION, P.ADMINISTRATION_LABEL]
    return with_year_over_year(finish(rollup(parts, keys), keys), [P.ADMINISTRATION], P.YEAR)


def state_administration_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Indicators per year, state and administration type."""
    keys = [P.YEAR, P.STATE, P.STATE_NAME, P.ADMINISTRATION]
    return finish(rollup(_parts(spark, sf_dir), keys), keys)


def state_rank_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """States ranked by literacy rate within each year (ties share a rank, the next one skips)."""
    table = state_indicators(_parts(spark, sf_dir))
    table = table.filter((F.col(P.STATE) != 0) & F.col("percentual_alfabetizados").isNotNull())
    ranked = competition_rank(table, [P.YEAR], [F.col("percentual_alfabetizados").desc()])
    return ranked.select(P.YEAR, P.STATE, P.STATE_NAME, "percentual_alfabetizados", "posicao")


def municipal_yoy_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per year, the ten municipal series with the largest gain in literacy rate."""
    table = municipal_indicators(_parts(spark, sf_dir))
    gain = F.col("dif_percentual_alfabetizados_pp_yoy")
    table = table.filter((F.col(P.MUNICIPALITY) != 0) & gain.isNotNull())
    order = [gain.desc(), F.col(P.STATE).asc(), F.col(P.MUNICIPALITY).asc(), F.col(P.ADMINISTRATION).asc()]
    best = top_n_per_group(table, [P.YEAR], 10, order)
    return best.select(
        P.YEAR,
        "posicao",
        P.STATE,
        P.MUNICIPALITY,
        P.MUNICIPALITY_NAME,
        P.ADMINISTRATION,
        "percentual_alfabetizados",
        "percentual_alfabetizados_ano_anterior",
        "dif_percentual_alfabetizados_pp_yoy",
    )


def below_state_average_municipalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipalities whose literacy rate in a year is below their state's."""
    return below_state_average(_parts(spark, sf_dir))


def municipal_rate_dispersion_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inequality of municipal literacy rates inside each state and year."""
    return rate_dispersion(_parts(spark, sf_dir))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_RATE_SQL = """CASE WHEN count(in_alfabetizado) > 0 THEN
  CAST((2 * 10000 * sum(in_alfabetizado) + count(in_alfabetizado)) // (2 * count(in_alfabetizado)) AS DOUBLE) / 100
  END"""

_MEAN_SQL = """CASE WHEN count(vl_proficiencia_lp) > 0 THEN
  CAST((2 * sum(CAST(round(vl_proficiencia_lp * 100) AS HUGEINT)) + count(vl_proficiencia_lp))
       // (2 * count(vl_proficiencia_lp)) AS DOUBLE) / 100 END"""

KPI_TOTAL_STUDENTS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_alunos FROM ({GOLD_STUDENTS_SQL})"
KPI_LITERACY_RATE_SQL = f"SELECT {_RATE_SQL} AS percentual_alfabetizados FROM ({GOLD_STUDENTS_SQL})"
KPI_MEAN_SCORE_SQL = f"SELECT {_MEAN_SQL} AS media_proficiencia_lp FROM ({GOLD_STUDENTS_SQL})"
KPI_MUNICIPALITY_COUNT_SQL = f"""
SELECT CAST(count(DISTINCT co_municipio) FILTER (WHERE co_municipio <> 0) AS BIGINT) AS n_municipios
FROM ({GOLD_STUDENTS_SQL})
"""

DASHBOARD_KPIS_BY_YEAR_SQL = f"""
SELECT nu_ano_avaliacao, CAST(count(*) AS BIGINT) AS total_alunos, {_MEAN_SQL} AS media_proficiencia_lp,
       {_RATE_SQL} AS percentual_alfabetizados,
       CAST(count(DISTINCT co_municipio) FILTER (WHERE co_municipio <> 0) AS BIGINT) AS n_municipios
FROM ({GOLD_STUDENTS_SQL}) GROUP BY nu_ano_avaliacao
"""

RATE_BY_STATE_SQL = f"""
SELECT co_uf, sg_uf, CAST(count(*) AS BIGINT) AS total_alunos, {_RATE_SQL} AS percentual_alfabetizados
FROM ({GOLD_STUDENTS_SQL}) GROUP BY co_uf, sg_uf
"""

SCORE_BY_STATE_SQL = f"""
SELECT co_uf, sg_uf, CAST(count(*) AS BIGINT) AS total_alunos, {_MEAN_SQL} AS media_proficiencia_lp
FROM ({GOLD_STUDENTS_SQL}) GROUP BY co_uf, sg_uf
"""

RATE_BY_ADMINISTRATION_SQL = f"""
SELECT tp_dependencia_desc, CAST(count(*) AS BIGINT) AS total_alunos, {_RATE_SQL} AS percentual_alfabetizados
FROM ({GOLD_STUDENTS_SQL}) GROUP BY tp_dependencia_desc
"""


def _municipality_ranking_sql(direction: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY percentual_alfabetizados {direction}, co_municipio, co_uf) AS INTEGER)
           AS posicao, co_uf, sg_uf, co_municipio, no_municipio, total_alunos, percentual_alfabetizados
FROM (
  SELECT co_uf, sg_uf, co_municipio, no_municipio, CAST(count(*) AS BIGINT) AS total_alunos,
         {_RATE_SQL} AS percentual_alfabetizados
  FROM ({GOLD_STUDENTS_SQL}) GROUP BY co_uf, sg_uf, co_municipio, no_municipio
) WHERE co_municipio <> 0 AND percentual_alfabetizados IS NOT NULL
ORDER BY percentual_alfabetizados {direction}, co_municipio, co_uf
LIMIT 10
"""


TOP_MUNICIPALITIES_SQL = _municipality_ranking_sql("DESC")
BOTTOM_MUNICIPALITIES_SQL = _municipality_ranking_sql("ASC")

MUNICIPALITY_DETAIL_SQL = f"SELECT * FROM ({MUNICIPAL_INDICATORS_SQL}) WHERE nu_ano_avaliacao = 2025"

ADMINISTRATION_INDICATORS_YOY_SQL = year_over_year_sql(
    f"""SELECT nu_ano_avaliacao, tp_dependencia, tp_dependencia_desc, {MEASURES_SQL}
    FROM ({GOLD_STUDENTS_SQL}) GROUP BY nu_ano_avaliacao, tp_dependencia, tp_dependencia_desc""",
    "tp_dependencia",
)

STATE_ADMINISTRATION_INDICATORS_SQL = f"""
SELECT nu_ano_avaliacao, co_uf, sg_uf, tp_dependencia, {MEASURES_SQL}
FROM ({GOLD_STUDENTS_SQL}) GROUP BY nu_ano_avaliacao, co_uf, sg_uf, tp_dependencia
"""

STATE_RANK_BY_YEAR_SQL = f"""
SELECT nu_ano_avaliacao, co_uf, sg_uf, percentual_alfabetizados,
       CAST(rank() OVER (PARTITION BY nu_ano_avaliacao ORDER BY percentual_alfabetizados DESC) AS INTEGER) AS posicao
FROM ({STATE_INDICATORS_SQL}) WHERE co_uf <> 0 AND percentual_alfabetizados IS NOT NULL
"""

MUNICIPAL_YOY_MOVERS_SQL = f"""
SELECT nu_ano_avaliacao, posicao, co_uf, co_municipio, no_municipio, tp_dependencia, percentual_alfabetizados,
       percentual_alfabetizados_ano_anterior, dif_percentual_alfabetizados_pp_yoy
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY nu_ano_avaliacao
              ORDER BY dif_percentual_alfabetizados_pp_yoy DESC, co_uf, co_municipio, tp_dependencia) AS INTEGER)
              AS posicao
  FROM ({MUNICIPAL_INDICATORS_SQL})
  WHERE co_municipio <> 0 AND dif_percentual_alfabetizados_pp_yoy IS NOT NULL
) WHERE posicao <= 10
"""

_MUNICIPAL_RATES_SQL = f"""
SELECT nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio, CAST(count(*) AS BIGINT) AS total_alunos,
       {_RATE_SQL} AS percentual_alfabetizados
FROM ({GOLD_STUDENTS_SQL}) GROUP BY nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio
"""

BELOW_STATE_AVERAGE_MUNICIPALITIES_SQL = f"""
WITH m AS ({_MUNICIPAL_RATES_SQL}),
     s AS (SELECT nu_ano_avaliacao, co_uf, {_RATE_SQL} AS percentual_estado FROM ({GOLD_STUDENTS_SQL}) GROUP BY 1, 2)
SELECT m.nu_ano_avaliacao, m.co_uf, m.co_municipio, m.no_municipio, m.total_alunos, m.percentual_alfabetizados,
       s.percentual_estado, round(m.percentual_alfabetizados - s.percentual_estado, 2) AS diferenca_pp
FROM m JOIN s USING (nu_ano_avaliacao, co_uf)
WHERE m.co_uf <> 0 AND m.co_municipio <> 0 AND m.percentual_alfabetizados < s.percentual_estado
"""

MUNICIPAL_RATE_DISPERSION_BY_STATE_SQL = f"""
SELECT nu_ano_avaliacao, co_uf, sg_uf, CAST(count(*) AS BIGINT) AS n_municipios,
       min(percentual_alfabetizados) AS min_percentual, max(percentual_alfabetizados) AS max_percentual,
       stddev_pop(percentual_alfabetizados) AS desvio_padrao
FROM ({_MUNICIPAL_RATES_SQL})
WHERE co_uf <> 0 AND co_municipio <> 0 AND percentual_alfabetizados IS NOT NULL
GROUP BY nu_ano_avaliacao, co_uf, sg_uf
"""

_PANEL_ROWS_SQL = " UNION ALL BY NAME ".join(
    [
        f"SELECT '{name}' AS painel, * FROM ({sql})"
        for name, sql in {
            "kpi_total_students": KPI_TOTAL_STUDENTS_SQL,
            "kpi_literacy_rate": KPI_LITERACY_RATE_SQL,
            "kpi_mean_score": KPI_MEAN_SCORE_SQL,
            "kpi_municipality_count": KPI_MUNICIPALITY_COUNT_SQL,
            "rate_by_state": RATE_BY_STATE_SQL,
            "score_by_state": SCORE_BY_STATE_SQL,
            "top_municipalities": TOP_MUNICIPALITIES_SQL,
            "bottom_municipalities": BOTTOM_MUNICIPALITIES_SQL,
            "rate_by_administration": RATE_BY_ADMINISTRATION_SQL,
            "municipality_detail": MUNICIPALITY_DETAIL_SQL,
        }.items()
    ]
)

DASHBOARD_REFRESH_SQL = f"SELECT {', '.join(c.split()[0] for c in PANEL_SCHEMA.split(', '))} FROM ({_PANEL_ROWS_SQL})"

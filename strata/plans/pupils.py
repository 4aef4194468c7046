"""Jobs on single pupil rows: recovered territory codes, progress between years, and the quarantine of faulty rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from strata import preset as P
from strata.operators.clean import project
from strata.operators.enrich import MAX_BROADCAST_ROWS, broadcast_if_small, lookup
from strata.plans.bronze import BRONZE_MUNICIPALITIES_SQL, BRONZE_STUDENTS_SQL, bronze_frame
from strata.plans.silver import CONFLICTING_STUDENT_RECORDS_SQL, SILVER_STUDENTS_SQL, clean, silver_frame
from strata.session import cut_lineage
from strata.sources.deliveries import ParquetFolder
from strata.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

TERRITORY_CODES = (P.STATE, P.MUNICIPALITY, P.ADMINISTRATION)
RECOVERED_STUDENTS = "silver_aluno_recuperado"
QUARANTINED_STUDENTS = "quarentena_aluno"
ACCEPTED_STUDENTS = "aceitos_aluno"


# ---------------------------------------------------------------- territory codes


def usual_codes(students: DataFrame) -> DataFrame:
    """One row per school: the most frequent value of each territory code, the smallest of equally frequent ones."""
    codes = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("bigint").alias("code")) for i, c in enumerate(TERRITORY_CODES)]))
    votes = students.select(P.SCHOOL, codes.alias("v")).select(P.SCHOOL, "v.*").where("code IS NOT NULL")
    counted = votes.groupBy(P.SCHOOL, "column", "code").agg(F.count(F.lit(1)).alias("n"))
    best = F.struct(F.col("n"), -F.col("code"))
    return counted.groupBy(P.SCHOOL).agg(*[F.max_by("code", F.when(F.col("column") == i, best)).alias(f"_{c}") for i, c in enumerate(TERRITORY_CODES)])


def recover_codes(students: DataFrame) -> DataFrame:
    """Pupil rows with missing territory codes taken from their school's other rows.

    Only delivered codes vote and given codes never change. ``codigos_recuperados``
    counts the codes filled in a row.
    """
    out = lookup(students, usual_codes(students), P.SCHOOL, MAX_BROADCAST_ROWS)
    types = {f.name: f.dataType for f in students.schema}
    filled = [(F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in TERRITORY_CODES]
    columns = [F.coalesce(F.col(c), F.col(f"_{c}").cast(types[c])).alias(c) if c in TERRITORY_CODES else F.col(c) for c in students.columns]
    return out.select(*columns, sum(filled[1:], filled[0]).alias("codigos_recuperados"))


def write_recovered(lake: Lakehouse, students: DataFrame) -> dict[str, tuple[int, int]]:
    """Store the recovered pupil rows; returns each code's missing values before and after."""
    missing = [Observation(f"codes_{when}") for when in ("before", "after")]
    count = [F.count_if(F.col(c).isNull()).alias(c) for c in TERRITORY_CODES]
    stored = lake.read(lake.overwrite(recover_codes(students).observe(missing[1], *count), RECOVERED_STUDENTS))
    before = students.agg(*count).first()
    report = {c: (before[c], missing[1].get[c]) for c in TERRITORY_CODES}
    log.info("missing codes before and after recovery of %d rows: %s", stored.count(), report)
    return report


# ---------------------------------------------------------------- progress


def progress(students: DataFrame) -> DataFrame:
    """How pupils assessed in several years moved, per pair of years and later administration type.

    A pupil's year with contradicting results is left out before years are
    paired; repeated rows of one result count once.
    """
    facts = [c for c in P.STUDENT_COLUMNS if c not in (P.STUDENT, P.YEAR)]
    versions = project(students, P.STUDENT_COLUMNS).distinct()
    clear = versions.groupBy(P.STUDENT, P.YEAR).agg(F.count(F.lit(1)).alias("_versions"), *[F.max(c).alias(c) for c in facts]).where("_versions = 1")
    years = Window.partitionBy(P.STUDENT).orderBy(P.YEAR)
    before = {c: F.lag(c).over(years) for c in (P.YEAR, P.SCHOOL, P.SCORE, P.FLAG)}
    pairs = clear.select("*", *[c.alias(f"{name}_before") for name, c in before.items()]).where(F.col(f"{P.YEAR}_before").isNotNull())
    return pairs.groupBy(F.col(f"{P.YEAR}_before").alias("nu_ano_anterior"), P.YEAR, F.coalesce(P.ADMINISTRATION, F.lit(0)).alias(P.ADMINISTRATION)).agg(
        F.count(F.lit(1)).alias("n_alunos"),
        F.count_if(F.col(P.SCHOOL) == F.col(f"{P.SCHOOL}_before")).alias("n_mesma_escola"),
        F.count_if((F.col(P.FLAG) == 1) & (F.col(f"{P.FLAG}_before") == 0)).alias("n_passou_a_alfabetizado"),
        F.count_if((F.col(P.FLAG) == 0) & (F.col(f"{P.FLAG}_before") == 1)).alias("n_deixou_de_ser"),
        F.avg(F.col(P.SCORE) - F.col(f"{P.SCORE}_before")).alias("ganho_medio"),
    )


# ---------------------------------------------------------------- quarantine

# Faults that a row shows by itself; NULL counts as no fault.
ROW_FAULTS = {
    "sem_territorio": "co_uf IS NULL OR co_municipio IS NULL",
    "municipio_desconhecido": "co_municipio IS NOT NULL AND _ufs IS NULL",
    "uf_divergente": "co_uf IS NOT NULL AND _ufs IS NOT NULL AND NOT array_contains(_ufs, co_uf)",
    "dependencia_invalida": "tp_dependencia IS NULL OR tp_dependencia NOT BETWEEN 1 AND 4",
    "nota_incoerente": "(vl_proficiencia_lp IS NULL) = (in_presenca_lp <=> 1)",
    "flag_divergente": f"NOT (in_alfabetizado <=> if(vl_proficiencia_lp >= {P.LITERACY_CUT}D, 1, 0)) AND vl_proficiencia_lp IS NOT NULL AND in_alfabetizado IS NOT NULL",
    "resultado_conflitante": "_conflict IS NOT NULL",
}


def find_faults(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Bronze pupil rows with one true or false column for each rule in ``ROW_FAULTS``."""
    # one row per municipality code, with its few states
    codes = municipalities.groupBy(P.MUNICIPALITY).agg(F.collect_set(P.STATE).alias("_ufs"))
    versions = project(clean(students, "aluno"), P.STUDENT_COLUMNS).distinct()
    conflicts = versions.groupBy(P.STUDENT, P.YEAR).agg(F.count(F.lit(1)).alias("_conflict")).where("_conflict > 1")
    conflicts = broadcast_if_small(cut_lineage(conflicts.withColumnsRenamed({P.STUDENT: "_student", P.YEAR: "_year"})))
    judged = lookup(students, codes, P.MUNICIPALITY).join(conflicts, F.expr(f"{P.STUDENT} = _student AND {P.YEAR} = _year"), "left")
    return judged.select(*students.columns, *[F.coalesce(F.expr(rule), F.lit(False)).alias(name) for name, rule in ROW_FAULTS.items()])


def quarantine(lake: Lakehouse, students: DataFrame, municipalities: DataFrame) -> dict[str, int]:
    """Store faulty rows with their faults in one table and all others in another; returns the rows per fault."""
    judged = cut_lineage(find_faults(students, municipalities))
    faulty = F.expr(" OR ".join(ROW_FAULTS))
    counts = Observation("faults")
    lake.overwrite(judged.where(faulty).observe(counts, *[F.count_if(F.col(c)).alias(c) for c in ROW_FAULTS]), QUARANTINED_STUDENTS)
    lake.overwrite(judged.where(~faulty).select(*students.columns), ACCEPTED_STUDENTS)
    log.info("quarantined pupil rows per fault: %s", counts.get)
    return dict(counts.get)


# ---------------------------------------------------------------- named queries


def territory_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned pupil rows with missing territory codes recovered from their schools."""
    lake = Lakehouse.for_run(spark, "territory_recovery")
    write_recovered(lake, cut_lineage(silver_frame(ParquetFolder(spark, sf_dir), "aluno")))
    columns = [c for c in P.STUDENT_COLUMNS if c != P.PRESENCE]
    return lake.read(RECOVERED_STUDENTS).select(*columns, "codigos_recuperados")


def repeater_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pupils assessed in more than one year: who became literate, and how far scores moved."""
    return progress(silver_frame(ParquetFolder(spark, sf_dir), "aluno"))


def pupil_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered pupil rows that break a rule, with the rules they break."""
    source, lake = ParquetFolder(spark, sf_dir), Lakehouse.for_run(spark, "pupil_quarantine")
    quarantine(lake, bronze_frame(source, "aluno"), bronze_frame(source, "municipio"))
    return lake.read(QUARANTINED_STUDENTS).select(P.STUDENT, P.SCHOOL, P.YEAR, P.PERIOD, *ROW_FAULTS)


# ---------------------------------------------------------------- cross-check SQL (DuckDB)


def _usual_code_sql(column: str) -> str:
    return f"""
SELECT id_escola, {column} AS codigo FROM (
  SELECT id_escola, {column}, row_number() OVER (PARTITION BY id_escola ORDER BY count(*) DESC, {column}) AS rn
  FROM ({SILVER_STUDENTS_SQL}) WHERE {column} IS NOT NULL GROUP BY id_escola, {column}
) WHERE rn = 1"""


TERRITORY_RECOVERY_SQL = f"""
SELECT s.id_aluno, s.id_escola, s.nu_ano_avaliacao, coalesce(s.co_uf, u.codigo) AS co_uf,
       coalesce(s.co_municipio, m.codigo) AS co_municipio, coalesce(s.tp_dependencia, d.codigo) AS tp_dependencia,
       s.vl_proficiencia_lp, s.in_alfabetizado,
       CAST((s.co_uf IS NULL AND u.codigo IS NOT NULL) AS INTEGER) + CAST((s.co_municipio IS NULL AND m.codigo IS NOT NULL) AS INTEGER)
         + CAST((s.tp_dependencia IS NULL AND d.codigo IS NOT NULL) AS INTEGER) AS codigos_recuperados
FROM ({SILVER_STUDENTS_SQL}) s LEFT JOIN ({_usual_code_sql("co_uf")}) u USING (id_escola)
LEFT JOIN ({_usual_code_sql("co_municipio")}) m USING (id_escola) LEFT JOIN ({_usual_code_sql("tp_dependencia")}) d USING (id_escola)
"""

REPEATER_PROGRESS_SQL = f"""
WITH r AS (
  SELECT DISTINCT id_aluno, id_escola, nu_ano_avaliacao, tp_dependencia, vl_proficiencia_lp, in_alfabetizado
  FROM ({SILVER_STUDENTS_SQL}) s
  WHERE NOT EXISTS (SELECT 1 FROM ({CONFLICTING_STUDENT_RECORDS_SQL}) c WHERE c.id_aluno = s.id_aluno AND c.nu_ano_avaliacao = s.nu_ano_avaliacao)
), p AS (SELECT *, lag(nu_ano_avaliacao) OVER w AS ano, lag(id_escola) OVER w AS escola, lag(vl_proficiencia_lp) OVER w AS nota, lag(in_alfabetizado) OVER w AS flag
         FROM r WINDOW w AS (PARTITION BY id_aluno ORDER BY nu_ano_avaliacao))
SELECT ano AS nu_ano_anterior, nu_ano_avaliacao, coalesce(tp_dependencia, 0) AS tp_dependencia, CAST(count(*) AS BIGINT) AS n_alunos,
       CAST(count(*) FILTER (WHERE escola = id_escola) AS BIGINT) AS n_mesma_escola,
       CAST(count(*) FILTER (WHERE flag = 0 AND in_alfabetizado = 1) AS BIGINT) AS n_passou_a_alfabetizado,
       CAST(count(*) FILTER (WHERE flag = 1 AND in_alfabetizado = 0) AS BIGINT) AS n_deixou_de_ser,
       avg(vl_proficiencia_lp - nota) AS ganho_medio
FROM p WHERE ano IS NOT NULL GROUP BY ALL
"""

PUPIL_QUARANTINE_SQL = f"""
WITH m AS ({BRONZE_MUNICIPALITIES_SQL}), c AS ({CONFLICTING_STUDENT_RECORDS_SQL}), f AS (
  SELECT id_aluno, id_escola, nu_ano_avaliacao, periodo_origem,
    co_uf IS NULL OR co_municipio IS NULL AS sem_territorio,
    co_municipio IS NOT NULL AND co_municipio NOT IN (SELECT co_municipio FROM m) AS municipio_desconhecido,
    co_uf IS NOT NULL AND co_municipio IN (SELECT co_municipio FROM m WHERE co_municipio IS NOT NULL)
      AND NOT EXISTS (SELECT 1 FROM m WHERE m.co_municipio = b.co_municipio AND m.co_uf = b.co_uf) AS uf_divergente,
    coalesce(tp_dependencia NOT IN (1, 2, 3, 4), true) AS dependencia_invalida,
    CASE WHEN in_presenca_lp = 1 THEN vl_proficiencia_lp IS NULL ELSE vl_proficiencia_lp IS NOT NULL END AS nota_incoerente,
    coalesce(CASE WHEN vl_proficiencia_lp >= 743 THEN in_alfabetizado <> 1 ELSE in_alfabetizado <> 0 END AND vl_proficiencia_lp IS NOT NULL, false) AS flag_divergente,
    EXISTS (SELECT 1 FROM c WHERE c.id_aluno = b.id_aluno AND c.nu_ano_avaliacao = b.nu_ano_avaliacao) AS resultado_conflitante
  FROM ({BRONZE_STUDENTS_SQL}) b
)
SELECT id_aluno, id_escola, nu_ano_avaliacao, periodo_origem, coalesce(sem_territorio, false) AS sem_territorio,
       coalesce(municipio_desconhecido, false) AS municipio_desconhecido, coalesce(uf_divergente, false) AS uf_divergente,
       dependencia_invalida, nota_incoerente, flag_divergente, resultado_conflitante
FROM f WHERE sem_territorio OR municipio_desconhecido OR uf_divergente OR dependencia_invalida OR nota_incoerente OR flag_divergente OR resultado_conflitante
"""

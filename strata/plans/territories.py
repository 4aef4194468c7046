"""Comparisons of territories: real changes of literacy, and where the inequality of scores lies.

Both reduce the pupil rows to one row per municipality or school first; all
later steps work on those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import preset as P
from strata.functions.numeric import is_special
from strata.functions.statistics import two_sided_normal_tail
from strata.plans.gold import GOLD_STUDENTS_SQL, coded_students
from strata.plans.silver import assessed_rows
from strata.sources.deliveries import ParquetFolder

SIGNIFICANCE = 0.05


def adjusted_for_many_tests(df: DataFrame, group: str, p: str, out: str) -> DataFrame:
    """Add the Benjamini-Hochberg adjustment of ``p`` over all rows of one ``group``.

    A group's rows meet in one task, which suits one row per territory.
    """
    ascending = Window.partitionBy(group).orderBy(p)
    scaled = F.col(p) * F.count(F.lit(1)).over(Window.partitionBy(group)) / F.row_number().over(ascending)
    later = Window.partitionBy(group).orderBy(F.col(p).desc(), F.col("_scaled").asc())
    stepped = df.withColumn("_scaled", scaled).withColumn(out, F.least(F.lit(1.0), F.min("_scaled").over(later)))
    return stepped.drop("_scaled")


def literacy_changes(students: DataFrame, significance: float = SIGNIFICANCE) -> DataFrame:
    """Each municipality's literate share against its latest earlier year, with a two-proportion z-test.

    Rows without a territory or a flag of 0 or 1 are left out. Municipalities
    pool their administration types.
    """
    known = students.where(f"{P.STATE} <> 0 AND {P.MUNICIPALITY} <> 0 AND {P.FLAG} IN (0, 1)")
    keys = [P.STATE, P.MUNICIPALITY]
    shares = known.groupBy(P.YEAR, *keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(P.FLAG).cast("bigint")).alias("k"))
    series = Window.partitionBy(*keys).orderBy(P.YEAR)
    pairs = shares.select("*", *[F.lag(c).over(series).alias(f"{c}_before") for c in (P.YEAR, "n", "k")]).where(F.col("n_before").isNotNull())
    share, before, both = F.col("k") / F.col("n"), F.col("k_before") / F.col("n_before"), (F.col("k") + F.col("k_before")) / (F.col("n") + F.col("n_before"))
    spread = F.sqrt(both * (1 - both) * (1 / F.col("n_before") + 1 / F.col("n")))
    tested = pairs.select(
        P.YEAR,
        F.col(f"{P.YEAR}_before").alias("nu_ano_anterior"),
        P.STATE,
        F.col(P.MUNICIPALITY).cast("bigint").alias(P.MUNICIPALITY),
        F.col("n_before").alias("n_anterior"),
        F.col("n").alias("n_atual"),
        (100 * (share - before)).alias("diferenca_pp"),
        F.when((both > 0) & (both < 1), (share - before) / spread).otherwise(0.0).alias("z"),
    ).withColumn("p_valor", two_sided_normal_tail(F.col("z")))
    adjusted = adjusted_for_many_tests(tested, P.YEAR, "p_valor", "p_ajustado")
    return adjusted.withColumn("significativo", F.col("p_ajustado") <= significance)


def _into(groups: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
    """Merge groups into those of ``keys``; ``part`` gets the squared distances of their means from the merged one."""
    own = Window.partitionBy(*keys)
    centred = groups.withColumn("_parent", F.sum(F.col("n") * F.col("mean")).over(own) / F.sum("n").over(own))
    carried = [c for c in groups.columns if c.startswith(("entre_", "dentro_"))]
    return centred.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.first("_parent").alias("mean"),
        *[F.sum(c).alias(c) for c in carried],
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("_parent"), 2)).alias(part),
    )


def inequality_parts(students: DataFrame, origin: float = 0.0) -> DataFrame:
    """The variance of scores per year, split between and within nested territories.

    Schools are reduced to their size, mean and squared distances; these merge
    into municipalities, states and the nation without going back to the rows.
    ``origin`` is any value near the scores: distances from it keep their digits
    however large the scores are.
    """
    scored = students.where((F.col(P.STATE) != 0) & (F.col(P.MUNICIPALITY) != 0) & F.col(P.SCORE).isNotNull() & ~is_special(F.col(P.SCORE)))
    distance = F.col(P.SCORE) - F.lit(origin)
    schools = scored.groupBy(P.YEAR, P.STATE, P.MUNICIPALITY, P.SCHOOL).agg(
        F.count(F.lit(1)).alias("n"), F.avg(distance).alias("mean"), (F.var_pop(distance) * F.count(F.lit(1))).alias("dentro_escolas")
    )
    municipalities = _into(schools, [P.YEAR, P.STATE, P.MUNICIPALITY], "entre_escolas")
    states = _into(municipalities, [P.YEAR, P.STATE], "entre_municipios")
    nation = _into(states, [P.YEAR], "entre_estados")
    parts = ["entre_estados", "entre_municipios", "entre_escolas", "dentro_escolas"]
    shares = nation.select(P.YEAR, F.col("n").alias("n_alunos"), *[(F.col(p) / F.col("n")).alias(p) for p in parts])
    return shares.select(P.YEAR, "n_alunos", sum((F.col(p) for p in parts[1:]), F.col(parts[0])).alias("variancia_total"), *parts)


# ---------------------------------------------------------------- named queries


def significant_municipal_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which changes of a municipality's literacy are more than chance, among thousands of municipalities."""
    return literacy_changes(coded_students(ParquetFolder(spark, sf_dir)))


def score_inequality_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of the inequality in scores lies between states, municipalities and schools, and within schools."""
    source = ParquetFolder(spark, sf_dir)
    lowest = assessed_rows(source).where(~is_special(F.col(P.SCORE))).agg(F.min(P.SCORE)).first()[0]
    return inequality_parts(coded_students(source), lowest or 0.0)


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

SCORE_INEQUALITY_SPLIT_SQL = f"""
WITH s AS (
  SELECT *, avg(x) OVER (PARTITION BY nu_ano_avaliacao) AS nacao,
         avg(x) OVER (PARTITION BY nu_ano_avaliacao, co_uf) AS estado,
         avg(x) OVER (PARTITION BY nu_ano_avaliacao, co_uf, co_municipio) AS municipio,
         avg(x) OVER (PARTITION BY nu_ano_avaliacao, co_uf, co_municipio, id_escola) AS escola
  FROM (SELECT *, vl_proficiencia_lp AS x FROM ({GOLD_STUDENTS_SQL})
        WHERE co_uf <> 0 AND co_municipio <> 0 AND isfinite(vl_proficiencia_lp))
)
SELECT nu_ano_avaliacao, CAST(count(*) AS BIGINT) AS n_alunos, var_pop(x) AS variancia_total,
       avg((estado - nacao) ** 2) AS entre_estados, avg((municipio - estado) ** 2) AS entre_municipios,
       avg((escola - municipio) ** 2) AS entre_escolas, avg((x - escola) ** 2) AS dentro_escolas
FROM s GROUP BY nu_ano_avaliacao
"""

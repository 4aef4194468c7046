"""Queries without a fixed result, checked against brute force, round trips or held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from strata import preset as P
from strata.plans import bronze, gold
from strata.sources import ParquetFolder
from strata.streaming import ingest


@pytest.fixture(scope="module")
def students(spark, sf001):
    return gold.gold_student_frame(ParquetFolder(spark, sf001)).cache()


def test_students_as_events_round_trip(spark, sf001, students):
    events = ingest.students_as_events(spark, sf001)
    assert events.count() == students.count()
    assert events.select("id_evento").distinct().count() == students.count()
    assert events.select("dt_evento").distinct().count() == 1
    wrong = events.filter(F.col(P.FLAG) != F.when(F.col(P.SCORE) >= 743, 1).otherwise(0)).count()
    assert wrong == 0
    assert events.filter((F.col(P.PRESENCE) != 1) | (F.col("vl_peso_aluno_lp") != 1.0)).count() == 0


def test_source_schema_audit(spark, sf001):
    rows = {(r.entidade, r.coluna): r for r in bronze.source_schema_audit(spark, sf001).collect()}
    assert rows[("aluno", "co_municipio")][2:] == ("int", "bigint", "bigint")
    assert rows[("aluno", "vl_peso_aluno_lp")][2:] == (None, "double", "double")
    assert rows[("item", "tp_formato")][2:] == (None, "string", "string")
    assert rows[("estado", "sg_uf")][2:] == ("string", "string", "string")
    assert {e for e, _ in rows} == {"aluno", "municipio", "estado", "item"}

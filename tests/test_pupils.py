"""Progress, quarantine, recovered codes and the public release on a few made-up pupils."""

import hashlib
import hmac
from collections import defaultdict

import pytest

from helpers import rows_of
from strata import preset as P
from strata.plans import pupils
from strata.plans.release import GROUP, PSEUDONYM, RELEASED_STUDENTS, release_students
from strata.session import shared_root
from strata.sources import Lakehouse

SCHEMA = "id_aluno bigint, id_escola bigint, nu_ano_avaliacao int, co_uf int, co_municipio bigint, tp_dependencia int, vl_proficiencia_lp double, in_alfabetizado int, in_presenca_lp int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)


def test_conflicting_years_go_before_years_are_paired(spark):
    rows = [
        (1, 5, 2022, 1, 1, 3, 700.0, 0),
        (1, 5, 2023, 1, 1, 3, 710.0, 0),
        (1, 5, 2023, 1, 1, 3, 790.0, 1),  # which 2023 result is right is unknown
        (1, 5, 2025, 1, 1, None, 760.0, 1),
        (1, 5, 2025, 1, 1, None, 760.0, 1),
        (2, 5, 2023, 1, 1, 3, 760.0, 1),
        (2, 6, 2025, 1, 1, 3, 700.0, 0),
        (3, 5, 2023, 1, 1, 3, 700.0, None),
        (3, 5, 2025, 1, 1, 3, 750.0, 1),
        (4, 5, 2025, 1, 1, 3, 750.0, 1),
    ]
    assert rows_of(pupils.progress(table(spark, rows))) == [(2022, 2025, 0, 1, 1, 1, 0, 60.0), (2023, 2025, 3, 2, 1, 0, 1, -5.0)]


def test_ties_take_the_smallest_code_and_recovered_codes_do_not_vote(spark, tmp_path):
    rows = [(1, 5, 2025, 1, 9, 3, 700.0, 0), (2, 5, 2025, 2, 8, 3, 700.0, 0), (3, 5, 2025, None, None, None, 700.0, 0), (4, 6, 2025, None, 7, None, 700.0, 0)]
    lake = Lakehouse(spark, str(tmp_path))
    assert pupils.write_recovered(lake, table(spark, rows)) == {"co_uf": (2, 1), "co_municipio": (1, 0), "tp_dependencia": (2, 1)}
    got = {r.id_aluno: (r.co_uf, r.co_municipio, r.tp_dependencia, r.codigos_recuperados) for r in lake.read(pupils.RECOVERED_STUDENTS).collect()}
    assert got == {1: (1, 9, 3, 0), 2: (2, 8, 3, 0), 3: (1, 8, 3, 3), 4: (None, 7, None, 0)}


def test_quarantined_and_accepted_rows_are_all_rows(spark, tmp_path):
    rows = [(1, 5, 2025, 1, 9, 3, 750.0, 1), (1, 5, 2025, 1, 9, 3, 750.0, 1), (2, 5, 2025, 2, 9, 3, 750.0, 0), (3, 5, 2025, 1, 77, 8, None, None), (4, 5, 2025, 1, None, 1, 700.0, 0), (5, 5, 2025, 1, 9, 1, float("nan"), 1)]
    students = table(spark, rows).selectExpr("*", "current_timestamp() AS dt_ingestao", "'x' AS origem", "2025 AS periodo_origem")
    known = spark.createDataFrame([(9, 1), (9, 1), (None, 4)], "co_municipio int, co_uf int")
    lake = Lakehouse(spark, str(tmp_path))
    counts = pupils.quarantine(lake, students, known)
    assert counts == {"sem_territorio": 1, "municipio_desconhecido": 1, "uf_divergente": 1, "dependencia_invalida": 1, "nota_incoerente": 1, "flag_divergente": 1, "resultado_conflitante": 0}
    faulty, accepted = lake.read(pupils.QUARANTINED_STUDENTS), lake.read(pupils.ACCEPTED_STUDENTS)
    assert rows_of(faulty.select(P.STUDENT)) == [(2,), (3,), (4,)]
    assert rows_of(accepted.unionByName(faulty.select(accepted.columns)).drop("dt_ingestao")) == rows_of(students.drop("dt_ingestao"))


def test_released_groups_are_large_and_codes_need_the_secret(spark, tmp_path, caplog):
    caplog.set_level("INFO")
    secret = b"made up for this test only"
    sizes = {(1, 100, 3): 12, (1, 101, 3): 4, (1, 102, 3): 7, (1, 103, 2): 9, (2, 0, 1): 6, (2, 200, 1): 4, (2, 201, 4): 3}
    rows, n = [], 0
    for (uf, city, kind), size in sizes.items():
        for i in range(size):
            n += 1
            rows += [(n, "UF", 2025, uf, city, f"M{city}" if city else P.NOT_INFORMED, kind, 700.0 + i, 0)] * (1 + i % 2)
    gold = spark.createDataFrame(rows, "id_aluno bigint, sg_uf string, nu_ano_avaliacao int, co_uf int, co_municipio bigint, no_municipio string, tp_dependencia int, vl_proficiencia_lp double, in_alfabetizado int")
    lake = Lakehouse(spark, str(tmp_path))
    hidden, withheld = release_students(lake, gold, secret)
    out = lake.read(RELEASED_STUDENTS).collect()
    by_group = defaultdict(set)
    for r in out:
        by_group[tuple(r[c] for c in GROUP)].add(r[PSEUDONYM])
    assert {k[1:]: len(v) for k, v in by_group.items()} == {(1, 100, 3): 12, (1, 0, 3): 11, (2, 0, 1): 10}
    assert withheld == len(rows) - len(out) == 13 + 4
    assert hidden == sum(1 for r in rows if r[4] and r[4] != 100)
    assert {r[PSEUDONYM] for r in out} <= {hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest() for i in range(1, n + 1)}
    plan = lake.read(RELEASED_STUDENTS)._jdf.queryExecution().toString()
    assert secret.decode() not in plan + caplog.text
    with pytest.raises(ValueError):
        release_students(lake, gold, b"short")


def test_a_release_moves_and_keeps_little_besides_its_table(spark, tmp_path):
    # made-up pupils, enough in each group
    gold = spark.range(20_000).selectExpr("id AS id_aluno", "'UF' AS sg_uf", "2025 AS nu_ano_avaliacao", "1 AS co_uf", "id % 9 + 1 AS co_municipio", "'M' AS no_municipio", "3 AS tp_dependencia", "700D AS vl_proficiencia_lp", "0 AS in_alfabetizado")
    shared = spark.sparkContext._jvm.java.io.File(spark.sparkContext._jvm.java.net.URI(shared_root(spark)).getPath())
    size = lambda: spark.sparkContext._jvm.org.apache.commons.io.FileUtils.sizeOfDirectory(shared)
    before = size()
    assert release_students(Lakehouse(spark, str(tmp_path)), gold, b"made up for this test only") == (0, 0)
    assert size() - before < 20_000

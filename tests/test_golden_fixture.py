"""The whole batch flow on the hand-made deliveries, checked against values worked out by hand."""

import pytest

from fixture_data import write_deliveries
from strata.plans import batch, bronze, dashboard, gold, silver
from strata.sources import ParquetFolder

NI = "Não Informado"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_deliveries(spark, str(tmp_path_factory.mktemp("deliveries")))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_cleaning_funnel(spark, folder):
    rows = silver.cleaning_funnel(spark, folder).orderBy("step").collect()
    assert [(r.step, r.stage, r.n_rows) for r in rows] == [
        (1, "bronze", 14),
        (2, "dedupe", 13),
        (3, "presence", 11),
        (4, "score", 10),
    ]


def test_bronze_keeps_every_row_with_lineage(spark, folder):
    df = bronze.bronze_students(spark, folder)
    assert df.count() == 14
    assert df.columns[-4:] == ["vl_peso_aluno_lp", "dt_ingestao", "origem", "periodo_origem"]
    assert dict(df.dtypes)["co_municipio"] == "bigint"
    per_period = {r.periodo_origem: r["count"] for r in df.groupBy("periodo_origem").count().collect()}
    assert per_period == {2024: 8, 2025: 6}
    assert df.filter("periodo_origem = 2024 AND vl_peso_aluno_lp IS NOT NULL").count() == 0
    assert df.select("origem").distinct().collect()[0].origem == "BigQuery"
    assert df.filter("dt_ingestao IS NULL").count() == 0


def test_dimension_names(spark, folder):
    names = {r.co_municipio: r.no_municipio for r in silver.resolve_municipality_names(spark, folder).collect()}
    assert names == {100: "Alfa Nova", 200: ""}
    states = {r.co_uf: r.sg_uf for r in silver.resolve_state_abbreviations(spark, folder).collect()}
    assert states == {35: "SP", 33: "RJ"}
    assert silver.silver_municipalities(spark, folder).count() == 5
    assert silver.silver_states(spark, folder).count() == 4


def test_gold_students(spark, folder):
    rows = {r.id_aluno: r for r in gold.gold_students(spark, folder).collect()}
    assert len(rows) == 10
    assert rows[8].no_municipio == "Alfa Nova" and rows[8].sg_uf == "SP"
    assert rows[11].no_municipio == NI and rows[11].sg_uf == "RJ"
    assert (rows[7].co_uf, rows[7].co_municipio, rows[7].tp_dependencia) == (0, 0, 0)
    assert rows[7].sg_uf == NI and rows[7].no_municipio == NI
    assert (rows[12].co_municipio, rows[12].no_municipio, rows[12].tp_dependencia_desc) == (999, NI, NI)
    assert rows[6].status_alfabetizacao == "Não Alfabetizado"
    assert rows[4].status_alfabetizacao == "Alfabetizado"
    assert rows[2].tp_dependencia_desc == "3 - Municipal" and rows[4].tp_dependencia_desc == "2 - Estadual"
    assert {r.status_presenca_lp for r in rows.values()} == {"Presente"}


MEASURES = (
    "total_alunos",
    "media_proficiencia_lp",
    "percentual_alfabetizados",
    "percentual_nao_alfabetizados",
    "dif_media_proficiencia_lp_yoy",
    "dif_percentual_alfabetizados_pp_yoy",
    "dif_percentual_nao_alfabetizados_pp_yoy",
    "var_percentual_total_alunos_yoy",
)


def measures(row):
    return tuple(row[m] for m in MEASURES)


def test_national_indicators(spark, folder):
    rows = by_key(gold.gold_national_indicators(spark, folder), "nu_ano_avaliacao")
    assert measures(rows[(2024,)]) == (5, 722.6, 50.0, 40.0, None, None, None, None)
    assert measures(rows[(2025,)]) == (5, 756.55, 60.0, 40.0, 33.95, 10.0, 0.0, 0.0)


def test_state_indicators(spark, folder):
    rows = by_key(gold.gold_state_indicators(spark, folder), "co_uf", "nu_ano_avaliacao")
    assert measures(rows[(0, 2024)]) == (1, 690.0, 0.0, 100.0, None, None, None, None)
    assert measures(rows[(33, 2024)]) == (1, 720.0, None, 0.0, None, None, None, None)
    assert measures(rows[(33, 2025)]) == (2, 755.0, 50.0, 50.0, 35.0, None, 50.0, 100.0)
    assert measures(rows[(35, 2024)]) == (3, 734.33, 66.67, 33.33, None, None, None, None)
    assert measures(rows[(35, 2025)]) == (3, 757.58, 66.67, 33.33, 23.25, 0.0, 0.0, 0.0)
    assert rows[(0, 2024)].sg_uf == NI and rows[(33, 2025)].sg_uf == "RJ"


def test_municipal_indicators(spark, folder):
    rows = by_key(
        gold.gold_municipal_indicators(spark, folder), "co_uf", "co_municipio", "tp_dependencia", "nu_ano_avaliacao"
    )
    assert len(rows) == 7
    assert measures(rows[(0, 0, 0, 2024)]) == (1, 690.0, 0.0, 100.0, None, None, None, None)
    assert measures(rows[(33, 200, 3, 2024)]) == (1, 720.0, None, 0.0, None, None, None, None)
    assert measures(rows[(33, 200, 3, 2025)]) == (1, 800.0, 100.0, 0.0, 80.0, None, 0.0, 0.0)
    assert measures(rows[(33, 999, 9, 2025)]) == (1, 710.0, 0.0, 100.0, None, None, None, None)
    assert measures(rows[(35, 100, 2, 2024)]) == (1, 743.0, 100.0, 0.0, None, None, None, None)
    assert measures(rows[(35, 100, 3, 2024)]) == (2, 730.0, 50.0, 50.0, None, None, None, None)
    assert measures(rows[(35, 100, 3, 2025)]) == (3, 757.58, 66.67, 33.33, 27.58, 16.67, -16.67, 50.0)


def test_batch_counts_and_rerun(spark, folder):
    first = {r.tabela: r.n_linhas for r in batch.batch_end_to_end(spark, folder).collect()}
    assert first == {
        "bronze_aluno": 14,
        "bronze_municipio": 5,
        "bronze_estado": 4,
        "bronze_item": 4,
        "silver_aluno": 10,
        "silver_municipio": 5,
        "silver_estado": 4,
        "silver_item": 3,
        "gold_aluno": 10,
        "gold_indicador_municipio": 7,
        "gold_indicador_estado": 5,
        "gold_indicador_brasil": 2,
    }
    second = {r.tabela: r.n_linhas for r in batch.batch_end_to_end(spark, folder).collect()}
    assert second == first


def test_dashboard_on_fixture(spark, folder):
    kpi = dashboard.kpis(gold.student_parts(gold.gold_student_frame(ParquetFolder(spark, folder)))).collect()[0]
    assert (kpi.total_alunos, kpi.n_municipios) == (10, 3)
    assert kpi.percentual_alfabetizados == 55.56  # 5 of 9 set flags
    top = dashboard.top_municipalities(spark, folder).collect()
    assert [(r.posicao, r.co_municipio) for r in top] == [(1, 200), (2, 100), (3, 999)]

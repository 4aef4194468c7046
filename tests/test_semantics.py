"""Edge cases of cleaning, enrichment and indicators, on small rows built by the tests."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixture_data import write_deliveries
from strata import preset as P
from strata.functions import round_ratio
from strata.operators.audit import EmptyInput, funnel, null_profile, reconcile, require_rows
from strata.operators.clean import dedupe, dedupe_by, merge_tasks, trim_strings
from strata.operators.enrich import broadcast_if_small, fill_labels, lookup
from strata.operators.indicators import indicators, with_year_over_year
from strata.plans.silver import clean
from strata.operators.ingest import consolidate
from strata.operators.rank import latest, preview
from strata.plans import gold
from strata.plans.bronze import build_bronze
from strata.sources import (
    CatalogTables,
    Lakehouse,
    ParquetFolder,
    SchemaConflict,
    SourceMissing,
    lowercase_columns,
    resolve,
    unify,
)
from strata.streaming.events import kind_counts, literacy_flags


def half_away(num: Fraction) -> float:
    """Exact half-away-from-zero rounding to two decimals."""
    scaled = abs(num) * 100
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return math.copysign(whole / 100, float(num)) if whole else 0.0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=38000, max_value=101000), min_size=1, max_size=40))
def test_mean_is_exact_and_rounded_half_away(spark_session_for_props, cents):
    spark = spark_session_for_props
    rows = [(c / 100,) for c in cents]
    df = spark.createDataFrame(rows, "s double")
    got = df.agg(F.sum(F.col("s").cast("decimal(18,6)")).alias("t"), F.count("s").alias("n")).select(
        round_ratio("t", "n").alias("m")
    ).first().m
    assert got == half_away(Fraction(sum(cents), 100 * len(cents)))


@pytest.fixture(scope="module")
def spark_session_for_props(spark):
    return spark


@pytest.mark.parametrize("num,den", [(1, 8), (-1, 8), (5, 2000), (-5, 2000), (2, 3), (1, 3), (0, 7), (10001, 20000)])
def test_round_ratio_ties_and_signs(spark, num, den):
    got = spark.range(1).select(round_ratio(f"CAST({num} AS BIGINT)", f"CAST({den} AS BIGINT)").alias("r")).first().r
    assert got == half_away(Fraction(num, den))


def test_round_ratio_null_when_no_rows(spark):
    assert spark.range(1).select(round_ratio("CAST(1 AS BIGINT)", "CAST(0 AS BIGINT)").alias("r")).first().r is None


def test_dedupe_runs_before_trim(spark):
    # Two names differing only in padding both survive and then read the same.
    df = spark.createDataFrame([(1, " A ", 2024), (1, "A", 2024), (1, "A", 2024)], "k int, name string, periodo_origem int")
    out = trim_strings(dedupe(df))
    assert sorted(r.name for r in out.collect()) == ["A", "A"]


def test_dedupe_keeps_period_and_ignores_load_time(spark):
    df = spark.createDataFrame(
        [(1, 2024, "t1"), (1, 2024, "t2"), (1, 2025, "t1")], "k int, periodo_origem int, dt_ingestao string"
    )
    out = dedupe(df, ignore=["dt_ingestao"]).orderBy("periodo_origem").collect()
    assert [(r.periodo_origem, r.dt_ingestao) for r in out] == [(2024, "t2"), (2025, "t1")]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("\tx ",), (" y ",), ("   ",), (None,)], "s string")
    assert [r.s for r in trim_strings(df).collect()] == ["\tx", " y", "", None]


def test_presence_and_score_filters(spark):
    rows = [(1, 1, 700.0), (2, 0, 700.0), (3, None, 700.0), (4, 1, None), (5, 1, float("nan"))]
    df = spark.createDataFrame(rows, "id_aluno bigint, in_presenca_lp int, vl_proficiencia_lp double")
    df = df.withColumns({"dt_ingestao": F.lit(None).cast("timestamp"), "origem": F.lit("x")})
    kept = sorted(r.id_aluno for r in clean(df, "aluno").collect())
    assert kept == [1, 5]  # NaN is a value, so it passes the not-NULL filter


def test_latest_period_then_greatest_value_wins(spark):
    df = spark.createDataFrame(
        [(1, 2024, "Zeta"), (1, 2025, "Alfa"), (1, 2025, None), (2, 2024, None), (3, 2025, "ab"), (3, 2025, "AB")],
        "code int, periodo_origem int, name string",
    )
    got = {r.code: r.name for r in dedupe_by(df, ["code"], ["periodo_origem", "name"], ["name"]).collect()}
    assert got == {1: "Alfa", 2: None, 3: "ab"}


def test_lookup_keeps_every_fact_row_and_null_keys_never_match(spark):
    fact = spark.createDataFrame([(1, 100), (2, None), (3, 999), (4, 100)], "id bigint, code bigint")
    dim = spark.createDataFrame([(100, "Alfa")], "code int, name string")
    out = {r.id: (r.code, r.name) for r in lookup(fact, dim, "code").collect()}
    assert out == {1: (100, "Alfa"), 2: (None, None), 3: (999, None), 4: (100, "Alfa")}


def test_blank_labels_get_the_default(spark):
    df = spark.createDataFrame([("",), ("  ",), (None,), ("\t",), ("x",)], "n string")
    assert [r.n for r in fill_labels(df, ["n"], P.NOT_INFORMED).collect()] == [
        P.NOT_INFORMED,
        P.NOT_INFORMED,
        P.NOT_INFORMED,
        "\t",
        "x",
    ]


def test_counted_broadcast_bound_is_used_when_given(spark):
    fact = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.range(5).withColumnRenamed("id", "k").withColumn("v", F.lit(1))
    small = lookup(fact, dim, "k", max_broadcast_rows=10)._jdf.queryExecution().optimizedPlan().toString()
    big = lookup(fact, dim, "k", max_broadcast_rows=3)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in small.lower() and "broadcast" not in big.lower()


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(5)
    plan_small = spark.range(100).join(broadcast_if_small(small, 10), "id")._jdf.queryExecution().executedPlan().toString()
    plan_big = spark.range(100).join(broadcast_if_small(small, 3), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "BroadcastHashJoin" in plan_small
    assert "broadcast" not in plan_big.lower()


def test_literate_rate_ignores_missing_flags_but_not_literate_rate_counts_them(spark):
    rows = [(1, 700.0, 1), (1, 700.0, None), (1, 700.0, 0), (1, 700.0, None), (2, 750.0, None)]
    df = spark.createDataFrame(rows, "g int, vl_proficiencia_lp double, in_alfabetizado int")
    got = {r.g: r for r in indicators(df, ["g"]).collect()}
    assert (got[1].percentual_alfabetizados, got[1].percentual_nao_alfabetizados) == (50.0, 25.0)
    assert (got[2].percentual_alfabetizados, got[2].percentual_nao_alfabetizados) == (None, 0.0)


def test_nan_score_makes_the_mean_nan(spark):
    df = spark.createDataFrame([(1, 700.0, 1), (1, float("nan"), 1)], "g int, vl_proficiencia_lp double, in_alfabetizado int")
    assert math.isnan(indicators(df, ["g"]).first().media_proficiencia_lp)


def test_previous_year_is_the_previous_existing_row(spark):
    rows = [(1, 2023, 10, 700.0, 50.0, 50.0), (1, 2025, 20, 710.0, 40.0, 60.0), (2, 2024, 5, 700.0, None, 0.0)]
    df = spark.createDataFrame(
        rows,
        "k int, nu_ano_avaliacao int, total_alunos bigint, media_proficiencia_lp double, "
        "percentual_alfabetizados double, percentual_nao_alfabetizados double",
    )
    out = {(r.k, r.nu_ano_avaliacao): r for r in with_year_over_year(df, ["k"], "nu_ano_avaliacao").collect()}
    later = out[(1, 2025)]
    assert later.total_alunos_ano_anterior == 10
    assert (later.dif_media_proficiencia_lp_yoy, later.dif_percentual_alfabetizados_pp_yoy) == (10.0, -10.0)
    assert later.var_percentual_total_alunos_yoy == 100.0
    assert out[(2, 2024)].var_percentual_total_alunos_yoy is None


def test_funnel_never_rises(spark):
    rows = [(1, 1, 700.0), (1, 1, 700.0), (2, 0, None), (3, 1, None), (4, None, 720.0)]
    df = spark.createDataFrame(rows, "id int, in_presenca_lp int, vl_proficiencia_lp double")
    steps = [("presence", F.col("in_presenca_lp") == 1), ("score", F.col("vl_proficiencia_lp").isNotNull())]
    got = [r.n_rows for r in funnel(df, df.columns, steps).orderBy("step").collect()]
    assert got == [5, 4, 2, 1]


def test_null_profile_counts_nulls_not_nan_or_empty(spark):
    df = spark.createDataFrame([(None, float("nan"), ""), (1, None, None)], "a int, b double, c string")
    assert null_profile(df).first().asDict() == {"a": 1, "b": 1, "c": 1}


def test_reconcile_and_gate(spark):
    a, b = spark.range(3), spark.range(5)
    assert reconcile(a, b).first().asDict() == {"linhas_antes": 3, "linhas_depois": 5}
    with pytest.raises(EmptyInput):
        require_rows(spark.range(0), "empty")


def test_case_only_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("Col", "col")
    with pytest.raises(SchemaConflict):
        lowercase_columns(df)


def test_schema_unification_widens_numbers_and_rejects_text(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int").schema
    b = spark.createDataFrame([(1, 2.0, "z")], "X bigint, y double, extra string").schema
    merged = unify([a, b])
    assert [(f.name, f.dataType.simpleString()) for f in merged.fields] == [
        ("x", "bigint"),
        ("y", "double"),
        ("extra", "string"),
    ]
    c = spark.createDataFrame([("1",)], "x string").schema
    with pytest.raises(SchemaConflict):
        unify([a, c])


def test_missing_delivery_fails_before_anything_is_written(spark, tmp_path):
    folder = tmp_path / "sources"
    folder.mkdir()
    spark.createDataFrame([(1,)], "co_uf int").write.parquet(str(folder / "df_estado_24.parquet"))
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    with pytest.raises(SourceMissing):
        build_bronze(lake, ParquetFolder(spark, str(folder)), ["estado", "aluno"])
    assert not lake.exists("bronze_estado")


def test_events_flag_recomputed_with_inclusive_cut_and_nan(spark):
    # Made-up events around the cut.
    rows = [("a", 742.99, 1), ("b", 743.0, 0), ("c", float("nan"), 0), ("d", None, 1)]
    df = spark.createDataFrame(rows, "id_evento string, vl_proficiencia_lp double, in_alfabetizado int")
    df = df.withColumn("dt_evento", F.current_timestamp())
    got = {r.id_evento: (r.in_alfabetizado_origem, r.in_alfabetizado) for r in literacy_flags(df).collect()}
    assert got == {"a": (1, 0), "b": (0, 1), "c": (0, 1), "d": (1, 0)}


def test_event_kinds_ignore_case_and_surrounding_space(spark):
    rows = [("1", " Nova_Medicao "), ("1", "nova_medicao"), ("2", "\tNOVA_MEDICAO"), ("3", "correcao")]
    df = spark.createDataFrame(rows, "id_evento string, tipo_evento string")
    got = {r.tipo_evento: (r.n_eventos, r.n_ids) for r in kind_counts(df).collect()}
    assert got == {"nova_medicao": (3, 2), "correcao": (1, 1)}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, 600.0 + (i * 37) % 400 + (i % 4) * 0.25, i % 2 if i % 5 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, vl_proficiencia_lp double, in_alfabetizado int")
    one = sorted(indicators(df.coalesce(1), ["g"]).collect())
    many = sorted(indicators(df.repartition(13), ["g"]).collect())
    assert one == many


def test_append_with_evolution_adds_columns_and_old_rows_read_null(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    lake.append(spark.createDataFrame([(1, "a")], "id int, name string"), "t")
    with pytest.raises(SchemaConflict):
        lake.append(spark.createDataFrame([(2, "b", 1.5)], "id int, name string, w double"), "t")
    lake.append(spark.createDataFrame([(2, "b", 1.5)], "ID int, name string, w double"), "t", evolve=True)
    rows = sorted(lake.read("t").collect())
    assert [tuple(r) for r in rows] == [(1, "a", None), (2, "b", 1.5)]


def test_overwrite_replaces_data_and_schema(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    lake.overwrite(spark.createDataFrame([(1, 2024)], "a int, y int"), "t", partition_by=["y"])
    lake.overwrite(spark.createDataFrame([(5, "x", 2025)], "a int, b string, y int"), "t", partition_by=["y"])
    assert [tuple(r) for r in lake.read("t").collect()] == [(5, "x", 2025)]
    assert lake.read("t").columns == ["a", "b", "y"]


def test_catalog_deliveries_are_resolved_by_name(spark):
    spark.createDataFrame([(35, "SP ")], "co_uf int, sg_uf string").createOrReplaceTempView("df_estado_24")
    spark.createDataFrame([(35, "SP", "x")], "CO_UF bigint, SG_UF string, NO_UF string").createOrReplaceTempView("df_estado_25")
    rows = consolidate(resolve(CatalogTables(spark), "estado", (2024, 2025)), "BigQuery")
    assert rows.columns == ["co_uf", "sg_uf", "no_uf", "dt_ingestao", "origem", "periodo_origem"]
    assert dict(rows.dtypes)["co_uf"] == "bigint"
    assert sorted((r.periodo_origem, r.sg_uf, r.no_uf) for r in rows.collect()) == [(2024, "SP ", None), (2025, "SP", "x")]
    with pytest.raises(SourceMissing):
        resolve(CatalogTables(spark), "estado", (2023,))


def test_preview_and_latest(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (3, "c"), (2, "d")], "t int, id string")
    assert preview(df, 2).count() == 2
    assert [(r.posicao, r.id) for r in latest(df, "t", 3, "id").collect()] == [(1, "c"), (2, "d"), (3, "a")]


def test_batch_indicators_use_the_delivered_flag(spark):
    # A made-up pupil scored above the cut but delivered as not literate stays not literate.
    df = spark.createDataFrame([(1, 800.0, 0), (1, 700.0, 1)], "g int, vl_proficiencia_lp double, in_alfabetizado int")
    row = indicators(df, ["g"]).first()
    assert (row.percentual_alfabetizados, row.percentual_nao_alfabetizados) == (50.0, 50.0)


def test_reopened_lake_sees_evolved_columns(spark, tmp_path):
    root = str(tmp_path / "lake")
    first = Lakehouse(spark, root)
    first.append(spark.createDataFrame([(1,)], "id int"), "t")
    first.append(spark.createDataFrame([(2, "x")], "id int, extra string"), "t", evolve=True)
    reopened = Lakehouse(spark, root)
    assert sorted(tuple(r) for r in reopened.read("t").select("id", "extra").collect()) == [(1, None), (2, "x")]


def test_dedupe_by_known_labels_needs_no_sort(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (None, "a"), (None, "a")]
    df = spark.createDataFrame(rows, "id int, label string")
    merged = dedupe(df, ["label"], {"label": ["b", "a"]})
    assert sorted(merged.collect(), key=repr) == sorted(dedupe(df, ["label"]).collect(), key=repr)
    assert "SortAggregate" not in merged._jdf.queryExecution().executedPlan().toString()
    assert dedupe(df.limit(0), ["label"], {"label": []}).count() == 0


def test_a_lookup_row_for_code_0_keeps_one_row_per_key(spark, tmp_path):
    folder = write_deliveries(spark, str(tmp_path))
    spark.createDataFrame([(0, "Zero", 35)], "CO_MUNICIPIO int, NO_MUNICIPIO string, CO_UF int").write.mode("append").parquet(f"{folder}/df_municipio_25.parquet")
    source = ParquetFolder(spark, folder)
    straight = gold.territory_parts(source)
    stored = gold.student_parts(gold.gold_student_frame(source))
    for parts in (straight, stored):
        assert parts.count() == parts.select(*P.TERRITORY_KEYS).distinct().count()
        assert parts.where("co_municipio = 0").first()["no_municipio"] in ("Zero", P.NOT_INFORMED)
    assert straight.where("co_municipio = 0").first()["no_municipio"] == "Zero"


def test_many_rows_are_dealt_out_before_they_are_merged(spark, monkeypatch):
    monkeypatch.setattr("strata.operators.clean.TASK_ROWS", 100)
    df = spark.range(4000).selectExpr("id % 2000 AS k", "IF(id % 2000 = 7, NULL, id % 2000 / 3D) AS score", "id AS at").coalesce(1)
    merged = dedupe(df, ["at"], rows=4000)
    assert sorted(map(tuple, merged.select("k", "at").collect())) == [(k, 2000 + k) for k in range(2000)]
    # no task had to hold more than its share
    assert merged.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 200


def test_dealing_out_many_rows_collects_none_in_memory(spark):
    df = spark.range(1000).selectExpr("id % 500 AS k", "id AS at")
    tasks = [dedupe(df, ["at"], rows=rows).rdd.getNumPartitions() for rows in (10_000_000, 60_000_000, 400_000_000)]
    assert tasks == [41, 200, 200]
    # beyond that, the size of a task stays bounded
    assert merge_tasks(spark, 5_000_000_000) == 2001

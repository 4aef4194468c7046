"""Physical plans: pushdown, pruning, broadcast lookups, top-k and no Python in the hot path."""

import pytest

from strata import preset as P
from strata.plans import dashboard, gold, silver
from strata.sources import ParquetFolder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_presence_and_score_filters_reach_the_scan(spark, sf0001):
    df = silver.silver_frame(ParquetFolder(spark, sf0001), "aluno")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(in_presenca_lp), EqualTo(in_presenca_lp,1), IsNotNull(vl_proficiencia_lp)]" in plan


def test_enrichment_broadcasts_the_lookups_and_never_shuffles_pupils_for_them(spark, sf0001):
    df = gold.gold_student_frame(ParquetFolder(spark, sf0001))
    plan = plan_text(df)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_indicators_scan_only_needed_columns(spark, sf0001):
    df = dashboard.kpis(gold.student_parts(gold.gold_student_frame(ParquetFolder(spark, sf0001))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "vl_peso_aluno_lp" in plan  # part of the dedupe key, so it must be read
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_year_filter_prunes_the_stored_municipal_table(spark, sf0001):
    df = dashboard.municipality_detail(spark, sf0001, year=2025)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(nu_ano_avaliacao" in plan and "= 2025)" in plan


def test_ranking_is_a_distributed_top_k(spark, sf0001):
    df = dashboard.top_municipalities(spark, sf0001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 10" in plan or "Limit 10" in plan
    executed = plan_text(df)
    assert "TakeOrderedAndProject" in executed


@pytest.mark.parametrize(
    "query",
    [dashboard.rate_by_state, dashboard.state_rank_by_year, silver.conflicting_student_records, gold.indicator_year_gaps],
)
def test_no_python_udfs(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_every_shuffle_of_conflicting_records_is_pre_aggregated(spark, sf0001):
    plan = silver.conflicting_student_records(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            assert "HashAggregate" in lines[i + 1], lines[i + 1]


def test_gold_tables_are_laid_out_by_year(spark, sf0001):
    df = gold.gold_national_indicators(spark, sf0001)
    plan = plan_text(df.filter(f"{P.YEAR} = 2024"))
    assert "PartitionFilters" in plan

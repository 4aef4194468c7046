"""Adding a year to a stored lake gives what a full build from the same deliveries would."""

import pytest

from fixture_data import write_deliveries
from helpers import rows_of
from strata import preset as P
from strata.plans.batch import run_batch, update_batch, yearly_delivery_update
from strata.sources import CatalogLakehouse, Lakehouse, ParquetFolder, SourceMissing

TABLES = [*P.BRONZE_TABLES.values(), *P.SILVER_TABLES.values(), *P.GOLD_TABLES]


def contents(lake):
    frames = {t: lake.read(t).drop(P.INGESTED_AT) for t in TABLES}
    return {t: rows_of(df, sorted(df.columns)) for t, df in frames.items()}


def build(lake, source, *periods):
    run_batch(lake, source, periods=periods)
    return contents(lake)


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_updates_equal_full_builds(spark, tmp_path, kind):
    source = ParquetFolder(spark, write_deliveries(spark, str(tmp_path / "deliveries")))
    if kind == "catalog":
        spark.sql("CREATE DATABASE IF NOT EXISTS strata_update_case")
    lake = Lakehouse(spark, str(tmp_path / "lake")) if kind == "folder" else CatalogLakehouse(spark, "strata_update_case")
    update_batch(lake, source, [2024])
    assert contents(lake) == build(Lakehouse(spark, str(tmp_path / "only24")), source, 2024)
    first_load = rows_of(lake.read("bronze_aluno").select(P.INGESTED_AT).distinct())
    update_batch(lake, source, [2025])
    whole = build(Lakehouse(spark, str(tmp_path / "full")), source, 2024, 2025)
    assert contents(lake) == whole
    # a later process loads the year again
    again = Lakehouse(spark, lake.root) if kind == "folder" else lake
    update_batch(again, source, [2025])
    assert contents(again) == whole
    old = again.read("bronze_aluno").where(f"{P.PERIOD} = 2024")
    assert rows_of(old.select(P.INGESTED_AT).distinct()) == first_load


def test_a_lake_built_at_once_takes_updates(spark, tmp_path):
    source = ParquetFolder(spark, write_deliveries(spark, str(tmp_path / "deliveries")))
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    whole = build(lake, source, 2024, 2025)
    update_batch(Lakehouse(spark, lake.root), source, [2024])
    assert contents(Lakehouse(spark, lake.root)) == whole


def test_a_missing_delivery_changes_no_table(spark, tmp_path):
    source = ParquetFolder(spark, write_deliveries(spark, str(tmp_path / "deliveries")))
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    update_batch(lake, source, [2024])
    files = {t: sorted(lake.read(t).inputFiles()) for t in TABLES}
    with pytest.raises(SourceMissing):
        update_batch(lake, source, [2025, 2026])
    assert {t: sorted(lake.read(t).inputFiles()) for t in TABLES} == files


def test_runs_report_the_rows_of_every_table(spark, tmp_path):
    rows = yearly_delivery_update(spark, write_deliveries(spark, str(tmp_path / "deliveries"))).collect()
    counts = {(r.execucao, r.tabela): r.n_linhas for r in rows}
    assert len(rows) == 36
    assert [counts[i, "bronze_aluno"] for i in (1, 2, 3)] == [8, 14, 14]
    assert [counts[i, "gold_indicador_brasil"] for i in (1, 2, 3)] == [1, 2, 2]

"""Streamed events reach silver and gold once each, however they are split over runs."""

import datetime

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from strata import preset as P
from strata.sources import CatalogLakehouse, CatalogTables, Lakehouse, ParquetFolder
from strata.streaming.events import to_events
from strata.streaming.layers import EventLayers, with_new_measurements
from test_streaming import made_up_pupils


def made_up_events(spark, start, month=5):
    return to_events(made_up_pupils(spark, start), event_id=F.col("id_aluno"), at=F.lit(datetime.datetime(2025, month, 1)))


@pytest.fixture(params=["folder", "catalog"])
def lake(request, spark, tmp_path):
    if request.param == "folder":
        return Lakehouse(spark, str(tmp_path / "lake"))
    spark.sql("CREATE DATABASE IF NOT EXISTS strata_event_case")
    return CatalogLakehouse(spark, "strata_event_case")


def test_split_runs_and_late_redeliveries_count_once(spark, lake, tmp_path):
    first, second = made_up_events(spark, 0), made_up_events(spark, 100, month=6)
    correction = made_up_events(spark, 200).withColumn("tipo_evento", F.lit(" Correcao_medicao"))
    source = str(tmp_path / "events")
    layers = EventLayers(lake, source)
    for part in (first.unionByName(first.limit(3)), second.unionByName(first.limit(7)), first.unionByName(correction)):
        part.write.mode("append").parquet(source)
        layers.run()
    assert layers.ingest.stored().count() == 33 + 37 + 60
    assert lake.read(P.SILVER_EVENTS).count() == 90
    row = layers.indicators().collect()
    assert [(r.total_alunos, r.media_proficiencia_lp) for r in row] == [(60, 744.5)]

    once = EventLayers(Lakehouse(spark, str(tmp_path / "once")), source)
    once.run()
    assert rows_of(once.indicators()) == rows_of(layers.indicators())


def test_a_repeated_batch_and_an_idle_run_change_nothing(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    source = str(tmp_path / "events")
    made_up_events(spark, 0).write.parquet(source)
    layers = EventLayers(lake, source)
    layers.run()
    tables = [P.SILVER_EVENTS, P.GOLD_EVENTS]
    files = [sorted(lake.read(t).inputFiles()) for t in tables]
    layers.run()
    assert [sorted(lake.read(t).inputFiles()) for t in tables] == files
    before = [rows_of(lake.read(t)) for t in tables]
    layers._take(spark.read.parquet(source), 0)
    assert [rows_of(lake.read(t)) for t in tables] == before
    # another process finds the same tables
    assert [rows_of(Lakehouse(spark, lake.root).read(t)) for t in tables] == before


def test_events_come_from_a_catalog_table_by_name(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS strata_event_source")
    made_up_events(spark, 0).write.mode("overwrite").saveAsTable(f"strata_event_source.{P.EVENT_SOURCE}")
    layers = EventLayers(Lakehouse(spark, str(tmp_path / "lake")), CatalogTables(spark, "strata_event_source"))
    layers.run()
    made_up_events(spark, 50).write.mode("append").saveAsTable(f"strata_event_source.{P.EVENT_SOURCE}")
    layers.run()
    assert layers.ingest.stored().count() == 60
    assert layers.indicators().first().total_alunos == 60


def test_a_copy_beside_the_event_table_is_not_read(spark, tmp_path):
    for name in (P.EVENT_SOURCE, f"{P.EVENT_SOURCE}_backup"):
        made_up_events(spark, 0).write.parquet(str(tmp_path / f"{name}.parquet"))
    layers = EventLayers(Lakehouse(spark, str(tmp_path / "lake")), ParquetFolder(spark, str(tmp_path)))
    layers.run()
    assert layers.ingest.stored().count() == 30


def test_state_means_are_taken_over_all_results(spark, tmp_path):
    pupils = spark.createDataFrame([(2025, 35, 700.0, 0), (2025, 35, 700.0, None), (2024, 33, 750.0, 1)], f"{P.YEAR} int, {P.STATE} int, {P.SCORE} double, {P.FLAG} int")
    made_up_events(spark, 0).write.parquet(str(tmp_path / "events"))
    layers = EventLayers(Lakehouse(spark, str(tmp_path / "lake")), str(tmp_path / "events"))
    layers.run()
    names = spark.createDataFrame([(35, "SP")], f"{P.STATE} int, {P.STATE_NAME} string")
    got = {r[0]: tuple(r)[1:] for r in with_new_measurements(pupils, layers.parts(), names).collect()}
    assert got[2024] == (33, "Não Informado", 1, 0, 750.0, 100.0, 750.0, 100.0)
    assert got[2025] == (35, "SP", 32, 30, round((1400 + sum(730 + i for i in range(30))) / 32, 2), round(1700 / 31, 2), 700.0, 0.0)

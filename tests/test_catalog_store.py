"""The layers and the event ingest on catalog tables instead of folders."""

import pytest
from pyspark.sql import functions as F

from fixture_data import write_deliveries
from strata import preset as P
from strata.plans.batch import run_batch
from strata.sources import CatalogLakehouse, ParquetFolder, SchemaConflict
from strata.streaming.events import to_events
from strata.streaming.ingest import EventIngest
from test_streaming import made_up_pupils


@pytest.fixture(scope="module")
def store(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS strata_catalog_case")
    return CatalogLakehouse(spark, "strata_catalog_case")


def test_batch_flow_on_catalog_tables(spark, store, tmp_path):
    sources = write_deliveries(spark, str(tmp_path / "deliveries"))
    counts = {r.tabela: r.n_linhas for r in run_batch(store, ParquetFolder(spark, sources)).counts.collect()}
    assert counts["gold_aluno"] == 10 and counts["gold_indicador_municipio"] == 7
    assert spark.catalog.tableExists("strata_catalog_case.gold_indicador_estado")
    again = {r.tabela: r.n_linhas for r in run_batch(store, ParquetFolder(spark, sources)).counts.collect()}
    assert again == counts
    national = store.read(P.GOLD_NATIONAL)
    assert national.columns[0] == P.YEAR
    assert national.filter(F.col(P.YEAR) == 2025).first().media_proficiencia_lp == 756.55


def test_append_with_evolution_alters_the_table(spark, store):
    store.append(spark.createDataFrame([(1, "a")], "id int, name string"), "evolving")
    with pytest.raises(SchemaConflict):
        store.append(spark.createDataFrame([(2, "b", 1.5)], "id int, name string, w double"), "evolving")
    store.append(spark.createDataFrame([(2, "b", 1.5)], "id int, name string, w double"), "evolving", evolve=True)
    rows = sorted(tuple(r) for r in spark.table("strata_catalog_case.evolving").collect())
    assert rows == [(1, "a", None), (2, "b", 1.5)]


def test_stream_into_a_catalog_table(spark, store, tmp_path):
    source = tmp_path / "events"
    to_events(made_up_pupils(spark, 0)).write.parquet(str(source))
    ingest = EventIngest(store, str(source))
    assert ingest.run().rows == 30
    assert ingest.run().rows == 0
    assert spark.table("strata_catalog_case.bronze_streaming").count() == 30

"""The command line runs the batch layers and the event ingest into a lake folder."""

import pyarrow as pa
import pyarrow.parquet as pq

from fixture_data import write_deliveries
from strata import preset as P
from strata.__main__ import main
from strata.sources import Lakehouse
from strata.streaming.events import to_events
from test_streaming import made_up_pupils


def test_batch_command_writes_all_layers(spark, tmp_path, capsys):
    sources = write_deliveries(spark, str(tmp_path / "deliveries"))
    lake_root = str(tmp_path / "lake")
    main(["batch", sources, lake_root])
    lake = Lakehouse(spark, lake_root)
    assert lake.read(P.GOLD_NATIONAL).count() == 2
    assert lake.read(P.SILVER_TABLES["aluno"]).count() == 10
    assert "gold_indicador_brasil" in capsys.readouterr().out


def test_ingest_command_is_incremental(spark, tmp_path, capsys):
    sources = tmp_path / "deliveries"
    sources.mkdir()
    events = to_events(made_up_pupils(spark, 0)).toPandas()
    events["dt_evento"] = events["dt_evento"].dt.tz_localize("UTC")
    pq.write_table(
        pa.Table.from_pandas(events, preserve_index=False),
        str(sources / f"{P.EVENT_SOURCE}.parquet"),
        coerce_timestamps="us",
    )
    lake_root = str(tmp_path / "lake")
    main(["ingest", str(sources), lake_root])
    main(["ingest", str(sources), lake_root])
    out = capsys.readouterr().out
    assert "ingested 30 rows" in out and "ingested 0 rows" in out
    assert spark.read.parquet(f"{lake_root}/{P.EVENT_SINK}").count() == 30


def test_batch_command_into_a_catalog_namespace(spark, tmp_path):
    sources = write_deliveries(spark, str(tmp_path / "deliveries"))
    spark.sql("CREATE DATABASE IF NOT EXISTS strata_cli_case")
    main(["batch", sources, "catalog:strata_cli_case"])
    assert spark.table("strata_cli_case.gold_indicador_brasil").count() == 2


def test_batch_command_from_a_catalog_for_chosen_periods(spark, tmp_path):
    sources = write_deliveries(spark, str(tmp_path / "deliveries"))
    spark.sql("CREATE DATABASE IF NOT EXISTS strata_cli_sources")
    for path in (tmp_path / "deliveries").glob("df_*_25.parquet"):
        spark.read.parquet(f"{sources}/{path.name}").write.mode("overwrite").saveAsTable(f"strata_cli_sources.{path.stem}")
    lake_root = str(tmp_path / "lake")
    main(["batch", "catalog:strata_cli_sources", lake_root, "--periods", "2025"])
    assert [r[0] for r in Lakehouse(spark, lake_root).read(P.GOLD_NATIONAL).select(P.YEAR).collect()] == [2025]

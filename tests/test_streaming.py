"""Checkpointed ingestion: reruns add nothing, new files are picked up once."""

import datetime

from pyspark.sql import functions as F

from strata import preset as P
from strata.sources import Lakehouse
from strata.streaming.events import EVENT_COLUMNS, to_events
from strata.streaming.ingest import EventIngest, ingest_stream, read_stream, sink_columns, stamp_stream


def made_up_pupils(spark, start):
    # Thirty invented pupils of one municipality, scored 730 to 759 around the 743 cut.
    rows = [
        (start + i, 2025, 35, "SP", 3550308, "Sao Paulo", 3, 730.0 + i)
        for i in range(30)
    ]
    return spark.createDataFrame(
        rows,
        "id_aluno bigint, nu_ano_avaliacao int, co_uf int, sg_uf string, co_municipio bigint, "
        "no_municipio string, tp_dependencia int, vl_proficiencia_lp double",
    )


def test_events_follow_the_cut(spark):
    events = to_events(made_up_pupils(spark, 0), event_id=F.col("id_aluno"), at=F.lit(datetime.datetime(2025, 5, 1)))
    assert events.columns == list(EVENT_COLUMNS)
    flags = [r.in_alfabetizado for r in events.orderBy("vl_proficiencia_lp").collect()]
    assert sum(flags) == 17 and flags[:13] == [0] * 13


def test_rerun_adds_nothing_and_new_files_are_read_once(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    ingest = EventIngest(lake, lake.path(P.EVENT_SOURCE))
    lake.append(to_events(made_up_pupils(spark, 0)), P.EVENT_SOURCE)

    first = ingest.run()
    assert first.rows == 30 and ingest.stored().count() == 30
    again = ingest.run()
    assert again.rows == 0 and ingest.stored().count() == 30

    lake.append(to_events(made_up_pupils(spark, 100)), P.EVENT_SOURCE)
    third = ingest.run()
    assert third.rows == 30
    stored = sink_columns(ingest.stored())
    assert stored.count() == 60
    assert stored.filter(F.col("origem") != P.STREAM_ORIGIN).count() == 0
    per_batch = stored.groupBy("dt_ingestao").count().collect()
    assert sorted(r["count"] for r in per_batch) == [30, 30]


def test_redeliveries_are_kept(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    ingest = EventIngest(lake, lake.path(P.EVENT_SOURCE))
    events = to_events(made_up_pupils(spark, 0), event_id=F.col("id_aluno"), at=F.lit(datetime.datetime(2025, 5, 1)))
    lake.append(events.unionByName(events.limit(5)), P.EVENT_SOURCE)
    ingest.run()
    stored = ingest.stored()
    assert stored.count() == 35
    assert stored.select("id_evento").distinct().count() == 30


def test_backlog_is_drained_in_bounded_batches(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    for start in (0, 100, 200):
        lake.append(to_events(made_up_pupils(spark, start)).coalesce(1), P.EVENT_SOURCE)
    stream = stamp_stream(read_stream(spark, lake.path(P.EVENT_SOURCE), max_files_per_trigger=1))
    run = ingest_stream(stream, lake.path(P.EVENT_SINK), str(tmp_path / "checkpoint"))
    assert (run.rows, run.batches) == (90, 3)


def test_stream_plan_keeps_no_state(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    lake.append(to_events(made_up_pupils(spark, 0)), P.EVENT_SOURCE)
    stream = stamp_stream(read_stream(spark, lake.path(P.EVENT_SOURCE)))
    assert stream.isStreaming
    plan = stream._jdf.queryExecution().analyzed().toString()
    for stateful in ("Aggregate", "Deduplicate", "EventTimeWatermark", "Join"):
        assert stateful not in plan

"""Command line: run the batch layers or the event ingest against a folder of deliveries.

    python -m strata batch  SOURCES LAKE   # bronze, silver and gold tables under LAKE
    python -m strata update SOURCES LAKE   # load the deliveries of --periods into a lake that holds others
    python -m strata ingest SOURCES LAKE   # drain the event table eventos_streaming_origem into LAKE
    python -m strata events SOURCES LAKE   # the same, on to the silver and gold event tables

SOURCES is the folder that holds the source tables as ``<table>.parquet``, or
``catalog:NAMESPACE`` for tables of a catalog. ``--periods`` chooses the
delivery periods, and ``--preview N`` shows N stored rows of each gold table
after a batch run. LAKE is the folder the
tables (and the stream checkpoint) are written to, or ``catalog:NAMESPACE``
to write managed tables into that catalog namespace (``catalog:`` alone uses
the current one). Spark settings come from ``spark-submit`` or the
environment as usual.
"""

from __future__ import annotations

import argparse
import logging

from strata import preset as P
from strata.operators.rank import preview
from strata.plans.batch import run_batch, update_batch
from strata.session import build_session
from strata.sources import CatalogLakehouse, Lakehouse, ParquetFolder
from strata.sources.deliveries import CatalogTables
from strata.streaming.ingest import EventIngest
from strata.streaming.layers import EventLayers

CATALOG = "catalog:"


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata")
    parser.add_argument("command", choices=["batch", "update", "ingest", "events"])
    parser.add_argument("sources", help="folder holding the deliveries as <table>.parquet, or catalog:NAMESPACE")
    parser.add_argument("lake", help="folder the tables are written to, or catalog:NAMESPACE")
    parser.add_argument("--periods", type=int, nargs="+", default=P.PERIODS, metavar="YEAR", help="delivery periods of the batch layers")
    parser.add_argument("--preview", type=int, default=0, metavar="N", help="rows of each gold table to show after a batch run")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    spark = build_session("strata")
    if args.lake.startswith(CATALOG):
        lake = CatalogLakehouse(spark, args.lake.removeprefix(CATALOG) or None)
    else:
        lake = Lakehouse(spark, args.lake)
    if args.sources.startswith(CATALOG):
        source = CatalogTables(spark, args.sources.removeprefix(CATALOG) or None)
    else:
        source = ParquetFolder(spark, args.sources)
    if args.command in ("batch", "update"):
        report = (run_batch if args.command == "batch" else update_batch)(lake, source, periods=args.periods)
        report.counts.show(truncate=False)
        for name in P.GOLD_TABLES if args.preview else ():
            preview(lake.read(name), args.preview).show(args.preview, truncate=False)
    elif args.command == "events":
        layers = EventLayers(lake, source)
        layers.run()
        print(f"{P.GOLD_EVENTS} holds {layers.indicators().count()} rows")
    else:
        run = EventIngest(lake, source).run()
        print(f"ingested {run.rows} rows in {run.batches} micro-batches into {P.EVENT_SINK}")


if __name__ == "__main__":
    main()

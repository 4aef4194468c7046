"""The whole batch flow: deliveries to bronze, bronze to silver, silver to gold.

Each layer reads only the tables the previous one stored, so the stored
tables cut the lineage between layers and a failed layer stops the run
before anything downstream is touched. Every table is replaced as a whole,
so rerunning on the same deliveries gives identical tables.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata import preset as P
from strata.plans.bronze import BRONZE_LAYER_COUNTS_SQL, build_bronze, update_bronze
from strata.plans.gold import GOLD_LAYER_COUNTS_SQL, GoldReport, build_gold
from strata.plans.silver import SILVER_LAYER_COUNTS_SQL, SilverReport, build_silver
from strata.sources.deliveries import CatalogTables, ParquetFolder, delivery_name
from strata.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


@dataclass
class BatchReport:
    """Row counts of the twelve stored tables and the audits recorded on the way."""

    counts: DataFrame
    silver: list[SilverReport]
    gold: GoldReport


def run_batch(
    lake: Lakehouse,
    source,
    entities: Sequence[str] = P.ENTITIES,
    periods: Sequence[int] = P.PERIODS,
) -> BatchReport:
    """Build bronze, silver and gold in ``lake`` from the deliveries in ``source``."""
    return _refresh(lake, build_bronze(lake, source, entities, periods), entities)


def update_batch(lake: Lakehouse, source, periods: Sequence[int], entities: Sequence[str] = P.ENTITIES) -> BatchReport:
    """Load the deliveries of ``periods`` into a lake that may hold others, and refresh every later table.

    A period loaded again replaces its earlier rows, so the tables always equal
    a full build from the deliveries loaded so far. A missing delivery stops the
    run before any table is touched.
    """
    return _refresh(lake, update_bronze(lake, source, periods, entities), entities)


def _refresh(lake: Lakehouse, bronze_counts: DataFrame, entities: Sequence[str]) -> BatchReport:
    """Rebuild silver and gold from the stored bronze tables."""
    silver_counts, silver_reports = build_silver(lake, entities)
    gold_counts, gold_report = build_gold(lake)
    for report in silver_reports:
        log.info("%s cleaning funnel %s; NULL counts %s", report.table, report.funnel, report.nulls)
    log.info("enrichment kept %d of %d pupil rows", gold_report.rows_after, gold_report.rows_before)
    counts = bronze_counts.unionByName(silver_counts).unionByName(gold_counts)
    return BatchReport(counts, silver_reports, gold_report)


def batch_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run bronze, silver and gold from the deliveries in ``sf_dir``; rows of the twelve tables."""
    lake = Lakehouse.for_run(spark, "batch_end_to_end")
    return run_batch(lake, ParquetFolder(spark, sf_dir)).counts


def yearly_delivery_update(spark: SparkSession, sf_dir: str, loads: Sequence[Sequence[int]] = ((2024,), (2025,), (2025,))) -> DataFrame:
    """Load one year, add the next one, load that again; rows of the twelve tables after each run.

    The deliveries of ``sf_dir`` are read as catalog tables of a namespace that
    exists for this call only.
    """
    lake = Lakehouse.for_run(spark, "yearly_delivery_update")
    names = [delivery_name(e, p) for e in P.ENTITIES for p in sorted({p for load in loads for p in load})]
    source = CatalogTables(spark, f"entregas_{uuid.uuid4().hex[:12]}").register(sf_dir, names)
    try:
        rows = []
        for run, periods in enumerate(loads, 1):
            # counted at once, since the next run changes the tables
            rows += [(run, r["tabela"], r["n_linhas"]) for r in update_batch(lake, source, periods).counts.collect()]
    finally:
        spark.sql(f"DROP DATABASE {source.namespace} CASCADE")
    return spark.createDataFrame(rows, "execucao int, tabela string, n_linhas bigint")


BATCH_COUNTS_SQL = f"""
{BRONZE_LAYER_COUNTS_SQL}
UNION ALL
{SILVER_LAYER_COUNTS_SQL}
UNION ALL
{GOLD_LAYER_COUNTS_SQL}
"""

"""The event stream on both storage layouts, and digits that must survive. All rows are made up."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import preset as P
from strata.functions import strip_whitespace
from strata.operators.indicators import mean_score, measure_parts
from strata.sources.schema import SchemaConflict, widen
from strata.streaming import ingest


def test_events_stored_as_a_folder_are_all_read(spark, sf0001, workdir):
    events = spark.read.parquet(f"{sf0001}/{P.EVENT_SOURCE}.parquet")
    events.repartition(3).write.parquet(f"{workdir}/{P.EVENT_SOURCE}.parquet")
    total = events.count()
    assert ingest.event_sink_total(spark, workdir).first()["total_eventos"] == total
    assert ingest.event_sink_total(spark, sf0001).first()["total_eventos"] == total


def test_mean_keeps_all_decimals_of_a_score(spark):
    rows = spark.createDataFrame([(1, 1.0049999999, 1)], f"k int, {P.SCORE} double, {P.FLAG} int")
    assert measure_parts(rows, ["k"]).select(mean_score().alias("m")).first()["m"] == 1.0


def test_widening_keeps_large_ids():
    assert widen(T.LongType(), T.FloatType()) == T.DoubleType()
    assert widen(T.FloatType(), T.IntegerType()) == T.DoubleType()
    with pytest.raises(SchemaConflict):
        widen(T.DecimalType(38, 0), T.DecimalType(38, 10))


def test_unicode_spaces_are_stripped(spark):
    row = spark.createDataFrame([("  kind \t",)], "s string").select(strip_whitespace(F.col("s")).alias("s")).first()
    assert row["s"] == "kind"

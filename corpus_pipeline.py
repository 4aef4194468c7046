"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, folder), where ``docs`` holds what its
predecessor kept, and all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from strata.llm.queries import TOXIC_CUT
from strata.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents whose toxicity score reaches the cut."""
    model = toxicity.train(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), model) < TOXIC_CUT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents that held nothing else go."""
    # a column of that name keeps its own values
    cut = line_dedup.remove_repeated_lines(docs.withColumnRenamed("removed_lines", "__own"))
    left = cut.where(r"removed_lines = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return left.select(*[F.col("__own").alias(c) if c == "removed_lines" else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' token ids out in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{results}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

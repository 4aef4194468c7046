"""The operators applied to the tables of a folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, filter_audit, language_id, line_dedup, near_duplicates, ngram_model, packing, quality_rules, sharding, token_alignment, token_counts, toxicity, url_filter
from strata.llm.url_filter import Rule

TOXIC_CUT = 0.3
SHARDS = 24
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold_of(modulus: int) -> Column:
    """A fold of the documents that depends on nothing but the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of every document lie in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the place and the similarity."""
    found = decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "start_word", "similarity")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, min_percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of training."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels").where(_fold_of(4) != 2))
    scored = documents.select("doc_id", (_fold_of(4) == 2).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_CUT).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 equal shards, and its shard if there were one more."""
    key = F.col("doc_id")
    placed = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(key, [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(key, [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.number_slots(placed, "shard", "doc_id", "slot").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def judged_urls(pages: DataFrame, listing: DataFrame) -> DataFrame:
    """Verdict on every page's URL by the rules on hosts and paths, else by the list of blocked URLs."""
    judged = url_filter.judge_urls(pages.select("page_id", "url"), "url", URL_RULES, listing)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it passes the base limits and the certified rules."""
    judged = quality_rules.apply_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by"
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, from models learned on the documents' texts."""
    models = language_id.TextModels.train(_table(spark, folder, "documents"))
    return language_id.identify_languages(_table(spark, folder, "pages"), models)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under an n-gram model; a tenth of the ids is held out of training."""
    scores = ngram_model.score(_table(spark, folder, "documents"), _fold_of(10) != 0)
    return scores.select("doc_id", (_fold_of(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary line up in every document."""
    files = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(_table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from every source in each of their 120 orders."""
    cells = filter_audit.failed_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"), "source")
    return filter_audit.audit_orders(cells, "ABCDE")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence of 2,048 tokens."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_TOKENS)

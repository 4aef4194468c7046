"""Search for benchmark items inside documents, by SimHash fingerprints of item-sized windows.

1. A window can only be similar to an item if it holds most of the item's word
   shingles, in whatever order. Every window of an item's length that holds
   enough shingles of such items gets a fingerprint; no other window can match.
2. Windows meet items whose fingerprint differs in at most ``RADIUS`` bits. The
   fingerprints are cut into blocks, so that any two within the radius agree in
   some block but for ``BLOCK_RADIUS`` bits; an index of the items under all such
   block values finds each of them.
3. The pairs found are compared by the exact similarity of their shingles, each
   weighted by how often it occurs.

At a similarity of just 0.8, about one pair in two hundred lies beyond the radius;
more similar ones hardly ever do.

All steps are DataFrame operations. Defined results: NULL texts, and NULL items or
items without words, match nothing; an item of fewer than five words is found
where its whole sequence occurs; rows equal in id and text are reported once; a
NULL doc_id is reported as NULL.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.enrich import broadcast_if_small
from strata.session import cut_lineage, scratch_tables

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 17
BLOCK_BITS = 11
BLOCKS = -(-64 // BLOCK_BITS)
# two fingerprints within the radius differ this little in one block at least
BLOCK_RADIUS = RADIUS // BLOCKS

ROW_KEY = "xxhash64(doc_id, text)"


def _words(text: str) -> str:
    """SQL of the lower-cased words between white space."""
    return rf"filter(split(lower({text}), '[\\x20\\x09-\\x0D]+'), w -> w <> '')"


def _shingles(words: str, size: int | str) -> str:
    """SQL of the hashes of all runs of ``size`` words; none if there are fewer words."""
    last = f"size({words}) - {size} + 1"
    return f"transform(if({last} > 0, sequence(1, {last}), array()), i -> xxhash64(slice({words}, i, {size})))"


def _fingerprint(shingles: str) -> str:
    """SQL of the 64 majority votes of the hashes' bits."""
    votes = f"aggregate({shingles}, 0, (sum, h) -> sum + CAST(shiftrightunsigned(h, bit) & 1 AS int))"
    return f"aggregate(sequence(0, 63), 0L, (all, bit) -> all | if(2 * {votes} > size({shingles}), shiftleft(1L, bit), 0L))"


def _block(fingerprint: str) -> str:
    """SQL of block number ``block`` of a fingerprint."""
    return f"CAST(shiftrightunsigned({fingerprint}, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1} AS int)"


def _window_table(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The windows of each document that hold enough shingles of items: row_key, and an array of (start, n)."""
    anchors = broadcast_if_small(items.select("n", "k", F.explode("shingles").alias("shingle")).distinct())
    sizes = [r[0] for r in items.select("k").distinct().collect()]
    words = documents.selectExpr(f"{ROW_KEY} AS row_key", f"{_words('text')} AS words")
    hits = [
        words.selectExpr("row_key", "size(words) AS size", f"posexplode({_shingles('words', k)}) AS (place, shingle)").join(anchors.where(F.col("k") == k), "shingle")
        for k in sizes or [SHINGLE_WORDS]
    ]
    # both have n - k + 1 shingles, unless the whole document is shorter than the item
    share = f"if(size < n, {MIN_SIMILARITY}, {2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)})"
    needed = f"CAST(greatest(1, ceil((n - k + 1) * {share} - 1e-9)) AS int)"
    # of each run of just enough hits: all starts from which a window covers it
    starts = """flatten(transform(if(size(places) >= needed, sequence(1, size(places) - needed + 1), array()),
        i -> if(places[i + needed - 2] - places[i - 1] <= n - k, sequence(places[i + needed - 2] - n + k, places[i - 1]), array())))"""
    inside = "transform(starts, s -> struct(greatest(0, least(s, size - n)) AS start, n, k))"
    return (
        reduce(DataFrame.unionByName, hits)
        .groupBy("row_key", "size", "n", "k")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .selectExpr("*", f"{needed} AS needed")
        .selectExpr("row_key", "size", "n", "k", f"{starts} AS starts")
        .groupBy("row_key")
        .agg(F.flatten(F.collect_list(F.expr(f"array_distinct({inside})"))).alias("windows"))
        .where("size(windows) > 0")
    )


def _near_items(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of windows and items of one length whose fingerprints lie within the radius."""
    masks = [sum(1 << b for b in bits) for r in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), r)]
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    index = items.select("item_id", "n", F.col("fingerprint").alias("wanted"), blocks).withColumn("mask", F.explode(F.lit(masks)))
    index = broadcast_if_small(index.selectExpr("item_id", "n", "wanted", "block", f"{_block('wanted')} ^ mask AS value"))
    asked = windows.select("row_key", "start", "n", "fingerprint", blocks).selectExpr("*", f"{_block('fingerprint')} AS value")
    near = asked.join(index, ["n", "block", "value"]).where(f"bit_count(fingerprint ^ wanted) <= {RADIUS}")
    return near.select("row_key", "start", "n", "item_id").distinct()


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. Returns
    doc_id, row_key (``xxhash64(doc_id, text)``), item_id, start_word (of the
    best window) and similarity, one row per document and item.
    """
    spark = documents.sparkSession
    with scratch_tables(spark, "benchmark-search") as store:
        items = store(
            benchmark.where("text IS NOT NULL")
            .selectExpr("item_id", f"{_words('text')} AS words")
            .selectExpr("item_id", "words", "size(words) AS n", f"least(size(words), {SHINGLE_WORDS}) AS k")
            .where("n > 0")
            .selectExpr("item_id", "n", "k", f"{_shingles('words', 'k')} AS shingles")
            .selectExpr("*", f"{_fingerprint('shingles')} AS fingerprint"),
            "items",
        )
        texts = documents.where("text IS NOT NULL").select(F.col("doc_id"), "text")
        placed = store(_window_table(texts, items), "placed").withColumnRenamed("row_key", "k")
        windows = store(
            texts.join(broadcast_if_small(placed, 100_000), F.expr(f"{ROW_KEY} = k"))
            .select("doc_id", F.col("k").alias("row_key"), F.expr(_words("text")).alias("words"), F.explode("windows").alias("w"))
            .selectExpr("doc_id", "row_key", "w.start", "w.n", "w.k", "slice(words, w.start + 1, w.n) AS words")
            .dropDuplicates(["row_key", "start", "n"])
            .selectExpr("doc_id", "row_key", "start", "n", f"{_shingles('words', 'k')} AS own")
            .selectExpr("*", f"{_fingerprint('own')} AS fingerprint"),
            "windows",
        )
        times = lambda side: f"size(filter({side}, y -> y = x))"
        shared = f"""if(size(array_distinct(own)) = size(own) OR size(array_distinct(shingles)) = size(shingles), size(array_intersect(own, shingles)),
            aggregate(array_intersect(own, shingles), 0, (sum, x) -> sum + least({times('own')}, {times('shingles')})))"""
        found = (
            windows.join(_near_items(windows, items), ["row_key", "start", "n"])
            .join(broadcast_if_small(items.select("item_id", "shingles"), 100_000), "item_id")
            .selectExpr("*", f"{shared} AS shared")
            .selectExpr("*", "shared / (size(own) + size(shingles) - shared) AS similarity")
            .where(F.col("similarity") >= MIN_SIMILARITY)
            .groupBy("doc_id", "row_key", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
        )
        return cut_lineage(found.select("doc_id", "row_key", "item_id", (-F.col("best.before")).alias("start_word"), "best.similarity"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    found = find_benchmark_items(documents, benchmark).select(F.col("row_key").alias("__row_key")).distinct()
    return documents.join(broadcast_if_small(found), F.expr(ROW_KEY) == F.col("__row_key"), "left_anti")

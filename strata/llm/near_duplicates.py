"""Exact Jaccard self-join of documents on word shingles, and the groups that its links form.

Two sets that reach the similarity must share a token among the first few of
each set (the prefix) under every global token order. Several orders are used:
the first puts rare tokens first and finds the candidates, the others, ordered
by hashes, must agree before two sets are compared, as must the counts of tokens in
hashed cells, which bound what two sets can share. All orders put tokens last
that very many documents share, judged by counts over all documents in hashed
buckets, so that a common passage brings no candidates.

A shared token also tells how much two sets can share at most: nothing before
the first shared token, so no more than what follows it in the shorter rest.
Edited copies put their own rare tokens first, hence copies with many edits
meet the group's common tokens too late to be compared with each other.

Groups need connected documents, not all pairs. Equal sets are one node. Each
prefix token first links its nodes to a leader; afterwards only nodes that the
links left outside their leader's group are compared with all others of the
token. No link between different groups is lost, and a group of n near copies
costs about n comparisons.

Defined results: texts without words link with nothing; NULL ids are allowed
and never name a group that has another id; rows equal in id and text are one
document, of which one row stays at most. Texts without words and without an id
all stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.hashing import chunks, mix, range_hash, shingles
from strata.operators.enrich import broadcast_if_small
from strata.session import cut_lineage, scratch_tables

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Seeds of the hash orders that candidates must pass after the rarity order.
ORDER_SEEDS = (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47)

# Buckets of the corpus counts: fixed size, whatever the corpus.
_WORD_BUCKETS = 1 << 16
_SHINGLE_BUCKETS = 1 << 16
# Cells in which a set's tokens are counted.
_CELLS = 128

ROW_KEY = "xxhash64(doc_id, text)"


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) & (buckets - 1)


class TokenOrders:
    """Global orders of shingles, from counts over the whole corpus."""

    def __init__(self, size: int, words: np.ndarray, tokens: np.ndarray):
        self.size = size
        self.commonness = np.minimum(60, 2 * np.log2(words + 1)).astype(np.int64)
        usual = np.median(tokens)
        noise = 6 * np.sqrt(usual) + 1
        self.crowd = np.where(tokens > usual + noise, 1 + np.log2(np.maximum(1, (tokens - usual) / noise)), 0).clip(0, 15).astype(np.uint64)

    @staticmethod
    def count(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(_WORD_BUCKETS + _SHINGLE_BUCKETS, np.int64)
            for batch in batches:
                for chunk in chunks(batch.column("text")):
                    words, bounds = chunk.words()
                    total[:_WORD_BUCKETS] += np.bincount(_bucket(words, _WORD_BUCKETS), minlength=_WORD_BUCKETS)
                    tokens, _ = shingles(words, bounds, size)
                    total[_WORD_BUCKETS:] += np.bincount(_bucket(tokens, _SHINGLE_BUCKETS), minlength=_SHINGLE_BUCKETS)
            bucket = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"bucket": bucket.astype(np.int32), "n": total[bucket]})

        return count

    @classmethod
    def of(cls, documents: DataFrame, size: int) -> TokenOrders:
        rows = documents.select("text").mapInArrow(cls.count(size), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(_WORD_BUCKETS + _SHINGLE_BUCKETS)
        total[rows["bucket"]] = rows["n"]
        return cls(size, total[:_WORD_BUCKETS], total[_WORD_BUCKETS:])

    def sets(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each document's distinct shingles in hash order, their commonness, and the documents' bounds."""
        tokens, own = shingles(words, bounds, self.size)
        counts = np.diff(own)
        first = np.arange(len(tokens)) - np.repeat(own[:-1] - bounds[:-1], counts)
        stop = np.minimum(first + self.size, np.repeat(bounds[1:], counts))
        total = np.concatenate([[0], np.cumsum(self.commonness[_bucket(words, _WORD_BUCKETS)])])
        common = (total[stop] - total[first]) // self.size
        doc = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((tokens, doc))
        tokens, doc, common = tokens[order], doc[order], common[order]
        new = np.append(True, (tokens[1:] != tokens[:-1]) | (doc[1:] != doc[:-1]))[: len(tokens)]
        return tokens[new], common[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))

    def prefixes(self, tokens: np.ndarray, common: np.ndarray | None, bounds: np.ndarray, percent: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Each set's prefix under one order (by rarity first if ``common`` is given), and its bounds."""
        key = mix(tokens * np.uint64(seed)) >> np.uint64(10)
        key |= self.crowd[_bucket(tokens, _SHINGLE_BUCKETS)] << np.uint64(60)
        if common is not None:
            key = (key & ~(np.uint64(63) << np.uint64(54))) | common.astype(np.uint64) << np.uint64(54)
        sizes = np.diff(bounds)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((key, doc))
        length = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
        chosen = tokens[order][np.arange(len(tokens)) - np.repeat(bounds[:-1], sizes) < np.repeat(length, sizes)]
        return chosen, np.concatenate([[0], np.cumsum(length)])


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _signatures(orders: TokenOrders, percent: int):
    """Set size, node (hash of the set), cell counts and first prefix of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                tokens, common, bounds = orders.sets(*chunk.words())
                prefix, own = orders.prefixes(tokens, common, bounds, percent, 1)
                rows = slice(chunk.first_row, len(bounds) - 1)
                cell = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * _CELLS + (tokens & np.uint64(_CELLS - 1)).astype(np.int64)
                cells = np.bincount(cell, minlength=_CELLS * (len(bounds) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(rows.start, rows.stop),
                        batch.column("row_key").slice(rows.start, rows.stop),
                        pa.array(np.diff(bounds)),
                        pa.array(range_hash(tokens, bounds[:-1], bounds[1:]).view(np.int64)),
                        _lists(prefix, own),
                        pa.ListArray.from_arrays(pa.array(_CELLS * np.arange(len(bounds), dtype=np.int32)), pa.array(cells)),
                    ],
                    names=["doc_id", "row_key", "n_shingles", "node", "prefix", "cells"],
                )

    return run


def _hash_prefixes(orders: TokenOrders, percent: int):
    """Node and the prefixes under the hash orders, as half of each token's bits: a false match only costs a comparison."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                tokens, _, bounds = orders.sets(*chunk.words())
                columns = {"node": batch.column("node").slice(chunk.first_row, len(bounds) - 1)}
                for i, seed in enumerate(ORDER_SEEDS):
                    prefix, own = orders.prefixes(tokens, None, bounds, percent, seed)
                    columns[f"prefix_{i}"] = pa.ListArray.from_arrays(pa.array(own.astype(np.int32)), pa.array((prefix >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _distinct_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    for chunk in chunks(texts):
        tokens, bounds = shingles(*chunk.words(), size)
        for first, stop in zip(bounds[:-1], bounds[1:]):
            yield np.unique(tokens[first:stop])


def _similar(size: int, percent: int):
    """The pairs (a, b) whose texts reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = []
            for x, y in zip(_distinct_shingles(batch.column("text_a"), size), _distinct_shingles(batch.column("text_b"), size)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                reached.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(reached, pa.bool_()))

    return run


def _fits(a: str, b: str, percent: int) -> Column:
    """Whether sets of which a token is the first shared one can reach the similarity.

    ``a`` and ``b`` prefix the columns n (set size) and reach (tokens from the
    shared one on, which are all that the sets can share).
    """
    return F.expr(f"(100 + {percent}) * least({a}reach, {b}reach) >= {percent} * ({a}n + {b}n)")


def _with_both(pairs: DataFrame, nodes: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` (a, b) with the ``columns`` of either node, named column_a and column_b."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def _close(pairs: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose cell counts allow the similarity."""
    both = _with_both(pairs, cells, ["n_shingles", "cells"])
    most = "aggregate(zip_with(cells_a, cells_b, (x, y) -> least(x, y)), 0L, (n, x) -> n + x)"
    return both.where(f"(100 + {percent}) * {most} >= {percent} * (n_shingles_a + n_shingles_b)").select("a", "b")


def _agreeing(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The ``pairs`` that share a prefix token under every hash order."""
    names = [f"prefix_{i}" for i in range(len(ORDER_SEEDS))]
    passed = _with_both(pairs, prefixes, names)
    for name in names:
        passed = passed.where(F.arrays_overlap(f"{name}_a", f"{name}_b"))
    return passed.select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group every row of ``documents`` (doc_id, text) with all it can reach over links.

    Two documents link when their shingle sets have a Jaccard similarity of at
    least ``min_percent`` / 100. Returns doc_id, row_key (``xxhash64(doc_id,
    text)``), n_shingles, component_id (smallest doc_id of the group) and
    keeper (true for the one row of each group to keep).
    """
    spark = documents.sparkSession
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.expr(ROW_KEY).alias("row_key"), "text")
    orders = TokenOrders.of(documents, shingle_words)
    with scratch_tables(spark, "near-duplicates") as store:
        schema = "doc_id long, row_key long, n_shingles long, node long, prefix array<long>, cells array<int>"
        # the stored number tells rows apart that are equal in id and text
        signatures = store(keyed.mapInArrow(_signatures(orders, min_percent), schema).withColumn("row", F.monotonically_increasing_id()), "signatures")
        placed_tokens = signatures.where("n_shingles > 0").select("node", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "token"))
        members = placed_tokens.select("node", "n", (F.col("n") - F.col("place")).alias("reach"), "token")
        shared = members.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("token")
        buckets = store(members.join(broadcast_if_small(cut_lineage(shared)), "token").distinct(), "buckets")

        def links_among(pairs: DataFrame, name: str) -> DataFrame:
            """Verify candidates; texts are moved only for nodes whose cell counts allow a link."""
            ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            # copies are merged before they move
            distinct = signatures.select("node", "row_key", "n_shingles", "cells").dropDuplicates(["node"])
            nodes = store(distinct.join(ends, "node", "left_semi"), f"{name}-nodes")
            close = store(_close(pairs, nodes, min_percent), f"{name}-close")
            chosen = store(nodes.join(close.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi").select("row_key", "node"), f"{name}-chosen")
            texts = store(keyed.join(broadcast_if_small(chosen), "row_key").select("node", "text").dropDuplicates(["node"]), f"{name}-texts")
            prefix_schema = "node long, " + ", ".join(f"prefix_{i} array<int>" for i in range(len(ORDER_SEEDS)))
            prefixes = store(texts.mapInArrow(_hash_prefixes(orders, min_percent), prefix_schema), f"{name}-prefixes")
            agreeing = store(_agreeing(close, prefixes), f"{name}-agreeing")
            return store(_with_both(agreeing, texts, ["text"]).mapInArrow(_similar(shingle_words, min_percent), "a long, b long"), f"{name}-links")

        # a text with few tokens of its own is close to most copies
        rank = F.struct((F.col("n") - F.col("reach")).alias("place"), F.xxhash64("node").alias("rank"), "node", "n", "reach")
        # both sides of each join are stored, so that Spark can split the rows of a very common token or group
        leaders = store(buckets.groupBy("token").agg(F.min(rank).alias("leader")), "leaders")
        starred = buckets.join(leaders, "token").where("node <> leader.node").where(_fits("", "leader.", min_percent))
        links = links_among(store(starred.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct(), "starred"), "first")

        groups = connected_components(links)
        placed = store(buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
        main = store(placed.groupBy("token").agg(F.min(F.struct(F.xxhash64("node", F.col("token") % 2).alias("rank"), "component")).alias("main")), "main")
        strays = store(placed.join(main, "token").where("component <> main.component").select("token", F.col("node").alias("s"), F.col("n").alias("s_n"), F.col("reach").alias("s_reach"), F.col("component").alias("s_component")), "strays")
        across = strays.join(placed, "token").where("component <> s_component").where(_fits("", "s_", min_percent))
        pairs = across.select(F.least("node", "s").alias("a"), F.greatest("node", "s").alias("b")).distinct().join(links, ["a", "b"], "left_anti")
        more = links_among(store(pairs, "pairs"), "more")
        if not more.isEmpty():
            groups = connected_components(links.union(more))

        # texts without words are groups of their own, with their repeated rows
        group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).when(F.col("doc_id").isNotNull(), F.col("row_key"))
        grouped = signatures.drop("prefix", "cells").join(groups, "node", "left").select("doc_id", "row_key", "row", "n_shingles", group.alias("group"))
        first = store(grouped.where("group IS NOT NULL").groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "row")).alias("first")), "first-rows")
        result = grouped.join(first, "group", "left").select(
            "doc_id",
            "row_key",
            "n_shingles",
            F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
            F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("keeper"),
        )
        return cut_lineage(result)


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``documents`` without the rows that repeat another row of their group."""
    groups = near_duplicate_groups(documents, shingle_words, min_percent)
    keys = groups.groupBy(F.col("row_key").alias("__row_key")).agg(F.bool_or("keeper").alias("once"), F.bool_and("keeper").alias("all"))
    surplus = cut_lineage(keys.where("NOT all").select("__row_key", "once"))
    same = F.expr(ROW_KEY) == F.col("__row_key")
    kept = documents.join(broadcast_if_small(surplus.select("__row_key")), same, "left_anti")
    repeated = surplus.where("once").select("__row_key")
    if repeated.isEmpty():
        return kept
    return kept.union(documents.join(broadcast_if_small(repeated), same).dropDuplicates(["__row_key"]).select(documents.columns))

"""Assignment of records to weighted shards by rendezvous hashing.

Every shard draws a number from the record's key; the largest weighted draw
wins. The key, the shard numbers and their weights decide alone, so another
shard takes records only into itself, and dropping one moves only its own.

Defined results: a NULL key is a key like any other; equal keys share a shard
and get slots of their own; extra columns stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage, scratch_tables

# Numbering groups of a shard: each is ordered in one task. About a million rows each at 25 billion rows in 24 shards.
SLOT_BLOCKS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to, among ``len(weights)`` shards of these weights.

    The draw of shard i is ln(u) / weight[i] for a uniform u from (0, 1) made
    of the key and i; the largest wins, and the smaller number in a tie.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    # 52 bits make a double without rounding; half a step keeps u off 0 and 1
    uniform = lambda i: (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    draws = [F.struct((F.log(uniform(i)) / F.lit(float(w))).alias("draw"), F.lit(-i).alias("shard")) for i, w in enumerate(weights)]
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return -best["shard"]


def number_slots(df: DataFrame, group: str, key: str, slot: str, blocks: int = SLOT_BLOCKS) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... without gaps within each value of ``group``.

    Rows are numbered within blocks of hashed keys, and blocks follow each
    other, so no task holds a whole group.
    """
    block = F.pmod(F.xxhash64(key, "__row"), F.lit(blocks))
    spread = df.withColumn("__row", F.monotonically_increasing_id()).withColumn("__block", block)
    with scratch_tables(df.sparkSession, "slots") as store:
        stored = store(spread, "rows")
        sizes = stored.groupBy(group, "__block").agg(F.count("*").alias("n")).groupBy(group).agg(F.sort_array(F.collect_list(F.struct("__block", "n"))).alias("sizes"))
        starts = sizes.select(
            F.col(group).alias("__group"),
            F.explode(F.expr("transform(sizes, (s, i) -> struct(s.__block AS b, aggregate(slice(sizes, 1, i), 0L, (a, x) -> a + x.n) AS start))")).alias("s"),
        ).select("__group", F.col("s.b").alias("__b"), F.col("s.start").alias("__start"))
        order = f"row_number() OVER (PARTITION BY `{group}`, __block ORDER BY `{key}`, __row)"
        numbered = stored.withColumn("__n", F.expr(order)).join(starts, (F.col(group) == F.col("__group")) & (F.col("__block") == F.col("__b")))
        return cut_lineage(numbered.withColumn(slot, F.col("__start") + F.col("__n") - 1).drop("__row", "__block", "__group", "__b", "__start", "__n"))

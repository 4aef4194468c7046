"""Removal of passages of whole lines that an earlier document (or earlier part) holds already.

Every window of consecutive lines with at least ``min_words`` words selects
the line with the smallest hash in it (winnowing). Two texts that share such a
window select the same line in it, so passages meet on the selected lines
alone. Where a selected line occurs more than once, the windows around it are
compared by content; windows reach forwards and backwards from each line, so
their union is the whole shared run. The earliest occurrence stays, by
(doc_id, line); every later one goes.

Defined results: rows with a NULL text stay as they are; rows with a NULL
doc_id come last in the order; two rows equal in id and text count as one and
get the same result; lines shorter than the minimum go only as part of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import ASCII_SPACE, NEWLINE, Chunk, chunks, range_hash
from strata.operators.enrich import broadcast_if_small
from strata.session import cut_lineage, scratch_tables

# A repeated run of lines goes if it has this many words at least.
MIN_WORDS = 50
# Documents whose removals are copied to every executor instead of shuffling all texts.
MAX_BROADCAST_DOCUMENTS = 100_000

_WINDOWS = "array<struct<content: long, first: int, last: int>>"
_SELECTED = f"selected long, doc_id long, row_key long, windows {_WINDOWS}"


def _windows(chunk: Chunk, min_words: int) -> tuple[np.ndarray, ...]:
    """For each window: document, first and last line, content hash, position and hash of its selected line."""
    starts, ends = chunk.pieces(NEWLINE)
    hashes = chunk.hashes(starts, ends, lower=False)
    word_starts, _ = chunk.pieces(ASCII_SPACE)
    words = np.searchsorted(word_starts, np.append(starts, len(chunk.data)))
    bounds = np.searchsorted(starts, chunk.offsets)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    line = np.arange(len(starts))
    stop = np.searchsorted(words, words[:-1] + min_words)
    fits = stop <= bounds[doc + 1]
    begin = np.searchsorted(words, words[1:] - min_words, "right") - 1
    reaches = begin >= bounds[doc]
    pairs = np.unique(np.concatenate([np.stack([line[fits], stop[fits]], 1), np.stack([begin[reaches], line[reaches] + 1], 1)]), axis=0)
    first, stop = pairs[:, 0], pairs[:, 1]
    if not len(first):
        return (first,) * 6
    order = np.argsort(hashes, kind="stable")
    rank = np.empty(len(order) + 1, np.int64)
    rank[order], rank[-1] = np.arange(len(order)), len(order)
    chosen = order[np.minimum.reduceat(rank, pairs.ravel())[::2]]
    # the line number counts line breaks, so that blank lines keep their places
    breaks = np.flatnonzero(chunk.data == 0x0A)
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, chunk.offsets[doc])
    return doc[first], number[first], number[stop - 1], range_hash(hashes, first, stop), chosen, hashes[chosen]


def _select(min_words: int):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                doc, first, last, content, chosen, selected = _windows(chunk, min_words)
                if not len(doc):
                    continue
                order = np.argsort(chosen, kind="stable")
                heads = np.flatnonzero(np.append(True, np.diff(chosen[order]) != 0))
                windows = pa.StructArray.from_arrays(
                    [pa.array(content[order].view(np.int64)), pa.array(first[order].astype(np.int32)), pa.array(last[order].astype(np.int32))],
                    names=["content", "first", "last"],
                )
                rows = pa.array(chunk.first_row + doc[order][heads])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(selected[order][heads].view(np.int64)),
                        batch.column("doc_id").take(rows),
                        batch.column("row_key").take(rows),
                        pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)).astype(np.int32)), windows),
                    ],
                    names=["selected", "doc_id", "row_key", "windows"],
                )

    return select


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line ranges that repeat an earlier passage: ``row_key`` and ``runs``, an array of (first, last) line numbers.

    ``row_key`` is ``xxhash64(doc_id, text)`` of the document.
    """
    spark = documents.sparkSession
    keyed = documents.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    with scratch_tables(spark, "repeated-lines") as store:
        selected = store(keyed.mapInArrow(_select(min_words), _SELECTED), "selected")
        # both sides of each join are stored, so that Spark can split the rows of a very common line
        often = store(selected.groupBy("selected").agg(F.count("*").alias("n")).where("n > 1").select("selected"), "often")
        windows = store(
            selected.join(often, "selected", "left_semi")
            .select("doc_id", "row_key", F.explode("windows").alias("w"))
            .select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "w.first").alias("place"), "w.content", "w.last"),
            "windows",
        )
        earliest = store(windows.groupBy("content").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("earliest < latest").drop("latest"), "earliest")
        runs = (
            windows.join(earliest, "content")
            .where("place > earliest")
            .groupBy(F.col("place.row_key").alias("row_key"))
            .agg(F.collect_set(F.struct(F.col("place.first").alias("first"), "last")).alias("runs"))
        )
        return cut_lineage(runs)


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later repeats cut from ``text``, and ``removed_lines`` added.

    A text that consisted of repeats only becomes empty.
    """
    runs = broadcast_if_small(repeated_runs(documents, min_words), MAX_BROADCAST_DOCUMENTS).select(F.col("row_key").alias("__row_key"), F.col("runs").alias("__runs"))
    joined = documents.join(runs, F.xxhash64("doc_id", "text") == F.col("__row_key"), "left")
    kept = F.expr("filter(split(text, '\\n', -1), (line, i) -> NOT exists(__runs, r -> i BETWEEN r.first AND r.last))")
    lines = F.expr("size(split(text, '\\n', -1))")
    return joined.withColumns(
        {
            "text": F.when(F.col("__runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
            "removed_lines": F.when(F.col("__runs").isNull(), F.lit(0)).otherwise(lines - F.size(kept)),
        }
    ).drop("__row_key", "__runs")

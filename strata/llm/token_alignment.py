"""How the tokens of two vocabularies line up over the same bytes.

Both vocabularies cover a text with tokens; where a token of each ends at the
same byte, a group of tokens ends. Groups come from merging the two sequences
of ends. Binary searches on diagonals of the merge divide it into pieces of
equal work, whatever the texts' lengths; each piece finds the ends that both
sides share, and a running count of these stitches the pieces' groups together,
including one that spans several pieces.

No token of either vocabulary may cross a seam (see ``vocabulary``), so texts
are encoded and merged by the stretch between two seams, each distinct stretch
once for as long as the worker remembers it.

Defined results: NULL and empty texts, and texts that either vocabulary doesn't
give back byte by byte, have no tokens: counts of 0 and an empty checksum.
Repeated rows each count as a document; any id may be NULL.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.vocabulary import PIECE, byte_level_entries, ends_at_seams, piece_entries
from strata.operators.enrich import broadcast_if_small
from strata.session import cut_lineage, scratch_tables

# Ends merged by one piece, distinct stretches a worker remembers, and stretches taken up at a time.
PIECE_ENDS = 4_096
CACHED_STRETCHES = 600_000
STRETCHES_AT_ONCE = 200_000
# Pairs of ids whose counts are copied to every executor; beyond it, Spark shuffles them.
MAX_BROADCAST_PAIRS = 2_000_000

_COLUMNS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def merge_path(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of two sorted arrays crosses every ``work``-th diagonal, as places in ``a`` and ``b``.

    Of equal values, that of ``a`` comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        taken = a[middle] <= b[diagonal[active] - middle - 1]
        low[active] = np.where(taken, middle + 1, low[active])
        high[active] = np.where(taken, high[active], middle)
    return low, diagonal - low


def group_numbers(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, given the increasing ends of both sides; groups are numbered from 0."""
    at_a, at_b = merge_path(a, b, work)
    groups, done, last = ([], []), 0, -1
    for i, stop_i, j, stop_j in zip(at_a, at_a[1:], at_b, at_b[1:]):
        own_a, own_b = a[i:stop_i], b[j:stop_j]
        shared = np.intersect1d(own_a, own_b, assume_unique=True)
        if len(own_b) and own_b[0] == last:
            # a shared end that the diagonal divided: its token of a closed the piece before
            shared = np.insert(shared, 0, last)
        groups[0].append(done + np.searchsorted(shared, own_a))
        groups[1].append(done + np.searchsorted(shared, own_b))
        done += len(shared)
        last = own_a[-1] if len(own_a) and (not len(own_b) or own_a[-1] > own_b[-1]) else -1
    return tuple(np.concatenate(g) if g else np.zeros(0, np.int64) for g in groups)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` on, ``size`` of them, one range after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]), size) if len(size) else np.zeros(0, np.int64)


class Aligner:
    """Both vocabularies in a worker, with the groups of the stretches it has met."""

    last: Aligner | None = None

    def __init__(self, byte_file: str, piece_file: str):
        self.files = byte_file, piece_file
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(byte_file)
        self.tokenizer.encode_special_tokens = True
        self.model = SentencePieceProcessor(model_file=piece_file)
        self.entries = byte_level_entries(self.tokenizer), piece_entries(self.model)
        if not all(map(ends_at_seams, self.entries)):
            raise ValueError("a vocabulary has tokens that go on after a space between words")
        self.sizes = tuple(np.array([len(e) for e in entries]) for entries in self.entries)
        self.known: dict[str, tuple[bytes, str, bytes] | None] = {}

    @classmethod
    def load(cls, byte_file: str, piece_file: str) -> Aligner:
        if cls.last is None or cls.last.files != (byte_file, piece_file):
            cls.last = cls(byte_file, piece_file)
        return cls.last

    def learn(self, stretches: list[str]) -> None:
        """Remember each stretch's numbers of tokens, groups and links, its groups as text, and its linked ids."""
        ids_a = (e.ids for e in self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False))
        # the model puts a space before a text, but not before an empty one
        ids_b = (ids or [self.model.piece_to_id("▁")] for ids in self.model.encode([s[1:] for s in stretches], num_threads=1))
        kept, ids = [], ([], [])
        entries_a, entries_b = self.entries
        for stretch, a, b in zip(stretches, ids_a, ids_b):
            data = stretch.encode()
            if b"".join([entries_a[i] for i in a]) == data == b"".join([entries_b[i] for i in b]):
                kept.append(stretch)
                ids[0].append(a)
                ids[1].append(b)
            else:
                self.known[stretch] = None
        if not kept:
            return
        n_a, n_b = (np.array([len(i) for i in side]) for side in ids)
        flat = [np.array([i for own in side for i in own]) for side in ids]
        group_a, group_b = group_numbers(*(np.cumsum(size[i]) for size, i in zip(self.sizes, flat)))
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        # stretches end with a group, so each owns a range of groups
        stop = group_a[np.cumsum(n_a) - 1] + 1
        start = np.concatenate([[0], stop[:-1]])
        links = np.concatenate([[0], np.cumsum(in_a * in_b)])
        totals = np.stack([n_a, n_b, stop - start, links[stop] - links[start]], 1).astype("<i8")
        first_b = np.concatenate([[0], np.cumsum(in_b)])
        pairs = (np.repeat(flat[0], in_b[group_a]) << 32 | flat[1][_ranges(first_b[group_a], in_b[group_a])]).astype("<i8")
        sides = []
        for own, group, mark in ((flat[0], group_a, "|"), (flat[1], group_b, ";")):
            closes = np.append(group[1:] != group[:-1], True)
            sides.append([f"{i}{mark}" if end else f"{i}," for i, end in zip(own.tolist(), closes.tolist())])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        parts = sides[0] + sides[1]
        parts = [parts[i] for i in order.tolist()]
        ends = np.cumsum(n_a + n_b).tolist()
        for i, (stretch, begin, end, low, high) in enumerate(zip(kept, [0, *ends], ends, links[start].tolist(), links[stop].tolist())):
            self.known[stretch] = totals[i].tobytes(), "".join(parts[begin:end]), pairs[low:high].tobytes()


class _Document:
    """What has been added up for one text."""

    def __init__(self):
        self.totals, self.digest, self.whole, self.open = np.zeros(4, np.int64), hashlib.sha256(), True, ""
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, found: list[tuple[bytes, str, bytes] | None]) -> None:
        if None in found:
            self.whole = False
        if not self.whole:
            return
        totals, spelled, pairs = zip(*found)
        self.totals += np.frombuffer(b"".join(totals), "<i8").reshape(-1, 4).sum(0)
        # the last group of all has no separator after it
        text = self.open + "".join(spelled)
        self.digest.update(text[:-1].encode())
        self.open = text[-1]
        own, times = np.unique(np.frombuffer(b"".join(pairs), "<i8"), return_counts=True)
        if len(self.pairs):
            own, at = np.unique(np.concatenate([self.pairs, own]), return_inverse=True)
            times = np.bincount(at, np.concatenate([self.times, times])).astype(np.int64)
        self.pairs, self.times = own, times

    def row(self) -> tuple:
        if not self.whole or not self.totals[0]:
            return 0, 0, 0, 0, "", [], []
        return *self.totals.tolist(), self.digest.hexdigest(), self.pairs, self.times


def _stretches(texts: Iterator[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """Parts of (row, stretches) lists that together hold about as many stretches as are taken up at a time."""
    part, size = [], 0
    for row, text in enumerate(texts):
        found = (m[0] for m in PIECE.finditer(" " + text)) if text else iter(())
        while own := list(islice(found, STRETCHES_AT_ONCE)):
            part.append((row, own))
            size += len(own)
            if size >= STRETCHES_AT_ONCE:
                yield part
                part, size = [], 0
    yield part


def _align(byte_file: str, piece_file: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.load(byte_file, piece_file)
        for batch in batches:
            documents = [_Document() for _ in range(batch.num_rows)]
            for part in _stretches(t.as_py() for t in batch.column("text")):
                if len(aligner.known) > CACHED_STRETCHES:
                    aligner.known.clear()
                known = aligner.known
                if new := list({s for _, own in part for s in own if s not in known}):
                    aligner.learn(new)
                for row, own in part:
                    documents[row].add([known[s] for s in own])
            columns = list(zip(*(d.row() for d in documents))) or [()] * 7
            types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names=[c.split()[0] for c in _COLUMNS.split(", ")])

    return align


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens A of ``byte_file`` and B of ``piece_file`` share every text of ``documents`` (doc_id, text).

    Both files must exist on every executor. A starts with a space before the
    text, as B does by itself. Returns doc_id, n_a, n_b, n_groups, n_links (pairs
    of an A and a B token in one group), n_best (links whose pair of ids is the
    most frequent one of its A id, ties included, by the number of documents that
    hold the pair), count_sum (those numbers over all links) and groups_sha256
    (of ``a1,a2|b1;a3|b2,b3``).
    """
    with scratch_tables(documents.sparkSession, "token-alignment") as store:
        found = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(_align(byte_file, piece_file), _COLUMNS)
        aligned = store(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
        counts = store(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
        # one row for each id of the first vocabulary at most
        best = counts.groupBy(F.expr("shiftright(pair, 32)").alias("a")).agg(F.max("n").alias("best"))
        ranked = store(counts.join(F.broadcast(best), F.expr("shiftright(pair, 32) = a")).select("pair", "n", (F.col("n") == F.col("best")).alias("is_best")), "ranked")
        links = aligned.selectExpr("row", "inline(arrays_zip(pairs, times))").join(broadcast_if_small(ranked, MAX_BROADCAST_PAIRS), F.col("pairs") == F.col("pair"))
        sums = links.groupBy("row").agg(F.sum(F.expr("if(is_best, times, 0L)")).alias("n_best"), F.sum(F.expr("times * n")).alias("count_sum"))
        joined = aligned.join(sums, "row", "left")
        counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
        return cut_lineage(joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *counted, "groups_sha256"))

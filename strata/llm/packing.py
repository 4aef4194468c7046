"""Packing of tokenised documents into training sequences of fixed length.

Each task packs its own documents online by the sum-of-squares rule. A level
array counts the open sequences by how full they are; a piece goes to the level
(or a new sequence) that leaves the smallest sum of squared counts, which keeps
the levels mixed and so leaves room for every later length. Documents longer
than a sequence are cut: whole sequences first, the rest is packed. What is
still open when a task ends is poured together and closed at powers of two,
which need no padding.

Defined results: NULL and empty texts hold the end token alone; repeated rows
are packed each on their own; any id may be NULL. A lost task is repeated on the
same rows and gives the same sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Distinct words whose ids a worker remembers.
CACHED_WORDS = 400_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of texts by a word-level BPE file, remembering the ids of each word.

    Such a tokenizer never joins text across white space, so the ids of a text
    are those of its words. Words of plain letters, digits and marks go straight
    to the merge table; anything else takes the library's whole path.
    """

    _own: WordTokenizer | None = None
    _plain = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    _parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """The worker's tokenizer for ``path``, kept from task to task."""
        if cls._own is None or cls._own.path != path:
            cls._own = cls(path)
        return cls._own

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
            ids = self.parts[part] = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        if self._plain.fullmatch(word) and "<|" not in word:
            ids = b"".join(map(self._part, self._parts.findall(word.lower())))
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
            self.parts.clear()
            known[""] = b""
        return b"".join([known[w] if w in known else self._word(w) for w in text.replace("\n", " ").split(" ")])


class SumOfSquares:
    """Open sequences by fill level, and the rule that picks the level for a piece."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece of ``length`` tokens down; returns its sequence and offset there."""
        counts = self.counts
        # moving a sequence from level f to f + length changes the sum of squares by
        # 2 * (counts[f + length] - counts[f] + 1); full sequences are closed and count nothing
        change = counts[length:] - counts[: self.capacity + 1 - length] + 1.0
        change[-1] = 0.5 - counts[self.capacity - length]
        change[counts[: self.capacity + 1 - length] == 0] = np.inf
        change[0] = counts[length] + 0.5 if length < self.capacity else 0
        level = int(np.argmin(change))
        if level:
            sequence = self.open[level].pop()
            counts[level] -= 1
        else:
            sequence, self.sequences = self.sequences, self.sequences + 1
        if level + length < self.capacity:
            self.open[level + length].append(sequence)
            counts[level + length] += 1
        return sequence, level


def _closing_lengths(total: int, capacity: int) -> Iterator[int]:
    """Whole sequences, then the powers of two that make up the rest."""
    while total:
        length = min(capacity, 1 << (total.bit_length() - 1))
        yield length
        total -= length


def _pack(path: str, capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, levels = WordTokenizer.load(path), SumOfSquares(capacity)
        first_sequence = TaskContext.get().partitionId() << 33
        end = np.array([END_TOKEN], "<u4").tobytes()
        # pieces of open sequences wait here, since closing may cut them anew
        waiting: dict[int, list[tuple]] = defaultdict(list)
        done: list[tuple] = []

        def piece(doc_id: int | None, ids: bytes, start: int, length: int, total: int, sequence: int, offset: int) -> tuple:
            return doc_id, start, length, zlib.crc32(ids), total, first_sequence + sequence, offset

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 7
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    own = ids[4 * start : 4 * (start + capacity)]
                    sequence, offset = levels.place(len(own) // 4)
                    waiting[sequence].append((doc_id, own, start, total))
                    if offset + len(own) // 4 == capacity:
                        at = 0
                        for d, i, s, t in waiting.pop(sequence):
                            done.append(piece(d, i, s, len(i) // 4, t, sequence, at))
                            at += len(i) // 4
                if len(done) > 10_000:
                    yield flush()
        rest = [p for sequence in sorted(waiting) for p in waiting[sequence]]
        room, at, sequence = 0, 0, levels.sequences - 1
        lengths = _closing_lengths(sum(len(p[1]) // 4 for p in rest), capacity)
        for doc_id, ids, start, total in rest:
            while ids:
                if not room:
                    room, at, sequence = next(lengths), 0, sequence + 1
                own, ids = ids[: 4 * room], ids[4 * room :]
                done.append(piece(doc_id, own, start, len(own) // 4, total, sequence, at))
                start, at, room = start + len(own) // 4, at + len(own) // 4, room - len(own) // 4
        yield flush()

    return pack


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document's token ids lies in the training sequences.

    ``tokenizer_file`` defaults to word_bpe_49k.json in ``$TOKENIZER_DIR`` and
    must exist on every executor. ``sequence_tokens`` is a power of two. Columns:
    doc_id, start (ids of the document before the piece), length, ids_crc32,
    doc_tokens, sequence_id and offset.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(_pack(path, sequence_tokens), PIECES)

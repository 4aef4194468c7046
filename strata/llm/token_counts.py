"""Token counts of texts of any length, exactly as the tokenizer's library gives them.

Long texts are cut into overlapping windows, which are dealt out over the
cluster and encoded with offsets. Two neighbours are spliced at a seam inside
their overlap: both have a token boundary there, and no token of the
vocabulary can cross it, so what lies beyond cannot change the tokens before it
(see ``vocabulary``). A text with an overlap without any seam is done again with
wider windows, at last as a whole.

Defined results: NULL and empty texts have no tokens; repeated rows are each
counted; any id may be NULL. A file whose entries can cross seams has its texts
encoded as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.vocabulary import SEAM, byte_level_entries, ends_at_seams, piece_entries
from strata.operators.enrich import broadcast_if_small
from strata.session import cut_lineage

WINDOW_CHARS = 32_768
OVERLAP_CHARS = 1_024
WIDEN = 8
# Distinct words whose number of tokens a worker remembers, and characters counted at a time.
CACHED_WORDS = 1_000_000
SLICE_CHARS = 2_000_000


class Encoder:
    """A tokenizer file as its library applies it, kept by the worker from task to task."""

    last: Encoder | None = None

    def __init__(self, path: str):
        self.path = path
        self.known = {"": 0}

    @staticmethod
    def load(path: str) -> Encoder:
        if Encoder.last is None or Encoder.last.path != path:
            Encoder.last = (PieceEncoder if path.endswith(".model") else JsonEncoder)(path)
        return Encoder.last


class PieceEncoder(Encoder):
    """A sentencepiece model."""

    def __init__(self, path: str):
        super().__init__(path)
        self.model = SentencePieceProcessor(model_file=path)
        self.splits = ends_at_seams(piece_entries(self.model))

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def starts(self, text: str) -> np.ndarray:
        """The character where each token starts."""
        found = np.array([p.begin for p in self.model.encode(text, return_type="proto").pieces], np.int64)
        data = np.frombuffer(text.encode(), np.uint8)
        return np.searchsorted(np.flatnonzero(data & 0xC0 != 0x80), found)


class JsonEncoder(Encoder):
    """A file of the tokenizers library."""

    def __init__(self, path: str):
        super().__init__(path)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        entries = byte_level_entries(self.tokenizer)
        self.splits = ends_at_seams(entries)
        # such a file drops white space, so each word counts on its own
        spaced = any(b" " in e.removesuffix(b"</w>") and len(e.removesuffix(b"</w>")) > 1 for e in entries)
        self.word_wise = not spaced and self._ids("a b") == self._ids("a") + self._ids("b")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def counts(self, texts: list[str]) -> list[int]:
        if not self.word_wise:
            return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.known) > CACHED_WORDS:
            self.known = {"": 0}
        words, known = [t.replace("\n", " ").split(" ") for t in texts], self.known
        new = list({w for own in words for w in own if w not in known})
        known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [sum(map(known.__getitem__, own)) for own in words]

    def starts(self, text: str) -> np.ndarray:
        """The character where each token starts."""
        return np.array([start for start, _ in self.tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)


def _slices(texts: Iterator[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > SLICE_CHARS:
            yield part
            part, size = [], 0
    yield part


def _count_whole(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.load(path)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            found = [n for part in _slices(texts) for n in encoder.counts(part)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return count


def _cut(window: int, overlap: int):
    """Windows of each text; all but the last share their end with the next one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = window - overlap
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                last = max(0, -(-(len(text) - window) // step))
                for first in range(0, last + 1, 256):
                    numbers = range(first, min(last + 1, first + 256))
                    own = {c: [batch.column(c)[row].as_py()] * len(numbers) for c in ("doc_id", "n_bytes", "text_key")}
                    own |= {"number": list(numbers), "is_last": [n == last for n in numbers], "text": [text[n * step : n * step + window] for n in numbers]}
                    yield pa.RecordBatch.from_pydict(own, schema=pa.schema([(c, _TYPES[c]) for c in own]))

    return cut


_TYPES = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "text_key": pa.int64(), "number": pa.int64(), "is_last": pa.bool_(), "text": pa.string()}
_WINDOWS = "doc_id long, n_bytes long, text_key long, number long, is_last boolean, text string"
_BOUNDARIES = "doc_id long, n_bytes long, text_key long, junction long, place long, left long, right long"


def _boundaries(path: str, window: int, overlap: int):
    """The tokens that each window has before every seam it shares with a neighbour.

    ``left`` comes from the window that ends at the junction, ``right`` from the
    one that begins there. The last window adds its total as a junction of its own.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, step = Encoder.load(path), window - overlap
        for batch in batches:
            for row in batch.to_pylist():
                text, number = row["text"], row["number"]
                starts = encoder.starts(text)
                rows = []
                if number:
                    at = [m.start() for m in SEAM.finditer(text, 0, overlap)]
                    rows += [(number - 1, p, None, int(n)) for p, n in zip(at, np.searchsorted(starts, at))]
                if row["is_last"]:
                    rows.append((number, 0, len(starts), 0))
                else:
                    at = [m.start() for m in SEAM.finditer(text, step)]
                    rows += [(number, p - step, int(n), None) for p, n in zip(at, np.searchsorted(starts, at))]
                    # stands for the junction if it has no seam
                    rows.append((number, None, None, None))
                key = [row["doc_id"], row["n_bytes"], row["text_key"]]
                columns = [[k] * len(rows) for k in key] + list(map(list, zip(*rows)))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in _BOUNDARIES.split(", ")])

    return find


def _count_spliced(documents: DataFrame, path: str, window: int, overlap: int) -> DataFrame:
    """doc_id, n_bytes, text_key, n_tokens, copies and unmatched junctions of each distinct text."""
    key = ["doc_id", "n_bytes", "text_key"]
    windows = documents.mapInArrow(_cut(window, overlap), _WINDOWS).repartition("text_key", "number")
    places = (
        windows.mapInArrow(_boundaries(path, window, overlap), _BOUNDARIES)
        .groupBy(*key, "junction", "place")
        .agg(F.max("left").alias("left"), F.max("right").alias("right"), F.count("left").alias("copies"))
    )
    junctions = places.groupBy(*key, "junction").agg(F.expr("min_by(left - right, place) FILTER (WHERE left IS NOT NULL AND right IS NOT NULL)").alias("tokens"), F.max("copies").alias("copies"))
    return junctions.groupBy(*key).agg(F.sum("tokens").alias("n_tokens"), F.max("copies").alias("copies"), F.count_if(F.col("tokens").isNull()).alias("unmatched"))


def count_tokens(documents: DataFrame, tokenizer_file: str, window_chars: int = WINDOW_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``documents`` (doc_id, text).

    ``tokenizer_file`` is a .json file of the tokenizers library or a .model file
    of sentencepiece and must exist on every executor. Special tokens are not
    added; their strings inside texts are treated as the library does by default.
    """
    rows = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(coalesce(octet_length(text), 0) AS long) AS n_bytes", "text")
    if not Encoder.load(tokenizer_file).splits:
        return rows.mapInArrow(_count_whole(tokenizer_file), "doc_id long, n_bytes long, n_tokens long")
    is_long = F.coalesce(F.length("text") > window_chars, F.lit(False))
    found = rows.where(~is_long).mapInArrow(_count_whole(tokenizer_file), "doc_id long, n_bytes long, n_tokens long")
    pending = rows.where(is_long).withColumn("text_key", F.xxhash64("text"))
    while True:
        counted = cut_lineage(_count_spliced(pending, tokenizer_file, window_chars, overlap_chars))
        done = counted.where("unmatched = 0").withColumn("copy", F.expr("explode(sequence(1, copies))"))
        found = found.unionByName(done.select("doc_id", "n_bytes", "n_tokens"))
        left = counted.where("unmatched > 0").select("text_key").distinct()
        if left.isEmpty():
            return found
        pending = pending.join(broadcast_if_small(left), "text_key", "left_semi").select("doc_id", "n_bytes", "text", "text_key")
        window_chars, overlap_chars = window_chars * WIDEN, overlap_chars * WIDEN

"""An n-gram language model as Elias-Fano tries, learned and applied by Spark in one pass.

A word's probability depends on the two words before it. Everything the model knows
about that lies under the word just before, so the tokens are dealt by it to shards,
and no machine ever needs the whole model:

1. Blocks of documents send each shard their distinct word triples, with the times
   they occur in training texts.
2. A shard merges the triples of all blocks, builds its trie from them, looks every
   triple up and sends the probabilities back.
3. Each block adds up the probabilities of its documents.

A triple that occurs everywhere thus reaches its shard once a block. The trie has a
level for one word of context and one for two. In a level, the contexts and the
pointers to their first successors are monotone; a successor's word number is stored
relative to its context (added to the last value of the context before it), which
makes the whole level monotone. Probabilities and the contexts' weights for shorter
contexts are 16-bit logarithms.

Levels are interpolated by absolute discounting. Each level's discount is fitted to how
many n-grams of the whole training text occur once and twice: the more occur once, the
less a single occurrence says. The shards count these before they answer. At the bottom
is (count + 0.1) / (tokens + 0.1 * (words + 1)), which also covers unknown words.

Successors of a word that occurs more often than a shard has room for are dealt by the
two words before them. How often each word follows such a frequent word is counted over
all training texts beforehand, so the model is the same for any number of shards.

Every executor fetches the words with their counts, and the frequent words' successors
with theirs, as mapped files.

Defined results: NULL and empty texts consist of the end token; repeated rows count
and score each on their own; rows without an id are scored like any other. Without
training texts, all words are unknown. A training text with more words than a key has
room for raises an error.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.elias_fano import EliasFano
from strata.llm.hashing import chunks, mix
from strata.session import new_run_dir, scratch_tables

PRIOR = 0.1
# Words of one file of the word list.
FILE_WORDS = 4_000_000
# Tokens that a shard gets on average, and that a block of documents has before it is sent.
SHARD_TOKENS = 1_000_000
BLOCK_TOKENS = 1_000_000

_END = np.uint64(1)
_LOG_STEP = 1 / 4096
# a key of two words has the first one's number above the second one's
_WORD_BITS = 31
MAX_WORDS = (1 << _WORD_BITS) - 1

_DOCUMENT = "struct<doc_id: long, n_tokens: long, n_known: long, sent: long, base_score: double, alone: double>"
_RARE = ["pairs_once", "pairs_twice", "triples_once", "triples_twice"]
_MESSAGE = f"shard int, block long, part int, size long, data binary, documents array<{_DOCUMENT}>"


def _to_code(p: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(p, 1e-15)) / _LOG_STEP), 0, 65_535).astype("<u2")


def _from_code(code: np.ndarray) -> np.ndarray:
    return 10.0 ** (-_LOG_STEP * code)


def _pack(*columns: np.ndarray) -> bytes:
    """Numbers of one length, compressed byte by byte: first all lowest bytes, and so on."""
    planes = b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
    return pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, size: int, *types: str) -> list[np.ndarray]:
    widths = [np.dtype(t).itemsize for t in types]
    planes, at, columns = np.frombuffer(pa.decompress(data, size * sum(widths), "zstd"), np.uint8), 0, []
    for kind, width in zip(types, widths):
        columns.append(np.ascontiguousarray(planes[at : at + size * width].reshape(width, size).T).view(kind).ravel())
        at += size * width
    return columns


@dataclass
class WordList:
    """The words of the training texts: names of the fetched files, and totals.

    ``frequent`` has the hashes of the words whose successors no shard has room for, in
    order, ``successors`` the number of different words after each, and ``often`` how many
    of these word pairs occur once and twice.
    """

    tokens: int = 0
    words: int = 0
    shards: int = 1
    files: list[str] = field(default_factory=list)
    pair_files: list[str] = field(default_factory=list)
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    successors: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    often: tuple[int, int] = (0, 0)

    def open(self) -> OpenWordList:
        """The list mapped into this worker, kept until another one is opened."""
        last = OpenWordList.last
        if last is None or (last.listed.files, last.listed.pair_files) != (self.files, self.pair_files):
            OpenWordList.last = OpenWordList(self)
        return OpenWordList.last


class CountFiles:
    """Ascending keys with their counts, in fetched files. Keys are numbered from 1; 0 stands for all others."""

    def __init__(self, names: list[str]):
        self.parts = sorted((self._mapped(name) for name in names), key=lambda part: part[0][0])
        self.lows = np.array([keys[0] for keys, _ in self.parts], np.int64)
        self.firsts = np.cumsum([1] + [len(keys) for keys, _ in self.parts])

    @staticmethod
    def _mapped(name: str) -> np.ndarray:
        """Keys and counts of a fetched file, mapped from a plain copy beside it."""
        path = SparkFiles.get(name)
        if not os.path.exists(f"{path}.data"):
            with open(f"{path}.{os.getpid()}", "wb") as out:
                out.write(pq.read_table(path).column("data")[0].as_buffer())
            os.replace(out.name, f"{path}.data")
        return np.memmap(f"{path}.data", "<i8", "r").reshape(2, -1)

    def number(self, keys: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(keys.view(np.int64), return_inverse=True)
        number = np.zeros(len(distinct), np.int64)
        part = np.searchsorted(self.lows, distinct, "right") - 1
        for p in np.unique(part[part >= 0]):
            mine, own = np.flatnonzero(part == p), self.parts[p][0]
            at = np.minimum(np.searchsorted(own, distinct[mine]), len(own) - 1)
            number[mine] = np.where(own[at] == distinct[mine], self.firsts[p] + at, 0)
        return number[back]

    def count(self, number: np.ndarray) -> np.ndarray:
        count = np.zeros(len(number), np.int64)
        part = np.searchsorted(self.firsts, number, "right") - 1
        for p in np.unique(part[part >= 0]):
            mine = np.flatnonzero(part == p)
            count[mine] = self.parts[p][1][number[mine] - self.firsts[p]]
        return count


class OpenWordList(CountFiles):
    """A word list as an executor's worker sees it. Words are numbered by their hashes; 0 is unknown."""

    last: OpenWordList | None = None

    def __init__(self, listed: WordList):
        super().__init__(listed.files)
        self.listed = listed
        self.pairs = CountFiles(listed.pair_files)
        # hashes and numbers of words have the same order
        self.frequent = self.number(listed.frequent)

    def is_frequent(self, number: np.ndarray) -> np.ndarray:
        return np.isin(number, self.frequent)

    def after_frequent(self, before: np.ndarray, word: np.ndarray, shorter: np.ndarray, discount: float) -> np.ndarray:
        """Probability of each word after a frequent one, given that without context."""
        n, total = self.pairs.count(self.pairs.number(before << _WORD_BITS | word)), self.count(before)
        successors = self.listed.successors[np.searchsorted(self.frequent, before)]
        return np.where(n > 0, n - discount, 0) / total + discount * successors / total * shorter

    def share(self, count: np.ndarray) -> np.ndarray:
        """Probability of words with these counts, without context."""
        return (count + PRIOR) / (self.listed.tokens + PRIOR * (self.listed.words + 1))


class TrieLevel:
    """Successors of the contexts of one length, with discounted probabilities, in one memory map.

    ``contexts`` are distinct and ascending. ``of`` (place of the context) and ``word``
    name the n-grams in order; ``n`` says how often each occurs.
    """

    def __init__(self, contexts: np.ndarray, of: np.ndarray, word: np.ndarray, n: np.ndarray, discount: float):
        pointers = np.concatenate([[0], np.flatnonzero(np.diff(of)) + 1, [len(of)]])
        own, total = np.diff(pointers), np.add.reduceat(n, pointers[:-1])
        base = np.concatenate([[0], np.cumsum(word[pointers[1:] - 1] + 1)])[:-1]
        sequences = contexts[of[pointers[:-1]]], pointers, word + np.repeat(base, own)
        encoded = [EliasFano.encode(values) for values in sequences]
        data = [part for _, low, high in encoded for part in (low, high)]
        data += [_to_code((n - discount) / np.repeat(total, own)).tobytes(), _to_code(discount * own / total).tobytes()]
        held = mmap.mmap(-1, sum(map(len, data)))
        for part in data:
            held.write(part)
        ends = np.cumsum([len(part) for part in data])
        parts = np.split(np.frombuffer(held, np.uint8), ends[:-1])
        self.contexts, self.pointers, self.successors = (
            EliasFano(len(values), low_bytes, *parts[2 * i : 2 * i + 2]) for i, (values, (low_bytes, _, _)) in enumerate(zip(sequences, encoded))
        )
        self.codes, self.weights = parts[6].view("<u2"), parts[7].view("<u2")

    def find(self, contexts: np.ndarray, of: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Discounted probability of each n-gram (0: none), and its context's weight for shorter ones."""
        place = self.contexts.find(contexts)
        known = place >= 0
        place = np.maximum(place, 0)
        weight = np.where(known, _from_code(self.weights[place]), 1.0)
        start, stop = self.pointers.get(place), self.pointers.get(place + 1)
        base = np.where(start > 0, self.successors.get(np.maximum(start - 1, 0)) + 1, 0)
        # a word beyond the context's last successor is none of them
        asked = base[of] + word
        places = np.flatnonzero(known[of] & (asked <= self.successors.get(stop - 1)[of]))
        found = self.successors.find(asked[places])
        share = np.zeros(len(word))
        share[places[found >= 0]] = _from_code(self.codes[found[found >= 0]])
        return share, weight[of]


def _merge(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct contexts, distinct n-grams (place of the context above the word), each row's n-gram, and their counts."""
    contexts, of = np.unique(context, return_inverse=True)
    key, back = np.unique(of << _WORD_BITS | word, return_inverse=True)
    return contexts, key, back, np.bincount(back, n, len(key)).astype(np.int64)


def _once_and_twice(n: np.ndarray) -> tuple[int, int]:
    return np.count_nonzero(n == 1), np.count_nonzero(n == 2)


def _discount(once: int, twice: int) -> float:
    """The leaving-one-out estimate, kept between 0 and 1."""
    return (once + 1) / (once + 2 * twice + 2)


def _interpolate(context: np.ndarray, word: np.ndarray, n: np.ndarray, shorter: np.ndarray, discount: float | None = None) -> np.ndarray:
    """Probability of each word after its context, learned from counts ``n``, given that after a shorter context.

    Without a ``discount``, it is fitted to these counts.
    """
    contexts, key, back, times = _merge(context, word, n)
    of, word, learned = key >> _WORD_BITS, key & MAX_WORDS, times > 0
    if not learned.any():
        return shorter
    if discount is None:
        discount = _discount(*_once_and_twice(times))
    share, weight = TrieLevel(contexts, of[learned], word[learned], times[learned], discount).find(contexts, of, word)
    return share[back] + weight[back] * shorter


def _messages(**columns) -> pa.RecordBatch:
    kinds = {"shard": pa.int32(), "block": pa.int64(), "part": pa.int32(), "size": pa.int64(), "data": pa.binary()}
    documents = columns.pop("documents", None)
    arrays = [pa.array(columns[name], kind) for name, kind in kinds.items()]
    if documents is None:
        fields = [(name, pa.float64() if kind == "double" else pa.int64()) for name, kind in (f.split(": ") for f in _DOCUMENT[7:-1].split(", "))]
        documents = pa.nulls(len(arrays[0]), pa.list_(pa.struct(fields)))
    return pa.RecordBatch.from_arrays([*arrays, documents], names=[*kinds, "documents"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, whether to learn from them, token hashes (an end token after each document), and token numbers of documents."""
    held, size = [], 0
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            words, bounds = chunk.words()
            tokens, rows = np.insert(words, bounds[1:], _END), slice(chunk.first_row, chunk.first_row + len(bounds) - 1)
            held.append((batch.column("doc_id")[rows], np.asarray(batch.column("learn"))[rows], tokens, np.diff(bounds) + 1))
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield pa.concat_arrays([h[0] for h in held]), *(np.concatenate([h[i] for h in held]) for i in (1, 2, 3))
                held, size = [], 0
    if held:
        yield pa.concat_arrays([h[0] for h in held]), *(np.concatenate([h[i] for h in held]) for i in (1, 2, 3))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, learn, tokens, sizes in _blocks(batches):
        keys, back = np.unique(tokens.view(np.int64), return_inverse=True)
        learned = np.bincount(back, np.repeat(learn, sizes), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"key": keys, "n": learned, "times": np.bincount(back)})


def _count_successors(listed: WordList) -> Callable:
    """How often each word follows a frequent one in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = listed.open()
        for _, learn, tokens, sizes in _blocks(batches):
            # an end token is no frequent word, so no pair spans two documents
            at = np.flatnonzero(np.isin(tokens.view(np.int64)[:-1], listed.frequent) & np.repeat(learn, sizes)[:-1])
            pair = words.number(tokens[at]) << _WORD_BITS | words.number(tokens[at + 1])
            keys, n = np.unique(pair, return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys, "n": n})

    return run


def _count_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(list(batches))
    if rows.num_rows:
        yield pa.RecordBatch.from_pydict({"data": [b"".join(np.asarray(rows.column(c)).astype("<i8").tobytes() for c in ("key", "n"))]})


def _hand_out(counts: DataFrame, rows: int, label: str) -> list[str]:
    """Names of files from which every executor can map these keys and counts.

    The files stay in their folder, from where new executors fetch them.
    """
    if not rows:
        return []
    spark = counts.sparkSession
    folder = f"{new_run_dir(spark, label)}/counts"
    ranges = counts.repartitionByRange(rows // FILE_WORDS + 1, "key").sortWithinPartitions("key")
    ranges.mapInArrow(_count_file, "data binary").write.parquet(folder)
    files = sorted(spark.read.schema("data binary").parquet(folder).inputFiles())
    for file in files:
        spark.sparkContext.addFile(file)
    return [os.path.basename(f) for f in files]


def list_words(documents: DataFrame) -> WordList:
    """Number and count the words of all rows whose column ``learn`` is true, and the successors of frequent ones."""
    with scratch_tables(documents.sparkSession, "words") as store:
        counted = documents.mapInArrow(_count_words, "key long, n long, times long").groupBy("key").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))
        counts = store(counted, "counts")
        words, tokens, all_tokens = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("times"), F.lit(0))).first()
        if words > MAX_WORDS:
            raise ValueError(f"the training text has {words} words; the model numbers at most {MAX_WORDS}")
        listed = WordList(tokens, words, all_tokens // SHARD_TOKENS + 1)
        listed.files = _hand_out(counts.where("n > 0").select("key", "n"), words, "word-list")
        # at most one a shard
        frequent = counts.where((F.col("n") * listed.shards >= tokens) & (F.col("n") > 0) & (F.col("key") != int(_END))).select("key").collect()
        if frequent:
            listed.frequent = np.sort(np.array([r.key for r in frequent], np.int64))
            pairs = store(documents.mapInArrow(_count_successors(listed), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "pairs")
            after = pairs.groupBy(F.shiftright("key", _WORD_BITS).alias("word")).agg(F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2))
            _, successors, once, twice = zip(*sorted(after.collect()))
            listed.successors, listed.often = np.array(successors), (sum(once), sum(twice))
            listed.pair_files = _hand_out(pairs, sum(successors), "successors")
    return listed


def _ask(listed: WordList) -> Callable:
    """Messages of each block: its documents, and to every shard the distinct word triples that it answers for."""

    def shard_of(words: OpenWordList, pair: np.ndarray) -> np.ndarray:
        # only the pairs after a frequent word have more than one group
        before = pair >> _WORD_BITS
        groups = 1 + words.count(before) * listed.shards // max(1, listed.tokens)
        group = mix(pair.astype(np.uint64)) % groups.astype(np.uint64)
        return (mix(mix(before.astype(np.uint64)) + group) % np.uint64(listed.shards)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = listed.open()
        for i, (ids, learn, tokens, sizes) in enumerate(_blocks(batches)):
            task, first = TaskContext.get().partitionId(), np.cumsum(sizes) - sizes
            block = task << 32 | i
            number = words.number(tokens)
            count = words.count(number)
            base = np.log10(words.share(count))
            # the word before each token, and the one before that; 0 at the start of a document
            before = np.roll(number, 1)
            before[first] = 0
            earlier = np.roll(before, 1)
            asked = before > 0
            pair, back = np.unique(before[asked] << _WORD_BITS | earlier[asked], return_inverse=True)
            shard = shard_of(words, pair)
            order = np.argsort(shard, kind="stable")
            rank = np.empty(len(pair), np.int64)
            rank[order] = np.arange(len(pair))
            triple, back = np.unique(rank[back] << _WORD_BITS | number[asked], return_inverse=True)
            times = np.bincount(back, np.repeat(learn, sizes)[asked], len(triple)).astype("<u4")
            of = order[triple >> _WORD_BITS]
            shard, pair, word = shard[of], pair[of], (triple & MAX_WORDS).astype("<u4")
            total = lambda x: np.add.reduceat(x, first)
            documents = pa.StructArray.from_arrays(
                [ids, *map(pa.array, (sizes, total((count > 0).astype(np.int64)), total(asked.astype(np.int64)), total(base), total(np.where(asked, 0, base))))],
                names=[f.split(": ")[0] for f in _DOCUMENT[7:-1].split(", ")],
            )
            # only sums are asked for, so each document's triples go in ascending order, as small steps
            row = np.repeat(np.arange(len(sizes)), sizes)[asked]
            steps = np.diff(np.sort(row << _WORD_BITS | back) & MAX_WORDS, prepend=0).astype("<u4")
            yield _messages(shard=[(task + i) % listed.shards], block=[block], part=[-1], size=[len(back)], data=[_pack(steps)], documents=pa.ListArray.from_arrays([0, len(ids)], documents))
            cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else np.zeros(1, np.int64)
            pieces = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
            to = shard[cuts[:-1]]
            data = [_pack(np.diff(pair[p], prepend=0), word[p], times[p]) for p in pieces]
            yield _messages(shard=to, block=np.full(len(to), block), part=to, size=np.diff(cuts), data=data)

    return run


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[list[dict]]:
    """Neighbouring rows with the same value in ``column``."""
    held: list[dict] = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            row |= {name: row[name].as_py() for name in ("shard", "block", "part", "size", "data")}
            if held and held[0][column] != row[column]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _asked(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two words before, the word and its times in training texts, for the triples of all messages to a shard."""
    asked = [_unpack(r.pop("data"), r["size"], "<i8", "<u4", "<u4") for r in rows]
    return np.concatenate([np.cumsum(a[0]) for a in asked]), *(np.concatenate([a[i] for a in asked]).astype(np.int64) for i in (1, 2))


def _count_rare(listed: WordList) -> Callable:
    """How many word pairs and triples of each shard occur once and twice, frequent words' pairs left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = listed.open()
        questions = (batch.filter(pa.array(np.asarray(batch.column("part")) >= 0)) for batch in batches)
        for rows in _runs(questions, "shard"):
            pair, word, times = _asked(rows)
            before = pair >> _WORD_BITS
            found = []
            for kept, context in (((times > 0) & ~words.is_frequent(before), before), ((times > 0) & (pair & MAX_WORDS > 0), pair)):
                found += _once_and_twice(_merge(context[kept], word[kept], times[kept])[3])
            yield pa.RecordBatch.from_pydict({name: [int(n)] for name, n in zip(_RARE, found)})

    return run


def _answer(listed: WordList) -> Callable:
    """Replace the triples of every message by their probabilities; pass blocks' documents on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = listed.open()

        def questions() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    rare[:] = [batch.column(name)[0].as_py() or 0 for name in _RARE]
                batch = batch.drop_columns(_RARE)
                asked = np.asarray(batch.column("part")) >= 0
                passed.append(batch.filter(pa.array(~asked)))
                yield batch.filter(pa.array(asked))

        passed: list[pa.RecordBatch] = []
        rare: list[int] = []
        for rows in _runs(questions(), "shard"):
            while passed:
                yield passed.pop()
            sizes = [r["size"] for r in rows]
            pair, word, times = _asked(rows)
            before, p = pair >> _WORD_BITS, words.share(words.count(word))
            frequent, discount = words.is_frequent(before), _discount(rare[0] + listed.often[0], rare[1] + listed.often[1])
            p[frequent] = words.after_frequent(before[frequent], word[frequent], p[frequent], discount)
            p[~frequent] = _interpolate(before[~frequent], word[~frequent], times[~frequent], p[~frequent], discount)
            longer = np.flatnonzero(pair & MAX_WORDS)
            p[longer] = _interpolate(pair[longer], word[longer], times[longer], p[longer], _discount(*rare[2:]))
            data = [_pack(code) for code in np.split(_to_code(p), np.cumsum(sizes)[:-1])]
            yield _messages(**{name: [r[name] for r in rows] for name in ("shard", "block", "part", "size")}, data=data)
        yield from passed

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores of every block's documents from its shards' answers."""
    for block, *answers in _runs(batches, "block"):
        documents = block["documents"].values
        (steps,) = _unpack(block["data"], block["size"], "<u4")
        place = np.cumsum(steps, dtype=np.uint32)
        codes = np.concatenate([np.zeros(0, "<u2"), *(_unpack(a["data"], a["size"], "<u2")[0] for a in answers)])
        sent = np.asarray(documents.field("sent"))
        found = np.bincount(np.repeat(np.arange(len(sent)), sent), -_LOG_STEP * codes[place], len(sent))
        kept = ["doc_id", "n_tokens", "n_known", "base_score"]
        yield pa.RecordBatch.from_arrays([*map(documents.field, kept), pa.array(np.asarray(documents.field("alone")) + found)], names=[*kept, "score"])


def score(documents: DataFrame, learn: Column) -> DataFrame:
    """Score all texts by a model of those rows for which ``learn`` is true.

    Returns doc_id, n_tokens, n_known (tokens that occur in training texts), base_score
    (single words) and score (the whole model), both log10 over the text, and
    train_tokens (tokens of all training texts).
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    listed = list_words(texts)
    asked = texts.mapInArrow(_ask(listed), _MESSAGE).repartition(listed.shards, "shard")
    # Spark deals the messages out once for both steps
    rare = asked.sortWithinPartitions("shard").mapInArrow(_count_rare(listed), ", ".join(f"{name} long" for name in _RARE)).agg(*[F.sum(name).alias(name) for name in _RARE])
    answered = asked.crossJoin(F.broadcast(rare)).sortWithinPartitions("shard").mapInArrow(_answer(listed), _MESSAGE).repartition(listed.shards, "block").sortWithinPartitions("block", "part")
    scored = answered.mapInArrow(_add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(listed.tokens).cast("long"))

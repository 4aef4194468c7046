"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters of other scripts, accents
and digits used as letters do not hide a word. The lexicon holds whole words
and word beginnings; their weights are the log odds learned from labelled
documents. A text's weighted hits, in total and per word, give a probability
through a logistic curve. Hits inside an exception phrase do not count.

Defined results: NULL and empty texts hold no hits and get the score of a text
without hits; repeated rows get equal scores; without any labels of both kinds
a short built-in lexicon and curve are used.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_tables

# Labelled documents the lexicon and the curve are fitted on, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
# Lengths of the word beginnings that may enter the lexicon.
PREFIX_LENGTHS = range(4, 9)
# Lexicon entries need this log-likelihood ratio against chance (a chance of about 4 in a million for one entry).
MIN_EVIDENCE = 21.0

# Insults that count without any training data, at SEED_WEIGHT each.
SEED_WORDS = ("idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "trash", "clown", "imbecile", "bastard")
SEED_WEIGHT = 3.0
# Harmless phrases that contain a lexicon word.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "circus clown", "disgusting smell", "idiot proof")

# Letters of other scripts and digits that look like Latin letters; l, i and 1 are one letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "χ": "x", "ı": "i", "ø": "o", "ł": "l", "ɑ": "a", "ɡ": "g", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
}
_FOLD = str.maketrans({k: v.replace("l", "i") for k, v in LOOK_ALIKES.items()} | {"l": "i"} | {chr(c): None for c in range(0x300, 0x370)})
_SYMBOLS = {"@": "a", "$": "s", "!": "i", "|": "i"}
_SYMBOL_IN_WORD = re.compile(r"[@$!|](?=[^\W\d_])")
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """The words of ``text``, folded and separated by single spaces, with a space at both ends."""
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    if "$" in text or "@" in text or "!" in text or "|" in text:
        text = _SYMBOL_IN_WORD.sub(lambda m: _SYMBOLS[m[0]], text)
    return f" {' '.join(_WORD.findall(text.translate(_FOLD)))} "


def entry(word: str) -> str:
    """The lexicon entry that matches ``word`` as a whole."""
    return fold(word)


@dataclass
class ToxicityModel:
    """Lexicon entries with weights, exception phrases, and the curve over (1, total, density)."""

    weights: dict[str, float] = field(default_factory=lambda: {entry(w): SEED_WEIGHT for w in SEED_WORDS})
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-4.0, 2.0, 0.5)

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        for word, weight in self.weights.items():
            automaton.add_word(word, (len(word), weight))
        automaton.make_automaton()
        return automaton

    def features(self, texts: pd.Series) -> np.ndarray:
        """One row (1, log total weight, log weight per hundred words) for each text."""
        automaton, out = self.matcher(), np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            folded = fold(text) if text else "  "
            hits = list(automaton.iter(folded)) if len(self.weights) else []
            spared = [(end - size, end) for end, (size, weight) in hits if weight is None]
            total = sum(w for end, (size, w) in hits if w is not None and not any(a <= end - size and end <= b for a, b in spared))
            out[i] = 1, math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))
        return out

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.curve), -30, 30)))


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic."""

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(texts))

    return toxicity(text)


def _entries(text: str) -> set[str]:
    found = set()
    for word in set(fold(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in PREFIX_LENGTHS if n <= len(word))
    return found


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[label].update(_entries(text or ""))
    entries = list(counts[1])
    yield pa.RecordBatch.from_pydict({"entry": pa.array(entries, pa.string()), "toxic": pa.array([counts[1][e] for e in entries], pa.int64()), "clean": pa.array([counts[0][e] for e in entries], pa.int64())})
    rest = [e for e in counts[0] if e not in counts[1]]
    yield pa.RecordBatch.from_pydict({"entry": pa.array(rest, pa.string()), "toxic": pa.array([0] * len(rest), pa.int64()), "clean": pa.array([counts[0][e] for e in rest], pa.int64())})


def _evidence(toxic: str, clean: str, all_toxic: int, all_clean: int) -> str:
    """SQL of the log-likelihood ratio that an entry prefers toxic documents."""
    share = f"(({toxic} + {clean}) / {all_toxic + all_clean})"
    part = lambda n, of: f"if({n} > 0, {n} * ln({n} / ({of} * {share})), 0)"
    missed = lambda n, of: f"if({n} < {of}, ({of} - {n}) * ln(({of} - {n}) / ({of} * (1 - {share}))), 0)"
    return f"2 * ({part(toxic, all_toxic)} + {part(clean, all_clean)} + {missed(toxic, all_toxic)} + {missed(clean, all_clean)})"


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, float, float]:
    """Logistic regression by Newton steps until the coefficients stand still.

    A step that doesn't lower the loss is halved; the loss is convex, so this ends at its only minimum.
    """

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float((np.logaddexp(0, z) - y * z).sum() + ridge / 2 * b @ b)

    b = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b))
        step, now = np.linalg.solve(hessian, x.T @ (y - p) - ridge * b), loss(b)
        while np.abs(step).max() >= 1e-8 and loss(b + step) > now:
            step = step / 2
        if np.abs(step).max() < 1e-8:
            break
        b += step
    return tuple(map(float, b))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn the lexicon and the curve from ``labels`` (doc_id, toxic 0 or 1) of ``documents`` (doc_id, text).

    At most ``max_rows`` labelled documents are used, chosen by a hash of the
    id. Their ids are the only thing that is broadcast.
    """
    spark = documents.sparkSession
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_rows)
    )
    with scratch_tables(spark, "toxicity") as store:
        sample = store(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "sample")
        sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
        if len(sizes) < 2:
            return ToxicityModel()
        counted = (
            sample.mapInArrow(_count_entries, "entry string, toxic long, clean long")
            .groupBy("entry")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(f"toxic * {sizes[0]} > clean * {sizes[1]}")
            .withColumn("evidence", F.expr(_evidence("toxic", "clean", sizes[1], sizes[0])))
            .where(F.col("evidence") >= MIN_EVIDENCE)
            .orderBy(F.desc("evidence"), F.length("entry"), "entry")
            .collect()
        )
        weights: dict[str, float] = {}
        for r in counted:
            if not any(r["entry"].startswith(e) or e.startswith(r["entry"]) for e in weights):
                odds = math.log((r["toxic"] + 0.5) / (sizes[1] + 1)) - math.log((r["clean"] + 0.5) / (sizes[0] + 1))
                weights[r["entry"]] = max(0.1, odds)
        for word in map(entry, SEED_WORDS):
            if not any(word.startswith(e) for e in weights):
                weights[word] = SEED_WEIGHT
        model = ToxicityModel(weights)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = model.features(batch.column("text").to_pandas())
                yield pa.RecordBatch.from_pydict({"total": x[:, 1], "density": x[:, 2], "toxic": batch.column("toxic")})

        rows = sample.mapInArrow(measure, "total double, density double, toxic int").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows["total"], rows["density"]])
    model.curve = _fit_curve(x, rows["toxic"].to_numpy(float))
    return model

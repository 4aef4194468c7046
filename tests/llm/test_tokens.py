"""Token counts, token alignment and the filter audit against plain statements of their results."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import filter_audit, token_alignment, token_counts
from strata.llm.vocabulary import byte_level_entries, piece_entries
from tests.llm import brute


@pytest.fixture(scope="module")
def files():
    return os.environ["TOKENIZER_DIR"]


def invented_texts(n=60):
    """Texts made up for the test, with odd white space, marks and scripts."""
    rng = random.Random(5)
    pieces = ["the", "reading", "Ação", "fí", "x1234", "  ", "\n", "\t", " ", "日本語", "🙂", "...", "don't", "<|endoftext|>", "#$%", "▁", "\r\n", "a", " "]
    return [(i, "".join(rng.choice(pieces) + rng.choice(["", " ", " ", " "]) for _ in range(rng.randrange(0, 300)))) for i in range(n)]


ODD = [(900, None), (901, ""), (902, " "), (None, "two words"), (903, "same text"), (903, "same text")]


def library_counts(path, texts):
    if path.endswith(".model"):
        return [len(i) for i in SentencePieceProcessor(model_file=path).encode(texts)]
    return [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False)) for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_spliced_counts_equal_the_librarys(spark, files, name):
    docs = invented_texts() + ODD + [(904, "x" * 700), (905, "a b " * 300), (905, "a b " * 300)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    # tiny windows, so that nearly all texts are spliced and long runs without spaces need wider ones
    got = token_counts.count_tokens(table, f"{files}/{name}", window_chars=64, overlap_chars=12).collect()
    want = Counter((i, len((t or "").encode()), n) for (i, t), n in zip(docs, library_counts(f"{files}/{name}", [t or "" for _, t in docs])))
    assert Counter(map(tuple, got)) == want


def test_counts_of_an_empty_table(spark, files):
    table = spark.createDataFrame([], "doc_id long, text string, n_tokens int")
    assert token_counts.count_tokens(table, f"{files}/word_bpe_49k.json").collect() == []


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_groups_do_not_depend_on_the_pieces(work):
    rng = np.random.default_rng(3)
    for _ in range(60):
        top = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(top) < rng.choice([0.2, 0.8])), top) for _ in range(2))
        shared = np.intersect1d(a, b)
        got = token_alignment.group_numbers(a, b, work)
        assert [g.tolist() for g in got] == [np.searchsorted(shared, x).tolist() for x in (a, b)]


def plain_alignment(docs, files):
    """The result by walking over the ends of both tokenisations of each text."""
    first = Tokenizer.from_file(f"{files}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{files}/piece_bpe_32k.model")
    bytes_a, bytes_b = byte_level_entries(first), piece_entries(second)
    links, found = [], []
    for _, text in docs:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        own, groups = Counter(), []
        if text and b"".join(bytes_a[i] for i in a) == b"".join(bytes_b[i] for i in b) == (" " + text).encode():
            i = j = at_a = at_b = 0
            while i < len(a):
                group = [a[i]], [b[j]]
                at_a, at_b, i, j = at_a + len(bytes_a[a[i]]), at_b + len(bytes_b[b[j]]), i + 1, j + 1
                while at_a != at_b:
                    if at_a < at_b:
                        group[0].append(a[i])
                        at_a, i = at_a + len(bytes_a[a[i]]), i + 1
                    else:
                        group[1].append(b[j])
                        at_b, j = at_b + len(bytes_b[b[j]]), j + 1
                groups.append(group)
                own.update((x, y) for x in group[0] for y in group[1])
        links.append(own)
        found.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups)))
    held = Counter(p for own in links for p in own)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return Counter(
        (i, a, b, g, sum(own.values()), sum(n for p, n in own.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in own.items()), hashlib.sha256(s.encode()).hexdigest() if s else "")
        for (i, _), own, (a, b, g, s) in zip(docs, links, found)
    )


def test_alignment_equals_walking_over_the_ends(spark, files):
    docs = invented_texts() + ODD
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, row int")
    got = token_alignment.align_tokens(table, f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model").collect()
    assert Counter(map(tuple, got)) == plain_alignment(docs, files)
    assert token_alignment.align_tokens(table.limit(0), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model").collect() == []


def test_long_texts_are_aligned_in_parts(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "STRETCHES_AT_ONCE", 7)
    docs = [d for d in invented_texts(20) if d[1]]
    aligner = token_alignment.Aligner(f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    sums = [token_alignment._Document() for _ in docs]
    for part in token_alignment._stretches(t for _, t in docs):
        aligner.learn(list({s for _, own in part for s in own}))
        for row, own in part:
            sums[row].add([aligner.known[s] for s in own])
    assert Counter((i, *d.row()[:4], d.row()[4]) for (i, _), d in zip(docs, sums)) == Counter((r[0], *r[1:5], r[7]) for r in plain_alignment(docs, files))


def plain_audit(docs, labels):
    """Every order applied document by document."""
    failed = []
    for i, text, _ in docs:
        text = text or ""
        w = brute.WORD.findall(text)
        own = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text)}
        own["E"] = i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs)
        failed.append({k for k, v in own.items() if v})
    rows = {}
    for part in {s or "" for *_, s in docs}:
        mine = [(i, f) for (i, _, s), f in zip(docs, failed) if (s or "") == part]
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                out = [(i, f) for i, f in left if letter in f]
                fails = sum(letter in f for _, f in mine)
                left = [(i, f) for i, f in left if letter not in f]
                lost = [sum((labels.get(i) or (None, None))[k] == 1 for i, _ in out) for k in (0, 1)]
                rows[part, order, step] = [len(left), len(out), fails - len(out), sum(f == {letter} for _, f in mine), *lost]
                total[letter] += len(out)
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def test_filter_audit_equals_applying_every_order(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["word", "Big", f"w{k}", "#x", "ok"]) for k in range(rng.choice([0, 5, 60, 80]))) for _ in range(25)] + [None, "", "A", "plain " * 60]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(120)] + [(None, texts[0], "web"), (None, texts[0], "web"), (7, texts[1], "books"), (7, texts[1], "web")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)}
    table = spark.createDataFrame([(*d, True) for d in docs], "doc_id long, text string, source string, failed boolean")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.failed_filters(table, marks, "source"), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == plain_audit(docs, labels)
    assert filter_audit.audit_orders(filter_audit.failed_filters(table.limit(0), marks, "source"), "ABCDE").collect() == []

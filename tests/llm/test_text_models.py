"""Packing, toxicity, languages, quality rules and the n-gram model. All texts are made up."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import brute
from strata.llm import language_id, ngram_model, packing, quality_rules, toxicity
from strata.llm.elias_fano import EliasFano

ODD_TEXTS = ["don't We'll IT'S a'b  ÿÖß Naïve", "İstanbul ΣΑΣ x²³", "a\tb\x0bc\x1cd\x85e", "<|endoftext|> A<|startoftext|>b", "日本語 テスト 😀", "e\u0301a", "ﬁ Ⅳ １２", "a\xa0b", "", None]


def test_packing_is_an_exact_round_trip(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in documents.union(odd).collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents.union(odd)).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids, at = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(ids[at : at + r.length].tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0


def test_sum_of_squares_prefers_the_level_that_mixes_fills():
    levels = packing.SumOfSquares(10)
    assert levels.place(4) == (0, 0)
    assert levels.place(6) == (0, 4)
    assert levels.counts.sum() == 0


def test_toxicity_learns_and_sees_through_disguise(spark):
    clean = [(i, f"a calm note about day {i} and the garden", 0) for i in range(80)]
    rude = [(100 + i, f"you are a grobnik{chr(97 + i % 26)} on day {i}", 1) for i in range(40)]
    docs = spark.createDataFrame(clean + rude, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.drop("text"))
    odd = spark.createDataFrame([(1, "such a grobnikzz"), (2, "such a gr0bnikzz"), (3, "such a grоbnikzz"), (4, "a garden"), (5, ""), (6, None), (7, "he is an 1d10t")], "doc_id long, text string")
    scores = {r.doc_id: r.p for r in odd.select("doc_id", toxicity.score(odd.text, model).alias("p")).collect()}
    assert min(scores[i] for i in (1, 2, 3, 7)) > 0.5 > 0.3 > max(scores[i] for i in (4, 5, 6))


def test_toxicity_without_labels_and_exception_phrases():
    model = toxicity.ToxicityModel()
    rude, spared, nothing = model.probabilities(pd.Series(["what an idiot", "put it in the trash can", None]))
    assert rude > 0.3 > spared == nothing


def test_the_curve_is_fitted_to_the_end():
    # groups parted by a sharp edge, on which plain Newton steps run away
    rng = np.random.default_rng(1)
    density = np.where(rng.random(2_000) < 0.1, rng.uniform(2.0, 3.2, 2_000), rng.uniform(0, 2.2, 2_000))
    x = np.column_stack([np.ones(2_000), density * rng.uniform(0.8, 2.2, 2_000), density])
    y = (density > 2.2).astype(float)
    curve = np.array(toxicity._fit_curve(x, y))
    slope = x.T @ (y - 1 / (1 + np.exp(-x @ curve))) - 0.1 * curve
    assert np.abs(slope).max() < 1e-3


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    models = language_id.TextModels.train(documents.where("doc_id % 2 = 0"))
    pages = documents.where("doc_id % 2 = 1").selectExpr("doc_id AS page_id", "CAST(NULL AS string) AS url", "text AS html", "lang")
    rows = language_id.identify_languages(pages, models).join(pages, "page_id").collect()
    assert len(rows) == pages.count()
    assert sum(r.language == r.lang for r in rows) >= 0.97 * len(rows)


def test_languages_without_labelled_texts_and_of_odd_pages(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, None, None), (2, "http://a.example/", ""), (2, "http://a.example/", ""), (None, "x", "<p>hello")], "page_id long, url string, html string")
    models = language_id.TextModels.train(nothing)
    assert [r.language for r in language_id.identify_languages(pages, models).collect()] == [language_id.UNDETERMINED] * 4
    assert language_id.identify_languages(pages.limit(0), models).count() == 0


def test_surroundings_decide_where_the_text_does_not(spark):
    texts = [("the cat and the dog went over there", "en"), ("der Hund und die Katze gingen dorthin", "de")] * 30
    models = language_id.TextModels.train(spark.createDataFrame(texts, "text string, lang string"))
    pages = [(i, f"http://{'uk' if lang == 'en' else 'de'}{i % 3}.{'uk' if lang == 'en' else 'de'}/", f"<html lang={lang}>{text}") for i, (text, lang) in enumerate(texts)]
    silent = [(100, "http://de1.de/", ""), (101, "http://uk1.uk/", None), (102, "http://new.de/", "<html lang=de>"), (103, None, "<html lang=en>")]
    rows = language_id.identify_languages(spark.createDataFrame(pages + silent, "page_id long, url string, html string"), models).collect()
    found = {r.page_id: r.language for r in rows}
    assert [found[i] for i in range(100, 104)] == ["de", "en", "de", "en"]
    assert all(found[i] == lang for i, (_, lang) in enumerate(texts))


def test_quality_measures(spark):
    texts = [None, "", " a", "a b c", "a a a a", "a b c a b c", "x\n\nx\n \n \ny\r\nx", "é$ b c\x0b d é$ b c", "a b a b a b a", "\xa0   a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.measure(docs, ["doc_id"]).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute.quality_counts(texts[r.doc_id])


def test_binomial_tail_is_exact(spark):
    got = spark.range(1).selectExpr(f"{quality_rules._at_most('3L', '100L', '0.05D')} AS p").first().p
    assert got == pytest.approx(sum(math.comb(100, i) * 0.05**i * 0.95 ** (100 - i) for i in range(4)))


def test_cutoffs_need_enough_good_labels(spark):
    junk = [(i, "## $$ %% && " * 20, "x", 0) for i in range(50)]
    good = [(1000 + i, f"plain words {i} " + " ".join(f"w{i + k}" for k in range(20)), "x", 1) for i in range(700)]
    few = [(5000 + i, "## $$ %% && " * 20, "y", 0) for i in range(5)]
    docs = spark.createDataFrame(junk + good + few, "doc_id long, text string, lang string, quality int")
    judged = quality_rules.apply_rules(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    rejected = {r.doc_id for r in judged if r.rejected_by}
    assert rejected == {i for i, *_ in junk}


def test_quality_verdicts_equal_plain_binomial_tests(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(["w"] * 10 + ["#"] * int(rng.choice([0, 0, 0, 0, 1, 2, 4, 12, 40], p=[0.3, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01, 0.01, 0.01]))) for _ in range(1_500)]
    docs = [(i, t, "ab"[i % 3 == 0], int(rng.random() < 0.9)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(docs, "doc_id long, text string, stratum string, quality int")
    judged = quality_rules.apply_rules(table.drop("quality"), table.select("doc_id", "quality"), stratum="stratum").collect()
    share, error = quality_rules.MAX_FALSE_REJECTION / len(quality_rules.RULES), quality_rules.ERROR / len(quality_rules.RULES) / 2
    measure, allowed = lambda text: text.count("#") / len(text.split()), {}
    for stratum in "ab":
        good = [measure(t) for _, t, s, q in docs if s == stratum and q]
        for cut in quality_rules.RULES["symbols"][1]:
            hits = sum(m > cut for m in good)
            if sum(math.comb(len(good), i) * share**i * (1 - share) ** (len(good) - i) for i in range(hits + 1)) > error:
                break
            allowed[stratum] = cut
    assert allowed
    assert {r.doc_id for r in judged if "symbols" in r.rejected_by} == {i for i, t, s, _ in docs if measure(t) > allowed.get(s, math.inf)}


@pytest.mark.parametrize("size, top", [(1, 5), (1000, 3000), (3000, 10**12), (3000, 100)])
def test_elias_fano_round_trip_and_search(size, top):
    rng = np.random.default_rng(1)
    values = np.sort(rng.integers(0, top, size))
    low_bytes, low, high = EliasFano.encode(values)
    coded = EliasFano(size, low_bytes, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8))
    assert (coded.get(np.arange(size)) == values).all()
    asked = np.concatenate([values, rng.integers(0, 2 * top, 500)])
    place = np.searchsorted(values, asked)
    want = np.where((place < size) & (values[np.minimum(place, size - 1)] == asked), place, -1)
    assert (coded.find(asked) == want).all()


def test_ngram_scores_equal_plain_counting(spark):
    rng = np.random.default_rng(1)
    docs = [(i, " ".join(rng.choice(list("aBcdefg"), rng.integers(0, 30), p=[0.4, 0.2, 0.1, 0.1, 0.1, 0.05, 0.05]))) for i in range(60)] + [(99, None), (98, "zzz a")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    scores = {r.doc_id: r for r in ngram_model.score(table, F.col("doc_id") < 50).collect()}
    tokens = lambda text: [*brute.words(text), "end"]
    counts = [Counter(tuple(t[i : i + k]) for n, x in docs if n < 50 for t in [tokens(x)] for i in range(len(t) - k + 1)) for k in (1, 2, 3)]
    total, known = sum(counts[0].values()), len(counts[0])
    often = [Counter(c.values()) for c in counts]
    discounts = [(o[1] + 1) / (o[1] + 2 * o[2] + 2) for o in often]

    def probability(context, word):
        if not context:
            return (counts[0][(word,)] + 0.1) / (total + 0.1 * (known + 1))
        lower, discount = probability(context[1:], word), discounts[len(context)]
        after = {k[-1]: n for k, n in counts[len(context)].items() if k[:-1] == context}
        times = sum(after.values())
        return (after[word] - discount if word in after else 0) / times + discount * len(after) / times * lower if after else lower

    for doc_id, text in docs:
        t = tokens(text)
        want = sum(math.log10(probability(tuple(t[max(0, i - 2) : i]), t[i])) for i in range(len(t)))
        assert scores[doc_id].score == pytest.approx(want, abs=2e-4 * len(t))
        assert (scores[doc_id].n_tokens, scores[doc_id].n_known) == (len(t), sum((w,) in counts[0] for w in t))


def test_word_pairs_and_triples_seen_once_count(spark):
    trained = [(-1, "red fox runs"), (-2, "old dog sleeps"), (-3, "red dog red dog"), (-4, "old fox old fox")]
    asked = [(1, "red fox runs"), (2, "fox red runs"), (3, "dog sleeps"), (4, "sleeps dog")]
    texts = spark.createDataFrame(trained + asked, "doc_id long, text string")
    gain = {r.doc_id: r.score - r.base_score for r in ngram_model.score(texts, F.col("doc_id") < 0).collect()}
    assert gain[1] > gain[2] + 0.5
    assert gain[3] > gain[4] + 0.5


def test_scores_from_many_shards_stay_near_those_from_one(spark, monkeypatch):
    rng = np.random.default_rng(2)
    odds = 1 / np.arange(1, 41)
    # a made-up language in which every word has its own few successors
    texts = []
    for i in range(400):
        words = [int(rng.integers(40))]
        while len(words) < 60:
            words.append(int(words[-1] * 7 + rng.choice(40, p=odds / odds.sum())) % 40)
        texts.append((i, " ".join(f"w{w}" for w in words)))
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(5, "doc_id")
    one = {r.doc_id: r for r in ngram_model.score(table, F.col("doc_id") % 4 > 0).collect()}
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 2000)
    many = {r.doc_id: r for r in ngram_model.score(table, F.col("doc_id") % 4 > 0).collect()}
    assert one.keys() == many.keys() == {i for i, _ in texts}
    for i, r in one.items():
        assert (r.n_tokens, r.n_known, r.base_score) == (many[i].n_tokens, many[i].n_known, many[i].base_score)
        assert many[i].score == pytest.approx(r.score, rel=0.05)


def test_the_model_is_the_same_for_any_number_of_shards(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # made-up texts in which every second word is the same, so its successors are dealt to many shards
    texts = [(i, " ".join(f"the w{w}" for w in rng.zipf(1.5, 40) % 300)) for i in range(200)]
    table = spark.createDataFrame([*texts, (200, "the"), (201, None)], "doc_id long, text string").repartition(5, "doc_id")
    one = {r.doc_id: r for r in ngram_model.score(table, F.col("doc_id") % 4 > 0).collect()}
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 500)
    many = ngram_model.score(table, F.col("doc_id") % 4 > 0)
    for r in many.collect():
        assert r.score == pytest.approx(one[r.doc_id].score, abs=2e-4 * r.n_tokens)


def test_probabilities_after_a_context_add_up_to_one():
    rng = np.random.default_rng(3)
    context, word = (a.ravel() for a in np.meshgrid(np.arange(5) * 10**12, np.arange(50), indexing="ij"))
    n = rng.poisson(0.7, len(word)) * (context > 0)
    p = ngram_model._interpolate(context, word, n, np.full(len(word), 1 / 50))
    assert np.add.reduceat(p, np.arange(0, 250, 50)) == pytest.approx(np.ones(5), abs=1e-3)


def test_more_words_than_a_key_has_room_for_are_an_error(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "red fox runs")], "doc_id long, text string")
    monkeypatch.setattr(ngram_model, "MAX_WORDS", 3)
    with pytest.raises(ValueError, match="4 words"):
        ngram_model.score(texts, F.lit(True))


def test_ngram_scores_of_rows_without_an_id_and_of_no_rows(spark):
    texts = spark.createDataFrame([(None, "red fox"), (1, "red fox"), (1, "red fox")], "doc_id long, text string")
    rows = ngram_model.score(texts, F.lit(True)).collect()
    assert len(rows) == 3 and len({r.score for r in rows}) == 1
    assert ngram_model.score(texts.limit(0), F.lit(True)).count() == 0
    unlearned = ngram_model.score(texts, F.col("doc_id") > 1).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in unlearned} == {(3, 0, 0)} and all(r.score == r.base_score for r in unlearned)

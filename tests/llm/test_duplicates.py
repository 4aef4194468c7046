"""Near duplicates, repeated lines and benchmark items against plain comparisons of all pairs. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import brute
from strata.llm import decontamination, line_dedup, near_duplicates

TEXTS = "doc_id long, text string"


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rng = random.Random(3)
    vocabulary = [chr(97 + i) * 2 for i in range(20)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 30, 60, 120]))] for _ in range(12)]
    docs = []
    for i in range(200):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        docs.append((i, " ".join(text).upper() if i % 7 == 0 else " ".join(text)))
    docs += [(900, None), (901, ""), (902, " \n"), (903, "very long " * 30_000)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, TEXTS), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups} == brute.linked_groups(docs, size, percent)
    assert sum(r.keeper for r in groups) == len({r.component_id for r in groups})


def test_one_row_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, 7), (2, text, 8), (None, text, 9), (None, "", 1), (3, None, 2), (4, "else", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.n_shingles for r in kept.collect()) == [1, 2, 3, 7]
    assert near_duplicates.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_one_row_stays_of_rows_equal_in_id_and_text(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(30)) for w in "vw")
    rows = [(1, text)] * 3 + [(2, text)] * 2 + [(None, other)] * 4 + [(5, "")] * 2 + [(6, "alone")]
    docs = spark.createDataFrame(rows, TEXTS).repartition(4)
    kept = near_duplicates.keep_one_of_each_group(docs).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, text), (None, other), (5, ""), (6, "alone")], key=repr)
    assert sum(r.keeper for r in near_duplicates.near_duplicate_groups(docs).collect()) == 4


def test_repeated_lines_equal_plain_search(spark):
    rng = random.Random(1)
    pool = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.choice([0, 3, 10, 20, 60]))) for _ in range(14)]
    docs = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.9 else str(rng.random()) for _ in range(rng.randint(0, 14)))) for i in range(60)]
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, TEXTS)).collect()
    assert {r.doc_id: r.text for r in cut} == brute.without_repeated_lines(docs, 50)


def test_repeated_lines_of_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"a\n{passage}\nb"), (2, f"{passage}\nc"), (None, passage), (3, None), (4, ""), (1, f"a\n{passage}\nb")]
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, TEXTS)).select("doc_id", "text", "removed_lines").collect()
    assert sorted(map(tuple, cut), key=repr) == sorted([(1, rows[0][1], 0), (1, rows[0][1], 0), (2, "c", 1), (None, "", 1), (3, None, 0), (4, "", 0)], key=repr)
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], TEXTS)).count() == 0


def test_benchmark_items_equal_plain_search(spark, workdir):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 8, 20, 45])))) for i in range(20)] + [(99, None)]
    docs = [(777, None), (778, "")]
    for i in range(100):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([0, 3, 50]))]
        item = rng.choice(items[:20])[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            item[rng.randrange(len(item))] = "x"
        place = rng.randint(0, len(text))
        docs.append((i, " ".join(text[:place] + item + text[place:]).title()))
    spark.createDataFrame(docs, TEXTS).write.parquet(f"{workdir}/docs")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{workdir}/items")
    stored = spark.read.parquet(f"{workdir}/docs"), spark.read.parquet(f"{workdir}/items")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(*stored).collect()}
    assert found == brute.item_matches(docs, items, 0.8)
    clean = {r.doc_id for r in decontamination.remove_contaminated(*stored).select(F.col("doc_id")).collect()}
    assert clean == {i for i, _ in docs} - {i for i, _ in found}


def test_barely_similar_windows_hold_their_items(spark):
    two = "red blue red red blue blue red blue red blue blue red red".split()
    long = [f"w{i}" for i in range(64)]
    items = [(1, " ".join(two)), (2, " ".join(long))]
    # one word replaced at the end; one replaced at either end and two inserted
    docs = [(1, " ".join([*two[:-1], "blue"])), (2, " ".join(["x", *long[1:30], "y", "z", *long[30:-1], "x"])), (3, "red blue " * 9)]
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == brute.item_matches(docs, items, 0.8) == {(1, 1), (2, 2)}


def test_short_items_and_reordered_items_are_found(spark):
    halves = [[f"{w}{i}" for i in range(32)] for w in "ab"]
    items = [(1, "what is this thing"), (2, " ".join(halves[0] + halves[1])), (3, "alone"), (4, " ")]
    around = [f"c{i}" for i in range(40)]
    docs = [
        (1, " ".join([*around, "What is THIS thing", *around])),
        (2, " ".join(around + halves[1] + halves[0] + around)),
        (3, "what is this other thing"),
        (4, "this one stands alone"),
        (5, " ".join(halves[0] + around)),
    ]
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == brute.item_matches(docs, items, 0.8) == {(1, 1), (2, 2), (4, 3)}


def test_fingerprints_find_nine_of_ten_barely_similar_windows(spark):
    rng = random.Random(8)
    docs, items = [], []
    for i in range(300):
        item = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(15, 60))]
        items.append((i, " ".join(item)))
        # as many words replaced at the ends as the least similarity allows
        cut = (len(item) - 4) // 9
        docs.append((i, " ".join(["x"] * cut + item[cut:])))
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string"))
    assert sum(r.doc_id == r.item_id for r in found.collect()) >= 0.95 * len(items)
    assert found.where("doc_id <> item_id").isEmpty()

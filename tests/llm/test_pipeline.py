"""The corpus pipeline on a few documents made up for the test: what each stage keeps."""

import random

import corpus_pipeline


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage, item, copy = prose(60), prose(30), prose(80)
    toxic = lambda: prose(20) + " badword vileword " + prose(5)
    docs = {i: (toxic() if i % 5 == 0 else prose(40)) for i in range(400)}
    docs |= {1000: passage, 1001: f"{passage}\n\n \t", 1002: f"{passage}\nown line {prose(20)}"}
    docs |= {1010: copy, 1011: copy, 1012: copy.upper(), 1020: f"{prose(30)} {item} {prose(30)}", 1030: None}
    labels = [(i, 1, int(i % 5 == 0)) for i in range(0, 400)]
    folder = str(tmp_path)
    rows = [(i, t, "en", "web", len(t or ""), 7) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, removed_lines int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept, current = [], spark.read.parquet(f"{folder}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, current, folder).write.parquet(f"{folder}/{i}")
        before, current = current, spark.read.parquet(f"{folder}/{i}")
        kept.append({r.doc_id for r in current.select("doc_id").collect()})
        if name != "packing":
            assert current.columns == before.columns
            assert current.where("removed_lines <> 7").isEmpty()
    ids = set(docs)
    clean = ids - {i for i in range(0, 400, 5)}
    assert kept[0] == clean
    assert kept[1] == clean - {1001, 1011}
    assert len(kept[2] & {1010, 1012}) == 1 and kept[2] | {1010, 1012} == kept[1]
    assert kept[3] == kept[2] - {1020}
    assert kept[4] == kept[3]

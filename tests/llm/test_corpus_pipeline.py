import random

import corpus_pipeline


def test_a_corpus_delivered_twice(spark, tmp_dir, monkeypatch):
    # Made-up words; bad texts use words of their own, and every fifth good text has an exact and a near copy.
    rng = random.Random(8)
    good, bad = ([f"{kind}{i}" for i in range(400)] for kind in ("good", "bad"))
    rows, labels = [], []
    for i in range(240):
        text = " ".join(rng.choice(bad if i % 4 == 0 else good) for _ in range(80))
        copies = [text, text.upper(), text + " end"] if i % 5 == 1 and i % 4 else [text]
        rows += [(10 * i + k, copy, "en", "ab"[i % 2]) for k, copy in enumerate(copies)]
        labels += [(10 * i + k, int(i % 4 != 0), 0) for k in range(len(copies))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.union(docs).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "run_folder", lambda spark, job: f"{tmp_dir}/{job}")

    encoded = corpus_pipeline.run(spark, tmp_dir).collect()
    stage = {name: spark.read.parquet(f"{tmp_dir}/corpus/{name}") for name, _ in corpus_pipeline.STAGES}
    ids = {name: sorted(r["doc_id"] for r in frame.select("doc_id").collect()) for name, frame in stage.items()}
    fine = [i for i, _, _, _ in rows if i // 10 % 4]
    assert ids["quality"] == sorted(fine * 2)
    assert ids["exact_dedup"] == [i for i in fine if i % 10 != 1]
    assert ids["near_dedup"] == [i for i in fine if i % 10 == 0]
    assert set(ids["mixing"]) <= set(ids["near_dedup"]) and ids["encoding"] == ids["mixing"]
    assert all(stage[name].columns == docs.columns for name in ids if name != "encoding")
    assert all(r["restored"] for r in encoded)

import random

import numpy as np
import pytest

from cartlens.llm import language_id, pieces, quality, sampling, toxicity


def sentences(words, n, rng):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_languages_of_held_out_texts(spark, arrow):
    rng = random.Random(2)
    words = {"en": ["the", "house", "with", "thing", "which"], "de": ["der", "und", "schule", "zwischen", "haus"],
             "fr": ["le", "maison", "avec", "quelle", "été"]}
    rows = [(i, sentences(words[lang], 12, rng), lang) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    odd = [(900, None, "en"), (901, "12 34 !", "en"), (902, "der und schule", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    before = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    try:
        got = {r["doc_id"]: r for r in language_id.predict_languages(docs).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", before)
    held = [(got[i]["lang_pred"], lang) for i, _, lang in rows if got[i]["held_out"]]
    assert len(held) > 30 and np.mean([a == b for a, b in held]) > 0.95
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def brute_passages(scores):
    """Maximal passages by their definition: take the best one, then look left and right of it."""
    best = max(((sum(scores[i:j]), -(j - i), -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 1e-12:
        return []
    i, j = best[3:]
    return brute_passages(scores[:i]) + [(i, j - 1, best[0])] + [(a + j, b + j, s) for a, b, s in brute_passages(scores[j:])]


def test_passages_match_their_definition():
    rng = np.random.default_rng(0)
    for _ in range(60):
        scores = np.where(rng.random(25) < 0.3, rng.random(25) * 3, -0.7)
        at = np.flatnonzero(scores > 0)
        got = toxicity.maximal_passages(at, scores[at], -0.7)
        want = brute_passages(scores.tolist())
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
        assert np.allclose([s for _, _, s in got], [s for _, _, s in want])


def test_toxic_texts_and_passages(spark):
    # Made-up insults stand for toxic words.
    rng = random.Random(3)
    calm = [f"calm{i}" for i in range(40)]
    rows = [(i, sentences(calm, 30, rng) + (" zorgish blarg zorgish " + sentences(calm, 30, rng) if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([got[i]["predicted"] == (i % 3 == 0) for i in range(300) if got[i]["held_out"]]) > 0.97
    assert got[0]["passages"][0]["first"] == 30 and got[0]["passages"][0]["last"] == 32
    assert got[900]["score"] == got[901]["score"] == 0


def test_toxic_words_that_begin_like_clean_ones(spark):
    # Made-up words; all begin with the same letters, and only one end stands for an insult.
    rng = random.Random(6)
    calm = [f"calm{i}" for i in range(40)] + [f"gesamtwort{c}" for c in "abcdefgh"]
    rows = [(i, sentences(calm, 30, rng) + (" gesamtzorg" if i % 8 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = [r for r in toxicity.score_toxicity(docs, labels).collect() if r["held_out"]]
    assert np.mean([r["predicted"] for r in got if r["doc_id"] % 8 == 0]) == 1
    assert np.mean([r["predicted"] for r in got if r["doc_id"] % 8]) < 0.03


def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(60)]
    rows = [(i, sentences(words, 40, rng) if i % 4 else sentences(["$$$", "&&&", "BUY", "!!"], 40, rng)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.score_quality(docs, labels).collect()}
    assert np.mean([got[i]["predicted"] == (i % 4 > 0) for i in range(400) if got[i]["held_out"]]) > 0.97
    assert 0 <= got[900]["score"] <= 1


@pytest.mark.parametrize("run", [lambda d, y: language_id.predict_languages(d), toxicity.score_toxicity, quality.score_quality])
def test_empty_tables(spark, run):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert run(docs, spark.createDataFrame([], "doc_id long, toxic int, quality int")).count() == 0


def test_samples_of_each_label_at_any_size(spark):
    frame = spark.range(200_000).selectExpr("id", "CASE WHEN id % 10000 = 7 THEN 'rare' WHEN id % 5 > 0 THEN 'common' END AS label")
    got = {r["label"]: r["count"] for r in sampling.about_each(frame, 1000, "id", "label").groupBy("label").count().collect()}
    assert got["rare"] == 20 and 850 < got["common"] < 1150 and len(got) == 2
    # Of ten billion evenly spread hashes, 3,000 lie below the limit.
    below = sampling.hash_limit(3000, 10_000_000_000) + (1 << 63)
    assert 2999 < below * 10_000_000_000 / (1 << 64) <= 3000


def test_words_searched_together_get_the_ids_of_the_single_search():
    model = pieces.PieceModel({p: (300 + k, -1.5 - k % 5) for k, p in enumerate(["a", "b", "ab", "aba", "bab", " ", " a", " ab", "é"])}, list(range(256)))
    rng = random.Random(2)
    words = ["".join(rng.choice("ab éx漢") for _ in range(rng.randrange(1, 40))) for _ in range(500)]
    assert list(model.search_all(words)) == [model.search(w).tobytes() for w in words]

import functools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import exact_dedup, near_dedup, vector_dedup
from cartlens.llm.components import components


def by_id(frame, key):
    return {r[key]: r for r in frame.collect()}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, x) for x in range(20, 30)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{x: 7 for x in [7, *range(20, 30)]}, 1: 1, 2: 1, 3: 1}


@pytest.mark.parametrize("keep, kept", [("smallest", {1, 4, 5}), ("largest", {3, 4, 6})])
def test_equal_texts_fold_only_ascii_case(spark, keep, kept):
    rows = [(1, "Été ABC", "x"), (2, "Été abc", "y"), (3, "Été aBc", "z"), (4, "été abc", "x"), (5, None, "x"), (6, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    got = by_id(exact_dedup.exact_duplicates(docs, keep=keep), "doc_id")
    assert {i for i, r in got.items() if r["kept"]} == kept
    assert [got[i]["group_size"] for i in range(1, 7)] == [3, 3, 3, 1, 2, 2]
    left = exact_dedup.drop_exact_duplicates(docs, keep=keep)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == kept


def test_equal_hashes_of_different_texts_stay_apart(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, "xyz")], "doc_id long, text string")
    got = by_id(exact_dedup.exact_duplicates(docs, digest=lambda body: F.length(body)), "doc_id")
    assert [got[i]["keep_id"] for i in (1, 2, 3, 4)] == [1, 2, 1, 4]


@functools.cache
def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("block_rows, block_bytes, bucket_rows", [(1000, 1 << 24, 2000), (6, 20_000, 4)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_rows, block_bytes, bucket_rows):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(near_dedup, "BUCKET_ROWS", bucket_rows)
    # Made-up words; families of edited copies around the threshold, some of them long.
    rng = random.Random(4)
    texts = []
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([40, 120, 700]))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 30))):
                words[rng.randrange(len(words))] = f"e{rng.randrange(5000)}"
            texts.append(" ".join(words))
    rows = list(enumerate(texts))
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if jaccard(texts[i], texts[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    odd = [(900, None), (901, ""), (902, "?!"), (903, "one two"), (904, "One, two.")]
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows + odd, "doc_id long, text string")), "doc_id")
    assert [got[i]["component_id"] for i, _ in rows] == [find(i) for i, _ in rows]
    assert [got[i]["component_id"] for i, _ in odd] == [900, 901, 902, 903, 903]
    assert got[903]["component_size"] == 2


def test_near_duplicates_that_repeat_a_line_more_often(spark):
    # Made-up words; each pair differs only in how often a line is repeated.
    rows = []
    for pair in range(20):
        body = " ".join(f"w{pair}x{i}" for i in range(300))
        line = " " + " ".join(f"l{pair}x{i}" for i in range(10))
        rows += [(2 * pair, body + line), (2 * pair + 1, body + line * 50)]
    assert all(jaccard(a[1], b[1]) >= 0.8 for a, b in zip(rows[::2], rows[1::2], strict=True))
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")), "doc_id")
    assert [got[i]["component_id"] for i, _ in rows] == [i - i % 2 for i, _ in rows]


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = np.repeat(centres, 15, axis=0) + 0.13 * rng.normal(size=(600, 16))
    labels = rng.integers(0, 2, 600)
    rows = [(i, [float(x) for x in v], int(y)) for i, (v, y) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, rows[0][1], None),
           (1004, [None] * 16, 1), (1005, [1.0, 2.0], 1), (1006, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = by_id(vector_dedup.vector_duplicates(frame, leaf_rows=60), "vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    found = np.array([got[i]["n_links"] for i in range(600)])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.97 * linked.sum() > 0
    assert [got[i]["n_links"] for i in range(1000, 1007)] == [0, 0, 0, 0, 0, 1, 1]
    assert got[1006]["component_id"] == 1005


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(docs).count() == near_dedup.near_duplicates(docs).count() == 0
    assert vector_dedup.vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_another_text_under_the_id_of_a_copy_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "A"), (None, "c")], "doc_id long, text string")
    assert sorted(r["text"] for r in exact_dedup.drop_exact_duplicates(docs).collect()) == ["a", "b", "c"]


def test_rows_delivered_twice_stay_once(spark):
    # Made-up words; the second text is a near copy of the first.
    long = [f"w{i}" for i in range(60)]
    near = " ".join(long[:-1])
    rows = [(1, " ".join(long), "x"), (2, near, None), (3, "other words", "x"), (None, "no id", "y"), (None, "no id either", "y")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, _text string")
    for drop, left in ((exact_dedup.drop_exact_duplicates, rows), (near_dedup.drop_near_duplicates, rows[:1] + rows[2:])):
        got = drop(docs)
        assert got.columns == docs.columns
        assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, left))


def test_different_texts_under_one_id_share_a_group(spark):
    # Made-up words.
    texts = [" ".join(f"{k}{i}" for i in range(30)) for k in "abc"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[1]), (4, texts[2])]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"], r["component_size"]) for r in got) == [
        (1, 1, 4), (2, 1, 4), (2, 1, 4), (3, 1, 4), (4, 4, 1)]


def test_a_dense_group_of_vectors_keeps_its_links(spark):
    rng = np.random.default_rng(1)
    center, apart = np.ones(64) / 8, rng.normal(size=(6000, 64))
    vectors = (center * 0.93 ** 0.5 + apart / np.linalg.norm(apart, axis=1, keepdims=True) * 0.07 ** 0.5).astype(np.float32)
    got = by_id(vector_dedup.vector_duplicates(spark.createDataFrame(
        [(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>, label int")), "vec_id")
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(unit))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() > 0

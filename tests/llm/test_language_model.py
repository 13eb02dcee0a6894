import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cartlens.llm import language_model


def plain_tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def check(spark, rows):
    """Compare everything but the neural score with plain counts; return the rows by id."""
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, word int, n int").repartition(3)
    got = language_model.score_texts(docs).collect()
    counts = Counter(w for i, t in rows if i is None or crc32(str(i).encode()) % 5 != 1 for w in plain_tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for i, t in rows:
        found = plain_tokens(t)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in found)
        expected.append((i or -1, i is not None and crc32(str(i).encode()) % 5 == 1, len(found), sum(w in counts for w in found), total, round(base, 6)))
    assert sorted((r[0] or -1, *r[1:5], round(r["base_score"], 6)) for r in got) == sorted(expected)
    return {r["doc_id"]: r for r in got}


@pytest.mark.parametrize("frequent", [1 << 17, 70])
def test_counts_and_held_out_scores(spark, monkeypatch, frequent):
    """Made-up languages with words of their own: a word tells which ones follow."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = np.random.default_rng(3)
    rows = []
    for i in range(900):
        words = [f"{'abc'[i % 3]}{k}{'xyz'[i % 3]}" for k in rng.zipf(1.3, size=rng.integers(20, 200)) % 5000]
        rows.append((i, " ".join(words).upper() if i % 7 == 0 else "\t ".join(words)))
    rows += [(5000, None), (5001, ""), (5002, " \n "), (5003, "ÉTÉ été É x"), (7, rows[7][1]), (None, "a1x b2y"), (5004, "a1x b2y " * 30000)]
    got = check(spark, rows)
    held = [r for r in got.values() if r["held_out"] and r["n_tokens"] > 20]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    assert len(held) > 100 and gain > 0.2


def test_small_and_empty_tables(spark):
    assert check(spark, []) == {}
    check(spark, [(1, None)])
    check(spark, [(1, "one"), (2, "Two two")])


def test_class_probabilities_add_up():
    n = language_model.CLASSES
    share = np.full(n, 1 / n)
    net = language_model.Network.new(share)
    before = np.tile(language_model.contexts(np.array([3, 9, 4]), np.array([0, 3]))[2], (n, 1))
    assert np.exp(net.log_probabilities(np.arange(n), before)).sum() == pytest.approx(1, abs=1e-4)


def test_tokens_of_bounded_runs(monkeypatch):
    monkeypatch.setattr(language_model, "_CHARS", 10)
    texts = ["Ab c", None, "", "word " * 9, "\n", "z"]
    runs = list(language_model.tokens(pa.array(texts)))
    assert len(runs) > 2
    found = [[known[int(k)].as_py() for k in at[a:b]] for _, _, at, known, cuts in runs for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    assert found == [plain_tokens(t) for t in texts]

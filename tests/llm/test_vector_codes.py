import hashlib

import numpy as np

from cartlens.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Every part compared with every entry, in Python numbers of any size."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    size = len(kept[0][1]) // parts
    cut = [[[int(np.floor(256 * x)) for x in v[p * size:(p + 1) * size]] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[k], strict=True)] if k in groups else e for k, e in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(far for far, _ in f) for f in found]
    labels = {}
    for (_, _, label), e in zip(kept, errors, strict=True):
        labels[label] = labels.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in f), e, labels[label], digest)
                  for (i, _, label), f, e in zip(kept, found, errors, strict=True))


SCHEMA = "vec_id long, embedding array<float>, label int, error int"


def codes(spark, rows, **options):
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in vector_codes.compress_vectors(frame, **options).collect())


def test_codes_match_plain_search(spark):
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(6, 16))
    rows = [(i, (centers[i % 6] + rng.normal(scale=0.3, size=16)).astype(np.float32).tolist(), [None, 1, 2][i % 3]) for i in range(700)]
    rows += [(9000 + i, rows[5][1], 1) for i in range(40)] + [(3, rows[3][1], None)]  # copies, and a repeated row
    rows += [(800, None, 1), (801, [None] * 16, 1), (802, [float("nan")] * 16, 2), (803, [float("inf")] * 16, 2), (804, [], 2)]
    for options in ({"parts": 4, "entries": 20, "rounds": 2}, {"parts": 16, "entries": 5, "rounds": 3}, {"parts": 1, "entries": 64, "rounds": 1}):
        assert codes(spark, rows, **options) == plain_codes(rows, **options)


def test_ties_go_to_the_lower_entry_and_few_vectors_are_enough(spark):
    # 1 lies halfway between 0 and 2; all vectors are codebook entries of their own.
    rows = [(i, [x / 256] * 16, None) for i, x in enumerate((0, 2, 1, 0))]
    assert codes(spark, rows) == plain_codes(rows, 16, 64, 2)
    assert codes(spark, []) == []


def test_shortlists_hold_the_nearest_entry():
    rng = np.random.default_rng(1)
    points = rng.integers(-200, 200, size=(5000, 4))
    entries = rng.integers(-200, 200, size=(64, 4))
    points = points[vector_codes.hilbert_order(points)]
    blocks = vector_codes.Blocks.of(points)
    listed = blocks.shortlists(entries)
    codes, far = blocks.assign(entries, np.arange(len(listed)), listed)
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (codes.ravel()[:5000] == every.argmin(axis=1)).all() and (far.ravel()[:5000] == every.min(axis=1)).all()
    assert listed.mean() < 0.35

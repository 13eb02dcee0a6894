import os

import numpy as np
import pytest
from cartlens.operators import monitoring as M
from cartlens.operators.fold_in import fold_in_users
from cartlens.operators.rules import NoFrequentItemsets


def new_customers_by_hand(clean, known, items, catalog, k=10):
    """Ten best products per unknown user, from one dense system for each."""
    ids = np.array(sorted(items))
    y = np.array([items[i] for i in ids], dtype=float)
    out = set()
    for user in {u for u, _ in clean} - known:
        counts = np.array([clean.get((user, i), 0) for i in ids])
        if not counts.any():
            continue
        c = 1 + 40.0 * counts
        x = np.linalg.solve(y.T @ np.diag(c) @ y + 0.01 * np.eye(y.shape[1]), y.T @ (c * (counts > 0)))
        scores = y @ x
        scores = np.sign(scores) * np.floor(np.abs(scores) * 1e4 + 0.5) / 1e4
        best = sorted((-s, i) for s, i, n in zip(scores, ids, counts) if not n)[:k]
        out |= {(user, r + 1, int(i), catalog.get(i), round(float(-s), 4) + 0.0) for r, (s, i) in enumerate(best)}
    return out


def test_factors_of_one_user_may_span_batches(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 3))
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)], "product_id long, features array<double>")
    bought = spark.createDataFrame([(1, i, 41.0) for i in range(250)] + [(2, 3, 81.0), (2, 12345, 41.0), (3, 999, 41.0)],
                                   "user_id long, product_id long, confidence double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    try:
        got = {r["user_id"]: r["features"] for r in fold_in_users(bought, items).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(got) == {1, 2}
    for user, weights in {1: np.where(np.arange(300) < 250, 41.0, 1.0), 2: np.where(np.arange(300) == 3, 81.0, 1.0)}.items():
        x = np.linalg.solve(vectors.T @ np.diag(weights) @ vectors + 0.01 * np.eye(3), vectors.T @ (weights * (weights > 1)))
        assert np.allclose(got[user], x)
    assert fold_in_users(bought, items.limit(0)).count() == 0


def test_stability_index_counts_orders_once_and_null_as_a_value(spark):
    schema = "order_id long, dow int, aisle long"
    base = spark.createDataFrame([(1, 0, 5), (1, 0, 5), (2, 1, None), (3, 1, 5)], schema)
    current = spark.createDataFrame([(1, 1, 5), (2, 0, 6)], schema)

    def index(a, b):
        return {r["feature"]: (r["n_values"], round(r["psi"], 9)) for r in M.population_stability(a, b, ["dow"], ["aisle"]).collect()}

    def psi(pairs):
        return round(sum((c - b) * np.log(c / b) for b, c in pairs), 9)

    assert index(base, current) == {"dow": (2, psi([(1 / 3, 1 / 2), (2 / 3, 1 / 2)])), "aisle": (3, psi([(3 / 4, 1 / 2), (1 / 4, 1e-4), (1e-4, 1 / 2)]))}
    assert index(base, current) == index(current, base) and index(base, base)["aisle"] == (2, 0.0)
    assert index(base, current.limit(0)) == {}

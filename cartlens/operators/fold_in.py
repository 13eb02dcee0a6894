"""Factors of users that a trained model does not know, from their purchases and the model's product factors.

With the product factors fixed, a user's best factors are the solution of one
small linear system: no training is needed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task-side helpers of this module travel with the tasks themselves, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = None
    for batch in batches:
        if len(batch):
            y = np.vstack(batch["features"].to_numpy()).astype(np.float64)
            total = y.T @ y if total is None else total + y.T @ y
    if total is not None:
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})


def gram_matrix(features: DataFrame) -> np.ndarray:
    """The sum of y y' over all vectors y; as many rows as a vector has numbers, whatever the number of vectors."""
    cells = (features.select("features").mapInPandas(_partial_gram, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect())
    n = math.isqrt(len(cells))
    return np.array([r["value"] for r in cells]).reshape(n, n)


def _solver(base: np.ndarray):
    """Solve each user's system from rows that come sorted by user; a user may span several batches."""
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, left, right = None, None, None
        for batch in batches:
            if not len(batch):
                continue
            ids, weights = batch["user_id"].to_numpy(), batch["confidence"].to_numpy(dtype=np.float64)
            vectors = np.vstack(batch["features"].to_numpy()).astype(np.float64)
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            done = []
            for start, end in zip(starts, np.r_[starts[1:], len(ids)]):
                if ids[start] != user:
                    if user is not None:
                        done.append((user, np.linalg.solve(left, right)))
                    user, left, right = ids[start], base.copy(), np.zeros(len(base))
                y, c = vectors[start:end], weights[start:end]
                left += (y * (c - 1)[:, None]).T @ y
                right += c @ y
            if done:
                yield pd.DataFrame({"user_id": [u for u, _ in done], "features": [x for _, x in done]})
        if user is not None:
            yield pd.DataFrame({"user_id": [user], "features": [np.linalg.solve(left, right)]})
    return solve


def fold_in_users(purchases: DataFrame, product_factors: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """(user_id, features) for every user of ``purchases`` (user_id, product_id, confidence).

    A user's x minimises ``reg_param`` |x|^2 plus the sum over all products of
    confidence * (preference - x.y)^2, where products that were not bought have
    preference 0 and confidence 1.  Purchases of products without factors are
    ignored; users with no others, or with factors of only zeros, are left out.
    """
    known = product_factors.where("features is not null")
    gram = gram_matrix(known)
    rows = purchases.join(known, "product_id").select("user_id", "confidence", "features")
    solved = (rows.repartition("user_id").sortWithinPartitions("user_id")
              .mapInPandas(_solver(gram + reg_param * np.eye(len(gram))), "user_id long, features array<double>"))
    return solved.where(F.exists("features", lambda x: x != 0))

"""Bounded samples of labelled rows, and calibration of the classifiers that learn from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_limit(n: int, total: int) -> int:
    """The signed 64-bit number below which the hashes of about ``n`` of ``total`` rows lie."""
    return min((1 << 63) - 1, (n << 64) // max(1, total) - (1 << 63))


def about_each(rows: DataFrame, n: int, key: str, by: str) -> DataFrame:
    """About ``n`` of the rows for each value of ``by`` (all if it has fewer), or fewer if more than 100 values share them.

    Rows are chosen by a hash of ``key`` and so the same every time.  Rows
    without a value in ``by`` are left out; it should have few values.
    """
    totals = {r[by]: r["count"] for r in rows.where(F.col(by).isNotNull()).groupBy(by).count().collect()}
    if not totals:
        return rows.limit(0)
    n = max(1, min(n, 100 * n // len(totals)))
    limits = F.create_map(*[F.lit(x) for value, total in totals.items() for x in (value, hash_limit(n, total))])
    return rows.where(F.xxhash64(key, F.lit("sample")) <= F.element_at(limits, F.col(by)))


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The number by which to divide logits (rows x classes) so that their softmax fits held-back labels best."""
    if not len(labels):
        return 1.0

    def loss(t: float) -> float:
        scaled = logits / t
        top = scaled.max(axis=1)
        return float((np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - scaled[np.arange(len(labels)), labels]).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=loss))

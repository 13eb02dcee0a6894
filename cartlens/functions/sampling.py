"""Exact-size, seeded, repeatable sampling without a global sort.

Every candidate key gets a 64-bit hash of (seed, key).  The sample is the n
keys with the smallest hashes, which is a simple random sample without
replacement that does not depend on partitioning.  Instead of sorting all
keys, a hash threshold is chosen from the key count so that slightly more
than n keys fall below it; only the small surplus above rank n is sorted
and removed, so no task ever holds more than the surplus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize

_TWO63 = float(2 ** 63)


def seeded_hash(seed: int, *cols: Column) -> Column:
    """A signed 64-bit hash of the seed and the columns (uniform over longs)."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def _threshold(fraction: float) -> int:
    """The signed-long hash value below which ``fraction`` of uniform hashes fall."""
    value = -_TWO63 + fraction * 2 * _TWO63
    return int(max(min(value, _TWO63 - 1), -_TWO63))


def exact_sample(keys: DataFrame, n: int, seed: int, hash_col: str = "_h") -> DataFrame:
    """Keep exactly min(n, count) rows of ``keys`` (rows must be distinct).

    Rows are ranked by ``seeded_hash(seed, all key columns)``; ties on the
    hash are broken by the key columns, so the result is a total order.
    Returns the key columns plus ``hash_col``.
    """
    key_cols = list(keys.columns)
    hashed = materialize(keys.withColumn(hash_col, seeded_hash(seed, *[F.col(c) for c in key_cols])))
    total = hashed.count()
    if n <= 0:
        return hashed.limit(0)
    if n >= total:
        return hashed
    p = n / total
    margin = 6.0 * math.sqrt(p * (1 - p) / total) + 20.0 / total
    order = [F.col(hash_col).desc()] + [F.col(c).desc() for c in key_cols]
    while True:
        frac = min(1.0, p + margin)
        cand = hashed.filter(F.col(hash_col) < F.lit(_threshold(frac))) if frac < 1.0 else hashed
        m = cand.count()
        if m >= n:
            break
        margin *= 2
    surplus = m - n
    if surplus == 0:
        return cand
    drop = cand.orderBy(*order).limit(surplus).select(*key_cols, hash_col)
    match = [cand[c].eqNullSafe(drop[c]) for c in [hash_col] + key_cols]
    return cand.join(drop, on=match, how="left_anti")

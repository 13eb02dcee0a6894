"""Two-sample Kolmogorov-Smirnov test.

The statistic D is computed in Spark from counts per distinct value, so
ties are grouped; the running sums over the values are range-partitioned.  The
p-value needs only (n, m, D) and is evaluated on those three numbers.
"""

from __future__ import annotations

import math
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.stats import cumulative_counts
from cartlens.session import materialize

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ks_statistic(a: DataFrame, b: DataFrame, value: str) -> tuple[int, int, float]:
    """(n_a, n_b, D) for the non-null values of column ``value`` in a and b."""
    va = a.select(F.col(value).cast("double").alias("v"), F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    vb = b.select(F.col(value).cast("double").alias("v"), F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    counts = materialize(va.unionByName(vb).where(F.col("v").isNotNull())
                         .groupBy("v").agg(F.sum("_a").alias("ca"), F.sum("_b").alias("cb")))
    cum = cumulative_counts(counts, "v", ["ca", "cb"])
    totals = counts.agg(F.sum("ca").alias("na"), F.sum("cb").alias("nb")).first()
    na, nb = (totals["na"] or 0), (totals["nb"] or 0)
    if not na or not nb:
        return int(na), int(nb), 0.0
    row = cum.agg(F.max(F.abs(F.col("cum_ca") / F.lit(float(na)) - F.col("cum_cb") / F.lit(float(nb)))).alias("d"),
                  F.lit(na).alias("na"), F.lit(nb).alias("nb")).first()
    n_a = int(row["na"] or 0)
    n_b = int(row["nb"] or 0)
    d = float(row["d"]) if row["d"] is not None and n_a and n_b else 0.0
    return n_a, n_b, d


def ks_by_group(a: DataFrame, b: DataFrame, value: str, group: str) -> DataFrame:
    """One test for each ``group`` of b against all of a: group, d, p_value.

    Meant for a few groups, such as weeks, and whole-number values: the counts
    of a's distinct values are repeated for each group.
    """
    of_b = materialize(b.where(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("double").alias("v"))
                       .agg(F.count("*").alias("cb")))
    groups = [F.lit(row[0]) for row in of_b.select(group).distinct().collect()]
    of_a = a.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("v")).agg(F.count("*").alias("ca"))
    both = of_b.select(group, "v", F.lit(0).alias("ca"), "cb")
    if groups:
        both = both.unionByName(of_a.select(F.explode(F.array(*groups)).alias(group), "v", "ca", F.lit(0).alias("cb")))
    whole = Window.partitionBy(group)
    upto = whole.orderBy("v")  # the default frame takes in all rows of the same value
    gap = F.abs(F.try_divide(F.sum("ca").over(upto), F.sum("ca").over(whole))
                - F.try_divide(F.sum("cb").over(upto), F.sum("cb").over(whole)))
    found = (both.select(group, "ca", "cb", gap.alias("gap")).groupBy(group)
             .agg(F.sum("ca").alias("n"), F.sum("cb").alias("m"), F.coalesce(F.max("gap"), F.lit(0.0)).alias("d")))
    # One short call for each group.
    p_value = F.udf(ks_p_value, "double")
    return found.select(group, "d", p_value("n", "m", "d").alias("p_value"))


def ks_p_value(n: int, m: int, d: float) -> float:
    """Two-sided p-value: exact for equal sizes up to 100, else Kolmogorov's series."""
    if n <= 0 or m <= 0:
        return 1.0
    if n == m and n <= 100:
        h = int(round(n * d))
        if h == 0:
            return 1.0
        total = 0.0
        denom = math.comb(2 * n, n)
        for j in range(1, n // h + 1):
            total += (-1) ** (j + 1) * math.comb(2 * n, n - j * h) / denom
        return min(1.0, max(0.0, 2.0 * total))
    x = d * math.sqrt(n * m / (n + m))
    if x < 0.2:
        return 1.0
    total = 0.0
    for j in range(1, 201):
        term = (-1) ** (j - 1) * math.exp(-2.0 * j * j * x * x)
        total += term
        if abs(term) < 1e-17:
            break
    return min(1.0, max(0.0, 2.0 * total))

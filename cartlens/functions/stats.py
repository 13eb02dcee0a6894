"""Distribution summaries: exact interpolated percentiles, equal-width histograms
and describe-style statistics, all as aggregates that Spark runs in parallel."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.ordering import running_totals


def percentiles(col: Column, qs: Sequence[float]) -> list[Column]:
    """Exact percentiles that interpolate linearly at position q*(n-1).

    Spark's ``percentile`` keeps one counter per distinct value, so it is
    cheap for discrete measures such as basket sizes and counts.
    """
    arr = F.percentile(col.cast("double"), [float(q) for q in qs])
    return [arr.getItem(i) for i in range(len(qs))]


def describe(df: DataFrame, col: str, qs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample std, min, the given percentiles and max of one column."""
    c = F.col(col)
    names = [f"p{int(round(q * 100))}" for q in qs]
    pct = percentiles(c, qs)
    return df.agg(
        F.count(c).alias("n"), F.avg(c.cast("double")).alias("mean"),
        F.stddev_samp(c.cast("double")).alias("std"), F.min(c).cast("double").alias("min"),
        *[p.alias(nm) for p, nm in zip(pct, names)],
        F.max(c).cast("double").alias("max"))


def equal_width_histogram(df: DataFrame, value: str, bins: int,
                          group_cols: Sequence[str] = (), pad_equal: float = 0.0, count: str | None = None) -> DataFrame:
    """Histogram with ``bins`` equal-width bins from the group's min to max.

    Bins are closed on the left; the last bin is also closed on the right.
    When min equals max the range is widened by ``pad_equal`` on each side.
    Every bin 1..bins is returned, empty ones with count 0, with columns
    ``group_cols + [bin, lower, upper, count]``.  Values are first counted
    per distinct value, so the binning step sees only a small table.  A column
    ``count`` tells how many values each row stands for.
    """
    g = list(group_cols)
    if not g:
        df = df.withColumn("_g", F.lit(0))
        g = ["_g"]
    per_value = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(
        (F.sum(count) if count else F.count(F.lit(1))).alias("_n"))
    bounds = per_value.groupBy(*g).agg(F.min(value).cast("double").alias("_lo"),
                                       F.max(value).cast("double").alias("_hi"))
    bounds = (bounds
              .withColumn("_lo2", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - pad_equal).otherwise(F.col("_lo")))
              .withColumn("_hi2", F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + pad_equal).otherwise(F.col("_hi")))
              .withColumn("_w", (F.col("_hi2") - F.col("_lo2")) / F.lit(bins)))
    # One bounds row per group; the groups are the caller's few categories.
    joined = per_value.join(F.broadcast(bounds), on=g, how="inner")
    raw_bin = F.floor((F.col(value).cast("double") - F.col("_lo2")) / F.col("_w")).cast("int") + 1
    binned = (joined.withColumn("bin", F.when(F.col("_w") > 0, F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
                                .otherwise(F.lit(1)))
              .groupBy(*g, "bin").agg(F.sum("_n").alias("count")))
    grid = bounds.select(*g, "_lo2", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = (grid.join(binned, on=g + ["bin"], how="left")
           .select(*g, "bin",
                   (F.col("_lo2") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                   (F.col("_lo2") + F.col("bin") * F.col("_w")).alias("upper"),
                   F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
    return out.drop("_g")


def cumulative_counts(counts: DataFrame, value: str, count_cols: Sequence[str]) -> DataFrame:
    """Running sums of ``count_cols`` over ascending ``value`` (one row per value), as ``cum_<col>`` columns."""
    return running_totals(counts.select(value, *count_cols), [value], {f"cum_{c}": F.col(c) for c in count_cols})


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> list[float | None]:
    """Exact quantiles interpolated at position q*(n-1), computed from running
    counts per distinct value; suited to continuous columns with very many
    distinct values, where a per-group value map would not fit one task."""
    return quantiles_of_counts(df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("c")), col, qs)


def quantiles_of_counts(counts: DataFrame, col: str, qs: Sequence[float]) -> list[float | None]:
    """The same from a table with one row per value and its count ``c``."""
    cum = cumulative_counts(counts, col, ["c"])
    n = cum.agg(F.max("cum_c")).first()[0]
    if not n:
        return [None for _ in qs]
    aggs, spans = [], []
    for i, q in enumerate(qs):
        pos = float(q) * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        spans.append((pos - lo))
        aggs.append(F.min(F.when(F.col("cum_c") > lo, F.col(col))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("cum_c") > hi, F.col(col))).alias(f"_hi{i}"))
    row = cum.agg(*aggs).first()
    out = []
    for i, frac in enumerate(spans):
        a, b = float(row[f"_lo{i}"]), float(row[f"_hi{i}"])
        out.append(a + (b - a) * frac)
    return out

import math

import pytest
from pyspark.sql import functions as F
from cartlens.functions.ks import ks_p_value


def test_ks_exact_p_value():
    assert round(ks_p_value(4, 4, 0.5), 6) == 0.771429
    assert ks_p_value(4, 4, 0.0) == 1.0


def test_ks_asymptotic_bounds():
    p = ks_p_value(1000, 800, 0.1)
    assert 0.0 <= p < 0.01
    assert ks_p_value(1000, 800, 0.001) == 1.0


def test_ks_statistic(spark):
    from cartlens.functions.ks import ks_statistic
    a = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "v int")
    b = spark.createDataFrame([(v,) for v in [3, 4, 5, 6]], "v int")
    assert ks_statistic(a, b, "v") == (4, 4, 0.5)
    assert ks_statistic(a, a, "v")[2] == 0.0


def test_exact_quantiles_match_linear_interpolation(spark):
    import numpy as np
    from cartlens.functions.stats import exact_quantiles
    rng = np.random.default_rng(11)
    values = np.round(rng.gamma(2.0, 3.0, size=3001), 3)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double").repartition(7)
    got = exact_quantiles(df, "v", [0.0, 0.1, 0.25, 0.5, 0.9, 1.0])
    want = np.quantile(values, [0.0, 0.1, 0.25, 0.5, 0.9, 1.0])
    assert np.allclose(got, want)


def test_cumulative_counts_across_partitions(spark):
    from cartlens.functions.stats import cumulative_counts
    df = spark.createDataFrame([(v, v % 3) for v in range(500)], "v bigint, c bigint")
    rows = sorted(tuple(r) for r in cumulative_counts(df, "v", ["c"]).collect())
    running = 0
    for v, c, cum in rows:
        running += c
        assert cum == running


def test_described_series_is_computed_once(spark):
    from cartlens.operators.profiling import describe_series
    seen = spark.sparkContext.accumulator(0)

    def looked_at(x):
        seen.add(1)
        return x

    df = spark.range(100).select(F.udf(looked_at, "bigint").asNondeterministic()("id").alias("v"))
    row = describe_series(df, "v", "s").first()
    assert seen.value == 100
    assert (row["n"], row["mean"], row["p50"], row["max"]) == (100, 49.5, 49.5, 99.0)
    assert abs(row["std"] - 29.011491975882016) < 1e-9
    assert describe_series(df.limit(1), "v", "s").first()["std"] is None
    assert describe_series(df.where("v < 0"), "v", "s").first()["n"] == 0

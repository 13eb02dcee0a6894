import pytest
from pyspark.sql import functions as F

from cartlens.operators import features as FT
from cartlens.operators import prepare as P
from tests.fixtures import df_missing_columns, df_with_duplicates, sample_df


def test_validation_passes_on_complete_input(spark):
    P.validate_columns(sample_df(spark))


def test_validation_names_missing_columns(spark):
    with pytest.raises(ValueError) as err:
        P.validate_columns(df_missing_columns(spark))
    for col in ("reordered", "order_dow", "order_hour_of_day"):
        assert col in str(err.value)


def test_dedupe_removes_repeated_line(spark):
    assert P.dedupe_lines(df_with_duplicates(spark)).count() == 10


def test_dedupe_keeps_clean_input_and_columns(spark):
    df = sample_df(spark)
    out = P.dedupe_lines(df)
    assert out.count() == 10
    assert out.columns == df.columns


def test_dedupe_keeps_smallest_cart_position_then_flag(spark):
    df = spark.createDataFrame(
        [(1, 5, 3, 1), (1, 5, 2, None), (1, 5, 2, 1), (1, 5, 2, 0), (2, 6, 1, None)],
        "order_id bigint, product_id bigint, add_to_cart_order int, reordered int")
    got = sorted(tuple(r) for r in P.dedupe_lines(df).collect())
    assert got == [(1, 5, 2, 0), (2, 6, 1, None)]


def test_small_baskets_min_two(spark):
    out = P.filter_small_baskets(sample_df(spark), 2)
    assert out.count() == 9
    assert sorted(r[0] for r in out.select("order_id").distinct().collect()) == [501, 502, 503]


def test_small_baskets_min_three(spark):
    out = P.filter_small_baskets(sample_df(spark), 3)
    assert out.count() == 7
    assert sorted(r[0] for r in out.select("order_id").distinct().collect()) == [502, 503]


def test_small_baskets_count_distinct_products(spark):
    # order 9 has two lines of one product: a single-product basket
    df = spark.createDataFrame([(9, 1), (9, 1), (8, 1), (8, 2)], "order_id bigint, product_id bigint")
    out = P.filter_small_baskets(df, 2)
    assert sorted(r[0] for r in out.collect()) == [8, 8]


def test_small_baskets_monotonic(spark):
    df = sample_df(spark)
    counts = [P.filter_small_baskets(df, k).count() for k in (1, 2, 3, 4)]
    assert counts == sorted(counts, reverse=True)


def test_temporal_columns_and_values(spark):
    out = P.temporal_features(sample_df(spark))
    assert {"is_weekend", "time_of_day", "days_bucket"} <= set(out.columns)
    per_order = {r["order_id"]: (r["is_weekend"], r["time_of_day"], r["days_bucket"])
                 for r in out.select("order_id", "is_weekend", "time_of_day", "days_bucket").distinct().collect()}
    assert per_order == {501: (0, "mañana", "mensual"), 502: (1, "noche", "semana"),
                         503: (0, "madrugada", "mismo_día"), 504: (0, "tarde", None)}
    assert out.count() == 10


def test_temporal_edges(spark):
    df = spark.createDataFrame([(h, g) for h, g in zip([5, 6, 23, 24, None], [0.0, 7.0, 8.0, 30.0, 31.0])],
                               "order_hour_of_day int, days_since_prior_order double").withColumn("order_dow", F.lit(7))
    rows = P.temporal_features(df).collect()
    assert [r["time_of_day"] for r in rows] == ["madrugada", "mañana", "noche", None, None]
    assert [r["days_bucket"] for r in rows] == ["mismo_día", "semana", "quincenal", "mensual", "más_de_un_mes"]
    assert all(r["is_weekend"] == 0 for r in rows)


def test_temporal_without_gap_column(spark):
    out = P.temporal_features(sample_df(spark).drop("days_since_prior_order"))
    assert "days_bucket" not in out.columns


def test_sample_orders_exact_size_and_whole(spark):
    df = sample_df(spark)
    out = P.sample_orders(df, 2, seed=42)
    orders = [r[0] for r in out.select("order_id").distinct().collect()]
    assert len(orders) == 2
    full = df.where(F.col("order_id").isin(orders)).count()
    assert out.count() == full


def test_sample_orders_repeatable_across_partitioning(spark):
    df = sample_df(spark)
    a = sorted(tuple(r) for r in P.sample_orders(df, 2, seed=42).collect())
    b = sorted(tuple(r) for r in P.sample_orders(df.repartition(5), 2, seed=42).collect())
    assert a == b


def test_sample_orders_passes_through(spark):
    df = sample_df(spark)
    assert P.sample_orders(df, 10).count() == 10
    assert P.sample_orders(df, None).count() == 10


def test_sample_rows_exact_and_halves(spark):
    rows = [(i % 7, i % 3) for i in range(200)]  # many exact repeats
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    out = P.sample_rows(df, 51, seed=3, halves=True)
    got = out.collect()
    assert len(got) == 51
    halves = sorted(r["half"] for r in got)
    assert abs(halves.count(1) - halves.count(2)) <= 1
    again = sorted(tuple(r) for r in P.sample_rows(df.repartition(4), 51, seed=3, halves=True).collect())
    assert sorted(tuple(r) for r in got) == again


def test_purchase_frequency_pairs(spark):
    out = FT.purchase_frequency(sample_df(spark))
    rows = out.collect()
    assert len(rows) == 10
    assert all(r["purchase_count"] == 1 for r in rows)
    assert set(out.columns) >= {"purchase_count", "reorder_count", "reorder_rate"}
    assert all(0 <= r["reorder_rate"] <= 1 for r in rows)


def test_basket_size_stats(spark):
    r = FT.basket_size_stats(sample_df(spark)).first()
    assert r["n_orders"] == 4
    assert r["mean"] == pytest.approx(2.5)
    assert r["std"] == pytest.approx(1.290994, abs=1e-6)
    assert (r["min"], r["p25"], r["p50"], r["p75"], r["p95"], r["max"]) == pytest.approx((1, 1.75, 2.5, 3.25, 3.85, 4))


def test_matrix_sparsity(spark):
    df = sample_df(spark)
    basket = FT.matrix_sparsity(FT.basket_matrix(df), "basket", "order_id", "product_id").first()
    assert (basket["n_rows"], basket["n_cols"]) == (4, 7)
    assert basket["sparsity"] == pytest.approx(0.642857, abs=1e-6)
    ui = FT.matrix_sparsity(FT.user_item_matrix(df), "ui", "user_id", "product_id", "value").first()
    assert (ui["n_rows"], ui["n_cols"]) == (3, 7)
    assert ui["sparsity"] == pytest.approx(0.523810, abs=1e-6)


def test_cooccurrence_grid(spark):
    rows = FT.cooccurrence(sample_df(spark), 50).collect()
    assert len(rows) == 49
    assert sum(1 for r in rows if r["n_orders"] == 1) == 20
    assert sum(1 for r in rows if r["n_orders"] == 0) == 29
    cells = {(r["product_a"], r["product_b"]): r["n_orders"] for r in rows}
    assert all(cells[(a, b)] == cells[(b, a)] for a, b in cells)


def test_clean_pipeline_drops_single_item_orders(spark):
    out = P.clean_baskets(sample_df(spark))
    sizes = out.groupBy("order_id").count().collect()
    assert all(r["count"] >= 2 for r in sizes)
    assert P.sample_orders(out, 2).count() <= out.count()


def test_dense_index_has_no_gaps(spark):
    ids = spark.range(0, 200_000).select((F.col("id") * 7 + 3).alias("x"))
    idx = FT.dense_index(ids, "x", "i").where(F.col("i") != (F.col("x") - 3) / 7)
    assert idx.count() == 0


@pytest.mark.parametrize("partitions", [8, 16, 200])
def test_popularity_ranks_are_exact_for_many_products(spark, partitions):
    from cartlens.operators.profiling import ranked_counts
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        # The 300,000 products sell 100,000 down to 1 times, three of each.
        counts = spark.range(300_000).select(F.col("id").alias("product_id"), (100_000 - F.floor(F.col("id") / 3)).alias("n_lines"))
        wrong = ranked_counts(counts.repartition(7)).where(F.col("rank") != F.col("product_id") + 1)
        assert wrong.count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.exchange.reuse")


def _plan_without_size_limits(spark, make):
    """The plan of a frame when Spark itself sends no table whole."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        return make()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, usual)


def test_sampling_orders_leaves_the_lines_where_they_are(spark):
    lines = spark.range(1000).selectExpr("id div 10 as order_id", "id as product_id")
    plan = _plan_without_size_limits(spark, lambda: P.sample_orders(lines, 20))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin [order_id" not in plan


def test_naming_products_leaves_the_lines_where_they_are(spark):
    lines = spark.range(10).selectExpr("id as product_id")
    products = spark.range(10).selectExpr("id as product_id", "'p' as product_name", "1L as aisle_id", "1L as department_id")
    aisles, departments = spark.sql("select 1L as aisle_id, 'a' as aisle"), spark.sql("select 1L as department_id, 'd' as department")
    plan = _plan_without_size_limits(spark, lambda: P.add_catalog(lines, products, aisles, departments))
    assert "SortMergeJoin [product_id" not in plan

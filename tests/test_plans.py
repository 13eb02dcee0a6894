"""Plan-level properties: no row-at-a-time Python, and results that do not
depend on how the input is partitioned."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlens.operators import features as FT
from cartlens.operators import prepare as P
from cartlens.operators import rules as R
from cartlens.plans import features, rules, streaming


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [features.purchase_frequency, features.product_features,
                                  rules.favorite_product])
def test_no_python_row_udfs(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_clean_history_shuffles_lines_by_order_after_dedupe(spark, data_root):
    from cartlens.plans import common
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(common.clean(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 2


def test_cleaning_deals_out_the_lines_once(spark, data_root):
    from cartlens.plans import common
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(common.clean(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One shuffle of the lines at most, and one of the orders.
    assert plan.count("Exchange hashpartitioning") <= 2


@pytest.mark.parametrize("job", [features.basket_size_stats,
                                 streaming.incremental_history_merge])
def test_more_lines_are_dealt_to_more_tasks(spark, data_root, monkeypatch, job):
    folder = os.path.join(data_root, "sf0.001")
    usual = job(spark, folder).collect()
    frame = type(spark.range(1))
    deals, real = [], frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, *args: deals.append(args) or real(df, *args))
    lines = spark.read.parquet(os.path.join(folder, "prior_lines.parquet")).count()
    monkeypatch.setattr(P, "LINES_PER_TASK", lines / 50)
    many = job(spark, folder).collect()
    assert (50, "order_id") in deals
    assert sorted(map(str, many)) == sorted(map(str, usual))


@pytest.mark.parametrize("job", [features.basket_matrix, features.matrix_sparsity])
def test_names_are_looked_up_only_where_they_are_read(spark, data_root, job):
    files = job(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert any("prior_lines" in f for f in files)
    assert not any("products" in f or "aisles" in f or "departments" in f for f in files)


def test_shared_history_has_names_only_if_asked(spark, data_root, monkeypatch):
    from cartlens.plans import common
    named, real = [], P.add_catalog
    monkeypatch.setattr(P, "add_catalog", lambda *args: named.append(args) or real(*args))
    plain = common.clean_shared(spark, os.path.join(data_root, "sf0.001"))
    assert not named
    with_names = common.clean_shared(spark, os.path.join(data_root, "sf0.001"), columns=("order_id", "department"))
    assert named and with_names.count() == plain.count()


def test_favourites_are_found_once(spark, data_root):
    from cartlens.plans import common
    lists = rules.user_rule_recs_of(common.clean_shared(spark, os.path.join(data_root, "sf0.001")))
    # Whoever reads the lists again does not count the purchases again.
    assert "keys=[user_id" not in _plan(lists)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "prior_lines.parquet"))
    one = Counter(map(tuple, P.dedupe_lines(lines.coalesce(1)).collect()))
    many = Counter(map(tuple, P.dedupe_lines(lines.repartition(13, "product_id")).collect()))
    assert one == many
    a = Counter(map(tuple, P.filter_small_baskets(lines.coalesce(1), 3).collect()))
    b = Counter(map(tuple, P.filter_small_baskets(lines.repartition(7), 3).collect()))
    assert a == b


def test_cooccurrence_gram_matches_pairs(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "prior_lines.parquet"))
    grid = {(r["product_a"], r["product_b"]): r["n_orders"] for r in FT.cooccurrence(lines.repartition(5), 10).collect()}
    pairs = lines.select("order_id", "product_id").distinct()
    top = {r["product_a"] for r in [{"product_a": a} for a, _ in grid]}
    sub = pairs.where(F.col("product_id").isin(list(top)))
    brute = (sub.alias("x").join(sub.alias("y"), "order_id")
             .where(F.col("x.product_id") != F.col("y.product_id"))
             .groupBy(F.col("x.product_id").alias("a"), F.col("y.product_id").alias("b")).count().collect())
    want = {(r["a"], r["b"]): r["count"] for r in brute}
    for key, n in grid.items():
        assert n == want.get(key, 0)


def test_transactions_feed_rules_consistently(spark, data_root):
    from cartlens.plans import common
    clean = common.clean(spark, os.path.join(data_root, "sf0.001"))
    t = R.transactions(clean)
    assert t.where(F.col("n_items") < 2).count() == 0
    assert t.where(F.size(F.array_distinct("items")) != F.col("n_items")).count() == 0

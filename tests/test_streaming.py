import os

from pyspark.sql import functions as F

from cartlens.operators import incremental as INC


def _split_lines(spark, data_root, folder, parts=4):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "prior_lines.parquet"))
    chunks = lines.withColumn("_p", F.pmod(F.xxhash64("order_id", "add_to_cart_order"), F.lit(parts)))
    for i in range(parts):
        chunks.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/part{i}")
    return lines


def _expected_dedup(lines):
    return sorted(tuple(r) for r in lines.groupBy("order_id", "product_id").agg(
        F.min("add_to_cart_order"), F.count(F.lit(1))).collect())


def test_incremental_merge_equals_recount_and_is_idempotent(spark, tmp_dir):
    rows = [(u, p) for u in range(20) for p in range(u % 5 + 1)] * 2 + [(3, 99)]
    lines = spark.createDataFrame([(i, u, p) for i, (u, p) in enumerate(rows)],
                                  "order_id bigint, user_id bigint, product_id bigint")
    store = INC.CountStore(spark, f"{tmp_dir}/counts")
    even = F.col("order_id") % 2 == 0
    assert store.apply("first", lines.where(even))
    assert store.apply("second", lines.where(~even))
    assert not store.apply("second", lines.where(~even))
    got = sorted(tuple(r) for r in store.read().collect())
    want = sorted(tuple(r) for r in INC.merge_counts(None, INC.batch_counts(lines)).collect())
    assert got == want
    assert all(r[3] == 1 + 40.0 * r[2] for r in got)


def test_batch_rewrites_only_the_buckets_of_its_users(spark, tmp_dir):
    lines = spark.range(40).select(F.col("id").alias("user_id"), F.lit(1).cast("bigint").alias("product_id"))
    store = INC.CountStore(spark, f"{tmp_dir}/counts", buckets=8)
    store.apply("all", lines)
    before = store.folders()
    store.apply("one user", lines.where("user_id = 7"))
    assert sum(old != new for old, new in zip(before, store.folders(), strict=True)) == 1
    assert {(r["user_id"], r["frequency"]) for r in store.read().collect()} == {(u, 1 + (u == 7)) for u in range(40)}

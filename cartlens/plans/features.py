"""Feature jobs over the clean history: purchase counts, basket statistics,
sparse matrices, co-occurrence, product features and mining inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.stats import percentiles
from cartlens.operators import features as FT
from cartlens.operators import rules as R
from cartlens.plans import common
from cartlens.plans.common import CLEAN_CTE


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.purchase_frequency(common.clean(spark, data_dir))


def basket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.basket_size_stats(common.clean(spark, data_dir))


def basket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.basket_matrix(common.clean(spark, data_dir, names=False))


def user_item_matrix(spark: SparkSession, data_dir: str, value_col: str = "purchase_count") -> DataFrame:
    return FT.user_item_matrix(FT.purchase_frequency(common.clean(spark, data_dir)), value_col)


def indexed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.indexed_interactions(FT.purchase_frequency(common.clean(spark, data_dir)))


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = common.clean(spark, data_dir, names=False)
    basket = FT.matrix_sparsity(FT.basket_matrix(clean), "basket", "order_id", "product_id")
    ui = FT.matrix_sparsity(FT.user_item_matrix(FT.purchase_frequency(clean)), "user_item",
                            "user_id", "product_id", value_col="value")
    return basket.unionByName(ui)


def cooccurrence(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    return FT.cooccurrence(common.clean_shared(spark, data_dir), top_n)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.product_features(common.clean(spark, data_dir), common.catalog(spark, data_dir))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transactions(common.clean(spark, data_dir))


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.encode_transactions(R.transactions(common.clean(spark, data_dir)))


def implicit_confidence(spark: SparkSession, data_dir: str, alpha: float = 40.0) -> DataFrame:
    return FT.implicit_confidence(common.clean(spark, data_dir), alpha)


def interactions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per user, with the median over all users on every row."""
    per_user = (FT.implicit_confidence(common.clean(spark, data_dir))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_products")))
    median = per_user.agg(percentiles(F.col("n_products"), [0.5])[0].alias("median_all")).first()[0]
    return per_user.withColumn("median_all", F.lit(median).cast("double"))


# DuckDB statements of the same results, over views named after the tables.
PURCHASE_FREQUENCY_SQL = "WITH " + CLEAN_CTE + """
SELECT user_id, product_id, count(reordered) AS purchase_count,
       CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorder_count,
       CASE WHEN count(reordered) > 0 THEN coalesce(sum(reordered), 0) / count(reordered) END AS reorder_rate
FROM clean GROUP BY user_id, product_id"""

BASKET_SIZE_STATS_SQL = "WITH " + CLEAN_CTE + """,
sizes AS (SELECT order_id, count(DISTINCT product_id) AS size FROM clean GROUP BY order_id)
SELECT count(*) AS n_orders, avg(size) AS mean, stddev_samp(size) AS std, min(size) AS min,
       quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50, quantile_cont(size, 0.75) AS p75,
       quantile_cont(size, 0.9) AS p90, quantile_cont(size, 0.95) AS p95, quantile_cont(size, 0.99) AS p99,
       max(size) AS max, avg(CASE WHEN size >= 2 THEN 1.0 ELSE 0.0 END) AS share_2plus
FROM sizes"""

BASKET_MATRIX_SQL = "WITH " + CLEAN_CTE + """
SELECT DISTINCT order_id, product_id, true AS present FROM clean"""

USER_ITEM_MATRIX_SQL = "WITH " + CLEAN_CTE + """
SELECT user_id, product_id, count(reordered) AS value FROM clean GROUP BY user_id, product_id"""

INDEXED_INTERACTIONS_SQL = "WITH " + CLEAN_CTE + """,
cells AS (SELECT user_id, product_id, count(reordered) AS value FROM clean GROUP BY user_id, product_id)
SELECT user_id, product_id,
       CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx,
       CAST(dense_rank() OVER (ORDER BY product_id) - 1 AS INTEGER) AS product_idx, value
FROM cells"""

MATRIX_SPARSITY_SQL = "WITH " + CLEAN_CTE + """,
cells AS (SELECT user_id, product_id, count(reordered) AS value FROM clean GROUP BY user_id, product_id),
m AS (
  SELECT 'basket' AS matrix, count(DISTINCT order_id) AS n_rows, count(DISTINCT product_id) AS n_cols,
         count(*) AS nnz FROM (SELECT DISTINCT order_id, product_id FROM clean)
  UNION ALL
  SELECT 'user_item', count(DISTINCT user_id), count(DISTINCT product_id), count(*) FILTER (WHERE value > 0)
  FROM cells)
SELECT matrix, n_rows, n_cols, nnz, 1 - nnz / (n_rows * n_cols) AS sparsity, nnz / n_rows AS mean_per_row,
       (1 - nnz / (n_rows * n_cols)) > 0.995 AS very_sparse
FROM m"""

COOCCURRENCE_SQL = "WITH " + CLEAN_CTE + """,
top AS (SELECT product_id FROM clean GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 50),
cells AS (SELECT DISTINCT c.order_id, c.product_id FROM clean c JOIN top USING (product_id)),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
          FROM cells a JOIN cells b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          GROUP BY 1, 2),
grid AS (SELECT a.product_id AS product_a, b.product_id AS product_b,
                CAST(CASE WHEN a.product_id = b.product_id THEN 0 ELSE coalesce(p.n, 0) END AS BIGINT) AS n_orders
         FROM top a CROSS JOIN top b
         LEFT JOIN pairs p ON p.product_a = a.product_id AND p.product_b = b.product_id)
SELECT product_a, product_b, n_orders,
       product_a <> product_b AND n_orders = (SELECT max(n_orders) FROM grid WHERE product_a <> product_b)
         AS is_top_pair
FROM grid"""

PRODUCT_FEATURES_SQL = "WITH " + CLEAN_CTE + """
SELECT f.product_id, f.n_orders, f.n_users, f.reorder_rate, f.avg_cart_position,
       c.product_name, c.aisle, c.department
FROM (SELECT product_id, count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_users,
             avg(reordered) AS reorder_rate, avg(add_to_cart_order) AS avg_cart_position
      FROM clean GROUP BY product_id) f
LEFT JOIN catalog c ON f.product_id = c.product_id"""

TRANSACTIONS_SQL = "WITH " + CLEAN_CTE + """
SELECT order_id, list_sort(list(DISTINCT product_id)) AS items,
       CAST(count(DISTINCT product_id) AS INTEGER) AS n_items
FROM clean GROUP BY order_id"""

ENCODE_TRANSACTIONS_SQL = "WITH " + CLEAN_CTE + """,
vocab AS (SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER) AS idx
          FROM (SELECT DISTINCT product_id FROM clean))
SELECT c.order_id, list_sort(list(DISTINCT v.idx)) AS indices,
       CAST((SELECT count(*) FROM vocab) AS INTEGER) AS vocab_size
FROM clean c JOIN vocab v USING (product_id) GROUP BY c.order_id"""

IMPLICIT_CONFIDENCE_SQL = "WITH " + CLEAN_CTE + """
SELECT user_id, product_id, count(*) AS frequency, 1 + 40.0 * count(*) AS confidence
FROM clean GROUP BY user_id, product_id"""

INTERACTIONS_PER_USER_SQL = "WITH " + CLEAN_CTE + """,
per_user AS (SELECT user_id, count(DISTINCT product_id) AS n_products FROM clean GROUP BY user_id)
SELECT user_id, n_products, (SELECT quantile_cont(n_products, 0.5) FROM per_user) AS median_all
FROM per_user"""

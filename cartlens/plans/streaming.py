"""Streaming and incremental jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import incremental as INC
from cartlens.operators import prepare as P
from cartlens.plans import common
from cartlens.session import run_folder
from cartlens.sources.tables import DELIVERIES, PRIOR_LINES
from cartlens.streaming import deliveries as D
from cartlens.streaming import lines as S


def _files(data_dir: str, name: str = PRIOR_LINES) -> str:
    """A glob naming the files of a table (a file source needs a folder or a
    pattern, not a single file path)."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def streaming_line_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the history lines into a deduplicated line table."""
    out_dir = out_dir or run_folder(spark, "line_ingest")
    return S.ingest_lines(spark, _files(data_dir), f"{out_dir}/table", f"{out_dir}/checkpoint")


def streaming_product_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the history lines into running per-product counts, named from the catalog."""
    out_dir = out_dir or run_folder(spark, "product_counts")
    counts = S.count_products(spark, _files(data_dir), f"{out_dir}/table",
                              f"{out_dir}/checkpoint")
    return S.name_products(counts, common.tables(spark, data_dir).products)


def weekly_basket_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None, alpha: float = 0.05) -> DataFrame:
    """Stream the delivery log and test each week's basket sizes against the clean history."""
    out_dir = out_dir or run_folder(spark, "deliveries")
    D.follow_deliveries(spark, _files(data_dir, DELIVERIES), f"{out_dir}/log", f"{out_dir}/checkpoint")
    history = common.clean(spark, data_dir).groupBy("order_id").agg(F.count("*").alias("n_items"))
    return D.weekly_drift(D.counted_orders(spark, f"{out_dir}/log"), history, alpha)


def incremental_history_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build a purchase-count table from even history orders, then upsert the
    odd orders as a batch (twice, to show a replay changes nothing)."""
    out_dir = out_dir or run_folder(spark, "history_counts")
    t = common.tables(spark, data_dir)
    lines, orders = P.dealt_by_order(t.prior_lines.select("order_id", "product_id"), t.orders, t.buckets is not None)
    lines = lines.join(P.select_split(orders, "prior").select("order_id", "user_id"), on="order_id", how="inner")
    even = F.pmod(F.col("order_id"), F.lit(2)) == 0
    store = INC.CountStore(spark, out_dir)
    store.apply("initial", lines.where(even))
    store.apply("batch-odd", lines.where(~even))
    store.apply("batch-odd", lines.where(~even))
    return store.read()


# DuckDB statements of the same results, over views named after the tables.
STREAMING_LINE_INGEST_SQL = """
SELECT order_id, product_id, min(add_to_cart_order) AS add_to_cart_order, count(*) AS n_copies
FROM prior_lines GROUP BY order_id, product_id"""

STREAMING_PRODUCT_COUNTS_SQL = """
SELECT l.product_id, any_value(p.product_name) AS product_name, count(*) AS n_lines,
       count(*) FILTER (WHERE l.reordered = 1) AS n_reordered, count(*) FILTER (WHERE l.reordered IS NULL) AS n_null_flag
FROM prior_lines l LEFT JOIN products p USING (product_id) GROUP BY l.product_id"""

INCREMENTAL_HISTORY_MERGE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id FROM basket_orders WHERE eval_set = 'prior')
SELECT o.user_id, l.product_id, count(*) AS frequency, 1 + 40.0 * count(*) AS confidence
FROM prior_lines l JOIN o USING (order_id) GROUP BY o.user_id, l.product_id"""

"""User-item and basket features in long (sparse) form.

Matrices are never materialised densely: a matrix is a table of its filled
cells, which is already the sparse representation that MLlib's ALS and the
rule miner consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartlens.functions.ordering import running_totals
from cartlens.functions.stats import percentiles
from cartlens.session import materialize


def purchase_frequency(clean: DataFrame) -> DataFrame:
    """Per user and product: purchases with a known flag, reorders and their ratio."""
    return (clean.groupBy("user_id", "product_id")
            .agg(F.count("reordered").alias("purchase_count"),
                 F.coalesce(F.sum("reordered"), F.lit(0)).cast("bigint").alias("reorder_count"))
            .withColumn("reorder_rate", F.try_divide(F.col("reorder_count").cast("double"),
                                                     F.col("purchase_count").cast("double"))))


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Distinct products per order."""
    return lines.groupBy("order_id").agg(F.count_distinct("product_id").alias("size"))


def basket_size_stats(clean: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, percentiles, max and share of 2+ baskets."""
    sizes = basket_sizes(clean)
    qs = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    pct = percentiles(F.col("size"), qs)
    return sizes.agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("size").alias("mean"),
        F.stddev_samp("size").alias("std"), F.min("size").alias("min"),
        *[p.alias(f"p{int(round(q * 100))}") for p, q in zip(pct, qs)],
        F.max("size").alias("max"),
        F.avg((F.col("size") >= 2).cast("double")).alias("share_2plus"))


def basket_matrix(clean: DataFrame) -> DataFrame:
    """Filled cells of the order-by-product presence matrix."""
    return clean.select("order_id", "product_id").distinct().withColumn("present", F.lit(True))


def user_item_matrix(df: DataFrame, value_col: str = "purchase_count") -> DataFrame:
    """Sum of ``value_col`` per (user, product); row count if the column is absent."""
    value = (F.sum(value_col) if value_col in df.columns else F.count(F.lit(1)))
    return (df.groupBy("user_id", "product_id").agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("value")))


def dense_index(ids: DataFrame, id_col: str, idx_col: str) -> DataFrame:
    """Zero-based rank of each distinct id in ascending order."""
    ranked = running_totals(ids.select(id_col).distinct(), [id_col], {"_rank": F.lit(1)})
    return ranked.select(id_col, (F.col("_rank") - 1).cast("int").alias(idx_col))


def indexed_interactions(freq: DataFrame, value_col: str = "purchase_count") -> DataFrame:
    """(user_id, product_id, user_idx, product_idx, value) for matrix factorisation."""
    cells = materialize(user_item_matrix(freq, value_col))
    users = dense_index(cells, "user_id", "user_idx")
    items = dense_index(cells, "product_id", "product_idx")
    with_users = cells.join(users, on="user_id", how="inner")
    return (with_users.join(items, "product_id", "inner")
            .select("user_id", "product_id", "user_idx", "product_idx", "value"))


def implicit_confidence(clean: DataFrame, alpha: float = 40.0) -> DataFrame:
    """Purchase frequency per (user, product) and confidence 1 + alpha * frequency."""
    return (clean.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("frequency"))
            .withColumn("confidence", F.lit(1.0) + F.lit(float(alpha)) * F.col("frequency")))


def matrix_sparsity(cells: DataFrame, name: str, row_col: str, col_col: str,
                    value_col: str | None = None, very_sparse: float = 0.995) -> DataFrame:
    """Shape, filled cells, sparsity and mean cells per row of a long matrix."""
    filled = F.count(F.lit(1)) if value_col is None else F.count_if(F.col(value_col) > 0)
    agg = cells.agg(F.count_distinct(row_col).alias("n_rows"), F.count_distinct(col_col).alias("n_cols"),
                    filled.alias("nnz"))
    return agg.select(
        F.lit(name).alias("matrix"), "n_rows", "n_cols", "nnz",
        (F.lit(1.0) - F.try_divide(F.col("nnz").cast("double"),
                                   F.col("n_rows").cast("double") * F.col("n_cols"))).alias("sparsity"),
        F.try_divide(F.col("nnz").cast("double"), F.col("n_rows").cast("double")).alias("mean_per_row")
    ).withColumn("very_sparse", F.coalesce(F.col("sparsity") > very_sparse, F.lit(False)))


def top_products(lines: DataFrame, n: int) -> DataFrame:
    """The n products with most lines, ties to the smaller id, with their 0-based slot."""
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))
    top = counts.orderBy(F.col("n_lines").desc(), F.col("product_id").asc()).limit(n)
    return top.withColumn("slot", (F.row_number().over(
        Window.orderBy(F.col("n_lines").desc(), F.col("product_id").asc())) - 1).cast("int"))


def cooccurrence(clean: DataFrame, top_n: int = 50) -> DataFrame:
    """Orders holding each pair of the ``top_n`` most purchased products.

    Each order becomes a short list of top-product slots, whose pairs are
    counted in each task before the shuffle: at most top_n x top_n groups.  The
    full grid (diagonal 0, absent pairs 0) is then assembled from the counts.
    """
    top = top_products(clean, top_n)
    slots = (clean.select("order_id", "product_id").distinct().join(top.select("product_id", "slot"), "product_id", "inner")
             .groupBy("order_id").agg(F.collect_list("slot").alias("slots")))
    n_slots = top_n
    counts = (slots.select("slots", F.explode("slots").alias("a")).select("a", F.explode("slots").alias("b"))
              .groupBy("a", "b").agg(F.count("*").alias("n")))
    # The grid holds top_n x top_n cells: every top product against every slot.
    grid = (top.select(F.col("slot").alias("a"), F.col("product_id").alias("product_a"),
                       F.explode(F.sequence(F.lit(0), F.lit(n_slots - 1))).alias("b"))
            .join(top.select(F.col("slot").alias("b"), F.col("product_id").alias("product_b")), on="b", how="inner")
            .join(counts, on=["a", "b"], how="left")
            .select("product_a", "product_b",
                    F.when(F.col("a") == F.col("b"), F.lit(0))
                    .otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("n_orders")))
    off_diag = F.when(F.col("product_a") != F.col("product_b"), F.col("n_orders"))
    best = F.max(off_diag).over(Window.partitionBy())
    return grid.select("product_a", "product_b", "n_orders",
                       ((F.col("product_a") != F.col("product_b")) & (F.col("n_orders") == best))
                       .alias("is_top_pair"))


def product_features(clean: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Per product reach, loyalty and cart position, with catalog names.

    Clean lines hold a product once per order, so lines count orders.
    """
    feats = clean.groupBy("product_id").agg(
        F.count("order_id").alias("n_orders"), F.count_distinct("user_id").alias("n_users"),
        F.avg("reordered").alias("reorder_rate"), F.avg("add_to_cart_order").alias("avg_cart_position"))
    if catalog is None:
        return feats
    return (feats.join(catalog.select("product_id", "product_name", "aisle", "department"),
                       on="product_id", how="left")
            .select("product_id", "n_orders", "n_users", "reorder_rate", "avg_cart_position",
                    "product_name", "aisle", "department"))


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Multi-hot encoding: each order's vocabulary indices and the vocabulary size."""
    items = materialize(transactions.select("order_id", F.explode("items").alias("product_id")))
    vocab = dense_index(items, "product_id", "idx")
    size = vocab.count()
    enc = (items.join(vocab, "product_id", "inner")
           .groupBy("order_id").agg(F.sort_array(F.collect_list("idx")).alias("indices")))
    return enc.select("order_id", "indices", F.lit(size).cast("int").alias("vocab_size"))

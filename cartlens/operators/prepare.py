"""Selecting, joining and cleaning basket data.

The clean history is the base of most downstream work: history lines joined
to their orders and the catalog, one line per order and product, orders of
at least two distinct products, and temporal features.  All steps are lazy.  Lines are
shuffled once, by order; tables stored in buckets by order need no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartlens.functions import temporal
from cartlens.functions.sampling import exact_sample

MASTER_COLUMNS = [
    "order_id", "product_id", "add_to_cart_order", "reordered",
    "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
    "days_since_prior_order", "product_name", "aisle_id", "department_id",
    "aisle", "department",
]
CATALOG_COLUMNS = ["product_name", "aisle_id", "department_id", "aisle", "department"]
REQUIRED_FOR_CLEANING = ["order_id", "user_id", "product_id", "reordered",
                         "order_dow", "order_hour_of_day"]
TEMPORAL_COLUMNS = ["is_weekend", "time_of_day", "days_bucket"]
# Lines that a task gets, on average, where they are dealt out by order.
LINES_PER_TASK = 2_000_000
# Order ids and products that are sent to every task whole, so that lines need not be shuffled to meet them.
ORDERS_SENT = 2_000_000
PRODUCTS_SENT = 1_000_000


def select_split(orders: DataFrame, split: str = "prior") -> DataFrame:
    """Orders whose ``eval_set`` equals ``split`` exactly, one row per order_id.

    Rows that share an order_id are exact copies, so keeping any one is exact.
    """
    return orders.where(F.col("eval_set") == F.lit(split)).dropDuplicates(["order_id"])


def dealt_by_order(lines: DataFrame, orders: DataFrame, by_order: bool = False) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt out by order to as many tasks as keeps a task's memory the same however many lines there are.

    Spark itself sizes partitions by their compressed bytes, and lines compress
    to very few.  Lines that the cores can hold at once are left to it, and so
    are tables that are stored in buckets by order (``by_order``).  Counting the
    rows of Parquet files does not read them.
    """
    if by_order:
        return lines, orders
    tasks = math.ceil(lines.count() / LINES_PER_TASK)
    if tasks <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines, orders
    return lines.repartition(tasks, "order_id"), orders.repartition(tasks, "order_id")


def lines_for_split(split: str, prior_lines: DataFrame, holdout_lines: DataFrame) -> DataFrame:
    """History lines belong to 'prior' orders and held-out lines to 'train' orders."""
    if split == "prior":
        return prior_lines
    if split == "train":
        return holdout_lines
    raise ValueError(f"no order lines exist for split {split!r}; use 'prior' or 'train'")


def product_catalog(products: DataFrame, aisles: DataFrame, departments: DataFrame,
                    how: str = "left") -> DataFrame:
    """Products with aisle and department names; names are never used as keys."""
    return (products.join(aisles.select("aisle_id", "aisle"), on="aisle_id", how=how)
            .join(departments.select("department_id", "department"), on="department_id", how=how)
            .select("product_id", "product_name", "aisle_id", "aisle", "department_id", "department"))


def add_catalog(lines: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Lines with their product's catalog columns.

    The tables are joined one by one, so that the planner knows the size of
    each and ships it to the lines while it is under the broadcast threshold.
    Up to ``PRODUCTS_SENT`` products are always shipped: shuffling the lines by
    product would move far more.
    """
    named = products.select("product_id", "product_name", "aisle_id", "department_id")
    if products.count() <= PRODUCTS_SENT:
        named = F.broadcast(named)
    return (lines.join(named, "product_id", "left")
            .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
            .join(departments.select("department_id", "department"), "department_id", "left"))


def master_table(orders: DataFrame, prior_lines: DataFrame, holdout_lines: DataFrame,
                 products: DataFrame, aisles: DataFrame, departments: DataFrame,
                 split: str = "prior", by_order: bool = False, names: bool = True) -> DataFrame:
    """The 15-column fact table: lines of one split, their order and names.

    Lines are inner-joined to the split's orders (lines of unknown orders or
    another split drop out) and left-joined to the catalog dimensions.
    ``by_order``: lines and orders are stored in buckets by order.  Without
    ``names``, the catalog columns are left out.
    """
    lines = lines_for_split(split, prior_lines, holdout_lines).select(
        "order_id", "product_id", "add_to_cart_order", "reordered")
    lines, orders = dealt_by_order(lines, orders, by_order)
    split_orders = select_split(orders, split).select(
        "order_id", "user_id", "eval_set", "order_number", "order_dow",
        "order_hour_of_day", "days_since_prior_order")
    joined = lines.join(split_orders, on="order_id", how="inner")
    return (add_catalog(joined, products, aisles, departments).select(*MASTER_COLUMNS) if names
            else joined.select(*[c for c in MASTER_COLUMNS if c not in CATALOG_COLUMNS]))


def clean_history(orders: DataFrame, prior_lines: DataFrame, products: DataFrame, aisles: DataFrame,
                  departments: DataFrame, min_basket_items: int = 2, split: str = "prior", by_order: bool = False,
                  names: bool = True) -> DataFrame:
    """The clean history straight from the raw tables.

    Equal to ``clean_baskets(master_table(...))``: order and catalog columns
    depend only on the order and the product, so repeated lines can be
    collapsed and small baskets dropped before the catalog is joined.  Lines
    are dealt out by order once; deduplication, the order join and the
    basket-size window reuse that partitioning.  Tables that are stored in
    buckets by order (``by_order``) are already partitioned so, and no line is
    shuffled.  Without ``names``, the catalog columns are left out: Spark would
    look up every line's product even where nothing reads its name.
    """
    lines = prior_lines.select("order_id", "product_id", "add_to_cart_order", "reordered")
    if not by_order:
        dealt, orders = dealt_by_order(lines, orders)
        lines = lines.repartition("order_id") if dealt is lines else dealt
    # One sort of each partition serves the repeats, the join and the basket
    # sizes, in less memory than a hash table of all lines.
    copies = Window.partitionBy("order_id", "product_id").orderBy("add_to_cart_order", F.col("reordered").asc_nulls_last())
    deduped = lines.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")
    split_orders = select_split(orders, split).select(
        "order_id", "user_id", "eval_set", "order_number", "order_dow",
        "order_hour_of_day", "days_since_prior_order")
    kept = filter_small_baskets(deduped.join(split_orders, on="order_id", how="inner"), min_basket_items, distinct_lines=True)
    if names:
        return temporal_features(add_catalog(kept, products, aisles, departments).select(*MASTER_COLUMNS))
    return temporal_features(kept.select(*[c for c in MASTER_COLUMNS if c not in CATALOG_COLUMNS]))


def validate_columns(df: DataFrame, required=REQUIRED_FOR_CLEANING) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def dedupe_lines(df: DataFrame, keys=("order_id", "product_id")) -> DataFrame:
    """One row per (order, product): smallest cart position, then smallest
    ``reordered`` with nulls last, then the remaining columns.

    For a plain line table the ordering is packed into one long (cart
    position, null flag, flag) so that Spark runs a code-generated hash
    aggregate with map-side combining; wider tables use a min over a struct.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in ("add_to_cart_order", "reordered")]
    if not rest and "reordered" in df.columns:
        packed = (F.col("add_to_cart_order").cast("long") * F.lit(1 << 33)
                  + F.when(F.col("reordered").isNull(), F.lit(1 << 32)).otherwise(F.lit(0))
                  + (F.coalesce(F.col("reordered"), F.lit(0)).cast("long") + F.lit(1 << 31)))
        best = df.groupBy(*keys).agg(F.min(packed).alias("_p"))
        low = F.col("_p") - F.floor(F.col("_p") / F.lit(1 << 33)) * F.lit(1 << 33)
        out = {k: F.col(k) for k in keys}
        out["add_to_cart_order"] = F.floor(F.col("_p") / F.lit(1 << 33)).cast("int")
        out["reordered"] = F.when(low >= F.lit(1 << 32), F.lit(None).cast("int")).otherwise(
            (low - F.lit(1 << 31)).cast("int"))
        return best.select(*[out[c].alias(c) for c in df.columns])
    fields = [F.col("add_to_cart_order").alias("_k0")]
    if "reordered" in df.columns:
        fields += [F.col("reordered").isNull().alias("_k1"), F.col("reordered").alias("_k2")]
    fields += [F.col(c).alias(f"_r_{c}") for c in rest]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    out = {k: F.col(k) for k in keys}
    out["add_to_cart_order"] = F.col("_best._k0")
    if "reordered" in df.columns:
        out["reordered"] = F.col("_best._k2")
    for c in rest:
        out[c] = F.col(f"_best._r_{c}")
    return best.select(*[out[c].alias(c) for c in df.columns])


def filter_small_baskets(df: DataFrame, min_items: int = 2, distinct_lines: bool = False) -> DataFrame:
    """Keep every row of orders with at least ``min_items`` distinct products.

    With ``distinct_lines`` the input already has one row per (order, product)
    and a window count per order is enough (an order then holds at most one
    row per catalog product).  Otherwise distinct products per order are
    counted by aggregation (repeated lines collapse map-side) and the rows of
    qualifying orders are kept with a semi-join.
    """
    if distinct_lines:
        n_items = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
        return df.withColumn("_n_items", n_items).where(F.col("_n_items") >= min_items).drop("_n_items")
    sizes = (df.select("order_id", "product_id").distinct()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("_n_items"))
             .where(F.col("_n_items") >= min_items).select("order_id"))
    return df.join(sizes, on="order_id", how="left_semi")


def temporal_features(df: DataFrame) -> DataFrame:
    """Add is_weekend, time_of_day and, when the gap column exists, days_bucket."""
    out = (df.withColumn("is_weekend", temporal.is_weekend(F.col("order_dow")))
           .withColumn("time_of_day", temporal.time_of_day(F.col("order_hour_of_day"))))
    if "days_since_prior_order" in df.columns:
        out = out.withColumn("days_bucket", temporal.days_bucket(F.col("days_since_prior_order")))
    return out


def sample_orders(df: DataFrame, n: int | None = 200_000, seed: int = 42) -> DataFrame:
    """Every row of exactly min(n, orders) orders chosen by a seeded hash.

    The choice depends only on the seed and the order ids, never on how the
    data is partitioned.  ``None`` or a size covering all orders returns the
    input unchanged.  The chosen ids go to the rows, which stay where they are
    unless the sample has more than ``ORDERS_SENT`` orders.
    """
    if n is None:
        return df
    ids = df.select("order_id").distinct()
    chosen = exact_sample(ids, n, seed).select("order_id")
    return df.join(F.broadcast(chosen) if n <= ORDERS_SENT else chosen, on="order_id", how="left_semi")


def sample_rows(df: DataFrame, n: int = 100_000, seed: int = 42, halves: bool = False,
                row_id: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash.  With ``halves`` the
    sample is cut into two halves (``half`` 1 or 2) whose sizes differ by at
    most one.

    ``row_id`` names columns that identify a row whatever the partitioning
    (for a Parquet scan, its file path and row index); each row is then
    hashed on its own.  Without them, repeated rows are told apart by their
    occurrence number, which needs the copies of a row together in one task.
    """
    cols = [c for c in df.columns if c not in (row_id or [])]
    if row_id:
        keyed = df
    else:
        keyed = df.withColumn("_occ", F.row_number().over(
            Window.partitionBy(*cols).orderBy(*[F.col(c) for c in cols])))
    picked = exact_sample(keyed, n, seed, hash_col="_h")
    if halves:
        # The sample is bounded by n, so one ordered pass over it is cheap.
        ident = row_id or ["_occ"]
        half = F.ntile(2).over(Window.orderBy("_h", *cols, *ident))
        return picked.withColumn("half", half.cast("int")).select(*cols, "half")
    return picked.withColumn("half", F.lit(None).cast("int")).select(*cols, "half")


def clean_baskets(master: DataFrame, min_basket_items: int = 2, add_temporal: bool = True) -> DataFrame:
    """Validate, deduplicate, drop small baskets and add temporal features."""
    validate_columns(master)
    deduped = dedupe_lines(master)
    kept = filter_small_baskets(deduped, min_basket_items, distinct_lines=True)
    return temporal_features(kept) if add_temporal else kept


def ground_truth(orders: DataFrame, holdout_lines: DataFrame, split: str = "train") -> DataFrame:
    """Each user's held-out products: sorted distinct ids, their count and the line count."""
    held = select_split(orders, split).select("order_id", "user_id")
    return (holdout_lines.select("order_id", "product_id").join(held, on="order_id", how="inner")
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_set("product_id")).alias("relevant"),
                 F.count(F.lit(1)).alias("n_lines"))
            .select("user_id", "relevant", F.size("relevant").cast("int").alias("n_relevant"), "n_lines"))


def evaluation_cohort(history_users: DataFrame, truth: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """Users with both history and truth, sampled down to at most ``n``."""
    eligible = (history_users.select("user_id").distinct()
                .join(truth.select("user_id").distinct(), on="user_id", how="inner"))
    return exact_sample(eligible, n, seed).select("user_id")

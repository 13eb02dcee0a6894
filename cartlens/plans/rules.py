"""Rule mining jobs: itemsets and rules over the clean history, rule reports,
and rule-based cross-sell lists for products and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.stats import equal_width_histogram, percentiles
from cartlens.operators import rules as R
from cartlens.operators.prepare import select_split
from cartlens.plans import common
from cartlens.plans.common import ITEMSETS_CTE
from cartlens.session import materialize, run_folder
from cartlens.sources import stores

# Rule thresholds used throughout the jobs.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.30
MIN_LIFT = 1.2
MAX_LEN = 3
TOP_K = 10


def mine(clean: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
         min_lift: float = MIN_LIFT, max_len: int | None = MAX_LEN) -> tuple[DataFrame, DataFrame]:
    """(itemsets, rules) of a clean history.  The baskets are computed once,
    since FP-Growth reads them several times."""
    baskets = materialize(R.transactions(clean).select("items"))
    n = baskets.count()
    sets = R.frequent_itemsets(baskets, min_support, max_len, n_baskets=n)
    return sets, R.association_rules(sets, n, min_confidence, min_lift)


def mine_rules(spark: SparkSession, data_dir: str, **kw) -> tuple[DataFrame, DataFrame]:
    return mine(common.clean(spark, data_dir), **kw)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                      max_len: int | None = MAX_LEN) -> DataFrame:
    """Product sets of up to ``max_len`` items in at least ``min_support`` of clean baskets."""
    baskets = materialize(R.transactions(common.clean(spark, data_dir)).select("items"))
    return R.frequent_itemsets(baskets, min_support, max_len, n_baskets=baskets.count())


def association_rules(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """All rules, multi-item consequents included, with their interest measures."""
    return mine_rules(spark, data_dir, **kw)[1]


def cross_sell_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     top_k: int = TOP_K, **kw) -> DataFrame:
    """Raw tables to cross-sell lists in one job.

    Mines itemsets and rules, writes both to the rule store, reloads the
    saved rules (which also cuts the lineage of the mining plan) and serves
    each product its ``top_k`` best companions with catalog names.
    """
    out_dir = out_dir or run_folder(spark, "cross_sell_rules")
    sets, rules = mine_rules(spark, data_dir, **kw)
    stores.write_table(sets, f"{out_dir}/frequent_itemsets")
    stores.save_rules(rules, f"{out_dir}/rules")
    saved = stores.load_rules(spark, f"{out_dir}/rules")
    recs = R.product_recommendations(saved, top_k)
    names = common.catalog(spark, data_dir).select(
        F.col("product_id").alias("recommended_product_id"), F.col("product_name").alias("recommended_name"))
    return (recs.join(names, on="recommended_product_id", how="left")
            .select("product_id", "rank", "recommended_product_id", "recommended_name",
                    "lift", "confidence", "support"))


def cart_completion(spark: SparkSession, data_dir: str, top_k: int = TOP_K) -> DataFrame:
    """Up to ``top_k`` products to add to each held-out cart, from rules whose whole antecedent is in it."""
    t = common.tables(spark, data_dir)
    orders = select_split(t.orders, "train").select("order_id").distinct()
    carts = materialize(t.holdout_lines.select("order_id", "product_id").join(orders, "order_id")
                        .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    found = R.complete_carts(carts, materialize(association_rules(spark, data_dir)), top_k)
    names = t.products.select(F.col("product_id").alias("recommended_product_id"),
                              F.col("product_name").alias("recommended_name"))
    return (found.join(names, "recommended_product_id", "left")
            .select("order_id", "rank", "recommended_product_id", "recommended_name", *R.MEASURES))


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_summary(association_rules(spark, data_dir))


def rule_metric_distribution(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """40-bin histograms and medians of support, confidence and lift."""
    rules = association_rules(spark, data_dir)
    long = rules.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
          for m in ("support", "confidence", "lift")])).alias("m")).select("m.measure", "m.v")
    hist = equal_width_histogram(long, "v", bins, group_cols=["measure"], pad_equal=0.5)
    medians = long.groupBy("measure").agg(percentiles(F.col("v"), [0.5])[0].alias("median"))
    return (hist.join(medians, on="measure", how="inner")
            .select("measure", F.col("bin").cast("int").alias("bin"), "lower", "upper", "count", "median"))


def top_rules(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return R.top_rules(association_rules(spark, data_dir), common.catalog(spark, data_dir), n)


def top_antecedents(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.top_antecedents(association_rules(spark, data_dir), common.catalog(spark, data_dir), n)


def rule_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = common.tables(spark, data_dir)
    return R.rule_catalog_coverage(association_rules(spark, data_dir), t.products)


def favorite_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.favorite_product(common.clean(spark, data_dir))


def user_rule_recs_of(clean: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Rule lists served from each user's favourite product of ``clean``.

    The favourites are found once, since scoring reads the lists several times.
    """
    _, rules = mine(clean)
    favorites = materialize(R.favorite_product(clean).select("user_id", "product_id"))
    return R.user_rule_recommendations(favorites, R.product_recommendations(rules, top_k))


def user_rule_recommendations(spark: SparkSession, data_dir: str, top_k: int = TOP_K) -> DataFrame:
    """Each user's favourite product's rule list (purchased items kept)."""
    return user_rule_recs_of(common.clean_shared(spark, data_dir), top_k)


# DuckDB statements of the same results, over views named after the tables.
FREQUENT_ITEMSETS_SQL = "WITH " + ITEMSETS_CTE + """
SELECT items, CAST(n_items AS INTEGER) AS n_items, n_orders, n_orders / (SELECT n FROM nb) AS support FROM itemsets"""

ASSOCIATION_RULES_SQL = "WITH " + ITEMSETS_CTE + " SELECT * FROM rules"

CROSS_SELL_RULES_SQL = "WITH " + ITEMSETS_CTE + """
SELECT r.product_id, r.rank, r.recommended_product_id, p.product_name AS recommended_name, r.lift, r.confidence,
       r.support
FROM product_recs r LEFT JOIN products p ON p.product_id = r.recommended_product_id"""

CART_COMPLETION_SQL = "WITH " + ITEMSETS_CTE + """,
cart_lines AS (SELECT DISTINCT order_id, product_id FROM holdout_lines
               WHERE order_id IN (SELECT order_id FROM basket_orders WHERE eval_set = 'train')),
carts AS (SELECT order_id, list(product_id) AS items FROM cart_lines GROUP BY order_id),
offers AS (
  SELECT c.order_id, c.items, unnest(r.consequents) AS candidate, round(r.lift, 4) AS lift,
         round(r.confidence, 4) AS confidence, round(r.support, 4) AS support
  FROM carts c JOIN rules r ON list_has_all(c.items, r.antecedents)),
best AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, candidate ORDER BY lift DESC, confidence DESC, support DESC) AS rb
  FROM offers WHERE NOT list_contains(items, candidate)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY lift DESC, confidence DESC, support DESC, candidate)
                 AS INTEGER) AS rank FROM best WHERE rb = 1)
SELECT r.order_id, r.rank, r.candidate AS recommended_product_id, p.product_name AS recommended_name, r.lift,
       r.confidence, r.support
FROM ranked r LEFT JOIN products p ON p.product_id = r.candidate WHERE r.rank <= 10"""

RULE_SUMMARY_SQL = "WITH " + ITEMSETS_CTE + """
SELECT count(*) AS n_rules, avg(lift) AS mean_lift, max(lift) AS max_lift, avg(confidence) AS mean_confidence,
       avg(support) AS mean_support, count(*) FILTER (WHERE lift > 2) AS n_lift_above_2,
       count(*) FILTER (WHERE lift > 5) AS n_lift_above_5 FROM rules"""

TOP_ANTECEDENTS_SQL = "WITH " + ITEMSETS_CTE + """,
c AS (SELECT product_id, count(*) AS n_rules FROM (SELECT unnest(list_distinct(antecedents)) AS product_id FROM rules)
      GROUP BY product_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_rules DESC, product_id) AS INTEGER) AS rank, * FROM c)
SELECT r.rank, r.product_id, p.product_name, r.n_rules FROM r LEFT JOIN products p USING (product_id)
WHERE r.rank <= 10"""

TOP_RULES_SQL = "WITH " + ITEMSETS_CTE + """,
top AS (SELECT * FROM (
          SELECT CAST(row_number() OVER (ORDER BY lift DESC, antecedents, consequents) AS INTEGER) AS rank, *
          FROM rules) WHERE rank <= 20),
sides AS (
  SELECT rank, 'a' AS side, unnest(antecedents) AS product_id, unnest(range(len(antecedents))) AS pos FROM top
  UNION ALL
  SELECT rank, 'c', unnest(consequents), unnest(range(len(consequents))) FROM top),
named AS (
  SELECT s.rank, s.side, string_agg(coalesce(p.product_name, CAST(s.product_id AS VARCHAR)), ' + ' ORDER BY s.pos) AS txt
  FROM sides s LEFT JOIN products p ON p.product_id = s.product_id GROUP BY s.rank, s.side)
SELECT t.rank, t.antecedents, t.consequents, t.lift, t.confidence, a.txt || '  →  ' || c.txt AS label
FROM top t JOIN named a ON a.rank = t.rank AND a.side = 'a' JOIN named c ON c.rank = t.rank AND c.side = 'c'"""

RULE_CATALOG_COVERAGE_SQL = "WITH " + ITEMSETS_CTE + """,
inr AS (SELECT DISTINCT unnest(list_concat(antecedents, consequents)) AS product_id FROM rules),
cat AS (SELECT DISTINCT product_id FROM products)
SELECT (SELECT count(*) FROM cat) AS n_catalog,
       (SELECT count(*) FROM cat WHERE product_id IN (SELECT product_id FROM inr)) AS n_in_rules,
       100.0 * (SELECT count(*) FROM cat WHERE product_id IN (SELECT product_id FROM inr)) / (SELECT count(*) FROM cat)
         AS coverage_pct"""

FAVORITE_PRODUCT_SQL = "WITH " + ITEMSETS_CTE + " SELECT * FROM favorite"

USER_RULE_RECOMMENDATIONS_SQL = "WITH " + ITEMSETS_CTE + " SELECT * FROM user_rule_recs"

RULE_METRIC_DISTRIBUTION_SQL = "WITH " + ITEMSETS_CTE + """,
long AS (SELECT 'support' AS measure, support AS v FROM rules
         UNION ALL SELECT 'confidence', confidence FROM rules UNION ALL SELECT 'lift', lift FROM rules),
b AS (SELECT measure, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, quantile_cont(v, 0.5) AS median
      FROM long GROUP BY measure),
binned AS (SELECT l.measure, least(greatest(CAST(floor((l.v - b.lo) / ((b.hi - b.lo) / 40)) AS INTEGER) + 1, 1), 40)
                  AS bin, count(*) AS c
           FROM long l JOIN b USING (measure) GROUP BY 1, 2)
SELECT b.measure, g.bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 40 AS lower, b.lo + g.bin * (b.hi - b.lo) / 40 AS upper,
       coalesce(binned.c, 0) AS count, b.median
FROM b CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41)) g
LEFT JOIN binned ON binned.measure = b.measure AND binned.bin = g.bin"""

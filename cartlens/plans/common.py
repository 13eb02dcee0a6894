"""Shared building blocks of the jobs: typed tables, the master table and the
clean history, and the DuckDB SQL that defines the same intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import prepare
from cartlens.session import materialize
from cartlens.sources.tables import Tables


FORMAT_CONF = "cartlens.tables.format"


def tables(spark: SparkSession, data_dir: str) -> Tables:
    """The tables of a data folder, as Parquet or in the format that ``cartlens.tables.format`` names (csv)."""
    return Tables(spark, data_dir, spark.conf.get(FORMAT_CONF, "parquet"))


def master(spark: SparkSession, data_dir: str, split: str = "prior", names: bool = True) -> DataFrame:
    t = tables(spark, data_dir)
    # Only the split's own line table is opened.
    lines = t.holdout_lines if split == "train" else t.prior_lines
    return prepare.master_table(t.orders, lines, lines, t.products, t.aisles, t.departments, split=split,
                                by_order=t.buckets is not None, names=names)


def clean(spark: SparkSession, data_dir: str, min_basket_items: int = 2, names: bool = True) -> DataFrame:
    """The clean history: master of split 'prior', deduplicated, baskets of 2+.

    Jobs that read no catalog column ask for it without ``names``.
    """
    t = tables(spark, data_dir)
    return prepare.clean_history(t.orders, t.prior_lines, t.products, t.aisles, t.departments, min_basket_items,
                                 by_order=t.buckets is not None, names=names)


SHARED_CLEAN_COLUMNS = ("order_id", "product_id", "user_id")


def clean_shared(spark: SparkSession, data_dir: str, min_basket_items: int = 2,
                 columns=SHARED_CLEAN_COLUMNS) -> DataFrame:
    """The clean history computed once for jobs that read it several times,
    keeping only the columns those jobs use so the stored copy stays small."""
    names = any(c in prepare.CATALOG_COLUMNS for c in columns)
    return materialize(clean(spark, data_dir, min_basket_items, names).select(*columns))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return prepare.product_catalog(t.products, t.aisles, t.departments)


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return prepare.ground_truth(t.orders, t.holdout_lines)


# DuckDB definitions of the shared intermediate tables.  Views named after the
# raw tables must exist; each query's SQL starts with ``WITH`` + these CTEs.
MASTER_PRIOR_CTE = """
prior_orders AS (
  SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         days_since_prior_order
  FROM basket_orders WHERE eval_set = 'prior'),
catalog AS (
  SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
  FROM products p LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
  LEFT JOIN departments d ON p.department_id = d.department_id),
master AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.eval_set,
         o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
         c.product_name, c.aisle_id, c.department_id, c.aisle, c.department
  FROM prior_lines l JOIN prior_orders o ON l.order_id = o.order_id
  LEFT JOIN catalog c ON l.product_id = c.product_id)"""

CLEAN_CTE = MASTER_PRIOR_CTE + """,
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                                 ORDER BY add_to_cart_order, reordered NULLS LAST) AS rn
    FROM master) WHERE rn = 1),
clean AS (
  SELECT *,
    CASE WHEN order_dow IN (0, 1) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN order_hour_of_day BETWEEN 0 AND 5 THEN 'madrugada'
         WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'mañana'
         WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'tarde'
         WHEN order_hour_of_day BETWEEN 18 AND 23 THEN 'noche' END AS time_of_day,
    CASE WHEN days_since_prior_order = 0 THEN 'mismo_día'
         WHEN days_since_prior_order > 0 AND days_since_prior_order <= 7 THEN 'semana'
         WHEN days_since_prior_order > 7 AND days_since_prior_order <= 14 THEN 'quincenal'
         WHEN days_since_prior_order > 14 AND days_since_prior_order <= 30 THEN 'mensual'
         WHEN days_since_prior_order > 30 THEN 'más_de_un_mes' END AS days_bucket
  FROM dedup
  WHERE order_id IN (SELECT order_id FROM dedup GROUP BY order_id HAVING count(*) >= 2))"""

TRUTH_CTE = """
train_orders AS (SELECT DISTINCT order_id, user_id FROM basket_orders WHERE eval_set = 'train'),
truth AS (
  SELECT o.user_id, list_sort(list(DISTINCT h.product_id)) AS relevant, count(*) AS n_lines
  FROM holdout_lines h JOIN train_orders o ON h.order_id = o.order_id GROUP BY o.user_id)"""

# Itemsets of 1 to 3 products at support 0.01 and rules at confidence 0.3 and
# lift 1.2, counted by self-joins (independent of FP-Growth).
ITEMSETS_CTE = CLEAN_CTE + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM clean),
nb AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
f1 AS (SELECT product_id, count(*) AS c FROM baskets GROUP BY product_id
       HAVING count(*) / (SELECT n FROM nb) >= 0.01),
fb AS (SELECT b.* FROM baskets b JOIN f1 USING (product_id)),
f2 AS (SELECT a.product_id AS p1, b.product_id AS p2, count(*) AS c
       FROM fb a JOIN fb b ON a.order_id = b.order_id AND a.product_id < b.product_id
       GROUP BY 1, 2 HAVING count(*) / (SELECT n FROM nb) >= 0.01),
f3 AS (SELECT a.product_id AS p1, b.product_id AS p2, c.product_id AS p3, count(*) AS c
       FROM fb a JOIN fb b ON a.order_id = b.order_id AND a.product_id < b.product_id
       JOIN fb c ON c.order_id = a.order_id AND b.product_id < c.product_id
       GROUP BY 1, 2, 3 HAVING count(*) / (SELECT n FROM nb) >= 0.01),
itemsets AS (
  SELECT [product_id] AS items, 1 AS n_items, c AS n_orders FROM f1
  UNION ALL SELECT [p1, p2], 2, c FROM f2
  UNION ALL SELECT [p1, p2, p3], 3, c FROM f3),
splits AS (
  SELECT [items[1]] AS antecedents, [items[2]] AS consequents, n_orders AS n_ac FROM itemsets WHERE n_items = 2
  UNION ALL SELECT [items[2]], [items[1]], n_orders FROM itemsets WHERE n_items = 2
  UNION ALL SELECT [items[1]], [items[2], items[3]], n_orders FROM itemsets WHERE n_items = 3
  UNION ALL SELECT [items[2]], [items[1], items[3]], n_orders FROM itemsets WHERE n_items = 3
  UNION ALL SELECT [items[3]], [items[1], items[2]], n_orders FROM itemsets WHERE n_items = 3
  UNION ALL SELECT [items[1], items[2]], [items[3]], n_orders FROM itemsets WHERE n_items = 3
  UNION ALL SELECT [items[1], items[3]], [items[2]], n_orders FROM itemsets WHERE n_items = 3
  UNION ALL SELECT [items[2], items[3]], [items[1]], n_orders FROM itemsets WHERE n_items = 3),
measured AS (
  SELECT s.antecedents, s.consequents, a.n_orders / nb.n AS sa, c.n_orders / nb.n AS sc, s.n_ac / nb.n AS sac,
         CAST(s.n_ac AS DOUBLE) / a.n_orders AS confidence,
         (CAST(s.n_ac AS DOUBLE) * nb.n) / (CAST(a.n_orders AS DOUBLE) * c.n_orders) AS lift
  FROM splits s JOIN itemsets a ON a.items = s.antecedents JOIN itemsets c ON c.items = s.consequents, nb),
rules AS (
  SELECT antecedents, consequents, sa AS antecedent_support, sc AS consequent_support, sac AS support,
         confidence, lift, sac - sa * sc AS leverage,
         CASE WHEN confidence = 1 THEN NULL ELSE (1 - sc) / (1 - confidence) END AS conviction,
         CASE WHEN greatest(sac * (1 - sa), sa * (sc - sac)) = 0 THEN 0.0
              ELSE (sac - sa * sc) / greatest(sac * (1 - sa), sa * (sc - sac)) END AS zhangs_metric,
         CAST(len(antecedents) AS INTEGER) AS n_antecedents, CAST(len(consequents) AS INTEGER) AS n_consequents
  FROM measured WHERE confidence >= 0.3 AND lift >= 1.2),
companions AS (
  SELECT seed AS product_id, cand AS recommended_product_id, round(lift, 4) AS lift,
         round(confidence, 4) AS confidence, round(support, 4) AS support
  FROM (SELECT unnest(antecedents) AS seed, consequents, lift, confidence, support FROM rules),
       LATERAL (SELECT unnest(consequents) AS cand)
  WHERE cand <> seed),
best_companions AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, recommended_product_id
                               ORDER BY lift DESC, confidence DESC, support DESC) AS rb FROM companions),
product_recs AS (
  SELECT product_id, CAST(rank AS INTEGER) AS rank, recommended_product_id, lift, confidence, support FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY lift DESC, confidence DESC, support DESC, recommended_product_id) AS rank
    FROM best_companions WHERE rb = 1) WHERE rank <= 10),
favorite AS (
  SELECT user_id, product_id, n_orders FROM (
    SELECT user_id, product_id, count(*) AS n_orders,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_id) AS r
    FROM clean GROUP BY user_id, product_id) WHERE r = 1),
user_rule_recs AS (
  SELECT f.user_id, p.rank, p.recommended_product_id AS product_id, p.lift, p.confidence, p.support
  FROM favorite f JOIN product_recs p ON p.product_id = f.product_id)"""

# Popularity baseline and rule recommender scored against held-out truth.
SCORING_CTE = ITEMSETS_CTE + ", " + TRUTH_CTE + """,
pop_top AS (SELECT product_id, count(DISTINCT order_id) AS n,
                   CAST(row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, product_id) AS INTEGER) AS rank
            FROM clean GROUP BY product_id),
popular AS (SELECT t.user_id, p.rank, p.product_id, CAST(p.n AS DOUBLE) AS score
            FROM truth t CROSS JOIN pop_top p WHERE p.rank <= 10),
ks AS (SELECT * FROM (VALUES (5), (10)) v(k)),
pop_metrics AS (
  SELECT t.user_id, CAST(ks.k AS INTEGER) AS k,
         CAST(count(*) FILTER (WHERE r.rank <= ks.k AND list_contains(t.relevant, r.product_id)) AS INTEGER) AS hits,
         sum(CASE WHEN r.rank <= ks.k AND list_contains(t.relevant, r.product_id) THEN 1 / log2(r.rank + 1) ELSE 0 END)
           AS dcg, any_value(len(t.relevant)) AS n_rel
  FROM popular r JOIN truth t USING (user_id) CROSS JOIN ks GROUP BY t.user_id, ks.k),
rule_metrics AS (
  SELECT t.user_id, CAST(ks.k AS INTEGER) AS k,
         CAST(count(*) FILTER (WHERE r.rank <= ks.k AND list_contains(t.relevant, r.product_id)) AS INTEGER) AS hits,
         sum(CASE WHEN r.rank <= ks.k AND list_contains(t.relevant, r.product_id) THEN 1 / log2(r.rank + 1) ELSE 0 END)
           AS dcg, any_value(len(t.relevant)) AS n_rel
  FROM user_rule_recs r JOIN truth t USING (user_id) CROSS JOIN ks GROUP BY t.user_id, ks.k),
ideal AS (SELECT m, sum(1 / log2(r + 1)) OVER (ORDER BY m) AS idcg
          FROM (SELECT range AS m, range AS r FROM range(1, 11))),
pop_scored AS (
  SELECT user_id, k, hits, hits / k AS precision, CASE WHEN n_rel > 0 THEN hits / n_rel ELSE 0 END AS recall,
         coalesce(dcg / (SELECT idcg FROM ideal WHERE m = least(n_rel, k)), 0.0) AS ndcg
  FROM pop_metrics),
rule_scored AS (
  SELECT user_id, k, hits, hits / k AS precision, CASE WHEN n_rel > 0 THEN hits / n_rel ELSE 0 END AS recall,
         coalesce(dcg / (SELECT idcg FROM ideal WHERE m = least(n_rel, k)), 0.0) AS ndcg
  FROM rule_metrics),
n_catalog AS (SELECT count(*) AS n FROM products),
pop_card AS (
  SELECT k, avg(precision) AS precision, avg(recall) AS recall, avg(ndcg) AS ndcg,
         avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
         (SELECT count(DISTINCT product_id) FROM popular) / (SELECT n FROM n_catalog) AS coverage,
         count(*) AS n_users
  FROM pop_scored GROUP BY k),
rule_card AS (
  SELECT k, avg(precision) AS precision, avg(recall) AS recall, avg(ndcg) AS ndcg,
         avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
         (SELECT count(DISTINCT product_id) FROM user_rule_recs) / (SELECT n FROM n_catalog) AS coverage,
         count(*) AS n_users
  FROM rule_scored GROUP BY k)"""

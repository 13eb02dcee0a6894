"""Association rules: frequent itemsets, every rule split, and rule serving.

Itemsets up to a given length are counted length by length; without a limit
they come from MLlib's parallel FP-Growth.  Rules are derived from the
itemsets with joins, so consequents may hold several items (MLlib's own
``associationRules`` keeps single-item consequents only).  Serving ranks the
candidates of every seed product at once with windows instead of looping
over products.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartlens.session import materialize

ITEMSET_COLUMNS = ["items", "n_items", "n_orders", "support"]
RULE_COLUMNS = ["antecedents", "consequents", "antecedent_support", "consequent_support",
                "support", "confidence", "lift", "leverage", "conviction", "zhangs_metric",
                "n_antecedents", "n_consequents"]

# What companions are ranked by, the first one first.
MEASURES = ["lift", "confidence", "support"]


# Itemsets that are shipped to every task; more of them are joined by a shuffle.
SHIPPED_SETS = 200_000


class NoFrequentItemsets(ValueError):
    """No itemset reaches the minimum support."""


def transactions(clean: DataFrame) -> DataFrame:
    """One ascending, distinct product list per order."""
    return (clean.groupBy("order_id")
            .agg(F.sort_array(F.collect_set("product_id")).alias("items"))
            .select("order_id", "items", F.size("items").cast("int").alias("n_items")))


def _shipped(sets: DataFrame) -> DataFrame:
    return F.broadcast(sets) if sets.count() <= SHIPPED_SETS else sets


def _candidates(sets: DataFrame, length: int) -> DataFrame:
    """Sets of ``length`` items, all of whose parts that are one item shorter are among ``sets``."""
    first = sets.select("items", F.slice("items", 1, length - 2).alias("start"))
    second = sets.select(F.slice("items", 1, length - 2).alias("start"), F.element_at("items", -1).alias("last"))
    found = (first.join(second, "start").where(F.element_at("items", -1) < F.col("last"))
             .select(F.concat("items", F.array("last")).alias("items")))
    for left_out in range(1, length - 1):
        part = F.concat(F.slice("items", 1, left_out - 1), F.slice("items", left_out + 1, length))
        found = found.withColumn("part", part).join(sets.select(F.col("items").alias("part")), "part", "left_semi").drop("part")
    return found


def count_itemsets(baskets: DataFrame, n_baskets: int, min_support: float, max_len: int) -> DataFrame:
    """Frequent itemsets (items, n_orders) of up to ``max_len`` items, counted length by length.

    A basket's sets of k items are counted only if all their parts are
    frequent, and grow from its frequent sets of k - 1 items.  Each task adds
    up its own baskets first, so the shuffles carry one row per task and set.
    However many products sell together, longer sets are never looked at.
    """
    enough = F.col("n_orders") / F.lit(float(n_baskets)) >= F.lit(min_support)

    def counted(sets: DataFrame) -> DataFrame:
        return materialize(sets.groupBy("items").agg(F.count("*").alias("n_orders")).where(enough))

    found = [counted(baskets.select(F.explode("items").alias("item")).select(F.array("item").alias("items")))]
    single = found[0].select(F.col("items")[0].alias("item"))
    if max_len > 1 and single.count() > 1:
        rows = baskets.select(F.monotonically_increasing_id().alias("basket"), "items")
        if single.count() <= SHIPPED_SETS // 10:
            frequent = [r["item"] for r in single.collect()]
            kept = rows.select(F.sort_array(F.filter("items", lambda x: x.isin(frequent))).alias("items"))
        else:
            kept = (rows.select("basket", F.explode("items").alias("item")).join(single, "item", "left_semi")
                    .groupBy("basket").agg(F.sort_array(F.collect_list("item")).alias("items")))
        # Every set of a basket comes with the later items, by which it can grow.
        grown = kept.select(F.array().cast(baskets.schema["items"].dataType).alias("items"), F.col("items").alias("later"))
        for length in range(1, max_len + 1):
            grown = grown.select(F.col("items").alias("start"), "later", F.posexplode("later").alias("at", "item")).select(
                F.concat("start", F.array("item")).alias("items"), F.slice("later", F.col("at") + 2, F.size("later")).alias("later"))
            if length == 1:
                continue
            if length > 2:
                grown = grown.join(_shipped(materialize(_candidates(found[-1], length))), "items", "left_semi")
            found.append(counted(grown))
            if length == max_len or found[-1].isEmpty():
                break
            grown = grown.join(_shipped(found[-1].select("items")), "items", "left_semi")
    return reduce(DataFrame.unionByName, found)


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01, max_len: int | None = 3,
                      num_partitions: int | None = None, n_baskets: int | None = None) -> DataFrame:
    """Itemsets of at most ``max_len`` items in at least ``min_support`` of baskets.

    ``baskets`` has an ``items`` array of distinct ids per basket.  Without
    ``max_len``, FP-Growth runs with a hair lower threshold and the exact
    ``n / N >= min_support`` test is applied afterwards, so float rounding in
    the count threshold can never drop a qualifying set.  Raises ``NoFrequentItemsets`` when none
    qualifies.
    """
    items = baskets.select("items")
    n = n_baskets if n_baskets is not None else items.count()
    if n == 0:
        raise NoFrequentItemsets("no baskets to mine")
    if max_len is not None:
        sets = count_itemsets(items, n, min_support, max_len)
    else:
        fp = FPGrowth(itemsCol="items", minSupport=max(min_support * (1 - 1e-9), 0.0), minConfidence=1.0)
        if num_partitions:
            fp = fp.setNumPartitions(num_partitions)
        sets = fp.fit(items).freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").alias("n_orders"))
    sets = (sets.withColumn("support", F.col("n_orders") / F.lit(float(n)))
            .where(F.col("support") >= F.lit(min_support))
            .select("items", F.size("items").cast("int").alias("n_items"),
                    F.col("n_orders").cast("bigint").alias("n_orders"), "support"))
    # Computed once, so that deriving the rules does not mine again for every use.
    sets = materialize(sets)
    if sets.isEmpty():
        raise NoFrequentItemsets(f"no itemset reaches support {min_support}")
    return sets


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.30,
                      min_lift: float = 1.2) -> DataFrame:
    """Every split of each itemset into non-empty antecedent and consequent.

    Splits are enumerated as bit masks 1 .. 2^n - 2 over the sorted itemset;
    both sides are joined back to the itemsets for their counts.  Thresholds
    are inclusive; lift is n_AC * N / (n_A * n_C) in doubles.
    """
    n = float(n_baskets)
    counts = itemsets.select(F.col("items").alias("side"), F.col("n_orders").alias("n_side"))
    splits = (itemsets.where(F.col("n_items") >= 2)
              .select("items", F.col("n_orders").alias("n_ac"),
                      F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, n_items) - 2"))).alias("mask"))
              .select("n_ac",
                      F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 1)").alias("antecedents"),
                      F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 0)").alias("consequents")))
    a = counts.withColumnRenamed("side", "antecedents").withColumnRenamed("n_side", "n_a")
    c = counts.withColumnRenamed("side", "consequents").withColumnRenamed("n_side", "n_c")
    r = splits.join(a, on="antecedents", how="inner").join(c, on="consequents", how="inner")
    s_a = F.col("n_a") / F.lit(n)
    s_c = F.col("n_c") / F.lit(n)
    s_ac = F.col("n_ac") / F.lit(n)
    conf = F.col("n_ac").cast("double") / F.col("n_a")
    lift = (F.col("n_ac").cast("double") * F.lit(n)) / (F.col("n_a").cast("double") * F.col("n_c"))
    r = (r.select("antecedents", "consequents",
                  s_a.alias("antecedent_support"), s_c.alias("consequent_support"),
                  s_ac.alias("support"), conf.alias("confidence"), lift.alias("lift"))
         .where((F.col("confidence") >= F.lit(min_confidence)) & (F.col("lift") >= F.lit(min_lift))))
    leverage = F.col("support") - F.col("antecedent_support") * F.col("consequent_support")
    denom = F.greatest(F.col("support") * (1 - F.col("antecedent_support")),
                       F.col("antecedent_support") * (F.col("consequent_support") - F.col("support")))
    return r.select(
        "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        "confidence", "lift", leverage.alias("leverage"),
        F.when(F.col("confidence") == 1.0, F.lit(None).cast("double"))
        .otherwise((1 - F.col("consequent_support")) / (1 - F.col("confidence"))).alias("conviction"),
        F.when(denom == 0, F.lit(0.0)).otherwise(leverage / denom).alias("zhangs_metric"),
        F.size("antecedents").cast("int").alias("n_antecedents"),
        F.size("consequents").cast("int").alias("n_consequents"))


def companion_pairs(rules: DataFrame) -> DataFrame:
    """Every product of a rule's antecedent with every product of its consequent, and the rule's measures."""
    return (rules.select(F.explode("antecedents").alias("product_id"), "consequents", *MEASURES)
            .select("product_id", F.explode("consequents").alias("recommended_product_id"), *MEASURES))


def best_companions(candidates: DataFrame, key: str, top_k: int = 10) -> DataFrame:
    """The ``top_k`` best candidates for each ``key``.

    ``candidates`` has the key, recommended_product_id and the measures lift,
    confidence and support, which are rounded to 4 places before anything is
    compared.  Each candidate keeps its best row by these measures in turn;
    candidates rank in the same order, ties by the smaller id.
    """
    rounded = candidates.select(key, "recommended_product_id", *[F.round(m, 4).alias(m) for m in MEASURES])
    best = rounded.groupBy(key, "recommended_product_id").agg(F.max(F.struct(*MEASURES)).alias("best"))
    order = Window.partitionBy(key).orderBy(F.col("best").desc(), F.col("recommended_product_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_k)
            .select(key, "rank", "recommended_product_id", "best.*"))


def product_recommendations(rules: DataFrame, top_k: int = 10, seeds: DataFrame | None = None) -> DataFrame:
    """Top-K companion products for every seed product found in an antecedent.

    A candidate is any other product in the consequent of a rule whose
    antecedent contains the seed; ``best_companions`` ranks them.  ``seeds``
    (a ``product_id`` column) restricts the seeds served.
    """
    pairs = companion_pairs(rules).where(F.col("recommended_product_id") != F.col("product_id"))
    if seeds is not None:
        pairs = pairs.join(seeds.select("product_id").distinct(), on="product_id", how="left_semi")
    return best_companions(pairs, "product_id", top_k)


def complete_carts(carts: DataFrame, rules: DataFrame, top_k: int = 10) -> DataFrame:
    """The ``top_k`` best products to add to each cart, by rules whose whole antecedent it holds.

    ``carts`` has order_id and items (distinct product ids).  A rule meets a
    cart only through the product of its antecedent that the fewest carts
    hold, so that a product in nearly every cart rarely decides which pairs
    are looked at; the cart must then hold the rest of the antecedent, too.
    """
    items = carts.select("order_id", F.explode("items").alias("anchor"))
    held_by = items.groupBy("anchor").agg(F.count("*").alias("n"))
    sides = rules.select("antecedents").distinct()
    anchors = (sides.select("antecedents", F.explode("antecedents").alias("anchor")).join(held_by, "anchor", "left")
               .groupBy("antecedents").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "anchor"))["anchor"].alias("anchor")))
    keyed = rules.select("antecedents", "consequents", *MEASURES).join(anchors, "antecedents")
    candidates = (items.join(carts, "order_id").join(keyed, "anchor")
                  .where(F.size(F.array_except("antecedents", "items")) == 0)
                  .select("order_id", F.explode(F.array_except("consequents", "items")).alias("recommended_product_id"),
                          *MEASURES))
    return best_companions(candidates, "order_id", top_k)


def rule_summary(rules: DataFrame) -> DataFrame:
    return rules.agg(
        F.count(F.lit(1)).alias("n_rules"), F.avg("lift").alias("mean_lift"),
        F.max("lift").alias("max_lift"), F.avg("confidence").alias("mean_confidence"),
        F.avg("support").alias("mean_support"),
        F.count_if(F.col("lift") > 2).alias("n_lift_above_2"),
        F.count_if(F.col("lift") > 5).alias("n_lift_above_5"))


def top_rules(rules: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """The n highest-lift rules with readable labels 'a + b  →  c'."""
    top = (rules.orderBy(F.col("lift").desc(), F.col("antecedents").asc(), F.col("consequents").asc())
           .limit(n)
           .withColumn("rank", F.row_number().over(
               Window.orderBy(F.col("lift").desc(), F.col("antecedents").asc(), F.col("consequents").asc()))))
    names = catalog.select("product_id", "product_name")
    sides = (top.select("rank", F.lit("a").alias("side"), F.posexplode("antecedents").alias("pos", "product_id"))
             .unionByName(top.select("rank", F.lit("c").alias("side"),
                                     F.posexplode("consequents").alias("pos", "product_id"))))
    named = (sides.join(names, on="product_id", how="left")
             .withColumn("name", F.coalesce(F.col("product_name"), F.col("product_id").cast("string")))
             .groupBy("rank", "side")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "name"))),
                                           lambda s: s["name"]), " + ").alias("text")))
    labels = (named.groupBy("rank")
              .agg(F.max(F.when(F.col("side") == "a", F.col("text"))).alias("a_text"),
                   F.max(F.when(F.col("side") == "c", F.col("text"))).alias("c_text")))
    return (top.join(labels, on="rank", how="inner")
            .select(F.col("rank").cast("int").alias("rank"), "antecedents", "consequents", "lift", "confidence",
                    F.concat(F.col("a_text"), F.lit("  →  "), F.col("c_text")).alias("label")))


def top_antecedents(rules: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    counts = (rules.select(F.explode(F.array_distinct("antecedents")).alias("product_id"))
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_rules")))
    top = counts.orderBy(F.col("n_rules").desc(), F.col("product_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_rules").desc(), F.col("product_id").asc())).cast("int"))
    return (ranked.join(catalog.select("product_id", "product_name"), on="product_id", how="left")
            .select("rank", "product_id", "product_name", "n_rules"))


def rule_catalog_coverage(rules: DataFrame, products: DataFrame) -> DataFrame:
    in_rules = rules.select(F.explode(F.concat("antecedents", "consequents")).alias("product_id")).distinct()
    catalog = products.select("product_id").distinct()
    flagged = catalog.join(in_rules.withColumn("_in", F.lit(1)), on="product_id", how="left")
    return (flagged.agg(F.count(F.lit(1)).alias("n_catalog"), F.count("_in").alias("n_in_rules"))
            .select("n_catalog", "n_in_rules",
                    F.try_divide(100.0 * F.col("n_in_rules"), F.col("n_catalog")).alias("coverage_pct")))


def favorite_product(clean: DataFrame) -> DataFrame:
    """Each user's most bought product; ties go to the smaller product id."""
    counts = clean.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    best = counts.groupBy("user_id").agg(
        F.max(F.struct(F.col("n_orders"), (-F.col("product_id")).alias("neg_pid"))).alias("_b"))
    return best.select("user_id", (-F.col("_b.neg_pid")).alias("product_id"), F.col("_b.n_orders").alias("n_orders"))


def user_rule_recommendations(favorites: DataFrame, product_recs: DataFrame) -> DataFrame:
    """Serve each user the rule list of their favourite product."""
    # Rule lists are bounded by the rule table; broadcasting them keeps users
    # whose favourite is a staple product from meeting in one partition.
    return (favorites.select("user_id", F.col("product_id").alias("seed")).join(product_recs.withColumnRenamed("product_id", "seed"), "seed", "inner")
            .select("user_id", "rank", F.col("recommended_product_id").alias("product_id"),
                    "lift", "confidence", "support"))

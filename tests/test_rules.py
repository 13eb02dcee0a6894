import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartlens.operators import prepare as P
from cartlens.operators import rules as R
from tests.fixtures import sample_df


@pytest.fixture(scope="module")
def mined(spark):
    clean = P.clean_baskets(sample_df(spark))
    baskets = R.transactions(clean)
    n = baskets.count()
    sets = R.frequent_itemsets(baskets, 0.01, 3, n_baskets=n)
    rules = R.association_rules(sets, n, 0.3, 1.2)
    return sets, rules


def test_itemset_counts(mined):
    sets, _ = mined
    sizes = [r["n_items"] for r in sets.collect()]
    assert len(sizes) == 22
    assert (sizes.count(1), sizes.count(2), sizes.count(3)) == (7, 10, 5)


def test_itemsets_closed_under_subsets(mined):
    sets, _ = mined
    all_sets = {tuple(r["items"]) for r in sets.collect()}
    for s in all_sets:
        for i in range(len(s)):
            sub = s[:i] + s[i + 1:]
            if sub:
                assert sub in all_sets


def test_rule_counts(mined):
    _, rules = mined
    rows = rules.collect()
    assert len(rows) == 48
    assert sum(1 for r in rows if r["n_consequents"] == 2) == 15
    for r in rows:
        assert list(r["antecedents"]) == sorted(r["antecedents"])
        assert not set(r["antecedents"]) & set(r["consequents"])


def test_conviction_null_at_full_confidence(mined):
    _, rules = mined
    for r in rules.collect():
        if r["confidence"] == 1.0:
            assert r["conviction"] is None


def test_recommendations_use_multi_item_consequents(spark, mined):
    _, rules = mined
    recs = R.product_recommendations(rules, 10, seeds=spark.createDataFrame([(36,)], "product_id bigint"))
    got = {r["recommended_product_id"]: r["lift"] for r in recs.collect()}
    assert got == {32: 3.0, 37: 3.0}


def test_unknown_seed_gets_nothing(spark, mined):
    _, rules = mined
    recs = R.product_recommendations(rules, 10, seeds=spark.createDataFrame([(999,)], "product_id bigint"))
    assert recs.count() == 0


def test_no_itemset_raises(spark):
    clean = P.clean_baskets(sample_df(spark))
    with pytest.raises(R.NoFrequentItemsets):
        R.frequent_itemsets(R.transactions(clean), 0.99, 3)


def test_favorite_ties_to_smaller_id(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (1, 5), (1, 3), (2, 9)], "user_id bigint, product_id bigint")
    got = sorted(tuple(r) for r in R.favorite_product(df).collect())
    assert got == [(1, 3, 2), (2, 9, 1)]


def test_rule_round_trip(spark, mined, tmp_dir):
    from cartlens.sources import stores
    _, rules = mined
    stores.save_rules(rules, f"{tmp_dir}/rules")
    back = stores.load_rules(spark, f"{tmp_dir}/rules")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rules.collect()))
    with pytest.raises(FileNotFoundError):
        stores.load_rules(spark, f"{tmp_dir}/absent")


def test_top_rules_label(spark, mined):
    _, rules = mined
    catalog = spark.createDataFrame([(32, "Milk"), (36, None)], "product_id bigint, product_name string")
    rows = R.top_rules(rules, catalog, 50).where(F.col("antecedents") == F.array(F.lit(36).cast("bigint"))).collect()
    labels = {r["label"] for r in rows}
    assert "36  →  Milk + 37" in labels


def test_itemsets_match_every_combination(spark):
    rng = random.Random(6)
    baskets = [rng.sample(range(12), rng.randrange(0, 9)) for _ in range(150)]
    frame = spark.createDataFrame([(b,) for b in baskets], "items array<long>")
    for support, longest in ((0.05, 3), (0.02, 4), (0.3, 2), (0.1, 1)):
        counts = Counter(s for b in baskets for k in range(1, longest + 1) for s in combinations(sorted(b), k))
        got = {tuple(r["items"]): r["n_orders"] for r in R.frequent_itemsets(frame, support, longest).collect()}
        assert got == {s: n for s, n in counts.items() if n / len(baskets) >= support}


@pytest.mark.parametrize("shipped", [200_000, 0])
def test_a_large_bundle_is_mined_up_to_the_length_limit(spark, monkeypatch, shipped):
    """40 products that always sell together have 2^40 frequent sets, of which 10,700 are short enough."""
    monkeypatch.setattr(R, "SHIPPED_SETS", shipped)
    frame = spark.createDataFrame([(list(range(40)),)] * 30 + [([50, 1],)] * 10, "items array<long>")
    got = R.frequent_itemsets(frame, 0.5, 3)
    assert got.count() == 40 + 780 + 9880
    assert {r["n_orders"] for r in got.where("n_items = 3").collect()} == {30}

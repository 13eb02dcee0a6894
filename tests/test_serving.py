import datetime as dt
import os

import pytest

from cartlens.functions.ks import ks_p_value
from cartlens.operators import rules as R
from cartlens.streaming import deliveries as D


def test_carts_need_the_whole_antecedent(spark):
    found = spark.createDataFrame(
        [([1], [9], 2.0, 0.5, 0.1), ([1, 2], [8], 3.0, 0.5, 0.1), ([2, 3], [7], 9.0, 0.9, 0.1), ([2], [9, 1], 2.00001, 0.6, 0.1)],
        "antecedents array<bigint>, consequents array<bigint>, lift double, confidence double, support double")
    carts = spark.createDataFrame([(10, [1, 2]), (11, [3]), (12, [2, 9])], "order_id bigint, items array<bigint>")
    got = sorted(tuple(r) for r in R.complete_carts(carts, found).collect())
    assert got == [(10, 1, 8, 3.0, 0.5, 0.1), (10, 2, 9, 2.0, 0.6, 0.1), (12, 1, 1, 2.0, 0.6, 0.1)]


# A made-up export with a name that holds a comma, quotes and a line break.
EXPORT = {
    "basket_orders": "user_id,order_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order,note\n"
                     "5,1,prior,1,0,9,,x\n5,2,prior,2,3,10,NaN,\n",
    "prior_lines": "order_id,product_id,add_to_cart_order,reordered\n1,7,1,0\n2,8,1,\n",
    "holdout_lines": "order_id,product_id,add_to_cart_order,reordered\n",
    "products": 'product_id,product_name,aisle_id,department_id\n7," Oat ""Gold"", \nlarge ",1,1\n8,"",1,\n',
    "aisles": "aisle_id,aisle\n1,cereal\n",
    "departments": "department_id,department\n1,pantry\n",
}


def write_export(folder, **changed):
    for name, text in (EXPORT | changed).items():
        if text is not None:
            with open(f"{folder}/{name}.csv", "w", newline="") as f:
                f.write(text)


def test_weeks_are_the_same_after_a_restart(spark, tmp_dir):
    monday = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    first = [(i, monday + i * hour, monday + (i + 1) * hour, 2 + i % 3) for i in range(30)]
    second = first[:5] + [(40, monday - hour, monday + 167 * hour, 9), (41, monday - hour, monday + 168 * hour, 9)]
    schema = "order_id bigint, delivered_at timestamp, received_at timestamp, n_items int"

    def follow(log):
        D.follow_deliveries(spark, f"{tmp_dir}/in", f"{tmp_dir}/{log}", f"{tmp_dir}/{log}-checkpoint", max_files_per_trigger=1)

    spark.createDataFrame(first, schema).coalesce(2).write.parquet(f"{tmp_dir}/in")
    follow("twice")
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
    follow("twice")
    follow("once")
    history = [1, 2, 2, 3, 4, 4, 5]
    base = spark.createDataFrame([(n,) for n in history], "n_items int")
    tables = [sorted(tuple(r) for r in D.weekly_drift(D.counted_orders(spark, f"{tmp_dir}/{log}"), base).collect())
              for log in ("once", "twice")]
    assert tables[0] == tables[1]
    assert [r["order_id"] for r in D.late_records(spark, f"{tmp_dir}/once").collect()] == [41]
    weeks = {dt.date(2026, 2, 23): [9], dt.date(2026, 3, 2): [r[3] for r in first]}
    for week, n, mean, d, p, drift in tables[0]:
        sizes = weeks.pop(week)
        gap = max(abs(sum(x <= v for x in history) / len(history) - sum(x <= v for x in sizes) / len(sizes)) for v in range(10))
        assert (n, mean, d) == (len(sizes), pytest.approx(sum(sizes) / len(sizes)), pytest.approx(gap))
        assert p == pytest.approx(ks_p_value(len(history), len(sizes), gap)) and drift == (p < 0.05)
    assert not weeks

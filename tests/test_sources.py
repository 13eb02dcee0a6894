import csv
import os
import random

import pytest

from cartlens.operators import prepare as P
from cartlens.sources.stores import path_exists
from cartlens.sources.tables import Tables, _text_lines, read_csv


def _tables(spark):
    # Made-up rows: order 2 is held out, order 9 does not exist, product 77 is not in the catalog.
    orders = spark.createDataFrame(
        [(1, 10, "prior", 1, 0, 9, None), (1, 10, "prior", 1, 0, 9, None), (2, 10, "train", 2, 1, 9, 4.0),
         (3, 11, " prior", 1, 2, 9, None)],
        "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double")
    prior = spark.createDataFrame([(1, 5, 1, 0), (1, 77, 2, 0), (9, 5, 1, 1), (3, 5, 1, 0)],
                                  "order_id bigint, product_id bigint, add_to_cart_order int, reordered int")
    holdout = spark.createDataFrame([(2, 5, 1, 1)], "order_id bigint, product_id bigint, add_to_cart_order int, reordered int")
    products = spark.createDataFrame([(5, "Milk", 1, 2)], "product_id bigint, product_name string, aisle_id bigint, department_id bigint")
    aisles = spark.createDataFrame([(1, "dairy")], "aisle_id bigint, aisle string")
    departments = spark.createDataFrame([(3, "other")], "department_id bigint, department string")
    return orders, prior, holdout, products, aisles, departments


def test_master_table_join_semantics(spark):
    m = P.master_table(*_tables(spark))
    rows = {(r["order_id"], r["product_id"]): r for r in m.collect()}
    assert set(rows) == {(1, 5), (1, 77)}
    assert rows[(1, 77)]["product_name"] is None
    assert rows[(1, 5)]["aisle"] == "dairy" and rows[(1, 5)]["department"] is None
    held = P.master_table(*_tables(spark), split="train").collect()
    assert [(r["order_id"], r["product_id"]) for r in held] == [(2, 5)]
    with pytest.raises(ValueError):
        P.master_table(*_tables(spark), split="test")


def test_csv_extract_reads_with_declared_types(spark, tmp_dir):
    path = f"{tmp_dir}/csv"
    os.makedirs(path)
    with open(f"{path}/aisles.csv", "w") as fh:
        fh.write("aisle_id,aisle\n1,dairy\n2,\"frozen, meals\"\n")
    df = Tables(spark, path, fmt="csv").aisles
    assert dict(df.dtypes) == {"aisle_id": "bigint", "aisle": "string"}
    assert sorted(map(tuple, df.collect())) == [(1, "dairy"), (2, "frozen, meals")]


def test_csv_with_line_breaks_is_read_by_many_tasks(spark, tmp_dir):
    """Made-up catalog: names with line breaks, quotes and commas, in files whose columns are ordered differently."""
    path = f"{tmp_dir}/products.csv"
    os.makedirs(path)
    rng, rows = random.Random(3), {}
    for part, columns in enumerate((["product_id", "product_name", "aisle_id"], ["aisle_id", "product_id", "product_name"])):
        with open(f"{path}/part {part}.csv", "w", newline="") as fh:
            out = csv.writer(fh, lineterminator="\r\n" if part else "\n")
            out.writerow(columns)
            for i in range(1000 * part, 1000 * part + 700):
                name = "".join(rng.choice(['a', 'b"', '\n', ',', '\n\n"x"', ' é ']) for _ in range(rng.randrange(1, 12)))
                rows[str(i)] = (name, str(i % 7))
                values = {"product_id": i, "product_name": name, "aisle_id": i % 7}
                out.writerow([values[c] for c in columns])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        frame = read_csv(spark, path)
        assert _text_lines(spark, path).select("file", "part").distinct().count() > 6
        got = {r["product_id"]: (r["product_name"], r["aisle_id"]) for r in frame.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    strip = {k: (v[0].strip(" "), v[1]) for k, v in rows.items()}
    assert {k: (v[0].strip(" "), v[1]) for k, v in got.items()} == strip
    assert frame.count() == 1400

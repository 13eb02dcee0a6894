import datetime as dt
import os

from pyspark.sql import functions as F

from cartlens.operators import monitoring as M
from cartlens.plans import monitoring as jobs


def _write_core_tables(spark, folder, hour=5, gap_nulls=1, drop=None):
    # Made-up tables for the test: two orders, two products.
    orders = spark.createDataFrame(
        [(1, 1, "prior", 1, 0, hour, None), (2, 1, "prior", 2, 1, 10, 3.0 if gap_nulls < 2 else None)],
        "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double")
    lines = spark.createDataFrame([(1, 1, 1, 0), (2, 2, 1, 1)],
                                  "order_id bigint, product_id bigint, add_to_cart_order int, reordered int")
    products = spark.createDataFrame([(1, "a", 1, 1), (2, "b", 1, 1)],
                                     "product_id bigint, product_name string, aisle_id bigint, department_id bigint")
    aisles = spark.createDataFrame([(1, "x")], "aisle_id bigint, aisle string")
    departments = spark.createDataFrame([(1, "y")], "department_id bigint, department string")
    for name, df in [("basket_orders", orders), ("prior_lines", lines), ("products", products),
                     ("aisles", aisles), ("departments", departments)]:
        if name != drop:
            df.write.parquet(f"{folder}/{name}.parquet")


def _by_key(findings):
    return {(f.subject, f.check): f for f in findings}


def test_half_nulls_is_not_an_issue(spark, tmp_dir):
    _write_core_tables(spark, tmp_dir)
    found = _by_key(jobs.data_quality_findings(spark, tmp_dir))
    assert found[("all", "overall")].status == "ok"
    assert found[("basket_orders", "table_status")].status == "ok"


def test_hour_out_of_range_is_a_table_error_and_overall_warning(spark, tmp_dir):
    _write_core_tables(spark, tmp_dir, hour=24)
    found = _by_key(jobs.data_quality_findings(spark, tmp_dir))
    assert found[("basket_orders", "hour_range")].value == 1
    assert found[("basket_orders", "table_status")].status == "error"
    assert found[("all", "overall")].status == "warning"


def test_mostly_null_column_is_reported(spark, tmp_dir):
    _write_core_tables(spark, tmp_dir, gap_nulls=2)
    found = _by_key(jobs.data_quality_findings(spark, tmp_dir))
    assert found[("basket_orders", "null_pct:days_since_prior_order")].value == 100.0


def test_missing_table_is_an_overall_error(spark, tmp_dir):
    _write_core_tables(spark, tmp_dir, drop="aisles")
    found = _by_key(jobs.data_quality_findings(spark, tmp_dir))
    assert found[("aisles", "table_status")].status == "error"
    assert found[("all", "overall")].status == "error"


def _listing(spark, rules_age_days, als_kb=100):
    as_of = dt.datetime(2027, 1, 1)
    rows = [("models/trained/rules/rules_a.parquet", 4096, as_of - dt.timedelta(days=rules_age_days)),
            ("models/trained/rules/rules_a.parquet", 4096, as_of - dt.timedelta(days=rules_age_days)),
            ("models/trained/als/als_b.model", als_kb * 1024, as_of - dt.timedelta(days=1)),
            ("models/trained/als/part-0.crc", 12, as_of)]
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp")


def test_artifact_age_limits(spark):
    ok = _by_key(M.artifact_health(_listing(spark, 90), "2027-01-01 00:00:00"))
    assert ok[("rules", "max_age")].status == "ok"
    assert ok[("all", "overall")].status == "ok"
    old = _by_key(M.artifact_health(_listing(spark, 91), "2027-01-01 00:00:00"))
    assert old[("rules", "max_age")].status == "warning"
    assert old[("all", "overall")].status == "warning"


def test_small_and_missing_artifacts(spark):
    small = _by_key(M.artifact_health(_listing(spark, 1, als_kb=10), "2027-01-01 00:00:00"))
    assert small[("als", "min_size")].status == "warning"
    only_rules = _listing(spark, 1).where(~F.col("path").contains("als_"))
    missing = _by_key(M.artifact_health(only_rules, "2027-01-01 00:00:00"))
    assert missing[("als", "exists")].status == "error"
    assert missing[("all", "overall")].status == "error"


def test_few_common_products_gives_no_test(spark):
    base = spark.createDataFrame([(o, p) for p in range(9) for o in range(p + 1)], "order_id bigint, product_id bigint")
    cur = spark.createDataFrame([(o, p) for p in range(9) for o in range(3)] + [(0, 50 + i) for i in range(200)],
                                "order_id bigint, product_id bigint")
    found = M.product_frequency_drift(base, cur, top_n=9)
    assert [(f.check, f.value, f.status) for f in found] == [("n_common", 9, "ok")]


def test_self_drift_is_zero(spark):
    lines = spark.createDataFrame([(o, p) for o in range(50) for p in range(o % 7 + 1)],
                                  "order_id bigint, product_id bigint")
    found = _by_key(M.basket_size_drift(lines, lines))
    assert found[("basket_size", "ks_d")].value == 0.0
    assert found[("basket_size", "p_value")].status == "ok"


def test_stored_baseline_missing_or_unreadable(spark, data_root, tmp_dir):
    import os
    import pytest
    folder = os.path.join(data_root, "sf0.001")
    missing = jobs.basket_size_drift_findings(spark, folder, baseline_path=f"{tmp_dir}/absent")
    assert [(f.check, f.status) for f in missing] == [("baseline", "warning")]
    bad = f"{tmp_dir}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part-0.parquet", "w") as fh:
        fh.write("not parquet")  # made-up broken file for the test
    with pytest.raises(Exception):
        jobs.basket_size_drift_findings(spark, folder, baseline_path=bad)


def test_report_marks_failed_sections_and_rolls_up(spark, data_root, tmp_dir):
    import os
    folder = os.path.join(data_root, "sf0.001")
    bad = f"{tmp_dir}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part-0.parquet", "w") as fh:
        fh.write("not parquet")  # made-up broken file for the test
    rows = jobs.monitor_report(spark, folder, out_dir=f"{tmp_dir}/out", baseline_path=bad).collect()
    by = {(r["section"], r["check"]): r for r in rows}
    assert by[("basket_size_drift", "section_failed")]["status"] == "error"
    assert by[("overall", "status")]["status"] == "error"
    assert by[("overall", "status")]["message"] == str(sum(1 for r in rows if r["status"] != "ok" and r["section"] != "overall"))
    report = spark.read.json(f"{tmp_dir}/out/report").first()
    assert report["status"] == "error" and isinstance(report["drift_detected"], bool)


def test_artifact_age_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        a = _by_key(M.artifact_health(_listing(spark, 90), "2027-01-01 00:00:00"))
        b = _by_key(M.artifact_health(_listing(spark, 90), "2027-01-01 00:00:00+00:00"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert a[("rules", "max_age")].value == b[("rules", "max_age")].value


def test_product_shares_of_common_top_products_are_compared(spark):
    # Product p has p lines in one table, and 3 p + 40 in the other.
    def lines(n):
        return spark.range(1, 13).select(F.col("id").alias("product_id"), F.explode(F.sequence(F.lit(1), n)))

    base, cur = lines(F.col("id")), lines(3 * F.col("id") + 40)
    a = [p / 78 for p in range(1, 13)]
    b = [(3 * p + 40) / 714 for p in range(1, 13)]
    gap = max(abs(sum(x <= v for x in a) - sum(x <= v for x in b)) / 12 for v in a + b)
    found = _by_key(M.product_frequency_drift(base, cur))
    assert found[("product_share", "n_common")].value == 12
    assert abs(found[("product_share", "ks_d")].value - gap) < 1e-12


def test_random_halves_of_the_history_do_not_drift(spark, data_root):
    rows = jobs.drift_self_check(spark, os.path.join(data_root, "sf0.01")).collect()
    assert {r["status"] for r in rows if r["subject"] == "self_basket_size"} == {"ok"}
    means = {r["check"]: r["value"] for r in rows if r["subject"] == "self_basket_size"}
    assert abs(means["mean_diff"] - (means["mean_current"] - means["mean_baseline"])) < 1e-9

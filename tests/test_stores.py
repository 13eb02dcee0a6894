"""Data folders in other forms: without unused tables, as CSV, in buckets, and half written."""

import os
from collections import Counter

import pytest

from cartlens.plans import monitoring
from cartlens.sources import versions
from cartlens.sources.tables import BASKET_TABLES


@pytest.fixture(scope="module")
def small(spark, data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def csv_copy(spark, small, scratch):
    folder = f"{scratch}/csv-copy"
    for name in BASKET_TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").write.options(header=True, escape='"').csv(f"{folder}/{name}.csv")
    return folder


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_audit_of_written_stores(spark, tmp_dir):
    for n in (1, 200_000):
        folder = versions.new_version(f"{tmp_dir}/als")
        spark.range(n).write.parquet(f"{folder}/factors")
        if n == 1:
            versions.publish(spark, f"{tmp_dir}/als", folder)
    stores = {"als": f"{tmp_dir}/als", "rules": f"{tmp_dir}/none"}
    found = {(r["subject"], r["check"]): r for r in monitoring.artifact_health(spark, "", "2020-01-01", stores).collect()}
    # The published version is small; the larger one is not finished.
    assert found["als", "min_size"]["status"] == "warning" and found["als", "max_age"]["status"] == "ok"
    assert found["rules", "exists"]["status"] == "error"

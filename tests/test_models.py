import time

import numpy as np
import pytest
from cartlens.operators import features as FT


def _planted(spark):
    # Two made-up shopper groups buying from separate product groups; each
    # user's first product of their group is held out.
    rows = []
    for u in range(40):
        group = u % 2
        products = [group * 100 + p for p in range(1, 9)]
        held = products[u % 8]
        for p in products:
            if p != held:
                rows.append((u, p, 3))
    return spark.createDataFrame(rows, "user_id bigint, product_id bigint, frequency bigint")


def test_indexed_interactions_feed_als_ids(spark):
    freq = spark.createDataFrame([(10, 5, 2), (30, 5, 1), (10, 7, 4)], "user_id bigint, product_id bigint, purchase_count bigint")
    got = sorted(tuple(r) for r in FT.indexed_interactions(freq).collect())
    assert got == [(10, 5, 0, 0, 2), (10, 7, 0, 1, 4), (30, 5, 1, 0, 1)]


def _shuffles_on_disk(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {name.split("_")[1] for name in names if name.startswith("shuffle_")}

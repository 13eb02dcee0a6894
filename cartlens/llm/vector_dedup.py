"""Near-duplicate vectors by a forest of random-projection trees with spill.

Every tree halves its nodes again and again at the median of a random
projection.  Vectors close to the cut go to both sides, so that a close pair is
rarely torn apart, and several trees make a loss in all of them negligible.
Vectors are then compared exactly within the leaves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import components
from cartlens.session import materialize

TREES = 6
LEAF_ROWS = 1000
# Width of the spill on each side of a cut, as a share of the typical projected
# distance of a pair at the threshold.
SPILL = 0.6
# Nodes with a larger share of their vectors in that width are too dense to split.
DENSE = 0.15


def _projections(trees: int, levels: int, seed: int):
    """A function that gives unit vectors and their projections for the levels of every tree."""

    def project(vectors: pa.Array) -> pa.Array:
        rows = []
        directions: dict[int, np.ndarray] = {}
        for value in vectors:
            x = None if value.as_py() is None else np.array(value.as_py(), dtype=np.float64)
            if x is None or not len(x) or not np.isfinite(x).all() or not np.abs(x).max() > 0:
                rows.append(None)
                continue
            x = x / np.abs(x).max()
            x = x / np.sqrt((x * x).sum())
            if len(x) not in directions:
                d = np.random.default_rng([seed, len(x)]).normal(size=(trees * levels, len(x)))
                directions[len(x)] = d / np.linalg.norm(d, axis=1, keepdims=True)
            rows.append({"unit": x, "cuts": (directions[len(x)] @ x).astype(np.float32)})
        return pa.array(rows, pa.struct([("unit", pa.list_(pa.float64())), ("cuts", pa.list_(pa.float32()))]))

    return project


def _leaf_links(threshold: float):
    """A function that links the vectors of one leaf (or of two blocks of one)."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        unit = np.stack(rows["unit"].to_numpy())
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        block = rows["block"].to_numpy()
        first, second = rows["first"].iloc[0], rows["second"].iloc[0]
        # Leaves that come earlier count the pairs that they hold, too.
        here = rows["leaf"].iloc[0]
        earlier = sorted({code for codes in rows["leaves"] for code in codes if code < here})
        at = {code: k for k, code in enumerate(earlier)}
        held = np.zeros((len(rows), len(earlier)), dtype=np.float32)
        for r, codes in enumerate(rows["leaves"]):
            held[r, [at[code] for code in codes if code < here]] = 1
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if first != second:
            linked &= block[:, None] != block[None, :]
        fresh = linked & (held @ held.T == 0)
        # The smallest id that each row reaches inside the leaf.
        _, place = np.unique(ids, return_inverse=True)
        root = place.copy()
        while True:
            near = np.where(linked, root[None, :], len(rows)).min(axis=1, initial=len(rows))
            lower = np.minimum(root, near)
            if (lower == root).all():
                break
            root = lower
        by_place = np.sort(ids)
        out = pd.DataFrame({"id": ids, "n_links": fresh @ copies, "root": by_place[root]})
        return out[linked.any(axis=1)]

    return link


def vector_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label", threshold: float = 0.93, trees: int = TREES,
                      leaf_rows: int = LEAF_ROWS, seed: int = 7) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold`` and group them.

    Identical vectors of a label collapse to one row first.  Splitting stops
    when a node is down to ``leaf_rows`` or so dense that a cut would tear many
    links; a larger leaf is compared block by block, so memory stays bounded.  A pair that meets in several leaves counts once, and no pair is
    ever written out.  Pairs are compared in double precision, none below the
    threshold is linked, and the share of pairs found is close to 1.

    Returns one row per input row: id, n_links (other rows linked directly),
    component_id (the smallest id reachable by links), kept (id equals
    component_id).  Rows without a label, and vectors that are null, empty,
    zero or hold null or non-finite numbers, link with nothing; vectors of
    different length never link.  Rows that repeat an id with the same vector
    count as copies of each other.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).cast("string").alias("label"))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    sets = rows.where(usable)
    distinct = sets.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = materialize(distinct)
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    levels = max(1, math.ceil(math.log(max(1, largest / leaf_rows), 1.6)))
    project = F.arrow_udf(_projections(trees, levels, seed), "struct<unit:array<double>,cuts:array<float>>")
    points = materialize(distinct.withColumn("p", project("vector"))
                         .select(F.col("first").alias("id"), "copies", F.concat_ws("|", F.size("vector"), "label")
                                 .alias("label"), F.sqrt(F.size("vector")).alias("scale"), "p.unit", "p.cuts"))

    nodes = points.select("id", "scale", "cuts", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"),
                          F.xxhash64("label").alias("node"))
    margin = SPILL * math.sqrt(2 - 2 * threshold) / 2
    for level in range(levels):
        cut = F.element_at("cuts", F.col("tree") * levels + level + 1)
        middle = (nodes.groupBy("tree", "node").agg(F.count("*").alias("n"), F.min("scale").alias("scale"),
                                            F.percentile_approx(cut, [0.5 - DENSE / 2, 0.5, 0.5 + DENSE / 2], 1000).alias("at"))
                  .where((F.col("n") > leaf_rows) & (F.col("at")[2] - F.col("at")[0] > 2 * margin / F.col("scale")))
                  .select("tree", "node", F.col("at")[1].alias("middle")))
        split = nodes.join(middle, ["tree", "node"], "left")
        spill = margin / F.col("scale")
        sides = F.when(F.col("middle").isNull(), F.array(F.lit(0))).otherwise(
            F.concat(F.when(cut <= F.col("middle") + spill, F.array(F.lit(1))).otherwise(F.array().cast("array<int>")),
                     F.when(cut > F.col("middle") - spill, F.array(F.lit(2))).otherwise(F.array().cast("array<int>"))))
        nodes = (split.withColumn("side", F.explode(sides))
                 .withColumn("node", F.when(F.col("side") == 0, F.col("node")).otherwise(F.xxhash64("node", "side", "tree")))
                 .select("id", "scale", "cuts", "tree", "node"))
        nodes = materialize(nodes)
    # What no tree splits is one leaf, not one for each tree.
    leaves = nodes.select("id", F.col("node").alias("leaf")).distinct()
    blocks = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * leaf_rows)).cast("int").alias("blocks"))
    codes = leaves.groupBy("id").agg(F.collect_set("leaf").alias("leaves"))
    # A leaf of several blocks meets in every pair of them.
    members = (leaves.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("id", "leaf", "block", F.least("block", "other").alias("first"),
                       F.greatest("block", "other").alias("second")))
    found = materialize(members.join(points.select("id", "copies", "unit"), "id").join(codes, "id")
                        .groupBy("leaf", "first", "second")
                        .applyInPandas(_leaf_links(threshold), "id long, n_links long, root long"))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    placed = (distinct.withColumnRenamed("first", "id").join(links, "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = sets.join(placed, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"),
                                                                 F.col("id").alias("component_id"))
    return (linked.unionByName(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))

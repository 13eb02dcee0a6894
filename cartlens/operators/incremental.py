"""An upsertable user-product purchase-count table on plain Parquet.

Counts lie in buckets of users.  Each applied batch writes the merged counts of
the buckets it touches to a new immutable version folder, then a small commit
file that names the batch and the folder of every bucket.
Readers take the newest committed version.  A batch whose name is already
committed is skipped, so replaying a batch after a stop or a failure cannot
count it twice; a version folder without a commit is never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import materialize
from cartlens.sources.stores import path_exists


def batch_counts(lines: DataFrame, alpha: float = 40.0) -> DataFrame:
    """Lines (user_id, product_id) of one batch as counts per pair."""
    return lines.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("frequency"))


def merge_counts(current: DataFrame | None, batch: DataFrame, alpha: float = 40.0) -> DataFrame:
    """Add a batch's pair counts to the stored ones (an upsert by key)."""
    both = batch if current is None else current.select("user_id", "product_id", "frequency").unionByName(batch)
    merged = both.groupBy("user_id", "product_id").agg(F.sum("frequency").cast("bigint").alias("frequency"))
    return merged.withColumn("confidence", F.lit(1.0) + F.lit(float(alpha)) * F.col("frequency"))


class CountStore:
    """Counts in buckets of users; every commit lists the folder that holds each bucket."""

    def __init__(self, spark: SparkSession, root: str, alpha: float = 40.0, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.alpha = alpha
        self.buckets = buckets

    def _commits(self) -> list[dict]:
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return []
        rows = self.spark.read.option("recursiveFileLookup", "true").json(path).collect()  # one small row per applied batch
        return sorted((r.asDict() for r in rows), key=lambda r: r["version"])

    def applied(self) -> set[str]:
        return {c["batch"] for c in self._commits()}

    def folders(self) -> list[str]:
        """The folder of each bucket in the newest version; empty for a bucket without counts."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"no committed counts under {self.root}")
        return commits[-1]["folders"]

    def _read(self, folders: list[str]) -> DataFrame:
        filled = [folder for folder in folders if folder]
        if not filled:
            return self.spark.createDataFrame([], "user_id bigint, product_id bigint, frequency bigint, confidence double")
        return self.spark.read.parquet(*filled)

    def read(self) -> DataFrame:
        return self._read(self.folders())

    def apply(self, batch_name: str, lines: DataFrame) -> bool:
        """Merge a batch once; returns False when it was already applied.

        Only the buckets of the batch's users are read and written anew.
        """
        commits = self._commits()
        if batch_name in {c["batch"] for c in commits}:
            return False
        version = (commits[-1]["version"] + 1) if commits else 1
        folders = list(commits[-1]["folders"]) if commits else [""] * self.buckets
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(len(folders))).cast("int")
        batch = materialize(batch_counts(lines))
        touched = [row[0] for row in batch.select(bucket).distinct().collect()]
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        merged = merge_counts(self._read([folders[b] for b in touched]), batch, self.alpha).withColumn("bucket", bucket)
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        for b in touched:
            folders[b] = f"{path}/bucket={b}"
        commit = json.dumps({"version": version, "batch": batch_name, "folders": folders})
        (self.spark.createDataFrame([(commit,)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{self.root}/_commits/v{version:06d}"))
        return True

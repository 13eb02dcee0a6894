"""Exactly-once table maintenance from a streaming aggregation.

A streaming aggregation in update mode emits, per micro-batch, the current
value of every key that changed.  Each batch's rows are written under a
folder named by the batch id, overwriting that folder if the batch is
replayed after a failure, so a replay never doubles anything.  The table is
read as the row of the highest batch id per key.  Aggregation state lives
in the query's checkpoint, which makes restarts resume where they stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch={int(batch_id)}")
    return write


def run_update_stream(agg: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                      query_name: str | None = None):
    """Start the aggregation with a batch-log sink; blocks until the available
    input is processed when ``available_now``."""
    writer = (agg.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_rows(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest value of every key across the batch folders."""
    log = spark.read.parquet(out_dir)
    best = log.groupBy(*keys).agg(F.max(F.struct("_batch", *values)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

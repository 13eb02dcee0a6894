"""Basket sizes per calendar week from a stream of delivery records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.ks import ks_by_group
from cartlens.session import materialize
from cartlens.sources.tables import DELIVERIES, struct_schema
from cartlens.streaming.upsert_log import run_update_stream


def week_start(time: Column) -> Column:
    """The Monday (UTC) of a timestamp's week, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(time) / 86400).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def follow_deliveries(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_delay_hours: int = 168,
                      max_files_per_trigger: int | None = None) -> None:
    """Run (or resume) the intake of delivery records into the log ``out_dir``.

    Records received more than ``max_delay_hours`` after the delivery are
    marked as too late.  The stream keeps no state: a replayed micro-batch
    overwrites its own part of the log, and readers drop repeated records, so
    any delay up to the limit is covered without holding orders in memory.
    """
    reader = spark.readStream.schema(struct_schema(DELIVERIES))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    delay = F.unix_micros("received_at") - F.unix_micros("delivered_at")
    records = reader.parquet(source).withColumn("too_late", delay > max_delay_hours * 3_600_000_000)
    run_update_stream(records, out_dir, checkpoint)


def counted_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per order of the log that arrived in time: order_id, week_start, n_items."""
    return (spark.read.parquet(out_dir).where(~F.col("too_late"))
            .select("order_id", week_start(F.col("delivered_at")).alias("week_start"), "n_items")
            .dropDuplicates(["order_id"]))


def late_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records set aside because they came too late."""
    return spark.read.parquet(out_dir).where("too_late").drop("too_late", "_batch", "batch").distinct()


def weekly_drift(orders: DataFrame, baseline: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Basket size of each week, and whether it differs from the ``baseline`` orders (n_items)."""
    orders = materialize(orders)
    weeks = orders.groupBy("week_start").agg(F.count("*").alias("n_orders"), F.avg("n_items").alias("mean_items"))
    return (weeks.join(ks_by_group(baseline, orders, "n_items", "week_start"), "week_start")
            .select("week_start", "n_orders", "mean_items", "d", "p_value", (F.col("p_value") < alpha).alias("drift")))

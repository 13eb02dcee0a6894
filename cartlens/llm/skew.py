"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task may get, and the most keys that can have more.
ROWS_A_TASK, HOT_KEYS = 20_000, 100_000


def shares(rows: DataFrame, key: str, total: int, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """The hot keys of ``rows`` and into how many shares (``_shares``) each is to be split.

    ``total`` is the number of rows.  A key is hot beyond ``rows_a_task`` rows,
    and never below ``total`` / HOT_KEYS, so no table has more than HOT_KEYS of them and the result can
    always be broadcast.
    """
    limit = max(rows_a_task, total // HOT_KEYS)
    return (rows.groupBy(F.col(key)).agg(F.count("*").alias("_n")).where(F.col("_n") > limit)
            .select(F.col(key), F.ceil(F.col("_n") / limit).cast("int").alias("_shares")))


def deal(rows: DataFrame, key: str, hot: DataFrame, by: str) -> DataFrame:
    """``rows`` with the share (``_share``) of their key that each belongs to, dealt by a hash of column ``by``."""
    known = hot.select(F.col(key).alias("_key"), "_shares")
    return (rows.join(F.broadcast(known), F.col(key).eqNullSafe(F.col("_key")), "left")
            .withColumn("_share", F.coalesce(F.pmod(F.xxhash64(by), F.col("_shares")), F.lit(0)).cast("int")).drop("_key", "_shares"))


def repeat(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``rows`` once for each share (``_share``) of their key: the other side of a join with ``deal``."""
    known = hot.select(F.col(key).alias("_key"), "_shares")
    return (rows.join(F.broadcast(known), F.col(key).eqNullSafe(F.col("_key")), "left")
            .withColumn("_share", F.explode(F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1))).drop("_key", "_shares"))

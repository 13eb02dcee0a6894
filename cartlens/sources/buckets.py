"""Tables stored in buckets by order, so that joins and groups by order need no shuffle."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.stores import path_exists

BUCKET_KEY = "order_id"


def _name(path: str, buckets: int) -> str:
    return f"cartlens_{hashlib.md5(path.encode()).hexdigest()[:16]}_{buckets}"


def write_bucketed(df: DataFrame, path: str, buckets: int) -> None:
    """Write ``df`` as Parquet in ``buckets`` buckets of orders.

    The files can be read like any others.  Spark learns of the buckets from a
    catalog entry, which ``read_bucketed`` makes anew where it is missing.
    """
    (df.repartition(buckets, BUCKET_KEY).write.format("parquet").bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY)
     .option("path", path).saveAsTable(_name(path, buckets)))


def read_bucketed(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    name = _name(path, buckets)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) "
                  f"INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)


def note_buckets(spark: SparkSession, folder: str, buckets: int) -> None:
    """Record in a data folder into how many buckets its order and line tables are cut."""
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.json(f"{folder}/buckets.json")


def noted_buckets(spark: SparkSession, folder: str) -> int | None:
    path = f"{folder}/buckets.json"
    return spark.read.schema("buckets int").json(path).first()[0] if path_exists(spark, path) else None

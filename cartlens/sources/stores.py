"""Stores for job outputs: Parquet tables, the rule table, metric CSVs and
JSON reports.  Paths are always given by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULES_SCHEMA = T.StructType([
    T.StructField("antecedents", T.ArrayType(T.LongType()), True),
    T.StructField("consequents", T.ArrayType(T.LongType()), True),
    *[T.StructField(c, T.DoubleType(), True) for c in (
        "antecedent_support", "consequent_support", "support", "confidence", "lift",
        "leverage", "conviction", "zhangs_metric")],
    T.StructField("n_antecedents", T.IntegerType(), True),
    T.StructField("n_consequents", T.IntegerType(), True),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), True),
    T.StructField("k", T.IntegerType(), True),
    *[T.StructField(c, T.DoubleType(), True) for c in ("precision", "recall", "ndcg", "hit_rate", "coverage")],
    T.StructField("n_users", T.LongType(), True),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def require(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not _exists(spark, path):
        raise FileNotFoundError(f"no {what} at {path}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def save_rules(rules: DataFrame, path: str) -> None:
    """Write the rule table as Parquet with array-valued sides."""
    rules.write.mode("overwrite").parquet(path)


def load_rules(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved rule table, the published one of a store with versions; a missing path raises ``FileNotFoundError``."""
    from cartlens.sources.versions import published
    path = published(spark, path)
    if not _exists(spark, path):
        raise FileNotFoundError(f"no saved rules at {path}")
    return spark.read.schema(RULES_SCHEMA).parquet(path)


def save_metrics(metrics: DataFrame, path: str) -> None:
    """Write a metrics table as CSV with a header (one file, it is tiny)."""
    metrics.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def load_metrics(spark: SparkSession, path: str) -> DataFrame:
    if not _exists(spark, path):
        raise FileNotFoundError(f"no metrics report at {path}")
    return spark.read.schema(METRICS_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)


def save_report(report: DataFrame, path: str) -> None:
    """Write a report as UTF-8 JSON lines; booleans stay JSON booleans."""
    report.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def list_stores(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """One row for what each store now holds: path (kind and folder), length of all its files and last modification_time.

    ``roots`` maps a kind of artifact to the folder of its store.  Only the
    files' metadata are read.  Stores that do not exist are left out.
    """
    from cartlens.sources.versions import published
    out = spark.createDataFrame([], "path string, length bigint, modification_time timestamp")
    for kind, root in roots.items():
        if _exists(spark, root):
            folder = published(spark, root)
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("length", "modificationTime")
            out = out.unionByName(files.agg(F.lit(f"{kind}/{folder}").alias("path"), F.sum("length").alias("length"),
                                            F.max("modificationTime").alias("modification_time")).where("length is not null"))
    return out


def save_als_model(model, users: DataFrame, items: DataFrame, path: str) -> None:
    """Save an ALS model with its id maps and factor tables keyed by original ids, all published together."""
    from cartlens.operators.als import factor_tables
    from cartlens.sources.versions import new_version, publish
    root, path = path, new_version(path)
    model.write().overwrite().save(f"{path}/model")
    users.write.mode("overwrite").parquet(f"{path}/user_ids")
    items.write.mode("overwrite").parquet(f"{path}/product_ids")
    uf, pf = factor_tables(model, users, items)
    uf.write.mode("overwrite").parquet(f"{path}/user_factors")
    pf.write.mode("overwrite").parquet(f"{path}/product_factors")
    publish(users.sparkSession, root, path)


def load_als_model(spark: SparkSession, path: str):
    """(model, user id map, product id map) from a saved model store."""
    from pyspark.ml.recommendation import ALSModel
    from cartlens.sources.versions import published
    path = published(spark, path)
    if not _exists(spark, f"{path}/model"):
        raise FileNotFoundError(f"no saved ALS model at {path}")
    return (ALSModel.load(f"{path}/model"), spark.read.parquet(f"{path}/user_ids"),
            spark.read.parquet(f"{path}/product_ids"))


def load_als_factors(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    from cartlens.sources.versions import published
    path = published(spark, path)
    if not _exists(spark, f"{path}/user_factors"):
        raise FileNotFoundError(f"no saved ALS factors at {path}")
    return spark.read.parquet(f"{path}/user_factors"), spark.read.parquet(f"{path}/product_factors")

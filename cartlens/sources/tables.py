"""Typed access to the raw basket tables.

Each table has a declared schema: ids are BIGINT, small counters INT and the
gap since the previous order DOUBLE with NaN read as NULL.  Parquet and CSV
extracts are both supported; columns outside the declared schema are kept
as they are, so that profiling jobs can still see them.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.sources.buckets import noted_buckets, read_bucketed
from cartlens.sources.versions import published

ORDERS = "basket_orders"
PRIOR_LINES = "prior_lines"
HOLDOUT_LINES = "holdout_lines"
PRODUCTS = "products"
AISLES = "aisles"
DEPARTMENTS = "departments"
INVOICE_LINES = "invoice_lines"
MODEL_FILES = "model_files"
PRODUCT_FACTORS = "product_factors"
USER_FACTORS = "user_factors"
RULE_PAIRS = "rule_pairs"
REQUESTS = "recommendation_requests"
DELIVERIES = "deliveries"

_LINE_SCHEMA = [("order_id", T.LongType()), ("product_id", T.LongType()),
                ("add_to_cart_order", T.IntegerType()), ("reordered", T.IntegerType())]

# Declared column types of every table, in stored column order.
SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    ORDERS: [("order_id", T.LongType()), ("user_id", T.LongType()),
             ("eval_set", T.StringType()), ("order_number", T.IntegerType()),
             ("order_dow", T.IntegerType()), ("order_hour_of_day", T.IntegerType()),
             ("days_since_prior_order", T.DoubleType())],
    PRIOR_LINES: _LINE_SCHEMA,
    HOLDOUT_LINES: _LINE_SCHEMA,
    PRODUCTS: [("product_id", T.LongType()), ("product_name", T.StringType()),
               ("aisle_id", T.LongType()), ("department_id", T.LongType())],
    AISLES: [("aisle_id", T.LongType()), ("aisle", T.StringType())],
    DEPARTMENTS: [("department_id", T.LongType()), ("department", T.StringType())],
    INVOICE_LINES: [("invoice_id", T.LongType()), ("product_id", T.LongType()),
                    ("quantity", T.IntegerType()), ("revenue", T.DoubleType())],
    MODEL_FILES: [("path", T.StringType()), ("length", T.LongType()),
                  ("modification_time", T.TimestampType())],
    PRODUCT_FACTORS: [("product_id", T.LongType()), ("factors", T.ArrayType(T.FloatType()))],
    USER_FACTORS: [("user_id", T.LongType()), ("factors", T.ArrayType(T.FloatType()))],
    RULE_PAIRS: [("product_id", T.LongType()), ("companion_id", T.LongType()), ("support", T.DoubleType()),
                 ("confidence", T.DoubleType()), ("lift", T.DoubleType())],
    REQUESTS: [("request_id", T.LongType()), ("user_id", T.LongType()), ("product_id", T.LongType())],
    DELIVERIES: [("order_id", T.LongType()), ("delivered_at", T.TimestampType()),
                 ("received_at", T.TimestampType()), ("n_items", T.IntegerType())],
}

# The six tables of a raw basket extract, in the order jobs report them.
BASKET_TABLES = [ORDERS, PRIOR_LINES, HOLDOUT_LINES, PRODUCTS, AISLES, DEPARTMENTS]
# Those that have an order in each row.
ORDER_TABLES = [ORDERS, PRIOR_LINES, HOLDOUT_LINES]
# The five tables that monitoring checks.
CORE_TABLES = [ORDERS, PRIOR_LINES, PRODUCTS, AISLES, DEPARTMENTS]


def struct_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def missing_columns(df: DataFrame, name: str) -> list[str]:
    """Declared columns of ``name`` that ``df`` lacks, sorted ascending."""
    present = set(df.columns)
    return sorted(c for c, _ in SCHEMAS[name] if c not in present)


def apply_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast declared columns to their types; NaN doubles become NULL."""
    types = dict(SCHEMAS[name])
    cols = []
    for field in df.schema.fields:
        c = field.name
        if c in types:
            expr = F.col(c).cast(types[c])
            if isinstance(types[c], T.DoubleType):
                expr = F.nanvl(expr, F.lit(None).cast("double"))
            cols.append(expr.alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def uncastable(df: DataFrame, name: str) -> list[tuple[str, str]]:
    """Declared columns of ``name``, with their types, that hold a value which the type cannot take."""
    types = {c: t.simpleString() for c, t in SCHEMAS[name]}
    bad = df.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(c) for c, t in types.items()])
    found = bad.first().asDict()
    return [(c, t) for c, t in types.items() if found[c]]


CSV_OPTIONS = {"escape": '"', "quote": '"'}


def _text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files with their file, the start of the part of the file that a task read, and a rising number."""
    return spark.read.text(paths, lineSep="\n").select(
        F.regexp_replace("value", "\r$", "").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("line")).withColumn(
            "odd", (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2)


def csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records (column ``value``) of CSV files whose fields may hold line breaks, without the header of each file.

    Many tasks can read one file: a line begins a record exactly if the quotes
    before it are even in number.  They are counted for each part of a file
    first, then along the lines of each part.  Only records of several lines
    are put together across tasks.
    """
    lines = _text_lines(spark, paths)
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum("odd").alias("n")).select(
        "file", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    along = Window.partitionBy("file", "part").orderBy("line")
    quotes = F.col("earlier") + F.sum("odd").over(along) - F.col("odd")
    marked = (lines.join(parts, ["file", "part"]).withColumn("begins", quotes % 2 == 0)
              .withColumn("header", (F.col("part") == 0) & (F.row_number().over(along) == 1))
              .withColumn("record", F.last(F.when(F.col("begins"), F.col("line")), ignorenulls=True).over(along)))
    alone = marked.where(F.col("begins") & (F.col("odd") == 0) & ~F.col("header") & (F.trim("value") != "")).select("value")
    broken = marked.where(~F.col("begins") | (F.col("odd") == 1))
    # The first lines of a part can belong to the last record of a part before it.
    open_records = broken.groupBy("file", "part").agg(F.max("record").alias("n")).select(
        "file", "part", F.last("n", ignorenulls=True).over(before).alias("open"))
    joined = (broken.join(open_records, ["file", "part"]).groupBy("file", F.coalesce("record", "open").alias("record"))
              .agg(F.sort_array(F.collect_list(F.struct("part", "line", "value"))).alias("lines"), F.max("header").alias("header"))
              .where(~F.col("header")).select(F.array_join("lines.value", "\n").alias("value")))
    return alone.unionByName(joined)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and doubled quotes, all columns as text; empty fields are null.

    Files of one table may order their columns differently.  Files with line
    breaks inside fields are split among tasks like all others.
    """
    lines = _text_lines(spark, path)
    files = lines.groupBy("file").agg(F.min_by("value", F.struct("part", "line")).alias("header"), F.max("odd").alias("broken")).collect()
    groups: dict[tuple[str, int], list[str]] = {}
    for row in sorted(files):
        groups.setdefault((row["header"], row["broken"]), []).append(unquote(row["file"]))
    frames = []
    for (_, broken), paths in groups.items():
        frame = spark.read.options(header=True, **CSV_OPTIONS).csv(paths)
        if broken:
            row = F.from_csv("value", ", ".join(f"`{c}` STRING" for c in frame.columns), CSV_OPTIONS)
            frame = csv_records(spark, paths).select(row.alias("r")).select("r.*")
        frames.append(frame)
    if not frames:
        return spark.read.options(header=True).csv(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).replace("", None)


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a table as stored, without casts."""
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path)
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared types, failing if a declared column is missing."""
    df = read_raw(spark, data_dir, name, fmt)
    missing = missing_columns(df, name)
    if missing:
        raise ValueError(f"table {name} lacks required columns: {', '.join(missing)}")
    return apply_schema(df, name)


class Tables:
    """Lazy, typed handles on the tables of one data folder, or of its newest published version.

    ``buckets`` tells into how many buckets of orders the order and line tables are cut, if they are.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = published(spark, data_dir)
        self.fmt = fmt
        self.buckets = noted_buckets(spark, self.data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        if self.buckets and name in ORDER_TABLES:
            return apply_schema(read_bucketed(self.spark, table_path(self.data_dir, name), self.buckets), name)
        return read_table(self.spark, self.data_dir, name, self.fmt)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, self.fmt)

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def prior_lines(self) -> DataFrame:
        return self[PRIOR_LINES]

    @property
    def holdout_lines(self) -> DataFrame:
        return self[HOLDOUT_LINES]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def aisles(self) -> DataFrame:
        return self[AISLES]

    @property
    def departments(self) -> DataFrame:
        return self[DEPARTMENTS]

    @property
    def invoice_lines(self) -> DataFrame:
        return self[INVOICE_LINES]

    @property
    def model_files(self) -> DataFrame:
        return self[MODEL_FILES]

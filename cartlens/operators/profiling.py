"""Profiling operators: table shapes, nulls, duplicates, value ranges and the
distribution summaries of an exploratory look at basket data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.ordering import running_totals
from cartlens.functions.stats import quantiles_of_counts
from cartlens.session import materialize


def null_profile(df: DataFrame) -> DataFrame:
    """Null count, percentage and type per column, most nulls first (one scan)."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                                 F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return (agg.select("_rows", F.inline(entries))
            .select("column_name", "data_type", "null_count",
                    F.coalesce(F.try_divide(100.0 * F.col("null_count"), F.col("_rows")), F.lit(0.0))
                    .alias("null_pct")))


def null_rates(df: DataFrame, table_name: str, digits: int = 2) -> DataFrame:
    """(table_name, column_name, null_pct rounded, rows) for every stored column."""
    prof = null_profile(df)
    return prof.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.round("null_pct", digits).alias("null_pct"))


def duplicate_profile(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Rows, and surplus rows by whole row and by key (first occurrences not counted)."""
    cols = df.columns
    whole = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    by_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = whole.agg(F.sum("_n").alias("n_rows"), F.sum(F.col("_n") - 1).alias("surplus_whole"),
                  F.lit(0).alias("_k"))
    k = by_key.agg(F.sum(F.col("_n") - 1).alias("surplus_key"), F.lit(0).alias("_k"))
    return (w.join(k, on="_k", how="inner")
            .select(F.lit(name).alias("table_name"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("surplus_whole", F.lit(0)).cast("bigint").alias("surplus_whole"),
                    F.coalesce("surplus_key", F.lit(0)).cast("bigint").alias("surplus_key")))


def value_ranges(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Min, max (as doubles) and distinct non-null count per column.

    Each column is read and counted by itself: several distinct counts in one
    aggregate would copy every row once for each.
    """
    return reduce(DataFrame.unionByName, [
        df.agg(F.min(c).cast("double").alias("min_value"), F.max(c).cast("double").alias("max_value"),
               F.count_distinct(c).alias("n_distinct"))
        .select(F.lit(f"{table}.{c}").alias("column_name"), "min_value", "max_value", "n_distinct") for c in cols])


def range_validation(master: DataFrame) -> DataFrame:
    """Pass flag and percent valid per range rule; a null value is invalid."""
    rules = {
        "order_dow": F.col("order_dow").between(0, 6),
        "order_hour_of_day": F.col("order_hour_of_day").between(0, 23),
        "reordered": F.col("reordered").isin(0, 1),
        "add_to_cart_order": F.col("add_to_cart_order") > 0,
    }
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, pred) in enumerate(rules.items()):
        aggs.append(F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_v{i}"))
    row = master.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"_v{i}").alias("valid"))
                        for i, name in enumerate(rules)])
    return (row.select("_rows", F.inline(entries))
            .select("check", (F.col("valid") == F.col("_rows")).alias("passed"),
                    F.try_divide(100.0 * F.col("valid"), F.col("_rows")).alias("pct_valid")))


def describe_series(df: DataFrame, col: str, series: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of one column.

    ``df`` is computed once, to count each value; all figures come from these
    counts.  The quartiles come from distributed running counts, so a
    continuous column with a value per user never has to fit in one task.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where("v is not null")
    counts = materialize(values.groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    p25, p50, p75 = quantiles_of_counts(counts, "v", [0.25, 0.5, 0.75])
    n, v, c = F.sum("c"), F.col("v"), F.col("c")
    mean = F.lit(counts.agg(F.try_divide(F.sum(v * c), n)).first()[0]).cast("double")
    return counts.agg(F.lit(series).alias("series"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n"), mean.alias("mean"),
                      F.when(n > 1, F.sqrt(F.sum(c * (v - mean) * (v - mean)) / (n - 1))).alias("std"), F.min("v").alias("min"),
                      F.lit(p25).cast("double").alias("p25"), F.lit(p50).cast("double").alias("p50"),
                      F.lit(p75).cast("double").alias("p75"), F.max("v").alias("max"))


def product_line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))


def ranked_counts(counts: DataFrame, value: str = "n_lines", key: str = "product_id") -> DataFrame:
    """Popularity rank 1..n by count descending, then id, for any number of keys."""
    keyed = counts.withColumn("_neg", -F.col(value))
    return running_totals(keyed, ["_neg", key], {"rank": F.lit(1).cast("bigint")}).drop("_neg")

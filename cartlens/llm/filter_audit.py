"""What each text filter removes, alone and after others, in every order of application."""

from __future__ import annotations

import json
from itertools import permutations
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.skew import deal, repeat, shares

SPACES = r"[\x20\x09-\x0D]+"

# The same audit in DuckDB SQL over tables ``documents`` and ``labels``.
FILTER_AUDIT_SQL = Path(__file__).with_name("filter_audit.sql").read_text()


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Conditions on which a text fails: A short, B repetitive, C many capitals, D marks of code or tables."""
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows (id, hash, text, ...) whose text a row with a smaller id has, too.

    A left-semi join on hash, exact text and smaller id.  Its right side holds
    one row for each repeated text, with the smallest id, and copies of a very
    frequent text are dealt over several tasks.
    """
    hot = shares(texts.select("hash"), "hash", texts.count())
    first = (texts.groupBy("hash", "text").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
             .select(F.col("hash").alias("_hash"), F.col("text").alias("_text"), "first"))
    first = repeat(first, "_hash", hot.withColumnRenamed("hash", "_hash")).withColumnRenamed("_share", "_of")
    rows = deal(texts, "hash", hot, "id")
    return rows.join(first, (rows["hash"] == first["_hash"]) & (rows["_share"] == first["_of"])
                     & (rows["text"] == first["_text"]) & (first["first"] < rows["id"]), "left_semi").drop("_share")


def _steps(filters: str) -> str:
    """Every step of every order of the filters, with the bits of its filter and of those before it."""
    rows = []
    for order in permutations(filters):
        bits = [1 << filters.index(x) for x in order]
        rows += [{"filter_order": "".join(order), "step": k + 1, "own": bit, "before": sum(bits[:k])} for k, bit in enumerate(bits)]
    return json.dumps(rows)


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None, copies: str = "E",
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang", quality_col: str = "quality",
                  toxic_col: str = "toxic") -> DataFrame:
    """Apply filters in every order and count, for each part of the documents, what every step does.

    ``failures`` names each filter by one letter and gives the condition, on
    columns ``text`` and ``words``, of failing it (by default ``text_failures``).  The filter
    ``copies`` removes texts that a document with a smaller id has, too.
    Returns part, filter_order, step and the numbers of documents that are kept
    after the step, removed by it, redundant (fail it, but are gone already),
    unique_fails (fail no other filter), good_lost and toxic_lost (removed and
    labelled so), and shapley (removed by this filter, summed over all orders).

    Null texts count as empty, and a null part as the empty string.  Documents
    without an id are never copies; rows with equal ids aren't copies of each
    other, and each is counted.  Of several labels of a document any 1 counts.
    Other columns are ignored.  Empty documents give an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    failures = text_failures(F.col("text"), F.col("words")) if failures is None else failures
    filters = "".join(failures) + copies
    bits = [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())]
    own = texts.withColumn("words", F.array_remove(F.split("text", SPACES), "")).select("id", "hash", "part", sum(bits, F.lit(0)).alias("bits"), F.lit(1).alias("n"))
    copied = later_copies(texts).select("id", "hash", "part", F.lit(1 << len(failures)).alias("bits"), F.lit(0).alias("n"))
    failed = own.unionByName(copied).groupBy("id", "hash", "part").agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
    marks = (labels.where((F.col(quality_col) == 1) | (F.col(toxic_col) == 1)).groupBy(F.col(id_col).alias("id"))
             .agg(F.max(F.coalesce(F.col(quality_col) == 1, F.lit(False)).cast("int")).alias("good"),
                  F.max(F.coalesce(F.col(toxic_col) == 1, F.lit(False)).cast("int")).alias("toxic")))
    combinations = failed.join(marks, "id", "left").groupBy("part", "bits").agg(
        F.sum("n").alias("n"), *[F.sum(F.coalesce(c, F.lit(0)) * F.col("n")).alias(c) for c in ("good", "toxic")])

    steps = F.from_json(F.lit(_steps(filters)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    fails, gone = F.col("bits").bitwiseAND(F.col("own")) > 0, F.col("bits").bitwiseAND(F.col("before")) > 0

    def count(condition: Column, what: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0))

    # A document that fails k filters meets each of them first in 1/k of the orders.
    orders = len(list(permutations(filters)))
    return (combinations.select("*", F.inline(steps)).groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"), count(fails & gone).alias("redundant"),
        count(F.col("bits") == F.col("own")).alias("unique_fails"),
        count(fails & ~gone, "good").alias("good_lost"), count(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * (F.lit(orders) / F.bit_count("bits")).cast("long")).otherwise(0)).alias("shapley")))

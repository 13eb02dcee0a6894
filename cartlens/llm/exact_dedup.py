"""Exact deduplication by content hash, with the bytes compared inside groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def _text_hash(text: Column) -> Column:
    return F.sha2(fold_ascii(text), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalize: Callable[[Column], Column] = fold_ascii,
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Find the documents whose normalised texts are the same bytes.

    Rows are grouped by a 128-bit hash together with the text itself, so that
    equal hashes of different texts never merge; copies collapse before the
    shuffle, so a huge group of copies costs one row per task.  Each group
    keeps the row with the ``smallest`` or ``largest`` id.  Returns one row per
    input row: id, keep_id, group_size, kept, text_sha256 (of the normalised
    text in UTF-8).  Null texts count as empty and equal each other; a row
    with a null id is counted in its group and kept only when no member of the
    group has an id; rows that repeat an id are all returned.  Other columns
    are ignored.  An empty table gives an empty result.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), normalize(F.col(text_col)).alias("body"))
    rows = rows.withColumn("hash", digest(F.col("body")))
    groups = materialize(rows.groupBy("hash", "body").agg(F.count("*").alias("group_size"), best("id").alias("keep_id"))
                         .select("hash", F.sha2("body", 256).alias("text_sha256"), "group_size", "keep_id"))
    members = rows.select("id", "hash", F.sha2("body", 256).alias("text_sha256"))
    clashes = groups.groupBy("hash").count().where("count > 1").limit(1).count()
    # The hash alone tells the group unless different texts share one.
    joined = (members.join(groups, ["hash", "text_sha256"]) if clashes
              else members.join(groups.drop("text_sha256"), "hash"))
    return joined.select(F.col("id").alias(id_col), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """``docs`` without the copies that ``exact_duplicates`` finds; all columns stay as they are.

    A copy is told by id and text, so another text under the same id stays.  Of
    rows that repeat both the id and the text of the row that stays, null ids
    included, one stays.
    """
    found = materialize(exact_duplicates(docs, id_col, text_col, keep)
                        .select(F.col(id_col).alias("_id"), "kept", F.col("text_sha256").alias("_text")))
    gone = found.where(~F.col("kept"))
    same = docs[id_col].eqNullSafe(gone["_id"]) & (_text_hash(docs[text_col]) == gone["_text"])
    left = docs.join(gone, same, "left_anti")
    return one_of_each(left, found.where("kept").select("_id"), id_col, text_col)


def one_of_each(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each id and text; ``ids`` has the id (``_id``) of every row.

    Only rows whose id comes more than once are shuffled with their texts.
    """
    repeated = materialize(ids.groupBy("_id").count().where("count > 1").select("_id"))
    if repeated.isEmpty():
        return docs
    same = docs[id_col].eqNullSafe(repeated["_id"])
    single = (docs.join(repeated, same, "left_semi").select(F.struct("*").alias("row"))
              .select("row", F.col(f"row.{id_col}").alias("id"), _text_hash(F.col(f"row.{text_col}")).alias("text"))
              .dropDuplicates(["id", "text"]).select("row.*"))
    return docs.join(repeated, same, "left_anti").union(single)

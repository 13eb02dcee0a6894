"""Temperature mixing of sources, realised as blocks that all hold the target mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize

# Tokens of a source that are put in order at a time.
CELL_TOKENS = 1_000_000
_PARTS = 16


def about_tokens(text: Column) -> Column:
    """Tokens of a text at about four bytes each, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def mixing_weights(sizes: DataFrame, budget: int, max_repeats: float | None = None,
                   target_entropy: float | None = None) -> DataFrame:
    """Weights proportional to each source's token share to the power of an exponent.

    ``sizes`` has source and tokens.  An exponent of 1 keeps the natural shares,
    0 makes all sources equal.  The exponent is narrowed down, a sixteenth of
    the interval each time, to the smallest one at which no source is repeated
    more than ``max_repeats`` times within ``budget`` tokens and the entropy of
    the weights (in nats) is at most ``target_entropy``.  Returns source,
    tokens, weight and exponent.
    """
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    shares = sizes.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    low, high = 0.0, 1.0 if target_entropy is None else 16.0
    for _ in range(6):
        points = [low + (high - low) * k / _PARTS for k in range(_PARTS + 1)]
        power = F.pow("share", "exponent")
        tried = (shares.withColumn("exponent", F.explode(F.array(*[F.lit(x) for x in points]))).groupBy("exponent")
                 .agg(F.sum(power).alias("norm"), F.sum(power * F.ln("share")).alias("logs"),
                      F.max(power / F.col("share")).alias("most")))
        fits = F.lit(True)
        if max_repeats is not None:
            repeats = F.col("most") / F.col("norm") * budget / (total or 1)
            fits &= repeats <= max(max_repeats, budget / (total or 1)) * (1 + 1e-9)
        if target_entropy is not None:
            fits &= F.ln("norm") - F.col("exponent") * F.col("logs") / F.col("norm") <= target_entropy
        first = tried.where(fits).agg(F.min("exponent")).first()[0]
        at = len(points) - 1 if first is None else min(range(len(points)), key=lambda k: abs(points[k] - first))
        low, high = points[max(0, at - 1)], points[at]
    power = F.pow("share", F.lit(high))
    norm = shares.agg(F.sum(power)).first()[0] or 1.0
    return shares.select("source", "tokens", (power / norm).alias("weight"), F.lit(high).alias("exponent"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                budget: int | None = None, max_repeats: float | None = 2.0, target_entropy: float | None = None,
                block_tokens: int = 4_000_000, seed: int = 17) -> DataFrame:
    """Plan which documents a training run reads, and in which order.

    The budget (by default all tokens of the corpus) is shared out among the
    sources by ``mixing_weights``.  A source passes in random order, anew for
    each pass, until its share is filled; only its last document may go over.
    The result is cut into blocks of about ``block_tokens`` that each hold all
    sources in proportion, in random order within the block.

    Returns one row per use of a document: id, source, pass (from 0), tokens,
    block (from 0) and place in the block (from 1).  A null source is a source
    of its own; a null text counts as one token; rows that repeat an id are
    documents of their own.  Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.to_json(F.struct(F.col(source_col).cast("string").alias("s"))).alias("key"),
                       F.col(source_col).alias("source"), about_tokens(F.col(text_col)).alias("tokens"))
    rows = materialize(rows)
    sizes = materialize(rows.groupBy(F.col("key").alias("source")).agg(F.sum("tokens").alias("tokens")))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    budget = budget or total
    weights = mixing_weights(sizes, budget, max_repeats, target_entropy)
    n_blocks = max(1, -(-budget // block_tokens))
    quotas = materialize(weights.select(F.col("source").alias("key"), F.col("tokens").alias("size"),
                                        (F.col("weight") * budget).alias("quota"))
                         .withColumn("cells", F.ceil(F.col("size") / CELL_TOKENS)))

    chance = lambda *what: F.pmod(F.xxhash64(*what, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    uses = (rows.join(quotas, "key")
            .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("quota") / F.col("size")) - 1)))
            .withColumn("chance", chance("id", "pass")).withColumn("cell", F.floor(F.col("chance") * F.col("cells")))
            .repartition("key", "pass", "cell"))  # spreads a large source over many tasks
    # Running totals in two steps: over the cells of a pass, then inside each cell.
    totals = uses.groupBy("key", "pass", "cell").agg(F.sum("tokens").alias("held"))
    before = Window.partitionBy("key", "pass").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("key", "pass", "cell", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = (Window.partitionBy("key", "pass", "cell").orderBy("chance", "id", "tokens")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (uses.join(starts, ["key", "pass", "cell"])
              .withColumn("at", F.col("pass") * F.col("size") + F.col("start") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
              .where("at < quota")
              .withColumn("block", F.floor(F.col("at") / F.col("quota") * n_blocks)))
    in_block = Window.partitionBy("block").orderBy(chance("id", "pass", F.lit("place")), "id", "pass")
    return placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "pass", "tokens", "block",
                         F.row_number().over(in_block).cast("long").alias("place"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The documents that ``mix_sources`` plans, once for each use, with their columns as they are.

    Rows that repeat both id and source are used equally often.
    """
    # A document takes part in every pass before its last.
    uses = (mix_sources(docs, id_col, source_col, **options)
            .groupBy(F.col(id_col).alias("id"), F.col(source_col).alias("source")).agg(F.max("pass").alias("last")))
    whole = docs.select(F.struct("*").alias("doc"))
    same = F.col(f"doc.{id_col}").eqNullSafe(F.col("id")) & F.col(f"doc.{source_col}").eqNullSafe(F.col("source"))
    return (whole.join(uses, same).select("doc", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))))
            .select("doc.*"))

"""Conversations from reply trees, formatted with a template that can be read back.

Every turn reads ``<|role|>`` + newline + text + ``<|end|>`` + newline.  Inside
texts a backslash makes the next character an ordinary one, so no text can
close its turn or open another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize

END = "<|end|>\n"


def escape(text: Column) -> Column:
    """The text with a backslash after each backslash and each ``<`` that a ``|`` follows."""
    return F.regexp_replace(text, r"\\|<(?=\|)", r"$0\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` (also of a role) was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _ancestors(nodes: DataFrame) -> DataFrame:
    """(conv, leaf, node, back) for every message on the path from a leaf to its root.

    Each self-join doubles the distance that one step covers, so a chain of n
    replies takes log2(n) joins.
    """
    replies = nodes.where("parent is not null").select("conv", F.col("msg").alias("node"), F.col("parent").alias("up"))
    inner = replies.select("conv", F.col("up").alias("msg")).distinct()
    paths = (nodes.join(inner, ["conv", "msg"], "left_anti")
             .select("conv", F.col("msg").alias("leaf"), F.col("msg").alias("node"), F.lit(0).cast("long").alias("back")))
    span = 1
    while not replies.isEmpty():
        further = paths.join(replies, ["conv", "node"]).select("conv", "leaf", F.col("up").alias("node"),
                                                              (F.col("back") + span).alias("back"))
        paths = materialize(paths.unionByName(further))
        onward = replies.select("conv", F.col("node").alias("up"), F.col("up").alias("top"))
        replies = materialize(replies.join(onward, ["conv", "up"]).select("conv", "node", F.col("top").alias("up")))
        span *= 2
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None,
                         learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format root-to-leaf paths of reply trees as conversations.

    ``messages`` has conv_id, message_id and parent_id (BIGINT), role, text and
    score.  A message whose parent is null, missing or not smaller than itself
    starts a tree, so cycles cannot occur.  Branches of a conversation are
    ranked by their mean score, then by the smaller leaf id; ``branches`` keeps
    the best ones (all when None).

    Returns conv_id, leaf_id, rank, n_turns, conversation (the formatted text)
    and loss_mask: start and length, in characters from 0, of every text whose
    role is in ``learn_from``, in order.  Null texts and roles count as empty,
    null scores as 0.  Of rows that repeat a message id one stays, the smallest
    by role and text; rows without a message id are left out.  Messages with a
    null conv_id form a conversation of their own.  Extra columns are ignored;
    an empty table gives an empty result.
    """
    # Structs of a null are equal in joins, nulls are not.
    rows = (messages.where("message_id is not null")
            .groupBy(F.struct("conv_id").alias("conv"), F.col("message_id").alias("msg"))
            .agg(F.min(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                                F.coalesce("score", F.lit(0.0)).alias("score"), "parent_id")).alias("m"))
            .select("conv", "msg", "m.*"))
    rows = materialize(rows)
    known = rows.select("conv", F.col("msg").alias("parent"))
    replies = (rows.where("parent_id < msg").select("conv", "msg", F.col("parent_id").alias("parent"))
               .join(known, ["conv", "parent"], "left_semi"))
    nodes = materialize(rows.select("conv", "msg").join(replies, ["conv", "msg"], "left"))
    paths = _ancestors(nodes)
    by_score = Window.partitionBy("conv").orderBy(F.desc("mean_score"), "leaf")
    ranks = (paths.join(rows.select("conv", F.col("msg").alias("node"), "score"), ["conv", "node"])
             .groupBy("conv", "leaf").agg(F.avg("score").alias("mean_score"))
             .withColumn("rank", F.row_number().over(by_score)))
    if branches is not None:
        ranks = ranks.where(F.col("rank") <= branches)

    head = F.concat(F.lit("<|"), F.regexp_replace("role", r"[\\|]", r"\\$0"), F.lit("|>\n"))
    body = escape(F.col("text"))
    earlier = Window.partitionBy("conv", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    turns = (paths.join(ranks.select("conv", "leaf", "rank"), ["conv", "leaf"])
             .join(rows.select("conv", F.col("msg").alias("node"), "role", "text"), ["conv", "node"])
             .select("conv", "leaf", "rank", "back", head.alias("head"), body.alias("body"),
                     F.col("role").isin(*learn_from).alias("learn"))
             .withColumn("turn", F.concat("head", "body", F.lit(END)))
             .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.length("head")))
    mask = F.struct("start", F.length("body").cast("long").alias("length"))
    return (turns.groupBy("conv", "leaf", "rank")
            .agg(F.count("*").alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("place"), "turn"))).alias("turns"),
                 F.array_sort(F.collect_list(F.when(F.col("learn"), mask))).alias("loss_mask"))
            .select(F.col("conv.conv_id").alias("conv_id"), F.col("leaf").alias("leaf_id"), "rank", "n_turns",
                    F.array_join("turns.turn", "").alias("conversation"), "loss_mask"))


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.split(conversation, r"<\|end\|>\n")
    head = r"(?s)^<\|((?:[^|\\]|\\.)*)\|>\n"
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.regexp_extract(part, head, 1)).alias("role"),
        unescape(F.regexp_replace(part, head, "")).alias("text")))


def read_masked(conversation: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    texts = F.transform(loss_mask, lambda span: unescape(F.substr(conversation, (span["start"] + 1).cast("int"),
                                                                  span["length"].cast("int"))))
    return F.array_join(texts, "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations, to compare data sets by.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text and newline of
    every turn), loss_chars and loss_sha256 (the text to learn from), and
    formatted_chars.
    """
    turns = F.transform(read_turns(F.col("conversation")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = read_masked(F.col("conversation"), F.col("loss_mask"))
    return (formatted.select("conv_id", turns.alias("turns"), learned.alias("learned"), "conversation")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("conversation").cast("long").alias("formatted_chars")))


def reply_chains(turns: DataFrame) -> DataFrame:
    """Messages for ``format_conversations`` from plain conversations, where each turn answers the one before.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn
    (null first), role and text; every row is a message, repeated ones too.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text",
                        F.lit(0.0).alias("score")).withColumn("parent_id", F.nullif(F.col("message_id") - 1, F.lit(0)))

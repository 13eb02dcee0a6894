"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is a set of five-word shingles.  Every shingle sends arrivals of a
Poisson process to the slots of the signature; each slot remembers the shingle
that reached it first.  All have the same rate, however often a shingle is
repeated, so two documents agree on a slot with the Jaccard similarity of their
sets, which is also what links are verified by.  Arrivals later than a document's slowest slot cannot matter, so most
shingles stop after one or two.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import components
from cartlens.llm.exact_dedup import one_of_each
from cartlens.llm.skew import deal, repeat, shares
from cartlens.llm.text import mix, slices, word_hashes, words
from cartlens.session import materialize

SHINGLE_WORDS = 5
SLOTS = 128
# 25 bands of 5 slots find a pair of similarity 0.8 with probability 0.99995.
BANDS, BAND_SLOTS = 25, 5
# Odd multiples of this number are far apart, which keeps numbered hashes independent.
_STEP = 0x9E3779B97F4A7C15
# Documents of a bucket, and about how many bytes of their texts, that one task compares at a time.
BLOCK_ROWS, BLOCK_BYTES = 1000, 1 << 24
# Documents of a bucket that a task joins with what is known of the bucket.
BUCKET_ROWS = 2000


def _step(k: int) -> np.uint64:
    return np.uint64(_STEP * k % (1 << 64))


def shingles(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document as (document, shingle hash).

    A document of fewer than five words is one shingle; one without words has
    none.
    """
    hashes = hashes.astype(np.int64, copy=False).view(np.uint64)
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - SHINGLE_WORDS + 1, 1), 0)
    doc = np.repeat(np.arange(len(lengths)), counts)
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][doc]
    end = offsets[1:][doc]
    value = np.zeros(len(first), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        at = first + k
        word = np.where(at < end, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0)) if len(hashes) else value
        value = mix(value + word + _step(k + 1))
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]


def signatures(doc: np.ndarray, shingle: np.ndarray, n_docs: int) -> np.ndarray:
    """ProbMinHash signatures, one row of ``SLOTS`` shingle hashes for each document.

    Arrivals of one shingle visit the slots in an order of its own, without
    visiting any twice.  Documents without shingles keep zeros.
    """
    reached = np.full(n_docs * SLOTS, np.inf)
    winner = np.zeros(n_docs * SLOTS, dtype=np.uint64)
    time = np.zeros(len(doc))
    start, stride = mix(shingle), mix(shingle ^ _step(1)) | np.uint64(1)
    for k in range(SLOTS):
        noise = (mix(shingle + _step(k + 1)) >> np.uint64(11)).astype(np.float64)
        time = time - np.log((noise + 1) / (1 << 53)) * SLOTS / (SLOTS - k)
        slowest = reached.reshape(n_docs, SLOTS).max(axis=1)
        live = time < slowest[doc]
        if not live.any():
            break
        doc, shingle, time, start, stride = (x[live] for x in (doc, shingle, time, start, stride))
        slot = doc * SLOTS + ((start + stride * np.uint64(k)) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(reached, slot, time)
        won = reached[slot] == time
        winner[slot[won]] = shingle[won]
    return winner.reshape(n_docs, SLOTS)


def _band_keys(hashes: pa.Array) -> pa.Array:
    """The band keys of each document; null for documents without words."""
    parts = []
    for start, end, values, offsets in slices(hashes):
        doc, shingle = shingles(values, offsets)
        signature = signatures(doc, shingle, end - start)
        keys = np.zeros((end - start, BANDS), dtype=np.uint64)
        for band in range(BANDS):
            for slot in range(band * BAND_SLOTS, (band + 1) * BAND_SLOTS):
                keys[:, band] = mix(keys[:, band] + signature[:, slot] + _step(band + 1))
        empty = np.diff(offsets) == 0
        ends = np.arange(0, (end - start + 1) * BANDS, BANDS, dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends, mask=np.append(empty, False)), pa.array(keys.view(np.int64).ravel()))
        parts.append(lists)
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _shingle_sets(hashes: pa.Array) -> pa.Array:
    """The sorted distinct shingles of each document."""
    parts = []
    for start, end, values, offsets in slices(hashes):
        doc, shingle = shingles(values, offsets)
        ends = np.searchsorted(doc, np.arange(end - start + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    """Exact Jaccard similarity of two shingle sets, row by row."""
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = x.values.to_numpy(), y.values.to_numpy()
        common = len(np.intersect1d(x, y, assume_unique=True))
        out.append(common / max(1, len(x) + len(y) - common))
    return pa.array(out, pa.float64())


def _bucket_links(threshold: float):
    """A function that links loose documents to all others of a bucket's block by exact Jaccard similarity."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids, loose = rows["id"].to_numpy(), rows["loose"].to_numpy()
        sizes = rows["shingles"].str.len().to_numpy()
        owner = np.repeat(np.arange(len(rows)), sizes)
        _, column, seen = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True, return_counts=True)
        # A shingle that only one of them has adds nothing to an intersection.
        shared = np.flatnonzero(seen[column] > 1)
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((loose.sum(), len(rows)), dtype=np.float32)
        for low in range(0, (column[-1] + 1) if len(column) else 0, 2048):
            part = slice(*np.searchsorted(column, [low, low + 2048]))
            has = np.zeros((len(rows), 2048), dtype=np.float32)
            has[owner[part], column[part] - low] = 1
            common += has[loose] @ has.T
        similar = common >= threshold * (sizes[loose][:, None] + sizes[None, :] - common)
        x, y = np.nonzero(similar)
        # The smallest id that each document reaches inside the block.
        order, place = np.unique(ids, return_inverse=True)
        x, y = place[np.flatnonzero(loose)[x]], place[y]
        root = np.arange(len(order))
        while (root[x] != root[y]).any():
            np.minimum.at(root, x, root[y])
            np.minimum.at(root, y, root[x])
            root = root[root]
        out = pd.DataFrame({"a": order, "b": order[root]})
        return out[out.a != out.b]

    return link


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``threshold`` or more.

    Copies with the same words collapse to their smallest id first.  The others
    meet in the buckets of their bands.  There each is compared with the member
    that shares most buckets with others.  Documents that are not in that
    member's group afterwards are compared with the whole bucket, block by
    block, so no link between groups is lost, while a huge bucket of copies
    costs one comparison for each of them.  Every link is checked exactly, by
    the Jaccard similarity of the whole texts' shingle sets.

    Returns one row per input row: id, component_id (the smallest id of the
    group), component_size (rows of the group), kept (the row with the smallest
    id).  Null texts and texts without words are groups of their own; so is
    each row with a null id.  Rows that repeat an id share one group, whatever
    their texts.  Other columns are ignored; an empty table gives an empty
    result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    band_keys, shingle_sets, jaccard = (F.arrow_udf(_band_keys, "array<bigint>"),
                                        F.arrow_udf(_shingle_sets, "array<bigint>"), F.arrow_udf(_jaccard, "double"))
    content = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256)
    signed = materialize(rows.where("id is not null").withColumn("bands", band_keys(word_hashes(F.col("text"))))
                         .where("bands is not null")
                         .select("id", content.alias("content"), F.octet_length("text").cast("long").alias("size"), "bands"))
    firsts = signed.groupBy("content").agg(F.min("id").alias("first"))
    copies = materialize(signed.select("id", "content").join(firsts, "content").select("id", "first").distinct())

    entries = (signed.join(copies.where("id = first").select("id"), "id", "left_semi")
               .select("id", "size", F.posexplode("bands").alias("band", "key"))
               .groupBy("id", F.xxhash64("band", "key").alias("bucket")).agg(F.max("size").alias("size")))
    # Buckets with the same members count once.
    shared = (entries.groupBy("bucket").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("members"))
              .where("n > 1"))
    shared = shared.groupBy("n", "members").agg(F.min("bucket").alias("bucket"), F.count("*").alias("times"))
    entries = materialize(entries.join(shared, "bucket").select("id", "bucket", "size", (F.col("n") * F.col("times")).alias("met")))
    sets = (rows.join(entries.select("id").distinct(), "id", "left_semi")
            .select("id", shingle_sets(word_hashes(F.col("text"))).alias("shingles")))
    repeated = not signed.groupBy("id").count().where("count > 1").isEmpty()
    sets = materialize(sets.distinct() if repeated else sets)
    hot = materialize(shares(entries, "bucket", entries.count(), BUCKET_ROWS))

    central = entries.groupBy("id").agg(F.sum("met").alias("met"))
    hubs = (entries.select("id", "bucket").join(central, "id").groupBy("bucket")
            .agg(F.max(F.struct("met", -F.col("id"))).alias("best")).select("bucket", (-F.col("best.col2")).alias("hub")))
    hubs = materialize(hubs)
    pairs = (deal(entries, "bucket", hot, "id").join(repeat(hubs, "bucket", hot), ["bucket", "_share"]).where("id <> hub")
             .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    links = materialize(pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
                        .where(jaccard("left", "right") >= threshold).select("a", "b"))
    groups = components(links)

    grouped = (entries.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("id", "bucket", "size", F.coalesce("component", "id").alias("group")))
    hub_groups = hubs.join(groups, F.col("hub") == F.col("node"), "left").select(
        "bucket", F.coalesce("component", "hub").alias("hub_group"))
    members = (deal(grouped, "bucket", hot, "id").join(repeat(hub_groups, "bucket", hot), ["bucket", "_share"])
               .select("id", "bucket", "_share", "size", (F.col("group") != F.col("hub_group")).alias("loose")))
    blocks_of = lambda rows, size: F.ceil(F.greatest(rows / BLOCK_ROWS, size / BLOCK_BYTES)).cast("int")
    blocks = (members.groupBy("bucket")
              .agg(blocks_of(F.count_if("loose"), F.sum(F.when(F.col("loose"), F.col("size")).otherwise(0))).alias("loose_blocks"),
                   blocks_of(F.count("*"), F.sum("size")).alias("blocks"))
              .where("loose_blocks > 0"))
    members = members.join(repeat(blocks, "bucket", hot), ["bucket", "_share"])
    place = F.xxhash64("id")
    left = (members.where("loose").withColumn("x", F.pmod(place, F.col("loose_blocks")))
            .withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long")))))
    right = (members.withColumn("y", F.pmod(place, F.col("blocks")))
             .withColumn("x", F.explode(F.sequence(F.lit(0).cast("long"), F.col("loose_blocks") - F.lit(1).cast("long"))))
             .withColumn("loose", F.lit(False)))
    meeting = left.select("id", "bucket", "x", "y", "loose").unionByName(right.select("id", "bucket", "x", "y", "loose"))
    more = (meeting.join(sets, "id").groupBy("bucket", "x", "y")
            .applyInPandas(_bucket_links(threshold), "a long, b long"))
    # Different texts under one id belong together.
    same_id = copies.join(copies.groupBy("id").agg(F.min("first").alias("b")), "id").select(F.col("first").alias("a"), "b")
    groups = components(links.unionByName(more).unionByName(same_id))

    grouped = (copies.join(groups, copies["first"] == groups["node"], "left")
               .select("id", F.coalesce("component", "first").alias("component_id")).distinct())
    placed = rows.select("id").join(grouped, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    sizes = placed.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return (placed.join(sizes, "component_id", "left")
            .select(F.col("id").alias(id_col), "component_id", F.coalesce("component_size", F.lit(1)).alias("component_size"),
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of ``near_duplicates``; all columns stay as they are.

    Of rows that repeat both id and text, null ids included, one stays.
    Different texts under the id that stays all stay.
    """
    found = materialize(near_duplicates(docs, id_col, text_col, threshold).select(F.col(id_col).alias("_id"), "kept"))
    gone = found.where(~F.col("kept")).select("_id").distinct()
    left = docs.join(gone, docs[id_col] == gone["_id"], "left_anti")
    return one_of_each(left, found.where("kept").select("_id"), id_col, text_col)

"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on whole numbers, so results are the same however the rows
are dealt over tasks.  The parts of nearby vectors are kept together in blocks
along a Hilbert curve.  A block's smallest box tells which codebook entries can
be the nearest of any of its parts; only those are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.skew import deal, repeat, shares
from cartlens.session import materialize

# Vectors that are sorted together, and parts in a block.
CHUNK, BLOCK = 8192, 16
SCALE = 256
# Squared distances of whole vectors up to this size fit into 64 bits.
LARGEST = 1 << 24


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order in which a Hilbert curve meets ``points`` (rows of whole numbers)."""
    points = points[:, :60]
    n, size = points.shape
    bits = max(1, min(6, 60 // size))
    low = points.min(axis=0)
    wide = int((points - low).max()) + 1
    x = ((points - low) * ((1 << bits) - 1) // wide).T.copy()
    # Skilling's transform of coordinates to the transposed Hilbert index.
    step = 1 << (bits - 1)
    while step > 1:
        below = step - 1
        for i in range(size):
            high = (x[i] & step) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, size):
        x[i] ^= x[i - 1]
    turn, step = np.zeros(n, dtype=np.int64), 1 << (bits - 1)
    while step > 1:
        turn ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= turn
    key = np.zeros(n, dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(size):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return np.argsort(key, kind="stable")


@dataclass
class Blocks:
    """Points in blocks of BLOCK; the last one is filled up with copies of its last point."""

    points: np.ndarray  # blocks x BLOCK x size
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        n, size = points.shape
        blocks = -(-n // BLOCK)
        filled = np.concatenate([points, np.repeat(points[-1:], blocks * BLOCK - n, axis=0)]).reshape(blocks, BLOCK, size)
        counts = np.full(blocks, BLOCK)
        counts[-1] -= blocks * BLOCK - n
        sums = filled.sum(axis=1)
        sums[-1] -= (BLOCK - counts[-1]) * points[-1]
        return cls(filled, filled.min(axis=1), filled.max(axis=1), sums, counts)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which codebook entries (columns) can be the nearest of a point in each block (rows)."""
        nearest = np.zeros((len(self.low), len(entries)), dtype=np.int64)
        farthest = np.zeros_like(nearest)
        for k in range(entries.shape[1]):
            below, above = self.low[:, k, None] - entries[:, k], entries[:, k] - self.high[:, k, None]
            outside = np.maximum(np.maximum(below, above), 0)
            nearest += outside * outside
            across = np.maximum(np.abs(below), np.abs(above))
            farthest += across * across
        return nearest <= farthest.min(axis=1, keepdims=True)

    def assign(self, entries: np.ndarray, which: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the first of equally near ones, and squared distance of the points in blocks ``which``."""
        block, entry = np.nonzero(listed[which])
        points = self.points[which]
        far = np.zeros((len(block), BLOCK), dtype=np.int64)
        for k in range(entries.shape[1]):
            apart = points[block, :, k] - entries[entry, k, None]
            far += apart * apart
        far = far * len(entries) + entry[:, None]
        best = np.minimum.reduceat(far, np.searchsorted(block, np.arange(len(which))), axis=0)
        return best % len(entries), best // len(entries)


def _sorted_chunks(parts: int):
    """A function that turns rows (id, label, vector) into chunks with the parts of each position sorted."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                ids, labels, vectors = batch.slice(start, CHUNK).columns
                sizes = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
                if len(sizes) > 1 or sizes[0] % parts:
                    raise ValueError(f"vectors must have one length, a multiple of {parts}; found {sizes.tolist()}")
                scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
                if np.abs(scaled).max() > LARGEST:
                    raise ValueError(f"components must be between {-LARGEST // SCALE} and {LARGEST // SCALE}")
                cells = scaled.astype(np.int32).reshape(len(ids), parts, -1)
                order = [hilbert_order(cells[:, p].astype(np.int64)) for p in range(parts)]
                flat = np.concatenate([cells[o, p].ravel() for p, o in enumerate(order)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], kind) for x, kind in ((ids, pa.list_(pa.int64())), (labels, pa.list_(pa.string())))]
                    + [pa.array([x], pa.list_(pa.int32())) for x in (np.concatenate(order).astype(np.int32), flat)],
                    ["ids", "labels", "places", "cells"])

    return sort


def _blocks(row: dict, parts: int) -> Iterator[tuple[np.ndarray, Blocks]]:
    """For each position of a chunk: the places of its sorted parts among the ids, and their blocks."""
    places = row["places"].values.to_numpy().reshape(parts, -1)
    cells = row["cells"].values.to_numpy().astype(np.int64).reshape(parts, places.shape[1], -1)
    for p in range(parts):
        yield places[p], Blocks.of(cells[p])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _entry_sums(codebooks: np.ndarray):
    """A function that adds up, for every codebook entry, the parts nearest to it."""
    parts, entries, size = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, size + 1), dtype=np.int64)
        for row in _rows(batches):
            for p, (_, blocks) in enumerate(_blocks(row, parts)):
                listed = blocks.shortlists(codebooks[p])
                alone = listed.sum(axis=1) == 1
                # Blocks with one possible entry go there as a whole.
                np.add.at(sums[p], listed[alone].argmax(axis=1), np.column_stack([blocks.sums[alone], blocks.counts[alone]]))
                which = np.flatnonzero(~alone)
                if len(which):
                    codes, _ = blocks.assign(codebooks[p], which, listed)
                    real = np.arange(BLOCK) < blocks.counts[which, None]
                    codes, points = codes[real], blocks.points[which][real]
                    order = np.argsort(codes, kind="stable")
                    used, starts = np.unique(codes[order], return_index=True)
                    sums[p, used, :size] += np.add.reduceat(points[order], starts, axis=0)
                    sums[p, used, size] += np.diff([*starts, len(codes)])
        flat = sums.reshape(-1, size + 1)
        used = np.flatnonzero(flat[:, size])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(flat[used]), pa.list_(pa.int64()))], ["entry", "sums"])

    return add


def _codes(codebooks: np.ndarray):
    """A function that gives every vector its code and the squared distance to what the code stands for."""
    parts = len(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            n = len(row["ids"])
            codes, errors = np.zeros((n, parts), dtype=np.uint8), np.zeros(n, dtype=np.int64)
            for p, (places, blocks) in enumerate(_blocks(row, parts)):
                nearest, apart = blocks.assign(codebooks[p], np.arange(len(blocks.counts)), blocks.shortlists(codebooks[p]))
                codes[places, p] = nearest.ravel()[:n]
                errors[places] += apart.ravel()[:n]
            text = codes.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [row["ids"].values, row["labels"].values, pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)], pa.string()),
                 pa.array(errors)], ["id", "label", "code", "error"])

    return encode


def train_codebooks(chunks: DataFrame, first: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Codebooks (part x entry x component) after ``rounds`` rounds of assigning all parts and averaging, from ``first``."""
    codebooks = first.copy()
    size = codebooks.shape[2]
    for _ in range(rounds):
        sums = (chunks.select("places", "cells").mapInArrow(_entry_sums(codebooks), "entry long, sums array<long>")
                .groupBy("entry").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(size + 1)]).collect())
        for entry, *total, count in sums:
            codebooks[entry // codebooks.shape[1], entry % codebooks.shape[1]] = [x // count for x in total]
    return codebooks


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Give every vector a code of ``parts`` codebook entries.

    Components count in steps of 1/256.  The codebooks start from the vectors
    with the ``entries`` (256 at most) smallest ids and are improved ``rounds``
    times; an entry that no part is nearest to stays.  Returns one row per
    vector: id, code (two hex digits for each part), error (squared distance in
    those steps), label_error (sum of the errors of its label) and
    codebooks_sha256 (of all entries' components, joined by commas).

    Vectors that are null or empty or hold null or non-finite components are
    left out.  Null labels belong together.  Repeated rows each get a row; of
    different vectors with one id the one with the smaller components comes
    first.  Other columns are ignored.  Without vectors the result is empty.
    Vectors of different lengths stop the job, as do components beyond 65,536.
    """
    value = F.col(vector_col).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(value.isNotNull() & (F.size(value) > 0) & ~bad).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    start = [r["vector"] for r in kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not start:
        none = "code string, error long, label_error long, codebooks_sha256 string"
        return vectors.sparkSession.createDataFrame([], f"id long, {none}").withColumnRenamed("id", id_col)
    if len({len(v) for v in start}) > 1 or len(start[0]) % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    first = np.floor(np.array(start, dtype=np.float64) * SCALE).astype(np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    chunks = materialize(kept.mapInArrow(_sorted_chunks(parts), "ids array<long>, labels array<string>, places array<int>, cells array<int>"))
    codebooks = train_codebooks(chunks, first, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    coded = materialize(chunks.mapInArrow(_codes(codebooks), "id long, label string, code string, error long"))
    hot = shares(coded, "label", coded.count())
    totals = repeat(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label", hot)
    totals = totals.select(F.col("label").alias("_label"), F.col("_share").alias("_of"), "label_error")
    rows = deal(coded, "label", hot, "id")
    return (rows.join(totals, rows["label"].eqNullSafe(totals["_label"]) & (rows["_share"] == totals["_of"]))
            .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))

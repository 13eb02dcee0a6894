"""Text quality from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random vector.  A token's meaning is the sum of
the random vectors of its neighbours over the whole corpus.  Documents pool the
vectors of their tokens; a two-layer network with calibrated probabilities
judges the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.sampling import about_each, temperature
from cartlens.llm.text import mix, slices, token_hashes

# Tokens share this many vectors by their hash.
BUCKETS, SIZE, MARKS = 1 << 14, 32, 2


def _marks(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of the k-th non-zero number in each token's random vector."""
    drawn = mix(values.view(np.uint64) + np.uint64(k + 1))
    return (drawn & np.uint64(SIZE - 1)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def _bucket(values: np.ndarray) -> np.ndarray:
    return (mix(values.view(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Context vectors of all token buckets (unit length), from every neighbouring pair of tokens in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for _, _, values, offsets in slices(batch.column(0)):
                inside = np.ones(max(0, len(values) - 1), dtype=bool)
                inside[offsets[(offsets > 0) & (offsets < len(values))] - 1] = False
                left, right = values[:-1][inside], values[1:][inside]
                for word, other in ((left, right), (right, left)):
                    row = _bucket(word) * SIZE
                    for k in range(MARKS):
                        at, sign = _marks(other, k)
                        total += np.bincount(row + at, sign, minlength=BUCKETS * SIZE)
        table = total.reshape(BUCKETS, SIZE)
        used = np.flatnonzero(np.abs(table).sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.FixedSizeListArray.from_arrays(pa.array(table[used].ravel()), SIZE)
                                          .cast(pa.list_(pa.float64()))], ["bucket", "vector"])

    sums = [F.sum(F.col("vector")[k]).alias(f"v{k}") for k in range(SIZE)]
    rows = (docs.select(token_hashes(F.col(text_col)).alias("tokens")).mapInArrow(count, "bucket long, vector array<double>")
            .groupBy("bucket").agg(*sums).toPandas())
    table = np.zeros((BUCKETS, SIZE))
    table[rows["bucket"].to_numpy(np.int64)] = rows.drop(columns="bucket").to_numpy(np.float64)
    return (table / np.maximum(1e-9, np.linalg.norm(table, axis=1, keepdims=True))).astype(np.float32)


def pooled(tokens: Column, vectors: np.ndarray) -> Column:
    """A document's features: mean, spread and neighbours' likeness of its token vectors, and its length."""

    def pool(lists: pa.Array) -> pa.Array:
        parts = [np.empty((0, 2 * SIZE + 2), np.float32)]
        for start, end, values, offsets in slices(lists):
            out = np.zeros((end - start, 2 * SIZE + 2), dtype=np.float32)
            lengths = np.diff(offsets)
            full = np.flatnonzero(lengths)
            if len(full):
                own = vectors[_bucket(values)]
                for k in range(MARKS):
                    at, sign = _marks(values, k)
                    own[np.arange(len(values)), at] += 0.3 * sign
                alike = np.zeros(len(values), dtype=np.float32)
                alike[1:] = (own[1:] * own[:-1]).sum(axis=1)
                starts, size = offsets[full], lengths[full][:, None]
                alike[starts] = 0
                out[full, :SIZE] = np.add.reduceat(own, starts) / size
                out[full, SIZE:2 * SIZE] = np.sqrt(np.add.reduceat(own * own, starts) / size)
                out[full, 2 * SIZE] = np.add.reduceat(alike, starts) / size[:, 0]
                out[full, 2 * SIZE + 1] = np.log1p(size[:, 0]) / 10
            parts.append(out)
        flat = np.concatenate(parts)
        return pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), flat.shape[1]).cast(pa.list_(pa.float32()))

    return F.arrow_udf(pool, "array<float>")(tokens)


@dataclass
class Network:
    """Two layers: tanh units, then one logit, divided by the temperature."""

    mean: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return (np.tanh((x - self.mean) / self.spread @ self.w1 + self.b1) @ self.w2 + self.b2)[:, 0] / self.temperature

    @classmethod
    def train(cls, x: np.ndarray, y: np.ndarray, hidden: int = 32, passes: int = 40, seed: int = 3) -> Network:
        """Fit by Adam on four fifths of the rows; the rest sets the temperature."""
        held = np.arange(len(x)) % 5 == 4
        rng = np.random.default_rng(seed)
        net = cls(x.mean(axis=0), x.std(axis=0) + 1e-3, rng.normal(size=(x.shape[1], hidden)) / np.sqrt(x.shape[1]),
                  np.zeros(hidden), rng.normal(size=(hidden, 1)) / np.sqrt(hidden), np.zeros(1))
        z, t = ((x - net.mean) / net.spread)[~held], y[~held].astype(float)
        params = [net.w1, net.b1, net.w2, net.b2]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(passes):
            order = rng.permutation(len(z))
            for low in range(0, len(z), 64):
                rows = order[low:low + 64]
                h = np.tanh(z[rows] @ net.w1 + net.b1)
                error = (1 / (1 + np.exp(-np.clip(h @ net.w2 + net.b2, -30, 30))) - t[rows, None]) / len(rows)
                back = error @ net.w2.T * (1 - h * h)
                step += 1
                for p, g, m, v in zip(params, (z[rows].T @ back + 1e-4 * net.w1, back.sum(0), h.T @ error + 1e-4 * net.w2, error.sum(0)),
                                      first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        logit = net.logits(x[held])
        net.temperature = temperature(np.stack([np.zeros_like(logit), logit], axis=1), y[held].astype(int))
        return net


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", held_out: Column | None = None, threshold: float = 0.3,
                  sample_rows: int = 10_000) -> DataFrame:
    """Score every text, having learned from the labelled rows that are not held out.

    Word vectors come from all texts that are not held out; the network learns
    from about ``sample_rows`` of each label.  Returns one row per input row:
    id, held_out, score (the probability of good quality), predicted (1 from
    ``threshold`` on).  Null and empty texts are scored like a text without
    tokens; without labels all scores are 0.5.  Other columns are ignored; an
    empty table gives an empty result.
    """
    held_out = F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 0 if held_out is None else held_out
    held_out = F.coalesce(held_out, F.lit(False))
    learn = docs.where(~held_out).select(id_col, text_col)
    vectors = word_vectors(learn, text_col)
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("_label")).where("_label is not null")
    chosen = about_each(known.join(learn.select(id_col), id_col), sample_rows, id_col, "_label")
    sample = (learn.join(F.broadcast(chosen), id_col)
              .select(F.col(id_col).alias("id"), "_label", pooled(token_hashes(F.col(text_col)), vectors).alias("x")).toPandas()
              .sort_values(["id", "_label"]))
    out = docs.select(F.col(id_col), held_out.alias("held_out"), pooled(token_hashes(F.col(text_col)), vectors).alias("_x"))
    if sample.empty:
        score = F.lit(0.5)
    else:
        net = Network.train(np.stack(sample["x"]).astype(np.float64), sample["_label"].to_numpy())

        def judge(rows: pa.Array) -> pa.Array:
            x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(np.float64)
            return pa.array(1 / (1 + np.exp(-np.clip(net.logits(x), -30, 30))) if len(x) else [], pa.float64())

        score = F.arrow_udf(judge, "double")("_x")
    return (out.select(id_col, "held_out", score.alias("score"))
            .select(id_col, "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted")))

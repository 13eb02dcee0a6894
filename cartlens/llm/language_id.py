"""Language identification from character n-grams.

The model is a sparse multinomial logistic regression on TF-IDF weights of
hashed n-grams, trained online with follow-the-regularised-leader and an
elastic-net penalty; a temperature then calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.sampling import about_each, temperature

BUCKETS = 1 << 14
UNKNOWN = "und"
# Characters of a text that are worked on at a time.
_CHARS = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in a text, in lower case."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), _CHARS):
        part = text[max(0, start - 2):start + _CHARS].lower()
        seen = min(start, 2)  # characters of the part before
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32)
        value = np.zeros(len(codes), dtype=np.uint32)
        for n in range(1, 4):
            if len(codes) < n:
                break
            value = (value[:len(codes) - n + 1] * np.uint32(0x01000193)) ^ (codes[n - 1:] * np.uint32(0x9E3779B1) + np.uint32(n))
            new = value[max(0, seen - n + 1):]
            counts += np.bincount((new ^ (new >> np.uint32(15))) & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """For each n-gram bucket, the number of texts it occurs in; the last number counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found[:-1] += ngram_counts(text or "") > 0
                found[-1] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "n"])

    out = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        values = counts[at] * self.idf[at]
        return at, (values / max(1e-12, np.sqrt((values * values).sum()))).astype(np.float32)

    def probabilities(self, text: str) -> np.ndarray:
        at, values = self.features(text)
        logits = values @ self.weights[at] / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 4,
                      rate: float = 0.5, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights of a softmax regression, learned by FTRL-proximal with both penalties."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((1 + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            w = weights(at)
            logits = values @ w
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            squares = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / rate * w
            n[at] += squares
    return weights(slice(None)).astype(np.float32)


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                         sample_rows: int = 1000) -> LanguageModel | None:
    """Learn from the texts and labels of ``docs``; None if no text has a label.

    Document frequencies come from all of ``docs``.  The regression learns from
    about ``sample_rows`` texts of each language, a fifth of which only set the
    temperature.
    """
    frequencies = document_frequencies(docs.select(text_col))
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    empty = LanguageModel([], idf, np.zeros((BUCKETS, 0), dtype=np.float32))

    def features(texts: pa.Array) -> pa.Array:
        rows = [empty.features(t) for t in texts.to_pylist()]
        return pa.array([{"at": at.astype(np.int32), "value": v} for at, v in rows],
                        pa.struct([("at", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]))

    sample = (about_each(labelled.select(id_col, text_col, label_col), sample_rows, id_col, label_col)
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                      F.arrow_udf(features, "struct<at:array<int>,value:array<float>>")(text_col).alias("x"))
              .select("id", "label", "x.*").toPandas().sort_values(["id", "label"]))
    if sample.empty:
        return None
    languages = sorted(sample["label"].unique())
    labels = sample["label"].map({x: k for k, x in enumerate(languages)}).to_numpy()
    # Without Arrow transfer the session hands over lists.
    rows = [(np.asarray(at, dtype=np.int64), np.asarray(value, dtype=np.float32))
            for at, value in zip(sample["at"], sample["value"], strict=True)]
    held = np.arange(len(rows)) % 5 == 4
    weights = follow_the_leader([r for r, h in zip(rows, held, strict=True) if not h], labels[~held], len(languages))
    logits = np.array([value @ weights[at] for (at, value), h in zip(rows, held, strict=True) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, temperature(logits, labels[held]))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct of lang and score for a text: ``und`` and 0 if it is null or has no letter, or there is no model."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            p = model.probabilities(text or "")
            out.append({"lang": model.languages[int(p.argmax())], "score": float(p.max())})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), F.arrow_udf(predict, "struct<lang:string,score:double>")(text)).otherwise(nothing)


def predict_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                      held_out: Column | None = None, sample_rows: int = 1000) -> DataFrame:
    """Predict the language of every text, having learned from the rows that are not held out.

    Returns one row per input row: id, held_out, lang_pred, score (the
    calibrated probability).  Repeated rows get equal predictions; other
    columns are ignored; an empty table gives an empty result.
    """
    held_out = F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(3)) == 1 if held_out is None else held_out
    held_out = F.coalesce(held_out, F.lit(False))
    model = train_language_model(docs.where(~held_out), id_col, text_col, label_col, sample_rows)
    return (docs.select(F.col(id_col), held_out.alias("held_out"), language_of(F.col(text_col), model).alias("_p"))
            .select(id_col, "held_out", F.col("_p.lang").alias("lang_pred"), "_p.score"))

"""Toxic passages as maximal-scoring runs of words.

Words are told by all their letters and by their first ones, so that inflected
forms also count together.  Each scores its log-odds of standing in toxic rather than clean texts,
with a Dirichlet prior that keeps rare words near zero.  A linear scan finds all
maximal-scoring passages of a text.  How high a clean text of the same length
scores by chance follows an extreme-value distribution, which turns the
passages' scores into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.sampling import about_each
from cartlens.llm.text import slices, words
from cartlens.session import materialize

# A word is looked up by its first four letters, its first six and as a whole; the highest score counts.
STEMS = (4, 6)
FORMS = len(STEMS) + 1


def form_hashes(text: Column) -> Column:
    """For each word of a text, in order, the hashes of its two stems and of the whole word, one after the other."""
    return F.flatten(F.transform(words(text), lambda w: F.array(*[F.xxhash64(F.substring(w, 1, n)) for n in STEMS],
                                                               F.xxhash64(w, F.lit(True)))))


@dataclass
class ToxicityModel:
    """Scores of telling words (by ascending hash), the score of all others, and the chance level's two parameters."""

    hashes: np.ndarray
    scores: np.ndarray
    other: float
    decay: float
    scale: float


def maximal_passages(at: np.ndarray, scores: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages of a text as (first word, last word, score).

    ``at`` and ``scores`` are the places and scores of the words that score
    more than zero or have a score of their own; every other word scores
    ``other``, below zero.  Time is linear in the number of places.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total up to its end
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist(), strict=True):
        total += other * (place - last - 1)
        last = place
        if score <= 0:
            total += score
            continue
        first, left, right = place, total, total + score
        total = right
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= right:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, left, right))
    return [(first, end, right - left) for first, end, left, right in found]


def train_toxicity_model(docs: DataFrame, text_col: str = "text", label_col: str = "toxic", prior: float = 50.0,
                         significance: float = 4.0, margin: float = 0.5, size: int = 20_000) -> ToxicityModel:
    """Learn scores of stems and whole words from all labelled texts; a text counts each of them once, and equal texts count once.

    Each scores its log-odds less ``margin``, so that only clear signs of
    toxicity add up.  The model holds those that score more than zero and
    whose log-odds are at least ``significance`` standard deviations from zero,
    the most certain ``size`` of them.
    """
    labelled = docs.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("int").alias("y"), F.array_distinct(form_hashes(F.col(text_col))).alias("w")).distinct()
    labelled = materialize(labelled)
    counts = labelled.select("y", F.explode("w").alias("word")).groupBy("word").agg(
        F.sum("y").cast("double").alias("bad"), F.sum(1 - F.col("y")).cast("double").alias("good"))
    size_of = F.size("w")
    n_bad, n_good, all_bad, all_good = (float(x or 0) for x in labelled.agg(
        F.sum("y"), F.sum(1 - F.col("y")), F.sum(F.col("y") * size_of), F.sum((1 - F.col("y")) * size_of)).first())
    if not n_bad or not n_good:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -1.0, 1.0, 1.0)
    expected = F.lit(prior) * (F.col("bad") + F.col("good")) / (n_bad + n_good)
    bad, good = F.col("bad") + expected, F.col("good") + expected
    # Shares of all stems and words, so that toxic texts of another length than clean ones tell nothing.
    prior_size = prior * (all_bad + all_good) / (n_bad + n_good)
    odds = F.ln(bad / (all_bad + prior_size - bad + 1)) - F.ln(good / (all_good + prior_size - good + 1))
    certain = (counts.withColumn("score", odds - margin).withColumn("z", odds / F.sqrt(1 / bad + 1 / good))
               .where((F.col("z") >= significance) & (F.col("score") > 0)).orderBy(F.desc("z"), "word").limit(size).toPandas().sort_values("word"))
    # In words, which bring one score each, not in forms.
    length = all_good / n_good / FORMS
    other = -0.05
    # Karlin and Altschul's decay rate: the clean words' mean of exp(decay * score) is 1.
    share = certain["good"].to_numpy() / (n_good * max(1.0, length))
    scores = certain["score"].to_numpy()
    low, high = 1e-6, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        mean = (share * np.exp(np.minimum(middle * scores, 700))).sum() + max(0.0, 1 - share.sum()) * np.exp(middle * other)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return ToxicityModel(certain["word"].to_numpy(np.int64), scores, other, low, 1.0)


def toxicity(text: Column, model: ToxicityModel, most_by_chance: float = 0.5) -> Column:
    """Struct of score (0 to 1) and the toxic passages of a text.

    A passage counts when fewer than ``most_by_chance`` such passages are
    expected in a clean text of this length.  The score is the probability that
    a clean text has no passage as high as the text's best.
    """

    def score(lists: pa.Array) -> pa.Array:
        out = []
        for start, end, values, offsets in slices(lists):
            where = np.minimum(np.searchsorted(model.hashes, values), max(0, len(model.hashes) - 1))
            gains = np.where(model.hashes[where] == values, model.scores[where], 0.0) if len(model.hashes) else np.zeros(len(values))
            gains, offsets = gains.reshape(-1, FORMS).max(axis=1), offsets // FORMS
            at = np.flatnonzero(gains)
            gains, cuts = gains[at], np.searchsorted(at, offsets)
            for row in range(end - start):
                own = slice(cuts[row], cuts[row + 1])
                length = int(offsets[row + 1] - offsets[row])
                passages = maximal_passages(at[own] - offsets[row], gains[own], model.other) if cuts[row] < cuts[row + 1] else []
                chance = [model.scale * length * np.exp(-model.decay * s) for _, _, s in passages]
                out.append({"score": float(np.exp(-min(chance))) if chance else 0.0,
                            "passages": [{"first": f, "last": e, "score": s} for (f, e, s), c in zip(passages, chance, strict=True)
                                         if c < most_by_chance]})
        return pa.array(out, pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
            [("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])))]))

    kind = "struct<score:double,passages:array<struct<first:bigint,last:bigint,score:double>>>"
    return F.arrow_udf(score, kind)(form_hashes(text))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", held_out: Column | None = None, threshold: float = 0.7,
                   sample_rows: int = 10_000) -> DataFrame:
    """Score every text, having learned from labelled rows that are not held out, about ``sample_rows`` of each label.

    Returns one row per input row: id, held_out, score, predicted (1 from
    ``threshold`` on), passages (places of first and last word, and score).
    Null and empty texts score 0; without labels of both kinds all do.  Other
    columns are ignored; an empty table gives an empty result.
    """
    held_out = F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(3)) == 1 if held_out is None else held_out
    held_out = F.coalesce(held_out, F.lit(False))
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("_label")).where("_label is not null")
    learn = docs.where(~held_out).select(id_col, text_col)
    # The chosen rows are few, so the texts need not be shuffled to meet them.
    chosen = about_each(known.join(learn.select(id_col), id_col), sample_rows, id_col, "_label")
    model = train_toxicity_model(learn.join(F.broadcast(chosen), id_col), text_col, "_label")
    return (docs.select(F.col(id_col), held_out.alias("held_out"), toxicity(F.col(text_col), model).alias("_t"))
            .select(id_col, "held_out", "_t.score", (F.col("_t.score") >= threshold).cast("int").alias("predicted"), "_t.passages"))

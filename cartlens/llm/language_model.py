"""Log-probabilities of texts from a log-bilinear neural language model.

A text's words are drawn one after the other: first a word class, given the
classes of the words before, then a word of that class by its share in the
corpus.  The network learns the first step with noise-contrastive estimation;
its probabilities are normalised over all classes.  Word counts cover the whole
corpus and stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize

# At most so many of the most frequent words are held in memory by tasks; every other word is looked up by a join.
FREQUENT = 1 << 17
# The first words are a class each; all others are grouped by their last two characters.
OWN, ENDINGS = 64, 128
CLASSES = OWN + ENDINGS
BEFORE, SIZE, NOISE, BATCH = 3, 16, 16, 2048
# Training reads the corpus once, in this many rounds; a task gets at least this many words of it.
ROUNDS, WORDS_A_TASK = 2, 2_000_000
END = "\n"
# Characters that a task works on at a time; a longer text is taken alone.
_CHARS = 1 << 22


def tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, pa.Array, np.ndarray]]:
    """Cut texts into words with A-Z in lower case, each text followed by END.

    Yields, for runs of rows of bounded size: first row, end row, the number of
    each token in a list of distinct tokens, that list, and the rows' offsets.
    """
    sizes = np.cumsum(np.concatenate([[0], pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)]))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + _CHARS, side="right")) - 1)
        rows = pc.ascii_lower(texts.slice(start, end - start).fill_null(""))
        lists = pc.ascii_split_whitespace(pc.binary_join_element_wise(rows, pa.scalar("x"), " "))
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        words = lists.flatten()
        last = np.cumsum(lengths) - 1
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        coded = words.dictionary_encode()
        at, known = coded.indices.to_numpy().copy(), coded.dictionary
        at[last] = len(known)  # the added word marks the end
        offsets = np.concatenate([[0], np.cumsum(real)[last]])
        yield start, end, at[real], pa.concat_arrays([known, pa.array([END], known.type)]), offsets
        start = end


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all ``texts`` (one column)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, at, known, _ in tokens(batch.column(0)):
                n = np.bincount(at, minlength=len(known))
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([known.take(pa.array(used)).cast(pa.string()), pa.array(n[used])], ["word", "n"])

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending_class(words: pa.Array) -> np.ndarray:
    endings = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    classes = np.array([OWN + crc32(e.encode()) % ENDINGS for e in endings.dictionary.to_pylist()], dtype=np.int64)
    return classes[endings.indices.to_numpy()] if len(words) else np.empty(0, np.int64)


@dataclass
class Vocabulary:
    """The frequent words with their counts, the most frequent first, and the sizes of the corpus and of the word classes."""

    words: pa.Array
    counts: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        # Counts in steps of 1 % tell from which one on fewer than FREQUENT words are left.
        steps = (counts.groupBy(F.floor(F.log2("n") * 64).alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("words"))
                 .orderBy(F.desc("step")).collect())
        least, so_far = None, 0
        for row in steps:
            so_far += row["words"]
            if so_far > FREQUENT:
                break
            least = row["least"]
        top = counts.where(F.col("n") >= F.lit(least)).toPandas().sort_values(["n", "word"], ascending=[False, True])
        words, n = pa.array(top["word"], pa.string()), top["n"].to_numpy(np.int64)
        ending = F.when(F.char_length("word") > 1, F.substring("word", -2, 2)).otherwise(F.col("word"))
        sums = (counts.groupBy((F.crc32(ending) % ENDINGS + OWN).alias("class"))
                .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect())
        total, distinct = np.zeros(CLASSES, dtype=np.int64), np.zeros(CLASSES, dtype=np.int64)
        for row in sums:
            total[row["class"]], distinct[row["class"]] = row["n"], row["words"]
        everything = int(total.sum()), int(distinct.sum())
        # The most frequent words leave the class of their ending.
        np.subtract.at(total, _ending_class(words[:OWN]), n[:OWN])
        np.subtract.at(distinct, _ending_class(words[:OWN]), 1)
        total[:len(n[:OWN])], distinct[:len(n[:OWN])] = n[:OWN], 1
        return cls(words, n, *everything, total, distinct)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among the frequent ones (-1 for others), and its class."""
        place = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        return place, np.where((place >= 0) & (place < OWN), place, _ending_class(words))


def contexts(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The classes of the BEFORE tokens before each token; CLASSES stands for none."""
    place = np.arange(len(classes)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = np.full((len(classes), BEFORE), CLASSES, dtype=np.int16)
    for k in range(1, BEFORE + 1):
        full = np.flatnonzero(place >= k)
        out[full, k - 1] = classes[full - k]
    return out


@dataclass
class Network:
    """Vectors of the classes before (``given``) and of the next class (``next``), the weight of each place, and biases."""

    given: np.ndarray
    next: np.ndarray
    place: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, share: np.ndarray, seed: int = 11) -> Network:
        rng = np.random.default_rng(seed)
        return cls(*(x.astype(np.float32) for x in (
            rng.normal(scale=0.1, size=(CLASSES + 1, SIZE)), rng.normal(scale=0.1, size=(CLASSES, SIZE)),
            np.ones((BEFORE, SIZE)) / np.arange(1, BEFORE + 1)[:, None], np.log(share)[:, None])))

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, f.name).ravel() for f in fields(self)])

    def like(self, flat: np.ndarray) -> Network:
        """A network of the same shape with the numbers of ``flat``."""
        parts, at = [], 0
        flat = flat.astype(np.float32)
        for f in fields(self):
            own = getattr(self, f.name)
            parts.append(flat[at:at + own.size].reshape(own.shape))
            at += own.size
        return Network(*parts)

    def log_probabilities(self, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural logarithm of each class's probability after the classes before it."""
        tables = [(self.given * p).astype(np.float32) for p in self.place]
        following = np.concatenate([self.next, self.bias], axis=1).T.astype(np.float32)
        out = np.empty(len(classes))
        for low in range(0, len(classes), 1024):
            rows = slice(low, low + 1024)
            context = before[rows]
            q = np.ones((len(context), SIZE + 1), dtype=np.float32)
            q[:, :SIZE] = sum(table.take(context[:, k], axis=0) for k, table in enumerate(tables))
            scores = q @ following
            own, top = scores[np.arange(len(scores)), classes[rows]], scores.max()
            scores -= top
            np.exp(scores, out=scores)
            out[rows] = own - top - np.log(np.maximum(scores.sum(axis=1), np.float32(1e-37)))
        return out


def _sums(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For each number below ``size`` the sum of the ``rows`` that ``at`` gives it."""
    width = rows.shape[1]
    return np.bincount((at[:, None] * width + np.arange(width)).ravel(), rows.ravel(), size * width).reshape(size, width)


def learn(net: Network, squares: Network, classes: np.ndarray, before: np.ndarray, share: np.ndarray,
          rng: np.random.Generator, rate: float = 0.1) -> None:
    """One pass of noise-contrastive estimation: tell each class that follows from NOISE classes drawn by their share.

    Steps follow Adagrad, whose sums of squared gradients are ``squares``.
    """
    order, cuts, chance = rng.permutation(len(classes)), np.cumsum(share), np.log(NOISE * share).astype(np.float32)
    classes = classes.astype(np.int16)
    for low in range(0, len(order), BATCH):
        rows = order[low:low + BATCH]
        target, context = classes[rows].astype(np.int64), before[rows].T.astype(np.int64)
        drawn = np.minimum(np.searchsorted(cuts, rng.random(NOISE)), CLASSES - 1)
        q = sum((net.given * p).take(c, axis=0) for c, p in zip(context, net.place, strict=True))
        right, wrong, odds = net.next.take(target, axis=0), net.next[drawn], net.bias[:, 0] - chance
        right_error = 1 / (1 + np.exp(-odds[target] - np.einsum("ts,ts->t", q, right))) - 1
        wrong_error = 1 / (1 + np.exp(-odds[drawn] - q @ wrong.T))
        back = right_error[:, None] * right + wrong_error @ wrong
        following = _sums(target, right_error[:, None] * q, CLASSES)
        np.add.at(following, drawn, wrong_error.T @ q)
        bias = np.bincount(target, right_error, CLASSES) + np.bincount(drawn, wrong_error.sum(axis=0), CLASSES)
        given = [_sums(c, back, CLASSES + 1) for c in context]
        steps = (sum(g * p for g, p in zip(given, net.place, strict=True)), following,
                 np.stack([(g * net.given).sum(axis=0) for g in given]), bias[:, None])
        for f, step in zip(fields(net), steps, strict=True):
            own, total = getattr(net, f.name), getattr(squares, f.name)
            total += step * step / len(rows)
            own -= rate * step / np.sqrt(len(rows) * total)


def train_network(texts: DataFrame, key: Column, words: Vocabulary) -> Network:
    """Learn from all ``texts`` (one column ``text``), dealt over the rounds by ``key``.

    In each round every task goes on from the same network over its own texts;
    their networks are then averaged, weighted by words.
    """
    share = (words.class_total + 1) / (words.class_total + 1).sum()
    net = Network.new(share)
    state = np.concatenate([net.flat(), np.full(net.flat().size, 1.0)])
    tasks = max(1, words.total // WORDS_A_TASK)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares = (net.like(half.copy()) for half in np.split(state, 2))
        seen, rng = 0, np.random.default_rng(7)
        for batch in batches:
            for _, _, at, known, offsets in tokens(batch.column(0)):
                classes = words.look_up(known)[1][at]
                learn(own, squares, classes, contexts(classes, offsets), share, rng)
                seen += len(at)
        if seen:
            numbers = np.concatenate([own.flat(), squares.flat()]).reshape(-1, SIZE) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(numbers))), pa.array(np.full(len(numbers), seen)),
                                              pa.array(list(numbers), pa.list_(pa.float64()))], ["row", "seen", "numbers"])

    for turn in range(ROUNDS):
        mine = texts.where(F.pmod(F.xxhash64(key), F.lit(ROUNDS)) == turn).select("text").coalesce(tasks)
        rows = (mine.mapInArrow(train, "row long, seen long, numbers array<double>").groupBy("row")
                .agg(F.sum("seen").alias("seen"), *[F.sum(F.col("numbers")[k]).alias(f"n{k}") for k in range(SIZE)])
                .orderBy("row").toPandas())
        if len(rows):
            state = (rows.drop(columns=["row", "seen"]).to_numpy() / rows[["seen"]].to_numpy()).ravel()
    return net.like(state[:state.size // 2])


def _measure(words: Vocabulary, net: Network):
    """A function that scores texts as far as the frequent words go, and lists all others."""
    base_size = words.total + 0.5 * (words.distinct + 1)
    inside = np.log10(words.class_total + 0.5 * (words.class_distinct + 1))
    inside[:min(OWN, len(words.counts))] = 0

    def measure(texts: pa.Array) -> pa.Array:
        out = []
        for start, end, at, known, offsets in tokens(texts):
            place, kind = words.look_up(known)
            frequent = place >= 0
            count = np.log10(np.where(frequent, words.counts[place] if len(words.counts) else 0, 0.5) + np.where(frequent, 0.5, 0.5))
            count[~frequent] = 0
            # A word that is a class of its own is certain within it.
            within = np.where(frequent & (place < OWN), 0, count) - inside[kind]
            classes = kind[at]
            score = net.log_probabilities(classes, contexts(classes, offsets)) / np.log(10) + within[at]
            rare = np.flatnonzero(~frequent[at])
            cuts = np.searchsorted(rare, offsets).astype(np.int32)
            sums = [np.add.reduceat(x, offsets[:-1]) for x in (score, count[at], frequent[at].astype(np.int64))]
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(offsets)), pa.array(sums[2]), pa.array(sums[1] - np.diff(offsets) * np.log10(base_size)), pa.array(sums[0]),
                 pa.ListArray.from_arrays(pa.array(cuts), known.take(pa.array(at[rare])).cast(pa.string()))],
                ["n_tokens", "n_known", "base_score", "score", "rare"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct(
            [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.string()))]))

    return measure


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: Column | None = None) -> DataFrame:
    """The log10 probability of every text under a model learned from the texts that are not held out.

    Returns one row per input row: id, held_out, n_tokens (words and one end),
    n_known (those that the learned texts hold), train_tokens (their number
    there), base_score (by word shares alone) and score (by the neural model).
    Null and empty texts consist of their end.  Repeated rows each get a row;
    other columns are ignored; an empty table gives an empty result.
    """
    held_out = F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 1 if held_out is None else held_out
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = docs.where(~F.col("held_out"))
    counts = materialize(word_counts(learned.select("text")))
    words = Vocabulary.of(counts)
    net = train_network(learned, F.col("id"), words)

    kind = "struct<n_tokens:long,n_known:long,base_score:double,score:double,rare:array<string>>"
    measured = docs.select(F.monotonically_increasing_id().alias("row"), "id", "held_out",
                           F.arrow_udf(_measure(words, net), kind)("text").alias("m"))
    # One row for the text itself and one for each rare word; only the latter find a count.
    text = F.struct("id", "held_out", "m.n_tokens", "m.n_known", "m.base_score", "m.score")
    kind = "struct<id:{},held_out:boolean,n_tokens:long,n_known:long,base_score:double,score:double>".format(docs.schema["id"].dataType.simpleString())
    items = measured.select("row", F.explode(F.concat(
        F.array(F.struct(text.alias("text"), F.lit("").alias("word"), F.col("row").alias("text_row"))),
        F.transform("m.rare", lambda w: F.struct(F.lit(None).cast(kind).alias("text"), w.alias("word"), F.lit(-1).cast("long").alias("text_row")))))
        .alias("i")).select("row", "i.*")
    frequent_from = int(words.counts[-1]) if len(words.counts) else None
    others = counts.where(F.coalesce(F.col("n") < frequent_from, F.lit(True))).select("word", F.lit(-1).cast("long").alias("text_row"), "n")
    rare = F.col("text_row") == -1
    parts = items.join(others, ["word", "text_row"], "left").groupBy("row").agg(
        F.max("text").alias("t"), F.count("n").alias("known"),
        F.sum(F.when(rare, F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(0.0)).alias("more"))
    return parts.select(F.col("t.id").alias(id_col), "t.held_out", "t.n_tokens", (F.col("t.n_known") + F.col("known")).alias("n_known"),
                        F.lit(words.total).cast("long").alias("train_tokens"), (F.col("t.base_score") + F.col("more")).alias("base_score"),
                        (F.col("t.score") + F.col("more")).alias("score"))

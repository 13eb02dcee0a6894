"""SentencePiece encoding by a streaming Viterbi search, and exact decoding."""

from __future__ import annotations

import hashlib
import math
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = "\u2581"
# Longest stretch between boundaries whose ids are remembered, and how many are.
_KEPT_CHARS, _KEPT_WORDS = 48, 150_000
_MEMORY = "cartlens_known_words"
# Stretches to search one by one.  Each pattern needs a boundary on every path between certain characters, which is so
# if no piece joins them: letters and other marks, and a character and a space after it; or only the latter; or none.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_WORDS = [(f"[^ ] |[{_LATIN}][^{_LATIN}]|[^ {_LATIN}][{_LATIN}]", f" *[{_LATIN}]+| +[^ {_LATIN}]*|[^ {_LATIN}]+"),
          ("[^ ] ", " +[^ ]*|[^ ]+"), (r"(?!)", r"[\s\S]+")]
# Characters of texts, and stretches, that are worked on at a time.
_CHARS, _STRETCHES = 1 << 20, 1 << 13
_NEVER = float("-inf")


def _known_words(model: str) -> ModuleType:
    """The words that this process knows for a model, whatever task it learned them in.

    Functions travel to the workers with every task, and their globals with
    them; a module of its own stays as long as the process does.
    """
    memory = sys.modules.setdefault(_MEMORY, ModuleType(_MEMORY))
    if getattr(memory, "model", None) != model:
        memory.model, memory.recent, memory.older = model, {}, {}
    return memory


class PieceModel:
    """Pieces of a SentencePiece model with log-probabilities, and the search for the best sequence.

    ``pieces`` maps each piece, with ordinary spaces, to its id and score.
    ``byte_ids`` are the ids of the 256 byte pieces, which spell out characters
    that no piece covers.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.longest = max(map(len, pieces), default=1)
        # Every beginning of a piece; those that are no piece themselves never win.
        self.begun = {piece[:n]: (-1, _NEVER) for piece in pieces for n in range(1, len(piece))} | pieces
        self.byte_score = min((score for _, score in pieces.values()), default=0.0) - 10.0
        size = max([*byte_ids, *(i for i, _ in pieces.values())]) + 1
        self.spelled = np.full(size, b"", dtype=object)
        for piece, (i, _) in pieces.items():
            self.spelled[i] = piece.encode()
        for value, i in enumerate(byte_ids):
            self.spelled[i] = bytes([value])
        self.word = re.compile(next(words for joined, words in _WORDS if not any(re.search(joined, p) for p in pieces)))
        self.name = hashlib.sha256(repr((sorted(pieces.items()), byte_ids)).encode()).hexdigest()
        # The same beginnings as a tree: a state and the next character lead to the next state.
        state = {"": 0} | {text: k for k, text in enumerate(sorted(self.begun), 1)}
        steps = sorted((state[text[:-1]] << 21 | ord(text[-1]), k) for text, k in state.items() if k)
        self.steps, self.leads_to = (np.array(x, dtype=np.int64) for x in zip(*steps, strict=True))
        ends = [(-1, _NEVER), *(self.begun[text] for text in sorted(self.begun))]
        self.piece_of, self.score_of = np.array([i for i, _ in ends], dtype=np.int32), np.array([s for _, s in ends])

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file.

        Byte-pair models hold merge ranks instead of log-probabilities; there
        the r-th piece gets the log-probability of Zipf's law, -ln(r + 1).
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        ranked = all(s <= 0 and s == round(s) for s in scores)
        pieces = {model.id_to_piece(i).replace(_SPACE, " "): (i, -math.log(1 - s) if ranked else s)
                  for i, s in zip(plain, scores, strict=True)}
        by_value = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        return cls(pieces, [by_value[b] for b in range(256)])

    def search(self, text: str) -> array:
        """Ids of the best-scoring sequence of pieces for ``text``.

        Only the positions within the longest piece's reach can still be
        extended.  As soon as their best paths all run through one boundary,
        the ids before it are final: they are put out and forgotten.
        """
        begun, longest, spell = self.begun, self.longest, self.byte_score
        out = array("i")
        base, check, size = 0, 4 * longest, len(text)
        best, back, ids = [0.0] + [_NEVER] * longest, [0] * (longest + 1), [-1] * (longest + 1)
        for start in range(size):
            here, at = best[start - base], start - base + 1
            if here + spell > best[at]:
                best[at], back[at], ids[at] = here + spell, start, -1
            for end in range(start + 1, size + 1):
                found = begun.get(text[start:end])
                if found is None:
                    break
                piece_id, score = found
                if here + score > best[at]:
                    best[at], back[at], ids[at] = here + score, start, piece_id
                at += 1
            best.append(_NEVER)
            back.append(0)
            ids.append(-1)
            if start - base >= check:
                alive = {end for end in range(start + 1, start + longest + 1) if best[end - base] > _NEVER}
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(max(base, back[last - base]))
                shared = alive.pop()
                while shared > start:
                    shared = back[shared - base]
                if shared > base:
                    self._put_out(text, base, shared, back, ids, out)
                    del best[:shared - base], back[:shared - base], ids[:shared - base]
                    base = shared
                check = start - base + longest
        self._put_out(text, base, len(text), back, ids, out)
        return out

    def search_all(self, texts: list[str]) -> Iterator[bytes]:
        """``search`` for many short texts at once; their ids as 32-bit numbers."""
        lengths = np.array([len(t) for t in texts])
        rows, width = np.arange(len(texts)), int(lengths.max())
        codes = np.frombuffer("".join(t.ljust(width) for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, width).T.astype(np.int64)
        best, back = np.full((width + 1, len(texts)), _NEVER), np.zeros((width + 1, len(texts)), dtype=np.int64)
        ids = np.full(best.shape, -1, dtype=np.int32)
        best[0] = 0
        for start in range(width):
            own = np.flatnonzero(lengths > start)
            here, state = best[start, own], np.zeros(len(own), dtype=np.int64)
            spelled = here + self.byte_score > best[start + 1, own]
            best[start + 1, own[spelled]], back[start + 1, own[spelled]] = here[spelled] + self.byte_score, start
            ids[start + 1, own[spelled]] = -1
            for end in range(start + 1, width + 1):
                step = state << 21 | codes[end - 1, own]
                at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                on = np.flatnonzero((self.steps[at] == step) & (lengths[own] >= end))
                if not len(on):
                    break
                own, here, state = own[on], here[on], self.leads_to[at[on]]
                score = here + self.score_of[state]
                better = np.flatnonzero(score > best[end, own])
                to = own[better]
                best[end, to], back[end, to], ids[end, to] = score[better], start, self.piece_of[state[better]]
        path, sizes, spelled = np.zeros((len(texts), width), dtype=np.int32), np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=bool)
        place = lengths.copy()
        while len(rows := rows[place[rows] > 0]):
            piece = ids[place[rows], rows]
            sizes[rows] += 1
            path[rows, width - sizes[rows]] = piece
            spelled[rows] |= piece < 0
            place[rows] = back[place[rows], rows]
        flat, ends = path.tobytes(), np.arange(1, len(texts) + 1) * width * 4
        for text, first, end, by_bytes in zip(texts, (ends - sizes * 4).tolist(), ends.tolist(), spelled.tolist(), strict=True):
            yield self.search(text).tobytes() if by_bytes else flat[first:end]

    def _put_out(self, text: str, base: int, end: int, back: list[int], ids: list[int], out: array) -> None:
        path = []
        while end > base:
            if ids[end - base] >= 0:
                path.append(ids[end - base])
            else:
                path += [self.byte_ids[b] for b in reversed(text[end - 1].encode())]
            end = back[end - base]
        out.extend(reversed(path))

    def _learn(self, words: Iterable[str]) -> dict[str, bytes]:
        """Search all ``words`` that are not known yet; the ids of all but the longest.

        When half the memory is full, what was not used since the last time is forgotten.
        """
        memory = _known_words(self.name)
        if len(memory.recent) > _KEPT_WORDS // 2:
            memory.recent, memory.older = {}, memory.recent
        known, older = memory.recent, memory.older
        missing = set(words).difference(known)
        known.update([(w, older[w]) for w in missing if w in older])
        # By length, so that words searched together need little padding.
        new = sorted((w for w in missing if w not in older and len(w) <= _KEPT_CHARS), key=len)
        for low in range(0, len(new), _STRETCHES):
            part = new[low:low + _STRETCHES]
            known.update(zip(part, self.search_all(part), strict=True))
        return known

    def _spell(self, words: list[str], known: dict[str, bytes]) -> bytes:
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:  # a stretch too long to be remembered
            return b"".join([known.get(w) or self.search(w).tobytes() for w in words])

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Piece ids of whole texts, each of which is taken to begin with a space."""
        start = 0
        while start < len(texts):
            end, size = start + 1, len(texts[start])
            while end < len(texts) and size + len(texts[end]) <= _CHARS:
                size += len(texts[end])
                end += 1
            if size > _CHARS:
                words, parts = self.word.finditer(" " + texts[start]), []
                while some := [m.group() for m in islice(words, _STRETCHES)]:
                    parts.append(self._spell(some, self._learn(some)))
                yield np.frombuffer(b"".join(parts), dtype=np.int32)
            else:
                lists = [self.word.findall(" " + t) for t in texts[start:end]]
                known = self._learn(chain.from_iterable(lists))
                for words in lists:
                    yield np.frombuffer(self._spell(words, known), dtype=np.int32)
            start = end

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text, which is taken to begin with a space."""
        return next(self.encode_all([text]))

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given."""
        return _decode(self.spelled, ids)


def _decode(spelled: np.ndarray, ids: np.ndarray) -> str:
    return b"".join(spelled[ids]).decode("utf-8", "replace")[1:]


def _runs(rows: pa.Array, sizes: pa.Array, most: int) -> Iterator[pa.Array]:
    """Cut an array into runs of rows whose sizes add up to ``most``, or of one larger row."""
    ends = np.cumsum(np.append(0, sizes.fill_null(0).to_numpy(zero_copy_only=False)))
    start = 0
    while start < len(rows):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + most, side="right")) - 1)
        yield rows.slice(start, end - start)
        start = end


def encode_texts(text: Column, model: PieceModel) -> Column:
    """Piece ids (ARRAY<INT>) of a text; empty for an empty text, null for a null one."""

    def encode(texts: pa.Array) -> pa.Array:
        parts, sizes = [np.empty(0, np.int32)], []
        for rows in _runs(texts, pc.binary_length(texts), _CHARS):
            values = rows.to_pylist()
            found = list(model.encode_all([t for t in values if t]))
            parts.append(np.concatenate([np.empty(0, np.int32), *found]))
            lengths = map(len, found)
            sizes += [next(lengths) if t else 0 for t in values]
        gone = np.append(texts.is_null().to_numpy(zero_copy_only=False), False)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32), mask=gone), pa.array(np.concatenate(parts), pa.int32()))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """The text of an array of piece ids."""
    spelled = model.spelled  # all that the tasks need of the model

    def decode(lists: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.string())]
        for rows in _runs(lists, lists.value_lengths(), _CHARS):
            parts.append(pa.array([None if not x.is_valid else _decode(spelled, x.values.to_numpy()) if len(x) else "" for x in rows], pa.string()))
        return pa.concat_arrays(parts)

    return F.arrow_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    Returns one row per input row: id, piece_ids, n_pieces, and restored, which
    tells whether decoding gives the text back.  A null text has null piece_ids,
    0 pieces and counts as restored; an empty one has no pieces.
    """
    model = PieceModel.load(model_path)
    encoded = docs.select(F.col(id_col), F.col(text_col).alias("_text"), encode_texts(F.col(text_col), model).alias("piece_ids"))
    return encoded.select(id_col, "piece_ids", F.coalesce(F.array_size("piece_ids"), F.lit(0)).alias("n_pieces"),
                          decode_pieces(F.col("piece_ids"), model).eqNullSafe(F.col("_text")).alias("restored"))

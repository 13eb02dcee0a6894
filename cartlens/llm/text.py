"""Words and tokens of documents as 64-bit hashes, and their layout in tasks.

Splitting and hashing run in the JVM; tasks that need NumPy then receive flat
arrays of numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = r"[\p{L}\p{M}\p{N}]+"
WORDS_AND_MARKS = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"

# Words that a task works on at a time; a longer document is taken alone.
WORDS_AT_A_TIME = 1 << 16


def words(text: Column) -> Column:
    """The lower-case words of a text in order; null and empty texts have none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORDS), F.lit(0))


def word_hashes(text: Column) -> Column:
    """One 64-bit hash for each lower-case word of a text, in order."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def token_hashes(text: Column) -> Column:
    """One 64-bit hash for each word (case kept) and each run of other marks, in order."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS_AND_MARKS), F.lit(0))
    return F.transform(found, lambda token: F.xxhash64(token))


def slices(lists: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a list array into runs of rows of bounded size.

    Yields first row, end row, the runs' values and the offsets of its rows in
    them.  Null lists count as empty.
    """
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    values = lists.flatten().to_numpy(zero_copy_only=False)
    start = 0
    while start < len(lists):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + WORDS_AT_A_TIME, side="right")) - 1)
        yield start, end, values[ends[start]:ends[end]], ends[start:end + 1] - ends[start]
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x

"""Words of whole texts as 64-bit hashes, computed on the bytes of Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashing works on all texts of a block at once with
numpy, so Python never touches single words.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BREAKS = b" \t\n\x0b\x0c\r"
WORD = "[^\\x20\\x09-\\x0D]+"

_BASE = 0x5851F42D4C957F2D
_K = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93],
    np.uint64,
)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _table(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += 32
    return codes + 1


_CODES = {True: _table(True), False: _table(False)}
#: What each byte belongs to: 0 lies between words, and a word is a run of one other kind.
WORDS = np.ones(256, np.uint8)
WORDS[list(BREAKS)] = 0
#: Letters, digits and everything beyond ASCII are of one kind, punctuation of another.
WITH_PUNCTUATION = np.full(256, 2, np.uint8)
WITH_PUNCTUATION[128:] = 1
WITH_PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
WITH_PUNCTUATION[:33] = 0
LETTERS = (WITH_PUNCTUATION == 1).astype(np.uint8)
LETTERS[48:58] = 0


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of ``h``."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def blocks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets) of runs of rows with about ``size`` bytes.

    A longer text is a block of its own; no text is ever cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(n, 1 << 20), base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"], _powers["down"]


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS, lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and where each text's words begin.

    ``kinds`` says which bytes make up words, ``lower`` treats A-Z as a-z.
    Text ``i`` has the words from ``first[i]`` up to ``first[i + 1]``.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = np.concatenate([[0], kinds[data], [0]])
    change = kind[1:] != kind[:-1]
    change[offsets] = True
    starts = np.flatnonzero(change[:-1] & (kind[1:-1] > 0))
    ends = np.flatnonzero(change[1:] & (kind[1:-1] > 0)) + 1
    up, down = _power(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[lower][data] * up[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and where each text's runs begin."""
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    h = words[:m] * _K[0]
    for j in range(1, n):
        h += words[j : m + j] * _K[j]
    inside = np.arange(m) + n <= np.repeat(first[1:], np.diff(first))[:m]
    return mixed(h[inside]), np.concatenate([[0], np.cumsum(inside)])[np.minimum(first, m)]

"""Vectorised hashes of words and word windows over Arrow text columns.

Words are maximal runs of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  A word's hash is a polynomial over its bytes,
read off one running sum, so a column is hashed by a handful of numpy passes
whatever the number of words; a window's hash is read off a running sum over
word hashes in the same way.  Both are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
"""Bytes hashed at once; longer only where a single word is."""

BYTE_BASE = 0x9E3779B97F4A7C15
WINDOW_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _power_pair(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``size`` of each."""
    size = 1 << max(16, int(size).bit_length())
    return _powers(base, size), _powers(pow(base, -1, 1 << 64), size)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row starts; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; words end where a row ends."""
    space = np.ones(len(data) + 1, bool)
    np.take(_IS_SPACE, data, out=space[:-1])
    word = ~space
    starts = word[:-1].copy()
    starts[1:] &= space[:-2]
    ends = word[:-1] & space[1:]
    inner = rows[(rows > 0) & (rows < len(data))]
    starts[inner] |= word[inner]
    ends[inner - 1] |= word[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and the index of each row's first word.

    ``fold_case`` reads A-Z as a-z.
    """
    data, rows = text_bytes(texts)
    starts, ends = word_bounds(data, rows)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + SEGMENT_BYTES, side="right")))
        piece = data[first : ends[upto - 1]]
        if fold_case:
            piece = _LOWER[piece]
        powers, inverses = _power_pair(BYTE_BASE, len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers[: len(piece)], out=sums[1:])
        low, high = starts[at:upto] - first, ends[at:upto] - first
        hashes[at:upto] = (sums[high] - sums[low]) * inverses[low]
        at = upto
    return mix(hashes), np.searchsorted(starts, rows)


def window_hashes(words: np.ndarray, width: int, base: int = WINDOW_BASES[0]) -> np.ndarray:
    """Hash of the ``width`` consecutive words that start at each word, rows disregarded."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    powers, inverses = _power_pair(base, len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[: len(words)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverses[: len(words) - width + 1])


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to before its end, as a window of that width would have."""
    powers, inverses = _power_pair(WINDOW_BASES[0], len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[: len(words)])])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def row_of_words(first_words: np.ndarray) -> np.ndarray:
    """The row that each word belongs to."""
    return np.repeat(np.arange(len(first_words) - 1), np.diff(first_words))


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most_bytes`` of text, or one longer row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(at, upto - at)
        at = upto
    pa.default_memory_pool().release_unused()


def hashes_around(words: np.ndarray, starts: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of words without the word ``at``: in order, and from the word after it round to the one before.

    Each equals the hash that a window of those words would have.
    """
    powers, inverses = _power_pair(WINDOW_BASES[0], len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[: len(words)])])
    before = (sums[at] - sums[starts]) * inverses[starts]
    after = (sums[ends] - sums[at + 1]) * inverses[at + 1]
    return mix(before + after * powers[at - starts]), mix(after + before * powers[ends - at - 1])

"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Words and windows are compared by 64-bit fingerprints,
which do not depend on the batch a text arrives in.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20      # text handled at once in a task; a longer single text is a slice of its own

_MASK = 2**64
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(b" \t\n\v\f\r")] = True

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32         # A to Z only
LETTERS = LOWER.copy()     # lower case, with ASCII marks between words taken for spaces
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32

_BYTE_CODE = np.random.default_rng(20240917).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """All words of a slice of texts; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    code: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(step: int, n: int) -> np.ndarray:
    """step**0, step**1, ... modulo 2**64; kept for the next slice."""
    if step not in _powers or len(_powers[step]) < n:
        table = np.full(max(n, 1024), step, np.uint64)
        table[0] = 1
        _powers[step] = np.cumprod(table, dtype=np.uint64)
    return _powers[step][:n]


def _range_codes(values: np.ndarray, step: int, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Fingerprint of values[lo:hi] for many ranges: differences of one running sum, shifted to a common origin."""
    n = len(values) + 1
    total = np.zeros(n, np.uint64)
    np.cumsum(values * _power(step, n)[:-1], dtype=np.uint64, out=total[1:])
    return mix((total[hi] - total[lo]) * _power(pow(step, -1, _MASK), n)[lo])


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    edges = [0, *cuts.tolist(), batch.num_rows]
    for lo, hi in zip(edges, edges[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def split_words(texts: pa.Array, table: np.ndarray = AS_IS) -> Words:
    """Words of every text after translating its bytes with ``table``; null counts as empty."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if table is not AS_IS:
        data = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    opens[borders] = inside[borders + 1]            # a word never runs over the end of its text
    closes[borders - 1] = inside[borders]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    code = _range_codes(_BYTE_CODE[data], _BYTE_STEP, start, end)
    return Words(code, np.searchsorted(start, offsets), start, end, data)


def stem_codes(words: Words, size: int) -> np.ndarray:
    """Fingerprint of each word's first ``size`` bytes; a word no longer than that keeps its own."""
    return _range_codes(_BYTE_CODE[words.data], _BYTE_STEP, words.start, np.minimum(words.end, words.start + size))


def window_codes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window of ``size`` words inside one text: index of its first word, and its fingerprint."""
    counts = np.diff(words.first)
    last = np.repeat(words.first[1:], counts)
    start = np.flatnonzero(np.arange(len(last)) + size <= last)
    return start, _range_codes(words.code, _WORD_STEP, start, start + size)


def span_codes(words: Words, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Fingerprints of the words lo to hi of many spans; equal to those of windows with the same words."""
    return _range_codes(words.code, _WORD_STEP, lo, hi)

"""Finding benchmark items in documents by a prefix-filtered set join.

A benchmark item is a set of windows of ten words, and a window is a set of five-word shingles.  Whoever contains a
window contains all its shingles, so one of them is enough to look for.  The shingles are ordered by how often they
occur in all documents, and each window is joined on its rarest one, its prefix.  Where a prefix turns up in a
document, its place says where the window would have to start.  If the document has room for it there, the words
themselves are compared.

The windows travel to the tasks, in blocks of bounded size.  The documents pass every block in turn and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored
from revlens.llm.words import LETTERS, Words, span_codes, split_words, text_slices, window_codes

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BLOCK_WINDOWS = 1 << 18    # about so many windows are in a task's memory at once
CANDIDATES_AT_ONCE = 1 << 20

_WINDOWS = "item_id long, size int, code long, shingles array<long>"
_FOUND = "doc_id long, text string, n_words long, passages array<struct<start:int,end:int>>, items array<long>"
_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Codes:
    """A set of fingerprints with a small table of bits in front, which turns most strangers away."""

    def __init__(self, codes: np.ndarray):
        self.sorted = np.sort(codes)
        self._bits = np.zeros(1 << 20, bool)
        self._bits[self.sorted & np.uint64(len(self._bits) - 1)] = True

    def places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which ``codes`` are in the set, and from where to where in ``sorted`` they stand."""
        at = np.flatnonzero(self._bits[codes & np.uint64(len(self._bits) - 1)])
        lo, hi = (np.searchsorted(self.sorted, codes[at], side) for side in ("left", "right"))
        known = hi > lo
        return at[known], lo[known], hi[known]


class Prefixes(NamedTuple):
    """Windows by their prefix, for one length of shingles; all arrays are in the order of ``prefix.sorted``."""

    prefix: Codes
    offset: np.ndarray         # words of the window before the prefix
    size: np.ndarray
    code: np.ndarray
    item: np.ndarray


def _cut_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item with its shingles; an item of fewer words than a window is one."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, rows = split_words(part.column("text"), LETTERS), []
            for item, first, last in zip(part.column("item_id").to_pylist(), words.first.tolist(), words.first[1:].tolist()):
                if last > first:
                    size = min(WINDOW_WORDS, last - first)
                    shingle = min(SHINGLE_WORDS, size)
                    start = np.arange(first, last - size + 1)
                    at = np.arange(first, last - shingle + 1)
                    parts = np.lib.stride_tricks.sliding_window_view(span_codes(words, at, at + shingle).view(np.int64), size - shingle + 1)
                    rows += [(item, size, c, p) for c, p in zip(span_codes(words, start, start + size).view(np.int64).tolist(), parts)]
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[c.split()[0] for c in _WINDOWS.split(", ")])


def _count(batches: Iterator[pa.RecordBatch], shingles: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each of ``shingles`` occurs in a slice of the documents."""
    known = {length: Codes(codes) for length, codes in shingles.items()}
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"), LETTERS)
            for length, codes in known.items():
                _, lo, _ = codes.places(window_codes(words, length)[1])
                at, n = np.unique(lo, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.sorted[at].view(np.int64)), pa.array(n)], names=["code", "n"])


def _by_prefix(windows: pa.Table, frequency: dict[int, int]) -> dict[int, Prefixes]:
    """The windows under their rarest shingle; those with a shingle that no document has are left out."""
    found: dict[int, list] = {}
    for item, size, code, shingles in zip(*(windows.column(c).to_pylist() for c in ("item_id", "size", "code", "shingles"))):
        times = [frequency.get(s, 0) for s in shingles]
        if min(times):
            offset = times.index(min(times))
            found.setdefault(size - len(shingles) + 1, []).append((shingles[offset], offset, size, code, item))
    ordered = {}
    for length, rows in found.items():
        prefix, offset, size, code, item = zip(*rows)
        codes = np.array(prefix, np.int64).view(np.uint64)
        order = np.argsort(codes)
        ordered[length] = Prefixes(Codes(codes), np.array(offset)[order], np.array(size)[order], np.array(code, np.int64).view(np.uint64)[order],
                                   np.array([-1 if i is None else i for i in item])[order])
    return ordered


def _matches(words: Words, own: Prefixes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start of each window found in the words, and which window it is."""
    start, code = window_codes(words, length)
    at, lo, hi = own.prefix.places(code)
    part = np.cumsum(hi - lo) // CANDIDATES_AT_ONCE
    for k in np.unique(part):
        a, b, n = start[at[part == k]], lo[part == k], (hi - lo)[part == k]
        window = np.repeat(b - np.cumsum(n) + n, n) + np.arange(n.sum())
        first = np.repeat(a, n) - own.offset[window]
        text = np.searchsorted(words.first, np.repeat(a, n), side="right") - 1
        fits = (first >= words.first[text]) & (first + own.size[window] <= words.first[text + 1])
        first, window = first[fits], window[fits]
        same = span_codes(words, first, first + own.size[window]) == own.code[window]
        yield first[same], window[same]


def _search(batches: Iterator[pa.RecordBatch], prefixes: dict[int, Prefixes]) -> Iterator[pa.RecordBatch]:
    """Documents with the passages and items found so far and in this block."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"), LETTERS)
            edge = np.zeros(len(words.code) + 1, np.int64)
            items = [set(known) for known in part.column("items").to_pylist()]
            for k, known in enumerate(part.column("passages").to_pylist()):
                for p in known:
                    edge[words.first[k] + p["start"]] += 1
                    edge[words.first[k] + p["end"]] -= 1
            for length, own in prefixes.items():
                for first, window in _matches(words, own, length):
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + own.size[window], -1)
                    text = np.searchsorted(words.first, first, side="right") - 1
                    for k, item in np.unique(np.stack([text, own.item[window]]), axis=1).T.tolist():
                        items[k].add(item)
            hit = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
            border = np.zeros(len(hit), bool)
            border[words.first] = True                       # a passage ends with its text
            opens = np.flatnonzero(hit[1:] & (~hit[:-1] | border[:-1]))
            closes = np.flatnonzero(hit[1:-1] & (~hit[2:] | border[1:-1])) + 1
            text = np.searchsorted(words.first, opens, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array((x - words.first[text]).astype(np.int32)) for x in (opens, closes)], ["start", "end"])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("text"), pa.array(np.diff(words.first)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(items) + 1)).astype(np.int32)), spans).cast(_PASSAGES),
                pa.array([sorted(i) for i in items], pa.list_(pa.int64())),
            ], names=["doc_id", "text", "n_words", "passages", "items"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, passages and items.

    ``passages`` lists where the document repeats benchmark items, as struct(start, end) in words, the end exclusive;
    passages that overlap or touch are one.  ``items`` has the item_id of every item with a window in the document.
    Words are runs of letters and digits (A to Z in lower case) and of characters beyond ASCII.  A null or empty text has
    none, and such an item is never found.  An item_id that repeats, or is null, counts once; null becomes -1.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    """
    windows = stored(benchmark.select("item_id", "text").mapInArrow(_cut_items, _WINDOWS), "benchmark_windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<start:int,end:int>>").alias("passages"), F.array().cast("array<long>").alias("items"))
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == block).toArrow()      # about BLOCK_WINDOWS rows
        shingles: dict[int, set] = {}
        for size, codes in zip(own.column("size").to_pylist(), own.column("shingles").to_pylist()):
            shingles.setdefault(size - len(codes) + 1, set()).update(codes)
        packed = {length: np.array(list(codes), np.int64).view(np.uint64) for length, codes in shingles.items()}
        counts = docs.select("text").mapInArrow(partial(_count, shingles=packed), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
        frequency = {r["code"]: r["n"] for r in counts.collect()} if packed else {}            # of this block's shingles alone
        found = found.mapInArrow(partial(_search, prefixes=_by_prefix(own, frequency)), _FOUND)
    return found.drop("text")

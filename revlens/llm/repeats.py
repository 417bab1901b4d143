"""Removing passages that repeat an earlier document, word for word.

A passage counts as repeated when a window of 50 words also occurs in a document with a smaller doc_id.

1. *Anchors.*  Every document is indexed by its non-overlapping blocks of 25 words and probes the index
   with each of its rolling 25-word windows.  Any 50 consecutive words contain one whole block, so no
   repeat is missed.
2. *Extension.*  Around each hit, all 50-word windows that contain it are matched between the documents.
   The union of the matching windows is the maximal repeat.

Fingerprints travel in packed rows, one per batch and bucket.  What a batch can settle by itself is
settled there, so a passage shared by very many documents sends a few fingerprints per batch, not one
per document.  A bucket needs memory for its share of the fingerprints: ``buckets`` (by default the
number of shuffle partitions) should grow with the corpus, at about 10 million words each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from revlens.llm.cells import whole_groups
from revlens.llm.words import Words, mix, split_words, text_slices, window_codes

WINDOW_WORDS = 50
BLOCK_WORDS = 25           # a window holds a whole block if WINDOW_WORDS >= 2 * BLOCK_WORDS - 1

_PACKED = "cell int, settled boolean, docs binary, sizes binary, places binary, codes binary"
_PLACES = "doc_id long, places array<int>"


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight next to each other, which compress well when most values are small."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unplaned(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _row(cell: int, settled: bool, doc: np.ndarray, place: np.ndarray, code: np.ndarray) -> tuple:
    """Entries sorted by document, with each document written once."""
    start = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1)) if len(doc) else np.zeros(0, np.int64)
    return (cell, settled, _planes(doc[start]), _planes(np.diff(np.append(start, len(doc))).astype(np.int32)),
            _planes(place.astype(np.int32)), _planes(code))


def _entries(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc, place and code of all entries of the packed rows; settled ones have no code."""
    docs, places, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, kind)]
    for row in table.select(["docs", "sizes", "places", "codes"]).to_pylist():
        docs.append(np.repeat(_unplaned(row["docs"], np.int64), _unplaned(row["sizes"], np.int32)))
        places.append(_unplaned(row["places"], np.int32))
        codes.append(_unplaned(row["codes"], kind))
    return np.concatenate(docs), np.concatenate(places), np.concatenate(codes)


def _packed(cell: np.ndarray, buckets: int, settled: bool, doc: np.ndarray, place: np.ndarray, code: np.ndarray) -> list[tuple]:
    """One packed row for each cell that has entries."""
    order = np.argsort(cell.astype(np.int32), kind="stable")
    edges = np.searchsorted(cell[order], np.arange(buckets + 1))
    parts = ((c, order[edges[c]:edges[c + 1]]) for c in np.flatnonzero(np.diff(edges)).tolist())
    return [_row(c, settled, doc[own], place[own], code[:0] if settled else code[own]) for c, own in parts]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=[c.split()[0] for c in _PACKED.split(", ")])


def _by_code(code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by code, the start of each distinct code in it, and for each entry the number of its code."""
    order = np.argsort(code, kind="stable")
    start = np.concatenate([[0], np.flatnonzero(np.diff(code[order])) + 1])
    number = np.empty(len(code), np.int64)
    number[order] = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(code))))
    return order, start, number


def _anchored(doc: np.ndarray, place: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries hit: windows equal to a block of an earlier document, and blocks hit by a later one.

    Also which entries others still need: for each code its earliest block and its latest window.
    """
    order, start, number = _by_code(code)
    block = place % BLOCK_WORDS == 0
    first = np.minimum.reduceat(np.where(block, doc, np.iinfo(np.int64).max)[order], start)[number]
    last = np.maximum.reduceat(doc[order], start)[number]
    return (first < doc) | (block & (last > doc)), (block & (doc == first)) | (doc == last)


def _repeated(doc: np.ndarray, place: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows also start in an earlier document; others still need the earliest of each code."""
    order, start, number = _by_code(code)
    first = np.minimum.reduceat(doc[order], start)[number]
    return first < doc, first == doc


Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _rolling_blocks(words: Words, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return window_codes(words, BLOCK_WORDS)


def _windows_at_hits(words: Words, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The 50-word windows that contain a hit block."""
    near = np.zeros(len(words.code) + 1, np.int64)
    hits = part.column("places")
    sizes = np.diff(hits.offsets.to_numpy()) if len(hits) else np.zeros(0, np.int64)
    sizes = np.where(hits.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    own = np.repeat(words.first[:-1], sizes)
    at = own + hits.flatten().to_numpy()
    np.add.at(near, np.maximum(own, at - (WINDOW_WORDS - BLOCK_WORDS)), 1)
    np.add.at(near, at + 1, -1)
    start, code = window_codes(words, WINDOW_WORDS)
    wanted = np.cumsum(near)[start] > 0
    return start[wanted], code[wanted]


def _send(batches: Iterator[pa.RecordBatch], choose: Callable, rule: Rule, kind: type, buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack the fingerprints of each slice of texts by bucket, and apart from them what the slice settles itself."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            at, code = choose(words, part)
            if not len(at):
                continue
            index = np.searchsorted(words.first, at, side="right") - 1
            doc, place = part.column("doc_id").to_numpy()[index], at - words.first[index]
            hit, needed = rule(doc, place, code)
            cell, code = (code >> np.uint64(40)).astype(np.int64) % buckets, code.astype(kind)
            rows = []
            for settled, chosen in ((True, hit), (False, ~hit | needed)):
                rows += _packed(cell[chosen], buckets, settled, doc[chosen], place[chosen], code[chosen])
            yield _batch(rows)


def _match(batches: Iterator[pa.RecordBatch], rule: Rule, kind: type, buckets: int) -> Iterator[pa.RecordBatch]:
    """Hits of each bucket, packed by a share of the documents."""
    for table, starts in whole_groups(batches):
        for lo, hi in zip(starts.tolist(), starts[1:].tolist()):
            own = table.slice(lo, hi - lo)
            doc, place, _ = _entries(own.filter(own.column("settled")), kind)
            open_doc, open_place, code = _entries(own.filter(pc.invert(own.column("settled"))), kind)
            if len(code):
                hit = rule(open_doc, open_place, code)[0]
                doc, place = np.concatenate([doc, open_doc[hit]]), np.concatenate([place, open_place[hit]])
            if len(doc):
                order = np.argsort(doc, kind="stable")
                doc, place = doc[order], place[order]
                share = (mix(doc.view(np.uint64)) >> np.uint64(33)).astype(np.int64) % buckets
                yield _batch(_packed(share, buckets, True, doc, place, code))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places of each document in one list."""
    for table, starts in whole_groups(batches):
        for lo, hi in zip(starts.tolist(), starts[1:].tolist()):
            doc, place, _ = _entries(table.slice(lo, hi - lo), np.uint64)
            order = np.argsort(doc, kind="stable")
            doc, place = doc[order], place[order]
            start = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1))
            offsets = pa.array(np.append(start, len(doc)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(doc[start]), pa.ListArray.from_arrays(offsets, pa.array(place))],
                                             names=["doc_id", "places"])


def _places(texts: DataFrame, choose: Callable, rule: Rule, kind: type, buckets: int) -> DataFrame:
    """(doc_id, places): where in each document the rule hits, over the whole corpus."""
    step = {"rule": rule, "kind": kind, "buckets": buckets}
    sent = texts.mapInArrow(partial(_send, choose=choose, **step), _PACKED)
    hits = sent.repartition(buckets, "cell").sortWithinPartitions("cell").mapInArrow(partial(_match, **step), _PACKED)
    return hits.repartition(buckets, "cell").sortWithinPartitions("cell").mapInArrow(_gather, _PLACES)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            gone = np.zeros(len(words.code) + WINDOW_WORDS + 1, np.int64)
            hits = part.column("places")
            sizes = np.where(hits.is_valid().to_numpy(zero_copy_only=False), np.diff(hits.offsets.to_numpy()), 0)
            at = np.repeat(words.first[:-1], sizes) + hits.flatten().to_numpy()
            np.add.at(gone, at, 1)
            np.add.at(gone, at + WINDOW_WORDS, -1)
            removed = np.cumsum(gone)[:len(words.code)] > 0
            # Kept words with one space behind each; the last space of a text is cut off again.
            kept = np.flatnonzero(~removed)
            size = words.end[kept] - words.start[kept] + 1
            edges = np.concatenate([[0], np.cumsum(size)])
            data = np.append(words.data, np.uint8(32))
            source = np.repeat(words.start[kept] - edges[:-1], size) + np.arange(edges[-1])
            source[edges[1:] - 1] = len(words.data)
            text = data[source].tobytes()
            first = edges[np.searchsorted(kept, words.first)]
            texts = [text[a:max(a, b - 1)] for a, b in zip(first.tolist(), first[1:].tolist())]
            n_words = np.diff(words.first)
            n_kept = np.diff(np.searchsorted(kept, words.first))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words), pa.array(n_words - n_kept), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text.

    Every word covered by a 50-word window that also starts in a document with a smaller doc_id is
    removed; ``kept_text`` has the other words, joined by one space.  Windows are judged on the input, so
    the earliest copy of a passage stays whole.  A null text has no words.  A passage repeated only
    within one document stays.  ``docs`` needs a unique doc_id and a text; other columns are ignored.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")
    # Half a fingerprint will do for anchors: a chance hit only has a few more windows compared in full.
    anchors = _places(texts, _rolling_blocks, _anchored, np.uint32, buckets)
    # Left joins, twice on the same rows: the texts are shuffled once and the exchange is used again.
    repeated = _places(texts.join(anchors, "doc_id", "left"), _windows_at_hits, _repeated, np.uint64, buckets)
    return (texts.join(repeated, "doc_id", "left")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string"))

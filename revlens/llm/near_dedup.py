"""Near-duplicate documents by MinHash signatures and exact Jaccard similarity.

Every document is a set of five-word shingles with a signature of 64 coordinates.  Documents are posted
under the value of each of the first 12 coordinates (the prefix).  Members of one posting list count
their collisions over the whole signature, and pairs with 30 or more are candidates.  A pair at the
similarity threshold of 0.75 shares no posting list, or collides less often, with a probability of
about one in a million; more similar pairs are safer still.  Candidates form families, and within a
family every pair is confirmed on its full shingle sets.

Documents with equal sets are one class from the start, so exact copies cost one row each.  Posting
lists and families of any size are dealt into cells of bounded size (see ``cells``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.cells import LINK_SCHEMA, in_cells, links, merged, pairs, whole_groups
from revlens.llm.components import components
from revlens.llm.storage import stored
from revlens.llm.words import LOWER, mix, split_words, text_slices, window_codes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75        # percent of the union
COORDINATES = 64
PREFIX = 12
MIN_COLLISIONS = 30
LIST_BLOCK = 1024          # members of a posting list compared with each other at once
FAMILY_BLOCK = 512         # documents whose full sets are compared at once

_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64)

_FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, signature binary"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of every text, sorted, and where each text's begin (and the end).

    A text of fewer than five words has its whole word sequence as its one shingle; one without words has none.
    """
    words = split_words(texts, LOWER)
    start, code = window_codes(words, SHINGLE_WORDS)
    counts = np.diff(words.first)
    lo = np.searchsorted(start, words.first)
    whole = {}
    for size in range(1, SHINGLE_WORDS):
        if (counts == size).any():
            at, codes = window_codes(words, size)
            docs = np.flatnonzero(counts == size)
            whole |= zip(docs.tolist(), codes[np.searchsorted(at, words.first[docs])])
    sets = [np.unique(code[lo[i]:lo[i + 1]]) if i not in whole else np.array([whole[i]], np.uint64)
            for i in range(len(counts))]
    edges = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), edges


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            shingles, edges = shingle_sets(part.column("text"))
            sizes = np.diff(edges)
            full = np.flatnonzero(sizes)
            at = edges[:-1][full]
            set_a, set_b = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            low = np.zeros((len(sizes), COORDINATES), np.uint64)
            if len(full):
                set_a[full] = np.add.reduceat(mix(shingles), at)
                set_b[full] = np.bitwise_xor.reduceat(mix(shingles + np.uint64(1)), at)
                for k in range(COORDINATES):
                    low[full, k] = mix(np.minimum.reduceat(shingles * _FACTOR[k] + _SHIFT[k], at))
            keys = (low[:, :PREFIX] + np.arange(PREFIX, dtype=np.uint64)).view(np.int64)
            signature = (low & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes), pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * PREFIX, pa.array(keys.ravel())),
                pa.array([s.tobytes() for s in signature], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "signature"])


def _colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of a posting list whose signatures collide often enough."""
    for table, starts in whole_groups(batches):
        packed = table.column("signature").combine_chunks()
        signature = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, COORDINATES)
        root = np.arange(len(signature))
        for i, j in pairs(starts):
            hits = (signature[i] == signature[j]).sum(axis=1, dtype=np.uint8) >= MIN_COLLISIONS
            root = merged(root, i[hits], j[hits])
        yield links(table.column("doc_id").to_numpy(), root)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            shingles, edges = shingle_sets(part.column("text"))
            packed = [shingles[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([part.column("family"), part.column("doc_id"), pa.array(packed, pa.binary())],
                                             names=["family", "doc_id", "shingles"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets.

    Shingles that occur in the same sets are counted as one column with a weight, so a family of
    copies needs few columns however long its texts are.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    start = np.concatenate([[0], np.flatnonzero(np.diff(values)) + 1])
    width = np.diff(np.append(start, len(values)))
    pattern = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), start)
    shared = width > 1
    _, first, weight = np.unique(pattern[shared], return_index=True, return_counts=True)
    start, width = start[shared][first], width[shared][first]
    common = np.zeros((len(sets), len(sets)))
    for lo in range(0, len(start), 2048):
        n, w = width[lo:lo + 2048], weight[lo:lo + 2048]
        column = np.repeat(np.arange(len(n)), n)
        at = np.repeat(start[lo:lo + 2048] - np.cumsum(n) + n, n) + np.arange(n.sum())
        member = np.zeros((len(sets), len(n)), np.float32)
        member[owner[at], column] = 1
        common += (member * w.astype(np.float32)) @ member.T
    return common


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of a family whose full sets are similar enough."""
    for table, starts in whole_groups(batches):
        packed = table.column("shingles").to_pylist()
        root = np.arange(len(packed))
        for lo, hi in zip(starts, starts[1:]):
            if hi - lo > 1:
                sets = [np.frombuffer(x, np.uint64) for x in packed[lo:hi]]
                size = np.array([len(s) for s in sets])
                common = common_counts(sets)
                i, j = np.nonzero(np.triu(100 * common >= MIN_SIMILARITY * (size[:, None] + size - common), 1))
                root = merged(root, i + lo, j + lo)
        yield links(table.column("doc_id").to_numpy(), root)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles (A to Z in lower case) have a Jaccard
    similarity of at least 0.75.  ``component_id`` is the smallest doc_id reachable over links, and the
    document that has it is kept.  Texts that are null, empty or without words have no shingles, are
    linked with nothing and are kept.  ``docs`` needs a unique doc_id and a text; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    features = stored(docs.mapInArrow(_features, _FEATURES), "signatures")
    same = ["set_a", "set_b"]
    classes = (features.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    first = features.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    posted = first.select(F.explode("keys").alias("posting"), "doc_id", "signature")
    candidates = in_cells(posted, "posting", "doc_id", LIST_BLOCK).mapInArrow(_colliding, LINK_SCHEMA)
    families = components(candidates).select(F.col("node").alias("doc_id"), F.col("root").alias("family"))
    sets = docs.join(families, "doc_id").mapInArrow(_sets, "family long, doc_id long, shingles binary")
    confirmed = in_cells(sets, "family", "doc_id", FAMILY_BLOCK).mapInArrow(_similar, LINK_SCHEMA)
    linked = components(confirmed).withColumnRenamed("node", "first_id")

    # Stored, so that adaptive execution can split the join where one class holds many copies.
    classes = stored(classes.join(linked, "first_id", "left")
                     .select(*same, F.coalesce("root", "first_id").alias("component_id")), "classes")
    return (features.select("doc_id", "n_shingles", *same).join(classes, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))

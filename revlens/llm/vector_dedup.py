"""Near-duplicate vectors: all pairs with a cosine of at least 0.95, found by an exact metric range join.

On unit vectors a cosine of 0.95 is a distance of about 0.316.  A few vectors serve as pivots, and every vector lives
in the cell of its nearest pivot.  By the triangle inequality, a partner of a vector in another cell lies
close to the border between the two, so only vectors near a border are copied across it.  Each cell then
joins its own vectors with all it holds, without looking at other cells.

Equal vectors are one class from the start.  Cells of any size are cut into a grid of blocks, and a
block returns a count and one link per vector, never the pairs.  Blocks grow with the table up to a size that fits
into memory, so that the number of copies of a vector hardly does.  Where vectors point in all directions
alike, most lie near every border; then each cell holds most vectors and the join compares all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.cells import merged, whole_groups
from revlens.llm.components import components
from revlens.llm.storage import stored

MIN_COSINE = 0.95
PIVOTS = 16
OWN_BLOCK = 2048           # vectors of a cell compared at once, at least ...
ALL_BLOCK = 8192           # ... with so many of those it holds
LARGEST_BLOCK = 65536      # so that two blocks fit into a task's memory
PRODUCTS = 1 << 21         # cosines held at once

_ROWS = "cell long, own boolean, vec_id long, copies long, unit binary"
_FOUND = "vec_id long, n long, root long"
Counts = dict[tuple[int, bool], int]


def _units(vectors: pa.Array) -> list[np.ndarray]:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.split(flat, np.cumsum(pc.list_value_length(vectors).to_numpy())[:-1])
    # Scaled first, so that very large or small components neither overflow nor vanish.
    rows = [r / np.abs(r).max() for r in rows]
    return [r / np.sqrt(r @ r) for r in rows]


def cells_of(units: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each vector, and for every cell whether it must hold the vector."""
    square = np.maximum(0, 2 - 2 * units @ pivots.T)
    home = square.argmin(axis=1)
    between = np.sqrt(np.maximum(1e-12, 2 - 2 * pivots @ pivots.T))[home]
    # Distance from the border between the own pivot and another one; no partner beyond it is farther away.
    border = (square - square[np.arange(len(home)), home][:, None]) / (2 * between)
    holds = border <= np.sqrt(2 - 2 * MIN_COSINE) + 1e-9
    holds[np.arange(len(home)), home] = True
    return home, holds


def _grid(counts: Counts, cell: int) -> tuple[int, int]:
    """Into how many blocks the vectors held by a cell, and its own ones, are cut."""
    total = sum(n for (_, own), n in counts.items() if own)
    held, own = (min(max(least, total // parts), LARGEST_BLOCK) for least, parts in ((ALL_BLOCK, 8), (OWN_BLOCK, 32)))
    return -(-counts[cell, False] // held), -(-counts[cell, True] // own)


def _deal(batches: Iterator[pa.RecordBatch], pivots: list[np.ndarray], counts: Counts | None) -> Iterator[pa.RecordBatch]:
    """Rows of the grid of blocks of each cell; without ``counts``, only the cells to be counted."""
    for batch in batches:
        if not batch.num_rows:
            continue
        units = _units(batch.column("embedding"))
        ids, copies = batch.column("vec_id").to_numpy(), batch.column("copies").to_numpy()
        size = np.array([len(u) for u in units])
        for length in np.unique(size).tolist():       # vectors of different lengths are never compared
            rows = np.flatnonzero(size == length)
            chosen = np.stack([units[i] for i in rows])
            near = [(k, p) for k, p in enumerate(pivots) if len(p) == length]
            if near:
                home, holds = cells_of(chosen, np.stack([p for _, p in near]))
            else:
                near, home, holds = [(0, None)], np.zeros(len(rows), np.int64), np.ones((len(rows), 1), bool)
            for c, (pivot, _) in enumerate(near):
                cell, out = length * PIVOTS + pivot, []
                for own, members in ((True, np.flatnonzero(home == c)), (False, np.flatnonzero(holds[:, c]))):
                    if counts is None:
                        out += [(cell, own, len(members), 0, b"")]
                        continue
                    across, down = _grid(counts, cell)
                    for m in members.tolist():
                        i, unit = rows[m], chosen[m].tobytes()
                        spot = int(ids[i]) * 0x9E3779B1 >> 8
                        grid = [(spot % down, x) for x in range(across)] if own else [(y, spot % across) for y in range(down)]
                        out += [(hash((cell, *g)), own, ids[i], copies[i], unit) for g in grid]
                if out:
                    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                     names=["cell", "own", "vec_id", "copies", "unit"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a block: how many others it is linked with there, and the smallest one reached."""
    for table, starts in whole_groups(batches):
        own = table.column("own").to_numpy()
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        packed = table.column("unit").to_pylist()
        for lo, hi in zip(starts.tolist(), starts[1:].tolist()):
            left, right = (np.flatnonzero(own[lo:hi] == side) + lo for side in (True, False))
            if not len(left) or not len(right):
                continue
            a, b = (np.frombuffer(b"".join(packed[i] for i in side), np.float64).reshape(len(side), -1) for side in (left, right))
            names, place = np.unique(np.concatenate([ids[left], ids[right]]), return_inverse=True)
            count, root = np.zeros(len(names), np.int64), np.arange(len(names))
            at_left, at_right = place[:len(left)], place[len(left):]
            step = max(1, PRODUCTS // len(right))
            for top in range(0, len(left), step):
                i, j = np.nonzero(a[top:top + step] @ b.T >= MIN_COSINE)
                u, v = at_left[i + top], at_right[j]
                other = u != v
                count += np.bincount(u[other], copies[right][j[other]], minlength=len(names)).astype(np.int64)
                root = merged(root, u[other], v[other])
            some = np.flatnonzero((count > 0) | (root != np.arange(len(names))))
            yield pa.RecordBatch.from_arrays([pa.array(names[some]), pa.array(count[some]), pa.array(names[root[some]])],
                                             names=["vec_id", "n", "root"])


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors with a cosine of at least 0.95, in double precision.
    ``component_id`` is the smallest vec_id reachable over links; the vector that has it is kept.  Vectors
    that are null, empty, zero or hold a null or a non-finite component are linked with nothing and are
    kept.  ``vectors`` needs a unique vec_id and an embedding; other columns are ignored.
    """
    part = F.col("embedding")
    finite = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists(part, lambda x: x != 0), F.lit(False))
    same = ["_key", "_check"]
    keyed = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64(part)).alias("_key"),
                           F.when(usable, F.xxhash64(F.reverse(part), F.lit(1))).alias("_check"))
    classes = stored(keyed.where("_key is not null").groupBy(*same)
                     .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")),
                     "vectors")
    rows = classes.select("vec_id", "copies", "embedding")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding").toArrow().combine_chunks()
    pivots = _units(chosen.column("embedding").combine_chunks()) if chosen.num_rows else []
    counts = {(r.cell, r.own): r.n for r in rows.mapInArrow(partial(_deal, pivots=pivots, counts=None), _ROWS)
              .groupBy("cell", "own").agg(F.sum("vec_id").alias("n")).collect()}
    found = stored(rows.mapInArrow(partial(_deal, pivots=pivots, counts=counts), _ROWS)
                   .repartition("cell").sortWithinPartitions("cell").mapInArrow(_join, _FOUND), "links")

    linked = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    classes = stored(classes.drop("embedding").join(linked, "vec_id", "left").join(roots, "vec_id", "left").select(
        *same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")), "classes")
    return (keyed.drop("embedding").join(classes, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))

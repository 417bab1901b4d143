"""Comparing all members of a group with each other in cells of bounded size.

A group of any size is cut into blocks, and every two blocks meet in a cell of their own.  A cell
returns links that connect what belongs together, at most one per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS_AT_ONCE = 1 << 18
LINK_SCHEMA = "a long, b long"


def in_cells(rows: DataFrame, group: str, item: str, block: int) -> DataFrame:
    """Deal rows into cells (column ``cell``, sorted) in which every two members of a group meet.

    A group of up to ``block`` members is one cell.  Larger ones are cut by a hash of ``item``.
    """
    large = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("_members")).where(F.col("_members") > block)
             .select(group, F.ceil(F.col("_members") / block).cast("int").alias("_blocks")))
    cut = rows.join(large, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    cut = (cut.withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
           .withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)"))))
    cell = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return (cut.withColumn("cell", cell).drop("_blocks", "_own", "_other", group)
            .repartition("cell").sortWithinPartitions("cell"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "cell") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from sorted batches, with the row at which each group starts (and the end)."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])

    for batch in batches:
        if batch.num_rows:
            keys = batch.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or keys[0] != held[-1].column(key)[-1].as_py()):
                held.append(batch.slice(0, cut))
                yield joined()
                held = []
            elif cut:
                held = [batch.slice(0, cut)]
                yield joined()
                held = []
            held.append(batch.slice(cut))
    if held:
        yield joined()


def pairs(starts: np.ndarray, limit: int = PAIRS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j) of every two rows in one group, about ``limit`` at a time."""
    rows = np.arange(starts[-1])
    partners = np.repeat(starts[1:], np.diff(starts)) - rows - 1
    part = np.cumsum(partners) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(rows)]
    for lo, hi in zip(edges, edges[1:]):
        n = partners[lo:hi]
        i = np.repeat(rows[lo:hi], n)
        if len(i):
            yield i, i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)


def merged(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after linking rows i and j: the smallest row each row is connected with."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((up := root[root]) != root).any():
            root = up


def links(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    """One link for each row that is not its own root."""
    rows = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(ids[root[rows]])], names=["a", "b"])

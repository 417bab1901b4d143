"""A Merkle manifest of a dataset: one root digest that vouches for every document.

Every document is a leaf.  Within a source, runs of 16 nodes get a parent until one node is left, and the
nodes of all sources form a tree of the same kind above them.  A task builds an aligned block of 4,096
consecutive nodes, three levels at a time, so a source of any size is spread over many tasks.

A received copy that differs in one document is a new version of the tree.  Versions are persistent: the block
of the changed leaf copies only the leaf's ancestors and shares all other nodes.  Above the block the version
continues along the siblings that the upper blocks hand down.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.places import placed
from revlens.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
BLOCK_LEVELS = 3           # levels that a task builds at once
BLOCK = RUN ** BLOCK_LEVELS

_NODE = "tree string, place long, size long, node binary"
_PATH = "tree string, place long, subroot string, path array<binary>"
_PROOF = ("key long, leaf string, subroot string, root string, proof_sha256 string, version array<string>")


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """Digest of a row: each field is '-' if null, else its length in bytes, a colon and its value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hex(digest: str) -> Column:
    return F.lower(F.hex(digest))


def parent(run: Sequence[bytes]) -> bytes:
    return sha256(b"".join(run)).hexdigest().encode()


def grow(nodes: list[bytes], size: int) -> list[list[bytes]]:
    """The levels of a block above (and with) ``nodes``; ``size`` is the number of nodes in the whole tree."""
    levels = [nodes]
    while size > 1 and len(levels) <= BLOCK_LEVELS:
        below, size = levels[-1], -(-size // RUN)
        levels.append([parent(below[i:i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def siblings(levels: list[list[bytes]], place: int) -> list[bytes]:
    """What lies left and right of the ancestors of the node at ``place``, level by level."""
    path = []
    for level in levels[:-1]:
        first = place - place % RUN
        path += [b"".join(level[first:place]), b"".join(level[place + 1:first + RUN])]
        place //= RUN
    return path


def copied(node: bytes, path: list[bytes]) -> list[bytes]:
    """The ancestors that a version with another ``node`` copies; all nodes in ``path`` are shared."""
    ancestors = []
    for left, right in zip(path[::2], path[1::2]):
        node = parent((left, node, right))
        ancestors.append(node)
    return ancestors


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[dict], list[list[bytes]]]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            nodes = row.pop("nodes")
            yield row, nodes, grow([n["node"].hex().encode() for n in nodes], row["size"])


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's highest node, which is a node of the next layer."""
    for row, _, levels in _blocks(batches):
        yield pa.RecordBatch.from_pylist([{"tree": row["tree"], "place": row["block"], "size": -(-row["size"] // BLOCK),
                                           "node": bytes.fromhex(levels[-1][0].decode())}], _arrow(_NODE))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings of each node of a block, up to the root."""
    for row, nodes, levels in _blocks(batches):
        yield pa.RecordBatch.from_pylist([
            {"tree": row["tree"], "place": n["place"], "subroot": row["subroot"], "path": siblings(levels, k) + row["path"]}
            for k, n in enumerate(nodes)], _arrow(_PATH))


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document of a block the proof of its leaf, and the ancestors that its received version copies."""
    for row, nodes, levels in _blocks(batches):
        above, rows = b"".join(row["path"]), []
        for k, n in enumerate(nodes):
            own = siblings(levels, k)
            version = None
            if n["received"]:
                version = [a.decode() for a in copied(n["received"].hex().encode(), own + row["path"])] or [n["received"].hex()]
            rows.append({"key": n["key"], "leaf": levels[0][k].decode(), "subroot": row["subroot"], "root": row["root"],
                         "proof_sha256": sha256(b"".join(own) + above).hexdigest(), "version": version})
        yield pa.RecordBatch.from_pylist(rows, _arrow(_PROOF))


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(),
             "array<binary>": pa.list_(pa.binary()), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def _layers(nodes: DataFrame, extra: Sequence[str] = ()) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every layer, from ``nodes`` up, and the one node that each tree ends in."""
    layers = []
    while True:
        members = F.sort_array(F.collect_list(F.struct("place", "node", *extra)))       # a block has at most BLOCK
        layers.append(stored(nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"))
                             .agg(members.alias("nodes")), "manifest_blocks"))
        nodes, extra = stored(layers[-1].mapInArrow(_roots, _NODE), "manifest_nodes"), ()
        if nodes.where("size > 1").isEmpty():
            return layers, nodes


def _under(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Blocks with the path of their highest node."""
    paths = paths.withColumnRenamed("tree", "_tree").withColumnRenamed("place", "_place")
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_place"))
    return blocks.join(paths, same).drop("_tree", "_place")


def _descend(layers: list[DataFrame], paths: DataFrame) -> DataFrame:
    for blocks in reversed(layers):
        paths = stored(_under(blocks, paths).mapInArrow(_paths, _PATH), "manifest_paths")
    return paths


def prove(docs: DataFrame, received: Mapping[str, str], fields: Sequence[str] = FIELDS, tree: str = "source",
          key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, leaf, subroot, root, proof_sha256 and version.

    ``received`` names, for fields that were delivered again, the columns of ``docs`` with the delivered values.
    ``version`` lists the digests of the ancestors that a tree with the received document copies, up to its
    root; it is null where the document arrived unchanged.  (A dataset of one document has no ancestors, and the
    version is its leaf.)  ``proof_sha256`` is the digest of all siblings on the way from the leaf to the root.

    Leaves are in the order of ``key`` (an integer) within each value of ``tree``; nulls come first in both.
    Rows with equal keys are ordered by their digests.  An empty table gives an empty result.
    """
    changed = F.lit(False)
    for field, column in received.items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(column))
    leaf, other = leaf_digest(fields), leaf_digest([received.get(f, f) for f in fields])
    leaves = stored(docs.select(F.col(tree).cast("string").alias("tree"), F.col(key).cast("long").alias("key"), F.unhex(leaf).alias("node"),
                                F.when(changed, F.unhex(other)).alias("received")), "manifest_leaves")
    layers, subroots = _layers(placed(leaves, "tree", ["key", "node"], ["received"]), ["key", "received"])

    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    sources = stored(placed(named, "tree", ["name"]), "manifest_sources")
    top, root = _layers(sources)
    start = root.select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<binary>").alias("path"))
    above = _descend(top, start).select("place", "path").join(sources.select("place", "name", "node"), "place")
    paths = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), _hex("node").alias("subroot"), "path")
    root = root.select(_hex("node").alias("root"))
    proofs = _under(layers[0], _descend(layers[1:], paths)).crossJoin(F.broadcast(root)).mapInArrow(_proofs, _PROOF)   # one root
    return proofs.withColumnRenamed("key", key)

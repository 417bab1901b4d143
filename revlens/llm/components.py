"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored


def _follow(parents: DataFrame) -> DataFrame:
    """Point every node at the root of its tree; the path halves with every pass."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        step = stored(parents.join(up, "parent").select("node", F.col("next").alias("parent"),
                                                        (F.col("next") != F.col("parent")).alias("moved")), "parents")
        parents = step.select("node", "parent")
        if step.where("moved").isEmpty():
            return parents


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b, long): root is the smallest node it is linked with.

    Each round hangs every node on its smallest neighbour, follows the resulting trees to their roots
    and keeps the edges between different roots.  Only aggregations and joins on rows are used, so a
    node may have any number of neighbours.  Nulls are dropped; an empty input gives an empty result.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    roots = None
    while not edges.isEmpty():
        near = edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        parents = _follow(near.select("node", F.least("node", "low").alias("parent")))
        if roots is None:
            roots = parents.withColumnRenamed("parent", "root")
        else:
            moved = parents.select(F.col("node").alias("root"), "parent")
            roots = stored(roots.join(moved, "root", "left")
                           .select("node", F.coalesce("parent", "root").alias("root")), "roots")
        left, right = (parents.select(F.col("node").alias(c), F.col("parent").alias(f"root_{c}")) for c in "ab")
        edges = stored(edges.join(left, "a").join(right, "b").where("root_a <> root_b")
                       .select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b"))
                       .distinct(), "edges")
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

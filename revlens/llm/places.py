"""Numbering the rows of groups of any size, without bringing a group together in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import stored


def placed(rows: DataFrame, group: str, order: Sequence[str | Column], ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``place``, each row's position (from 0) in its group, and ``size``, the rows of the group.

    Rows are sorted in ranges over ``group`` and ``order``, so a large group spans many tasks.  Each range
    then learns how many rows of its first group lie in earlier ranges.  ``ties`` only sorts within a range.
    Nulls come first and form a group like others.  ``rows`` is read twice (once to find the ranges).
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order, *ties)
    numbered = stored(ranges.withColumn("_row", F.monotonically_increasing_id()), "ranges")
    # The upper bits of the row number are the number of the range.
    parts = (numbered.groupBy(F.col(group).alias("_group"), F.shiftright("_row", 33).alias("_range"))
             .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    whole = Window.partitionBy("_group")
    before = F.sum("_rows").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select("_group", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                                F.sum("_rows").over(whole).alias("size")), "range_starts")
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_row", 33) == F.col("_range"))
    return numbered.join(parts, same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "size")

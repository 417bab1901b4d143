"""Exact quantiles of columns of any size, by distributed selection.

Equal values are counted first, in one pass over the rows.  Where a group has more different values than one task
should sort, they are counted by range, the ranges that hold the wanted ranks are cut into smaller ones, and so on
until each range is small.  Only those ranges are then sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_number
from ..sources.tables import materialized

PARTS = 1 << 14            # ranges that a range is cut into
SORTED_AT_ONCE = 1 << 20   # different values that a task sorts


def _by_magnitude(x: Column) -> Column:
    """Ranges that are fine near zero and coarse far from it, so that a few huge values do not fill the others' range."""
    return F.floor(F.signum(x) * F.log1p(F.abs(x)) * F.lit(float(PARTS // 1024)))


def _by_width(x: Column) -> Column:
    part = (x - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    return F.when(F.col("_hi") > F.col("_lo"), F.floor(part * F.lit(float(PARTS)))).otherwise(F.lit(0))


def _in_ranges(counts: DataFrame, ranges: DataFrame, names: Sequence[str]) -> DataFrame:
    """Value counts that lie in one of ``ranges`` of their group; there are at most two ranges for each quantile."""
    near = ranges.select(*[F.col(n).alias(f"{n}_") for n in names], "_lo", "_hi", "_before", "_rows")
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    for name in names:
        inside = inside & (F.col(name) == F.col(f"{name}_"))
    return counts.join(F.broadcast(near), inside)


def _narrowed(counts: DataFrame, names: Sequence[str], qs: Sequence[float]) -> DataFrame | None:
    """Small ranges around the wanted ranks of every group; None where all values of each group can be sorted."""
    size = [F.count(F.lit(1)).alias("_values"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")]
    ranges = counts.groupBy(*names).agg(F.sum("_n").alias("_rows"), *size).withColumn("_before", F.lit(0).cast("long"))
    wanted = [f((F.col("_rows") - 1) * F.lit(float(q))) for q in qs for f in (F.floor, F.ceil)]
    steps = 0
    while (ranges.agg(F.max("_values")).first()[0] or 0) > SORTED_AT_ONCE:
        part = (_by_width if steps else _by_magnitude)(F.col("_x"))
        parts = (_in_ranges(counts, ranges, names).groupBy(*names, "_rows", "_before", F.col("_lo").alias("_range"), part.alias("_part"))
                 .agg(F.sum("_n").alias("_n"), *size))
        upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*names, "_range").orderBy("_part"))
        holds = F.exists(F.array(*wanted), lambda r: (r >= F.col("_upto") - F.col("_n")) & (r < F.col("_upto")))
        ranges = materialized(parts.withColumn("_upto", upto).where(holds)
                              .select(*names, "_rows", "_values", "_lo", "_hi", (F.col("_upto") - F.col("_n")).alias("_before")), "quantile_ranges")
        steps += 1
    return ranges if steps else None


def exact_quantiles(df: DataFrame, value: str, by: Sequence[str] = (), qs: Sequence[float] = (0.25, 0.5, 0.75),
                    weight: str | None = None, counted: bool = False) -> DataFrame:
    """One row per group: the columns ``by`` and ``quantiles``, an array with a value for each of ``qs``.

    A quantile lies at position (n-1)q of the sorted values, between two values by linear interpolation.  ``weight``
    names a column that says how often a row counts.  Rows with a null or NaN value, or a null in ``by``, are left
    out; a group without other rows is missing, and without ``by`` an empty input gives one row of nulls.
    The value counts are written when the function is called, unless ``df`` is a stored table of them (``counted``).
    """
    names = [f"_by{i}" for i in range(len(by))]
    given = df.select(*[F.col(c).alias(n) for c, n in zip(by, names)], F.col(value).cast("double").alias("_x"),
                      (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"))
    known = given.where(is_number("_x") & (F.col("_w") > 0)).dropna(subset=names) if names else given.where(is_number("_x") & (F.col("_w") > 0))
    counts = known.withColumnRenamed("_w", "_n") if counted else materialized(
        known.groupBy(*names, "_x").agg(F.sum("_w").alias("_n")), "value_counts")

    ranges = _narrowed(counts, names, qs)
    if ranges is None:
        rows = counts.select("*", F.lit(0).alias("_before"), F.lit(0).alias("_lo"), F.sum("_n").over(Window.partitionBy(*names)).alias("_rows"))
    else:
        rows = _in_ranges(counts, ranges, names)
    rows = rows.withColumn("_upto", F.col("_before") + F.sum("_n").over(Window.partitionBy(*names, "_lo").orderBy("_x")))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_upto") - F.col("_n")) & (rank < F.col("_upto")), F.col("_x")))

    def quantile(q: float) -> Column:
        place = (F.col("_rows") - 1) * F.lit(float(q))
        low, part = at(F.floor(place)), F.max(place - F.floor(place))
        return low + (at(F.ceil(place)) - low) * part

    found = rows.groupBy(*names).agg(F.array(*map(quantile, qs)).alias("quantiles"))
    return found.select(*[F.col(n).alias(c) for n, c in zip(names, by)], "quantiles")


def exact_median(df: DataFrame, value: str, weight: str | None = None, counted: bool = False) -> DataFrame:
    """One row, one column ``median``: the exact median of the values, null if there are none."""
    return exact_quantiles(df, value, qs=(0.5,), weight=weight, counted=counted).select(F.col("quantiles")[0].alias("median"))

"""Repeatable exact samples and bounded-error quantiles.

A row's chance of being picked comes from a hash of the seed and the row's
identity, so the same input and seed give the same sample on any cluster
size or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import fingerprint
from ..sources.tables import materialized

_TWO_63 = float(2 ** 63)


def hash_unit(seed: int, columns: Sequence[str]) -> F.Column:
    """A value in [0, 1) derived from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (F.abs(h.cast("double")) / F.lit(_TWO_63))


def sample_exact(df: DataFrame, n: int, key: Sequence[str] | None = None, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable for a seed.

    Rows are told apart by a fingerprint of ``key`` (all columns by default).  Equal ones are counted, and each copy draws a
    number of its own from the seed; the n smallest draws win.  Only fingerprints take part in that.  The rows
    themselves are fetched afterwards, and nothing but the winners is shuffled.  How the input is partitioned has no
    influence, and rows with equal keys should be equal in all columns.
    """
    row = fingerprint(list(key or df.columns))
    keyed = df.withColumn("_a", row["a"]).withColumn("_b", row["b"])
    counts = materialized(keyed.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_copies")), "sampled_rows")
    total = counts.agg(F.sum("_copies")).first()[0] or 0
    if total <= n:
        return df
    draws = counts.select("_a", "_b", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).withColumn("_u", hash_unit(seed, ["_a", "_b", "_copy"]))
    # All but a few more than n draws are turned away before they meet in one task: 12 standard deviations more.
    likely = draws.where(F.col("_u") < F.lit((n + 12 * n ** 0.5 + 100) / total))
    winners = likely.orderBy("_u", "_a", "_b", "_copy").limit(n).groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_times"))
    winners = materialized(winners, "sample_winners")                       # at most n rows
    chosen = keyed.join(F.broadcast(winners), ["_a", "_b"]).dropDuplicates(["_a", "_b"])
    return chosen.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*df.columns)


def sample_adaptive(df: DataFrame, threshold: int = 100_000, n: int = 50_000, key: Sequence[str] | None = None,
                    seed: int = 42) -> DataFrame:
    """All rows when there are at most ``threshold``, otherwise an exact sample of ``n``."""
    if df.limit(threshold + 1).count() <= threshold:
        return df
    return sample_exact(df, n, key, seed)


def approx_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """(column_name, q, value, n_values) with rank error at most n / accuracy.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so memory does not grow with the table; each value is one of the
    column's own values.
    """
    probs = F.array(*[F.lit(float(q)) for q in qs])
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.percentile_approx(x, probs, accuracy).alias(f"v{i}"), F.count(x).alias(f"n{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(float(q)).alias("q"),
                     F.col(f"v{i}")[j].alias("value"), F.col(f"n{i}").alias("n_values"))
            for i, c in enumerate(columns) for j, q in enumerate(qs)]
    return one.select(F.inline(F.array(*rows)))

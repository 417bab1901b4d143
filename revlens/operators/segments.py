"""Product segmentation: z-scores, k-means with restarts, the elbow sweep and PCA.

Only a bounded coreset and model parameters (centres, a 3x3 covariance,
loadings) reach the driver; the rows are scored on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round_half_even
from .cleaning import complete_cases
from .profile import running_total
from .sampling import hash_unit

FEATURES = ("rating", "price_usd", "loves_count")
CORESET_ROWS = 20_000      # about so many points stand for the table while k-means restarts
Z_NAMES = {"rating": "z_rating", "price_usd": "z_price", "loves_count": "z_loves"}


def standardize(df: DataFrame, columns: Sequence[str] = FEATURES, keys: Sequence[str] = ("file_row", "product_id"),
                names: dict | None = None) -> DataFrame:
    """z = (x - mean) / population SD over rows complete in ``columns``; 0 for a constant column.

    The means and SDs are one aggregated row joined back by broadcast.
    """
    names = names or {c: f"z_{c}" for c in columns}
    base = complete_cases(df, columns)
    stats = base.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mu_{i}") for i, c in enumerate(columns)],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{i}") for i, c in enumerate(columns)])
    out = base.crossJoin(F.broadcast(stats))
    zs = [F.when(F.col(f"_sd_{i}") > 0, (F.col(c) - F.col(f"_mu_{i}")) / F.col(f"_sd_{i}"))
          .otherwise(F.lit(0.0)).alias(names[c]) for i, c in enumerate(columns)]
    return out.select(*keys, *[F.col(c) for c in columns if c not in keys], *zs)


def coreset(z: DataFrame, zcols: Sequence[str], size: int = CORESET_ROWS, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights that stand for all rows in the sum of squared distances to any centres (about ``size`` points).

    Half of a row's chance to be drawn is the same for all, half grows with its squared distance from the mean, which
    for z-scores is 0; its weight is one over that chance.  Smaller tables are taken whole.  Equal rows are one point.
    """
    n = z.count()
    square = sum((F.col(c) * F.col(c) for c in zcols), F.lit(0.0))
    chance = F.least(F.lit(1.0), F.lit(size / max(1, n)) * (1 + square / len(zcols)) / 2) if n > size else F.lit(1.0)
    drawn = z.withColumn("_p", chance).where(hash_unit(seed, z.columns) < F.col("_p"))
    rows = drawn.groupBy(*zcols).agg(F.sum(1 / F.col("_p")).alias("_w")).orderBy(*zcols).toArrow()
    table = np.column_stack([rows.column(i).to_numpy() for i in range(len(zcols) + 1)]) if rows.num_rows else np.zeros((0, len(zcols) + 1))
    return table[:, :-1], table[:, -1]


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _start(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k starting centres, each drawn in proportion to weight and squared distance from those before it."""
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    while len(centres) < k:
        far = weights * _distances(points, centres).min(axis=1)
        if not far.sum():                                # fewer different points than centres
            break
        centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
    return centres


def best_centres(points: np.ndarray, weights: np.ndarray, k: int, n_init: int = 10, seed: int = 42, max_iter: int = 100) -> np.ndarray:
    """The centres with the lowest weighted sum of squares after ``n_init`` starts of k-means."""
    best, least = np.zeros((0, points.shape[1])), np.inf
    for start in range(n_init if len(points) else 0):
        centres = _start(points, weights, k, np.random.default_rng([seed, start]))
        for _ in range(max_iter):
            nearest = _distances(points, centres).argmin(axis=1)
            share = np.bincount(nearest, weights, len(centres))
            sums = np.stack([np.bincount(nearest, weights * x, len(centres)) for x in points.T], axis=1)
            moved = np.where(share[:, None] > 0, sums / np.maximum(share, 1e-300)[:, None], centres)
            if np.allclose(moved, centres, atol=1e-9):
                break
            centres = moved
        cost = (weights * _distances(points, centres).min(axis=1)).sum()
        if cost < least:
            best, least = centres, cost
    return best


def _nearest(zcols: Sequence[str], centres: np.ndarray) -> Column:
    """struct(d, cluster) of the nearest centre."""
    squares = [sum(((F.col(c) - F.lit(float(x))) * (F.col(c) - F.lit(float(x))) for c, x in zip(zcols, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("cluster")) for i, d in enumerate(squares)]))


def refined(z: DataFrame, zcols: Sequence[str], centres: dict[int, np.ndarray], tolerance: float = 1e-6,
            max_passes: int = 20) -> tuple[dict[int, np.ndarray], dict[int, float]]:
    """Centres moved to the means of all their rows until the sums of squares settle, and those sums.

    ``centres`` has several sets by their number; one pass over the rows serves them all.
    """
    cost: dict[int, float] = {}
    for _ in range(max_passes):
        choices = F.array(*[F.struct(F.lit(k).alias("k"), _nearest(zcols, c).alias("near")) for k, c in centres.items() if len(c)])
        found = (z.select(*zcols, F.inline(choices)).groupBy("k", "near.cluster")
                 .agg(F.sum("near.d").alias("_d"), *[F.avg(c).alias(c) for c in zcols]).collect())       # one row per centre
        now = {k: sum(r["_d"] for r in found if r["k"] == k) for k in centres}
        if cost and all(cost[k] - now[k] <= tolerance * cost[k] for k in centres):
            break
        cost = now
        moved = {k: c.copy() for k, c in centres.items()}
        for r in found:
            moved[r["k"]][r["cluster"]] = [r[c] for c in zcols]
        centres = moved
    return centres, now


def fit_segments(z: DataFrame, zcols: Sequence[str], ks: Sequence[int], n_init: int = 10, seed: int = 42) -> tuple[dict[int, np.ndarray], dict[int, float]]:
    """Centres and sum of squares for each number of segments: restarts run on a coreset, the best is refined on all rows."""
    points, weights = coreset(z, zcols, seed=seed)
    centres = {k: best_centres(points, weights, k, n_init, seed) for k in ks}
    if (weights == np.rint(weights)).all() and weights.sum() <= CORESET_ROWS:          # the points are all rows there are
        return centres, {k: float((weights * _distances(points, c).min(axis=1)).sum()) if len(c) else 0.0 for k, c in centres.items()}
    return refined(z, zcols, centres)


def _assigned(z: DataFrame, zcols: Sequence[str], centres: np.ndarray, order_by: str) -> DataFrame:
    """Rows with their ``cluster``, numbered from 0 by ascending mean of ``order_by``."""
    if not len(centres):
        return z.withColumn("cluster", F.lit(0))
    near = z.withColumn("_cluster", _nearest(zcols, centres)["cluster"])
    order = (near.groupBy("_cluster").agg(F.avg(order_by).alias("_m"))
             .withColumn("cluster", (F.row_number().over(Window.orderBy("_m", "_cluster")) - 1).cast("int")))
    return near.join(F.broadcast(order.select("_cluster", "cluster")), "_cluster").drop("_cluster")


def kmeans_segments(z: DataFrame, zcols: Sequence[str], k: int = 3, n_init: int = 10, seed: int = 42,
                    order_by: str = "price_usd") -> DataFrame:
    """Assign each row to one of k segments from the best of ``n_init`` starts.

    Segments are numbered 0..k-1 by ascending mean of ``order_by`` so the
    labels do not depend on the solver's start.
    """
    return _assigned(z, zcols, fit_segments(z, zcols, [k], n_init, seed)[0][k], order_by)


def elbow_curve(z: DataFrame, zcols: Sequence[str], ks: Sequence[int] = range(2, 10), n_init: int = 10, seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares of the best fit for each k."""
    _, cost = fit_segments(z, zcols, list(ks), n_init, seed)
    return z.sparkSession.createDataFrame([(int(k), float(c)) for k, c in cost.items()], "k int, inertia double")


def compare_segment_counts(z: DataFrame, zcols: Sequence[str], ks: Sequence[int] = range(2, 7), order_by: str = "price_usd") -> DataFrame:
    """One row per number of segments and segment: the profile of :func:`cluster_profile` and its sum of squares."""
    centres, _ = fit_segments(z, zcols, list(ks))
    spread = sum((F.var_pop(c) for c in zcols), F.lit(0.0)) * F.count(F.lit(1))
    profiles = [_assigned(z, zcols, c, order_by).groupBy(F.lit(k).alias("k"), "cluster").agg(
        F.count(F.lit(1)).alias("size"), *[round_half_even(F.avg(f), 2).alias(f"mean_{f}") for f in FEATURES], spread.alias("sse"))
        for k, c in centres.items()]
    return reduce(DataFrame.unionByName, profiles)


def cluster_profile(assigned: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Size and mean unscaled feature (2 dp) per cluster."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[round_half_even(F.avg(c), 2).alias(f"mean_{c}") for c in columns]).orderBy("cluster")


def covariance_3(z: DataFrame, zcols: Sequence[str]) -> np.ndarray:
    """C = Z^T Z / (n - 1) of centred columns, from one aggregated row; zero for fewer than two rows."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(zcols):
        for j, b in enumerate(zcols):
            if j >= i:
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"s{i}{j}"))
    row = z.agg(*aggs).collect()[0]
    d = len(zcols)
    c = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            c[i, j] = c[j, i] = (row[f"s{i}{j}"] or 0.0) / max(1, row["n"] - 1)
    return c


def principal_components(z: DataFrame, zcols: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns), each signed so its
    largest-magnitude loading is positive."""
    vals, vecs = np.linalg.eigh(covariance_3(z, zcols))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return np.clip(vals, 0.0, None), vecs


def pca_project(z: DataFrame, zcols: Sequence[str], k: int = 2, keys: Sequence[str] = ("file_row", "product_id")) -> DataFrame:
    """Scores on the first k principal components of the z-scores (a linear map per row)."""
    _, vecs = principal_components(z, zcols)
    pcs = [sum((F.col(c) * F.lit(float(vecs[i, j])) for i, c in enumerate(zcols)), F.lit(0.0)).alias(f"pc{j + 1}")
           for j in range(k)]
    return z.select(*keys, *pcs)


def pca_variance(z: DataFrame, zcols: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """Explained-variance ratio of every component, its running total and the threshold flag."""
    vals, _ = principal_components(z, zcols)
    total = float(vals.sum())
    ratios = [(i + 1, float(v) / total if total > 0 else 0.0) for i, v in enumerate(vals)]
    df = running_total(z.sparkSession.createDataFrame(ratios, "component int, ratio double"), "ratio", "component")
    return df.withColumn("reaches_threshold", F.col("cumulative") >= F.lit(threshold))

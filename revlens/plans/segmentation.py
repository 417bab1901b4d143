"""Segmentation jobs over complete catalogue rows (rating, price and loves present)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import segments as M
from ..sources.tables import materialized, output_path
from . import catalog

ZCOLS = ("z_rating", "z_price", "z_loves")


def _z(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.standardize(catalog.products(spark, data_dir), M.FEATURES, names=M.Z_NAMES)


def stored_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The z-scores as a stored table, for fits that read them many times."""
    return materialized(_z(spark, data_dir), "z_scores")


def standardize_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of catalogue rating, price and loves count."""
    return _z(spark, data_dir).select("file_row", "product_id", *ZCOLS)


def kmeans_segments(spark: SparkSession, data_dir: str, z: DataFrame | None = None) -> DataFrame:
    """Three segments from the best of ten k-means starts, numbered by mean price; ``z`` takes stored z-scores."""
    seg = M.kmeans_segments(_z(spark, data_dir) if z is None else z, ZCOLS, k=3, n_init=10)
    return seg.select("file_row", "product_id", "rating", "price_usd", "loves_count", *ZCOLS, "cluster")


def elbow_curve(spark: SparkSession, data_dir: str, z: DataFrame | None = None) -> DataFrame:
    """Within-cluster sum of squares for k = 2..9 (best of ten starts each)."""
    return M.elbow_curve(_z(spark, data_dir) if z is None else z, ZCOLS, range(2, 10), n_init=10)


def cluster_profile(spark: SparkSession, data_dir: str, segments: DataFrame | None = None) -> DataFrame:
    """Size and mean unscaled rating, price and loves of each segment; ``segments`` takes a stored :func:`kmeans_segments`."""
    return M.cluster_profile(kmeans_segments(spark, data_dir) if segments is None else segments)


def segment_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean features and sum of squares of every segment, for two to six segments."""
    return M.compare_segment_counts(stored_z_scores(spark, data_dir), ZCOLS)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the first two principal components of the z-scores."""
    return M.pca_project(_z(spark, data_dir), ZCOLS, 2)


def pca_explained_variance(spark: SparkSession, data_dir: str, z: DataFrame | None = None) -> DataFrame:
    """Explained-variance ratio per component and its running total against 95%."""
    return M.pca_variance(_z(spark, data_dir) if z is None else z, ZCOLS, 0.95)


def product_segmentation(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Standardise, cluster into three segments and project on two components, per listing.

    The elbow sweep over k = 2..9 is stored beside the segments, as table ``elbow``.
    """
    path = path or output_path(spark, "product_segmentation")
    z = _z(spark, data_dir).persist()
    M.elbow_curve(z, ZCOLS, range(2, 10), n_init=10).write.mode("errorifexists").parquet(f"{path}/elbow")
    seg = M.kmeans_segments(z, ZCOLS, k=3, n_init=10).select("file_row", "cluster")
    pcs = M.pca_project(z, ZCOLS, 2)
    out = (z.select("file_row", "product_id", "rating", "price_usd", "loves_count", *ZCOLS)
           .join(seg, "file_row").join(pcs.drop("product_id"), "file_row"))
    out.write.mode("errorifexists").parquet(f"{path}/segments")
    z.unpersist()
    return spark.read.parquet(f"{path}/segments")

"""Recommendation jobs: product metrics, the weighted and rating-based recommenders, batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import recommend as R
from ..operators.backtest import backtest
from ..sources.csv_io import csv_export, csv_text
from ..sources.tables import output_path
from . import catalog

# The interactive defaults: dry skin, up to $50, any category, rating >= 3.5, eight products.
WEIGHTED_DEFAULTS = dict(segment="dry", budget=50.0, category="All", min_rating=3.5, top_n=8,
                         only_recommended=False, exclude_out_of_stock=True, exclusive_only=False)
# The batch study's example calls: (skin type, budget).
RATING_CALLS = (("oily", 50.0), ("dry", 80.0), ("combination", 50.0))


def product_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product group of the interactive table: rating mean and count, loves, rate, rows."""
    m = R.listed_metrics(catalog.reviews(spark, data_dir), catalog.products(spark, data_dir))
    return m.select(*R.PRODUCT_GROUP, "avg_rating", "review_count", "loves_count", "rec_rate", "n_rows")


def qualified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product groups with mean rating >= 3.5 over at least 3 ratings, flagged when rate >= 0.70."""
    m = R.listed_metrics(catalog.reviews(spark, data_dir), catalog.products(spark, data_dir))
    return R.qualified_products(m).select(*R.PRODUCT_GROUP, "avg_rating", "review_count", "rec_rate",
                                          "highly_recommended")


def recommend_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top eight in-stock products for dry skin up to $50 under the weighted score."""
    return R.recommend_weighted(catalog.reviews(spark, data_dir), catalog.products(spark, data_dir),
                                **WEIGHTED_DEFAULTS)


def recommend_by_rating(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """The rating-first recommender of the batch study for oily at $50, dry at $80 and combination at $50."""
    return R.recommend_by_rating(catalog.full_reviews(spark, data_dir, cleaned), RATING_CALLS, top_n=5)


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating, price and rate of the weighted recommendations."""
    return R.recommendation_summary(recommend_weighted(spark, data_dir))


def product_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badge text and star string for each weighted recommendation."""
    return R.product_badges(recommend_weighted(spark, data_dir), catalog.products(spark, data_dir))


def batch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored request answered with its own ranked list; written as one table."""
    recs = R.recommend_batch(catalog.reviews(spark, data_dir), catalog.products(spark, data_dir),
                             catalog.table(spark, data_dir, "rec_requests"))
    recs = recs.select("request_id", "rank", *R.PRODUCT_GROUP, "avg_rating", "review_count", "loves_count",
                       "rec_rate", "score")
    path = output_path(spark, "batch_recommendations")
    recs.repartition("request_id").sortWithinPartitions("request_id", "rank").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def reviewer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight products up to $50 for every reviewer, none of which they have reviewed; written as one table."""
    recs = R.reviewer_recommendations(catalog.reviews(spark, data_dir), catalog.products(spark, data_dir))
    path = output_path(spark, "reviewer_recommendations")
    recs.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def also_recommended_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others that its recommending reviewers recommend most often."""
    return R.also_recommended(catalog.reviews(spark, data_dir))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and skin type, how shoppers judged the products recommended from earlier years' reviews."""
    return backtest(catalog.reviews(spark, data_dir), catalog.products(spark, data_dir))


EXPORT_COLUMNS = ("product_name", "brand_name", "primary_category", "price_usd", "avg_rating", "review_count",
                  "loves_count", "rec_rate", "score")


def recommendation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted recommendations as a headed CSV file for download, read back as written."""
    path = output_path(spark, "recommendation_export")
    csv_export(recommend_weighted(spark, data_dir).orderBy("rank"), path, EXPORT_COLUMNS)
    return csv_text(spark, path)

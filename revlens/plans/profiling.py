"""Profiling jobs over the catalogue and the prepared review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import cut
from ..operators import profile as A
from ..operators.cleaning import complete_cases, filter_known
from ..operators.sampling import approx_quantiles, sample_adaptive, sample_exact
from . import catalog

REVIEW_NUMERIC = ("rating", "price_usd", "loves_count", "helpfulness", "total_feedback_count",
                  "total_pos_feedback_count", "total_neg_feedback_count", "reviews", "child_count")
PRODUCT_NUMERIC = ("rating", "price_usd", "loves_count", "reviews")


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows, review rows, distinct brands, mean catalogue rating."""
    return A.overview_kpis(catalog.products(spark, data_dir), catalog.reviews(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Nulls left per column of the cleaned batch table."""
    return A.missing_summary(catalog.full_reviews(spark, data_dir, cleaned))


def describe_review_numeric(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Summary statistics of nine numeric columns of the cleaned batch table."""
    return A.describe_numeric(catalog.full_reviews(spark, data_dir, cleaned, REVIEW_NUMERIC), REVIEW_NUMERIC, stored=cleaned is not None)


def describe_product_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of catalogue rating, price, loves and review count."""
    return A.describe_numeric(catalog.products(spark, data_dir), PRODUCT_NUMERIC, stored=True)


def frequency_tables(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Counts and shares of skin type, sentiment, rating, price tier and the ten largest categories."""
    variables = ["skin_type", "sentiment_label", "rating", "price_tier", "primary_category"]
    out = A.frequency_tables(
        catalog.full_reviews(spark, data_dir, cleaned, variables), variables,
        zero_fill={"price_tier": P.PRICE_TIERS_FULL.labels}, top={"primary_category": 10})
    return out.select("variable", "level", "n", "pct")


def top_brands(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """The ten brands with the most cleaned reviews."""
    top = A.top_k_values(catalog.full_reviews(spark, data_dir, cleaned, ["brand_name"]), "brand_name", 10)
    ranked = A.rank_rows(top, [F.col("n").desc(), F.col("brand_name")])
    return ranked.select("rank", "brand_name", F.col("n").alias("n_reviews"))


def top_demographic_values(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """The six most common known eye and hair colours."""
    df = catalog.full_reviews(spark, data_dir, cleaned, ["eye_color", "hair_color"])
    parts = [A.top_k_values(df, c, 6, exclude="Unknown").select(F.lit(c).alias("variable"),
                                                                F.col(c).alias("value"), "n")
             for c in ("eye_color", "hair_color")]
    return parts[0].unionByName(parts[1])


def skin_type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted skin types a shopper can pick, without 'unknown' in any case."""
    vals = A.distinct_values(catalog.lean_reviews(spark, data_dir), "skin_type", exclude_ci="unknown")
    return A.rank_rows(vals, [F.col("skin_type")], "position").select("position", "skin_type")


def yearly_rating_trend(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Per year: count and mean of ratings, all years (full) and after 2000 (lean)."""
    full = A.yearly_trend(catalog.full_reviews(spark, data_dir, cleaned, ["submission_year", "rating"])).withColumn("preset", F.lit("full"))
    lean = A.yearly_trend(catalog.lean_reviews(spark, data_dir), after_year=2000).withColumn("preset", F.lit("lean"))
    return full.unionByName(lean).select("preset", "submission_year", "review_count", "avg_rating")


def recommend_rate_by_skin_type(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Recommendation rate (%) per known skin type, highest first."""
    rates = A.rate_by_group(catalog.full_reviews(spark, data_dir, cleaned, ["skin_type", "is_recommended"]), "skin_type", "is_recommended")
    return A.rank_rows(rates, [F.col("rate_pct").desc(), F.col("skin_type")]).select("rank", "skin_type", "n", "rate_pct")


def most_loved_products(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Ten product names with the highest loves count among reviewed products."""
    return A.top_k_groups(catalog.full_reviews(spark, data_dir, cleaned, ["product_name", "loves_count"]), "product_name", "loves_count", 10)


def most_loved_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalogue listings with the highest loves count, reviewed or not."""
    listings = catalog.products(spark, data_dir).select("file_row", "product_id", "product_name", "loves_count")
    top = listings.orderBy(F.desc_nulls_last("loves_count"), "file_row").limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("loves_count"), "file_row"))      # ten rows
    return top.select(rank.alias("rank"), "*")


def skin_type_recommend_crosstab(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Zero-filled counts of known skin type by recommendation."""
    df = filter_known(catalog.full_reviews(spark, data_dir, cleaned, ["skin_type", "is_recommended"]), "skin_type")
    return A.crosstab(df, "skin_type", "is_recommended")


def exclusive_rating_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of catalogue listings by exclusivity and batch rating tier."""
    df = catalog.products(spark, data_dir).withColumn(
        "rating_tier", cut("rating", P.RATING_TIERS_FULL.edges, P.RATING_TIERS_FULL.labels))
    return A.crosstab(df, "is_exclusive", "rating_tier")


def correlation_pairwise(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Pearson matrix of eight measures, each pair on its complete rows."""
    out = A.correlation_matrix(catalog.full_reviews(spark, data_dir, cleaned, P.CORRELATION_VARIABLES), P.CORRELATION_VARIABLES)
    return out.withColumnRenamed("n", "n_pairs")


def correlation_listwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of eight measures on interactive rows complete in all of them."""
    out = A.correlation_matrix(catalog.lean_reviews(spark, data_dir), P.CORRELATION_VARIABLES, listwise=True)
    return out.withColumnRenamed("n", "n_rows")


PROFILE_NUMERIC = ("rating", "price_usd", "loves_count", "helpfulness", "total_feedback_count",
                   "total_pos_feedback_count", "total_neg_feedback_count")
PROFILE_CATEGORIES = ("skin_type", "eye_color", "hair_color", "sentiment_label", "primary_category", "price_tier")


def interactive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary figures of seven numeric and frequencies of six categorical columns of the interactive table."""
    df = catalog.lean_reviews(spark, data_dir)
    figures = A.describe_numeric(df, PROFILE_NUMERIC).withColumnRenamed("column_name", "variable")
    levels = A.frequency_tables(df, PROFILE_CATEGORIES, zero_fill={
        "sentiment_label": P.SENTIMENT_BINS.labels, "price_tier": P.PRICE_TIERS_LEAN.labels})
    out = figures.withColumn("level", F.lit("all")).unionByName(levels, allowMissingColumns=True)
    return out.select("variable", "level", "n", "pct", "mean", "sd", "min", "q25", "q50", "q75", "max",
                      "skewness", "kurtosis")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width catalogue price bins with mean and median markers."""
    return A.histogram(catalog.products(spark, data_dir), "price_usd", 50)


def price_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of catalogue price on a 200-point grid."""
    return A.kde_curve(catalog.products(spark, data_dir), "price_usd", 200, 50)


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures: price by top-5 category, rating by price tier, price by edition."""
    p = catalog.products(spark, data_dir)
    top5 = (p.where(F.col("primary_category").isNotNull() & F.col("price_usd").isNotNull())
            .groupBy("primary_category").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("primary_category")).limit(5))
    by_cat = p.join(F.broadcast(top5.select("primary_category")), "primary_category").select(
        F.lit("price_by_category").alias("chart"), F.col("primary_category").alias("grp"),
        F.col("price_usd").cast("double").alias("value"))
    by_tier = p.select(F.lit("rating_by_price_tier").alias("chart"),
                       cut("price_usd", P.PRICE_TIERS_LEAN.edges, P.PRICE_TIERS_LEAN.labels).alias("grp"),
                       F.col("rating").cast("double").alias("value"))
    by_ed = p.select(F.lit("price_by_edition").alias("chart"),
                     F.when(F.col("limited_edition") == 1, "Limited").when(F.col("limited_edition") == 0, "Standard")
                     .alias("grp"), F.col("price_usd").cast("double").alias("value"))
    return A.box_stats(by_cat.unionByName(by_tier).unionByName(by_ed))


def limited_edition_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean and SD of price for limited-edition vs standard listings."""
    return A.two_group_summary(catalog.products(spark, data_dir), "price_usd", "limited_edition", 1, 0)


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of helpfulness, feedback count and price with bounded rank error."""
    return approx_quantiles(catalog.reviews(spark, data_dir), ["helpfulness", "total_feedback_count", "price_usd"])


def sample_reviews_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of exactly 30,000 reviews with text (all of them when fewer)."""
    df = catalog.reviews(spark, data_dir).where(F.col("review_text").isNotNull())
    cols = ["source_file", "row_index", "product_id", "rating", "review_text"]
    return sample_exact(df.select(*cols), 30_000, key=cols, seed=42)


def sample_adaptive_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactive rows complete in the eight measures: all up to 100,000, else a sample of 50,000."""
    df = catalog.lean_reviews(spark, data_dir)
    complete = complete_cases(df, P.CORRELATION_VARIABLES)
    key = ["source_file", "row_index", *P.CORRELATION_VARIABLES]
    picked = sample_adaptive(complete.select(*key), 100_000, 50_000, key=key, seed=42)
    return picked.select(*P.CORRELATION_VARIABLES)

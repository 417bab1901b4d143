"""Testing the weighted recommender on the past.

For every year, products are recommended from the reviews of earlier years only; the reviews of that year then
show how shoppers of the same skin type judged them, next to everything else they bought at that price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flag_as_int, submission_year
from ..sources.tables import materialized
from .cleaning import normalized_segment
from .prepare import first_listing
from .recommend import LISTING_ATTRIBUTES, PRODUCT_GROUP, rank_products

REVIEWED_PRODUCT = tuple(c for c in PRODUCT_GROUP if c not in LISTING_ATTRIBUTES)


def yearly_products(reviews: DataFrame) -> DataFrame:
    """Sums per skin type, year and reviewed product.  Reviews without a valid year or a known skin type are left out."""
    rows = reviews.select(submission_year("submission_time").alias("year"), normalized_segment("skin_type").alias("skin_type"),
                          *REVIEWED_PRODUCT, "rating", flag_as_int("is_recommended", 0).alias("recommended"))
    known = F.col("year").isNotNull() & ~F.col("skin_type").isin("", "unknown")
    return rows.where(known).groupBy("skin_type", "year", *REVIEWED_PRODUCT).agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("ratings"),
        F.sum("recommended").alias("recommended"), F.count(F.lit(1)).alias("rows"))


def metrics_before(yearly: DataFrame, tests: DataFrame, min_reviews: int) -> DataFrame:
    """The recommender's product metrics as they stood before each test year.

    Each yearly sum goes to the later test years of its skin type, so the rows grow with the number of years, not of reviews.
    """
    earlier = (yearly.dropna(subset=list(REVIEWED_PRODUCT)).join(tests, "skin_type").where(F.col("year") < F.col("test_year"))
               .groupBy("test_year", "skin_type", *REVIEWED_PRODUCT)
               .agg(*[F.sum(c).alias(c) for c in ("rating_sum", "ratings", "recommended", "rows")]))
    return earlier.where(F.col("ratings") >= min_reviews).select(
        F.struct("test_year", "skin_type").alias("_segment"), *REVIEWED_PRODUCT,
        (F.col("rating_sum") / F.col("ratings")).alias("avg_rating"), F.col("ratings").alias("review_count"),
        (F.col("recommended") / F.col("rows")).alias("rec_rate"))


def backtest(reviews: DataFrame, products: DataFrame, budget: float = 50.0, top_n: int = 8, min_rating: float = 3.5,
             min_reviews: int = 3) -> DataFrame:
    """Per year and skin type: how recommended and other products within ``budget`` were judged in that year.

    ``hit_rec_rate`` and ``other_rec_rate`` are the shares of reviews that recommend the product; null without reviews.
    The catalogue (stock, loves, categories) is taken as it is now.  Reviews of later years never change a row.
    """
    yearly = materialized(yearly_products(reviews), "yearly_products")
    tests = yearly.select(F.col("year").alias("test_year"), "skin_type").distinct()
    questions = tests.select(F.struct("test_year", "skin_type").alias("segment"), F.lit(float(budget)).alias("budget"),
                             F.lit("All").alias("category"), F.lit(float(min_rating)).alias("min_rating"),
                             F.lit(False).alias("only_recommended"), F.lit(True).alias("exclude_out_of_stock"),
                             F.lit(False).alias("exclusive_only"))
    listings = first_listing(products, LISTING_ATTRIBUTES).drop("file_row").where(F.col("primary_category").isNotNull())
    ranked = rank_products(questions, metrics_before(yearly, tests, min_reviews).join(listings, "product_id"))
    chosen = materialized(ranked.where(F.col("rank") <= top_n).select("segment.*", "product_id").distinct(), "recommended_products")

    hit = F.col("_hit").isNotNull()
    judged = (yearly.where(F.col("price_usd") <= budget).withColumnRenamed("year", "test_year")
              .join(chosen.withColumn("_hit", F.lit(True)), ["test_year", "skin_type", "product_id"], "left")
              .groupBy("test_year", "skin_type").agg(
                  F.sum(F.when(hit, F.col("rows"))).alias("n_hits"), F.sum(F.when(~hit, F.col("rows"))).alias("n_others"),
                  F.sum(F.when(hit, F.col("recommended"))).alias("_hits"), F.sum(F.when(~hit, F.col("recommended"))).alias("_others")))
    sizes = chosen.groupBy("test_year", "skin_type").agg(F.count(F.lit(1)).alias("n_recommended"))
    keys = ["test_year", "skin_type"]
    return tests.join(sizes, keys, "left").join(judged, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_recommended", "n_hits", "n_others")],
        (F.col("_hits") / F.col("n_hits")).alias("hit_rec_rate"), (F.col("_others") / F.col("n_others")).alias("other_rec_rate"))

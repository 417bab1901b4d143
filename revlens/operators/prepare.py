"""The two ways of turning raw reviews and the catalogue into an analysis table.

``prepare_reviews_lean`` keeps every review line and attaches the product's
first catalogue listing.  ``prepare_reviews_full`` joins every listing, drops
sparse rows, imputes, caps prices and removes repeated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import (clip, cut, flag_as_int, null_count, parse_submission_time,
                                 sentiment_rule, submission_year)
from ..sources.tables import materialized, require_columns
from .cleaning import dedup_by_content, dedup_by_key
from .quantiles import exact_median

LEAN_COLUMNS = (
    "source_file", "row_index", "author_id", "rating", "is_recommended", "helpfulness",
    "total_feedback_count", "total_neg_feedback_count", "total_pos_feedback_count",
    "submission_time", "review_text", "skin_tone", "eye_color", "skin_type", "hair_color",
    "product_id", "product_name", "brand_name", "price_usd", *P.LEAN_PRODUCT_ATTRIBUTES,
    "submission_year", "price_tier", "sentiment_label",
)

FULL_COLUMNS = (
    *P.REVIEW_COLUMNS, *P.FULL_PRODUCT_ATTRIBUTES, "submission_year", "sentiment_label", "price_tier",
)


def first_listing(products: DataFrame, columns=P.LEAN_PRODUCT_ATTRIBUTES,
                  count_col: str | None = None) -> DataFrame:
    """One row per product_id: the listing with the lowest ``file_row``."""
    return dedup_by_key(products.select("product_id", "file_row", *columns), "product_id",
                        "file_row", count_col=count_col)


def lean_derivations(df: DataFrame) -> DataFrame:
    """Demographic fills, year, interactive price tier and sentiment bins of the lean table."""
    out = df
    for c in P.DEMOGRAPHICS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("Unknown")))
    return (out
            .withColumn("is_recommended", flag_as_int("is_recommended", 0))
            .withColumn("submission_year", submission_year("submission_time"))
            .withColumn("price_tier", cut("price_usd", P.PRICE_TIERS_LEAN.edges, P.PRICE_TIERS_LEAN.labels))
            .withColumn("sentiment_label", cut("rating", P.SENTIMENT_BINS.edges, P.SENTIMENT_BINS.labels)))


def prepare_reviews_lean(reviews: DataFrame, products: DataFrame, listings: DataFrame | None = None) -> DataFrame:
    """Every review line with its product's first listing attached and lean derivations.

    The catalogue side is reduced to one small row per product before the
    join, so the join never multiplies review rows.  ``listings`` takes a
    stored result of :func:`first_listing`: adaptive execution can split a
    best-selling product only when the join reads a table, not an aggregate.
    """
    require_columns(reviews, (*P.REVIEW_IDENTITY, *[c for c in P.REVIEW_COLUMNS if c != "review_title"]),
                    "reviews")
    require_columns(products, ("product_id", "file_row", *P.LEAN_PRODUCT_ATTRIBUTES), "products")
    review_cols = [c for c in LEAN_COLUMNS[:19]]
    listings = first_listing(products) if listings is None else listings
    joined = reviews.select(*review_cols).join(listings.drop("file_row"), on="product_id", how="left")
    return lean_derivations(joined).select(*LEAN_COLUMNS)


def join_all_listings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each review joined to every catalogue row of its product (the batch study's first step).

    The shard name and row index are dropped: 18 review and 17 catalogue columns remain.
    """
    require_columns(reviews, P.REVIEW_COLUMNS, "reviews")
    require_columns(products, ("product_id", *P.FULL_PRODUCT_ATTRIBUTES), "products")
    facts = reviews.select(*P.REVIEW_COLUMNS)
    dim = products.select("product_id", *P.FULL_PRODUCT_ATTRIBUTES)
    joined = facts.join(dim, on="product_id", how="left")
    return joined.select(*P.REVIEW_COLUMNS, *P.FULL_PRODUCT_ATTRIBUTES)


def join_stats(reviews: DataFrame, products: DataFrame, null_limit: int = 12) -> DataFrame:
    """One row about the join of reviews and listings: its rows, those it keeps, their median helpfulness.

    A row is kept when fewer than ``null_limit`` of its 35 columns are null.
    Reviews are counted per product, helpfulness and number of nulls before
    they meet the catalogue, so a best-selling product is a few rows there.
    """
    facts = (reviews.groupBy("product_id", "helpfulness", null_count(P.REVIEW_COLUMNS).alias("_review_nulls"))
             .agg(F.count(F.lit(1)).alias("_reviews")))
    listings = (products.groupBy("product_id", null_count(P.FULL_PRODUCT_ATTRIBUTES).alias("_listing_nulls"))
                .agg(F.count(F.lit(1)).alias("_listings")))
    joined = materialized(facts.join(listings, "product_id", "left")
                          .groupBy("helpfulness", (_joined_nulls() < null_limit).alias("_kept"))
                          .agg(F.sum(F.col("_reviews") * F.coalesce("_listings", F.lit(1))).alias("_rows")), "join_stats")
    median = exact_median(joined.where("_kept"), "helpfulness", weight="_rows", counted=True)
    return joined.agg(F.sum("_rows").alias("joined"), F.sum(F.when(F.col("_kept"), F.col("_rows"))).alias("kept")).join(
        median.withColumnRenamed("median", "median_helpfulness"))


def _joined_nulls() -> Column:
    """Nulls of a joined row; a review without a listing lacks every catalogue attribute."""
    return F.col("_review_nulls") + F.coalesce("_listing_nulls", F.lit(len(P.FULL_PRODUCT_ATTRIBUTES)))


def _filled(column: str) -> Column:
    """A column with the batch study's constant in place of nulls; flags become 0 or 1, prices are capped."""
    if column == "is_recommended":
        return flag_as_int(column, P.FULL_FILLS[column]).alias(column)
    if column == "price_usd":
        return clip(column, 0.0, 500.0).alias(column)
    if column in P.FULL_FILLS:
        return F.coalesce(F.col(column), F.lit(P.FULL_FILLS[column])).alias(column)
    return F.col(column)


def full_derivations(df: DataFrame) -> DataFrame:
    return (df
            .withColumn("submission_time", parse_submission_time("submission_time"))
            .withColumn("submission_year", F.year("submission_time").cast("int"))
            .withColumn("sentiment_label", sentiment_rule("rating"))
            .withColumn("price_tier", cut("price_usd", P.PRICE_TIERS_FULL.edges, P.PRICE_TIERS_FULL.labels)))


def prepare_reviews_full(reviews: DataFrame, products: DataFrame, null_limit: int = 12,
                         stats: DataFrame | None = None, columns: Sequence[str] = FULL_COLUMNS) -> DataFrame:
    """The cleaned batch table: every review with every listing of its product, each distinct row once.

    Rows with ``null_limit`` or more nulls go, nulls are filled, prices capped,
    then repeated rows removed.  A joined row is a review's content next to a
    listing's content, so both sides are made distinct before the join, each
    with the fewest nulls that any of its copies had, and the join repeats
    nothing.  ``columns`` are the wanted ones; others are read, since equality
    depends on all, but not shuffled.  ``stats`` takes a stored result of
    :func:`join_stats`.
    """
    require_columns(reviews, P.REVIEW_COLUMNS, "reviews")
    require_columns(products, ("product_id", *P.FULL_PRODUCT_ATTRIBUTES), "products")
    stats = join_stats(reviews, products, null_limit) if stats is None else stats
    helpfulness = F.coalesce("helpfulness", "median_helpfulness").alias("helpfulness")
    facts = (reviews.select(*P.REVIEW_COLUMNS, null_count(P.REVIEW_COLUMNS).alias("_review_nulls"))
             .crossJoin(F.broadcast(stats.select("median_helpfulness")))          # one row
             .select(*[helpfulness if c == "helpfulness" else _filled(c) for c in P.REVIEW_COLUMNS], "_review_nulls"))
    listings = products.select("product_id", *[_filled(c) for c in P.FULL_PRODUCT_ATTRIBUTES],
                               null_count(P.FULL_PRODUCT_ATTRIBUTES).alias("_listing_nulls"))
    used = {"product_id", "submission_time", "rating", "price_usd", *columns}      # with those that others derive from
    of_review, of_listing = ([c for c in all_ if c in used] for all_ in (P.REVIEW_COLUMNS, P.FULL_PRODUCT_ATTRIBUTES))
    joined = (dedup_by_content(facts, "_review_nulls", of_review)
              .join(dedup_by_content(listings, "_listing_nulls", ["product_id", *of_listing]), "product_id", "left")
              .where(_joined_nulls() < null_limit))
    filled = joined.select(*of_review, *[_filled(c) for c in of_listing])
    return full_derivations(filled).select(*[c for c in FULL_COLUMNS if c in set(columns)])


def accepted_lines(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review lines with a listed product, a valid date and a rating, unchanged."""
    sound = reviews.where(submission_year("submission_time").isNotNull() & F.col("rating").isNotNull())
    return sound.join(products.select("product_id"), "product_id", "left_semi").select(*reviews.columns)


def quarantined_lines(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per review line and fault: 'unknown product', 'invalid date' or 'missing rating'."""
    lines = reviews.select("source_file", "row_index", "product_id", "submission_time", "rating")
    unknown = lines.join(products.select("product_id"), "product_id", "left_anti").withColumn("reason", F.lit("unknown product"))
    faults = F.array_compact(F.array(F.when(submission_year("submission_time").isNull(), "invalid date"),
                                     F.when(F.col("rating").isNull(), "missing rating")))
    return lines.withColumn("reason", F.explode(faults)).unionByName(unknown)

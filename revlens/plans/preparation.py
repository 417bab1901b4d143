"""Jobs that load, clean and derive the review and catalogue tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import clip, cut, parse_submission_time, sentiment_rule
from ..operators import cleaning as C
from ..operators.prepare import (accepted_lines, first_listing, join_all_listings, join_stats,
                                 prepare_reviews_full as full_pipeline, prepare_reviews_lean as lean_pipeline,
                                 quarantined_lines)
from ..operators.profile import missing_summary, preview_rows
from ..sources.csv_io import csv_scan
from ..sources.delivery import read_delivery
from ..sources.tables import output_path
from . import catalog
from .io_jobs import CATALOGUE_SCHEMA, REVIEW_SCHEMA, require_shards

log = logging.getLogger(__name__)


def prepare_reviews_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactive load: every review line, first listing attached, lean derivations; written as a table."""
    return _written_lean(spark, catalog.reviews(spark, data_dir), catalog.products(spark, data_dir))


def _written_lean(spark: SparkSession, reviews: DataFrame, products: DataFrame) -> DataFrame:
    path = output_path(spark, "prepared_lean")
    first_listing(products).write.mode("errorifexists").parquet(f"{path}/listings")
    df = lean_pipeline(reviews, products, spark.read.parquet(f"{path}/listings"))
    df.write.mode("errorifexists").parquet(f"{path}/reviews")
    return spark.read.parquet(f"{path}/reviews")


def load_export(spark: SparkSession, catalogue_file: str, shards_folder: str) -> DataFrame:
    """The interactive table from a delivered export: a catalogue CSV and a folder of review shards, each with its own header.

    The shards lie in ``source_file=<name>`` folders; their index column has a blank header.  The table is written.
    """
    reviews = read_delivery(spark, shards_folder, REVIEW_SCHEMA, headers={"": "row_index"})
    return _written_lean(spark, reviews, csv_scan(spark, catalogue_file, CATALOGUE_SCHEMA))


def prepare_reviews_full(spark: SparkSession, data_dir: str, shards: Sequence[str] = P.REVIEW_SHARDS,
                         path: str | None = None, nulls: Callable[[DataFrame], DataFrame] = missing_summary) -> DataFrame:
    """Batch load: join every listing, drop sparse rows, impute, cap, de-duplicate, derive; written as a table.

    A shard of ``shards`` without any review is an error.  Row counts after
    loading, joining, the row drop and de-duplication are logged, and so are
    the remaining nulls per column, which ``nulls`` finds in the written table.
    """
    reviews, products = catalog.reviews(spark, data_dir), catalog.products(spark, data_dir)
    require_shards(reviews, shards)
    stats = join_stats(reviews, products)
    known = stats.first()                     # one row, used again below instead of a second pass
    cleaned = full_pipeline(reviews, products, stats=spark.createDataFrame([known], stats.schema))
    path = path or output_path(spark, "prepared_full")
    cleaned.write.mode("errorifexists").parquet(path)
    cleaned = spark.read.parquet(path)
    for step, rows in (("loading", reviews.count()), ("joining", known["joined"]),
                       ("the row drop", known["kept"]), ("de-duplication", cleaned.count())):
        log.info("prepare_reviews_full rows after %s: %s", step, rows)
    for r in nulls(cleaned).collect():
        log.info("prepare_reviews_full remaining nulls in %s: %s", r["column_name"], r["missing_count"])
    return cleaned


def quarantine_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store delivered lines as accepted or quarantined, before the batch load drops or mislabels them.

    Returns the quarantined lines, one row per fault.
    """
    reviews, products = catalog.reviews(spark, data_dir), catalog.products(spark, data_dir)
    folder = output_path(spark, "review_intake")
    accepted_lines(reviews, products).write.mode("errorifexists").parquet(f"{folder}/accepted")
    quarantined_lines(reviews, products).write.mode("errorifexists").parquet(f"{folder}/quarantined")
    return spark.read.parquet(f"{folder}/quarantined")


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue without its known sparse columns and leftover index columns."""
    return C.prune_columns(catalog.products(spark, data_dir), drop=P.SPARSE_PRODUCT_COLUMNS)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue column: share of nulls and whether it exceeds one half."""
    return C.drop_sparse_columns(catalog.products(spark, data_dir), 0.5)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined review rows with at most 11 nulls among their 35 columns, with the count."""
    joined = join_all_listings(catalog.reviews(spark, data_dir), catalog.products(spark, data_dir))
    kept = C.drop_sparse_rows(joined, 12, list(P.REVIEW_COLUMNS) + list(P.FULL_PRODUCT_ATTRIBUTES), "n_nulls")
    return kept.select("author_id", "product_id", "rating", "submission_time", "loves_count", "n_nulls")


def fill_review_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing recommendation as 0, missing text and title, unknown demographics."""
    fills = {k: v for k, v in P.FULL_FILLS.items() if k in P.REVIEW_COLUMNS}
    fills["is_recommended"] = 0.0
    df = C.fill_constants(catalog.reviews(spark, data_dir), fills)
    return df.select("source_file", "row_index", "is_recommended", "review_text", "review_title",
                     *P.DEMOGRAPHICS)


def fill_helpfulness_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing helpfulness replaced by the exact median of the known values."""
    df = catalog.reviews(spark, data_dir).select("source_file", "row_index", "helpfulness")
    return C.fill_median(df, "helpfulness", flag_col="was_filled")


def clip_review_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-side price capped into [0, 500]; missing stays missing."""
    return catalog.reviews(spark, data_dir).select("source_file", "row_index", clip("price_usd", 0.0, 500.0).alias("price_usd"))


def dedup_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct review (shard name and index set aside) with its number of copies."""
    df = catalog.reviews(spark, data_dir).select(*P.REVIEW_COLUMNS)
    return C.dedup_rows(df, count_col="n_copies")


def dedup_products_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per product: its first listing, and how many listings it has."""
    cols = ("product_name", "brand_name", "loves_count", "rating", "price_usd", "out_of_stock",
            "is_exclusive", "primary_category")
    firsts = first_listing(catalog.products(spark, data_dir), cols, count_col="n_listings")
    return firsts.select("product_id", "file_row", *cols, "n_listings")


def parse_submission_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission text as a timestamp (valid dates only) and its year."""
    df = catalog.reviews(spark, data_dir).select("source_file", "row_index", "submission_time")
    ts = parse_submission_time("submission_time")
    return df.select("source_file", "row_index", "submission_time", ts.alias("submitted_at"),
                     F.year(ts).cast("int").alias("submission_year"))


def sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of each review by the batch rule and by the interactive bins."""
    df = catalog.reviews(spark, data_dir)
    return df.select("source_file", "row_index", "rating", sentiment_rule("rating").alias("sentiment_rule"),
                     cut("rating", P.SENTIMENT_BINS.edges, P.SENTIMENT_BINS.labels).alias("sentiment_bin"))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch tier of the capped review price and interactive tier of the raw price."""
    df = catalog.reviews(spark, data_dir)
    full = cut(clip("price_usd", 0.0, 500.0), P.PRICE_TIERS_FULL.edges, P.PRICE_TIERS_FULL.labels)
    lean = cut("price_usd", P.PRICE_TIERS_LEAN.edges, P.PRICE_TIERS_LEAN.labels)
    return df.select("source_file", "row_index", "price_usd", full.alias("tier_full"), lean.alias("tier_lean"))


def product_rating_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and interactive rating band of each catalogue listing."""
    df = catalog.products(spark, data_dir)
    return df.select("file_row", "product_id", "rating",
                     cut("rating", P.RATING_TIERS_FULL.edges, P.RATING_TIERS_FULL.labels).alias("tier_full"),
                     cut("rating", P.RATING_TIERS_LEAN.edges, P.RATING_TIERS_LEAN.labels).alias("tier_lean"))


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five review lines of the export (by shard, then row index)."""
    df = catalog.reviews(spark, data_dir).select(
        "source_file", "row_index", "author_id", "rating", "is_recommended", "submission_time", "review_text",
        "skin_type", "product_id", "price_usd")
    return preview_rows(df, ["source_file", "row_index"], 5)

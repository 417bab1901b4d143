"""Product metrics and the two recommenders.

The weighted recommender is written once, for a table of requests: one
request is simply a one-row table.  Reviews are first reduced to one row per
(segment, product group); only those small rows meet the catalogue and the
requests, so no join sees review-sized data and a best-selling product is
pre-aggregated map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import flag_as_int, percent_text, round_half_even, stars
from .cleaning import normalized_segment
from .prepare import first_listing

PRODUCT_GROUP = ("product_id", "product_name", "brand_name", "price_usd", "primary_category")
NAME_GROUP = ("product_name", "brand_name", "price_usd", "primary_category")

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("skin_type", T.StringType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("min_rating", T.DoubleType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("only_recommended", T.BooleanType()),
    T.StructField("exclude_out_of_stock", T.BooleanType()),
    T.StructField("exclusive_only", T.BooleanType()),
])

HIGHLY_RECOMMENDED = 0.70


def _metric_aggs(with_rows: bool = False) -> list:
    aggs = [F.avg("rating").alias("avg_rating"),
            F.count("rating").alias("review_count"),
            F.max("loves_count").alias("loves_count"),
            F.avg("is_recommended").alias("rec_rate")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return aggs


def product_metrics(df: DataFrame, keys: Sequence[str] = PRODUCT_GROUP, with_rows: bool = True) -> DataFrame:
    """Per product group: mean rating, number of ratings, loves count, recommendation rate.

    A row with a null in any key is left out.  All aggregates are algebraic, so
    Spark combines them per partition before shuffling.
    """
    keys = list(keys)
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    return df.where(nonnull).groupBy(*keys).agg(*_metric_aggs(with_rows))


def qualified_products(metrics: DataFrame, min_rating: float = 3.5, min_reviews: int = 3,
                       min_rec_rate: float | None = None) -> DataFrame:
    """Product groups with enough well-rated reviews; all bounds inclusive."""
    out = metrics.where((F.col("avg_rating") >= min_rating) & (F.col("review_count") >= min_reviews))
    if min_rec_rate is not None:
        out = out.where(F.col("rec_rate") >= min_rec_rate)
    return out.withColumn("highly_recommended", F.col("rec_rate") >= F.lit(HIGHLY_RECOMMENDED))


def request_frame(spark: SparkSession, skin_type: str, budget: float = 50.0, category: str = "All",
                  min_rating: float = 3.5, top_n: int = 8, only_recommended: bool = False,
                  exclude_out_of_stock: bool = True, exclusive_only: bool = False,
                  request_id: int = 0) -> DataFrame:
    """A one-row request table for :func:`recommend_batch`."""
    return spark.createDataFrame([(request_id, skin_type, float(budget), category, float(min_rating),
                                   int(top_n), only_recommended, exclude_out_of_stock, exclusive_only)],
                                 REQUEST_SCHEMA)


LISTING_ATTRIBUTES = ("loves_count", "primary_category", "out_of_stock", "is_exclusive")


def listed_metrics(reviews: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The metrics of :func:`product_metrics` with the first listing's attributes, from unjoined reviews.

    The listing depends on the product alone, so reviews are reduced to one row
    per product group (and ``by``) first, and only those rows are joined.
    """
    keys = [*by, *[k for k in PRODUCT_GROUP if k not in LISTING_ATTRIBUTES]]
    facts = reviews.select(*keys, "rating", flag_as_int("is_recommended", 0).alias("is_recommended"))
    groups = facts.dropna(subset=keys).groupBy(*keys).agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("review_count"),
        F.avg("is_recommended").alias("rec_rate"), F.count(F.lit(1)).alias("n_rows"))
    listings = first_listing(products, LISTING_ATTRIBUTES).drop("file_row").where(F.col("primary_category").isNotNull())
    return groups.join(listings, "product_id")


def segment_metrics(reviews: DataFrame, products: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Per (normalised skin type, product group): the recommender metrics and first-listing flags.

    This is the only step that reads review rows.  Groups below the support
    threshold can never qualify for any request and are dropped here.
    """
    segment = normalized_segment(F.coalesce("skin_type", F.lit("Unknown")))
    metrics = listed_metrics(reviews.withColumn("_segment", segment), products, by=["_segment"])
    return metrics.where(F.col("review_count") >= min_reviews)


def price_bucket(price) -> F.Column:
    """A coarse logarithmic price band (about 40 bands up to $1,000), monotone in price.

    Requests are expanded to every band up to their budget and candidates
    carry their own band, so the request join is keyed by (segment, band):
    a segment with a third of all products is still spread over many keys.
    """
    p = F.col(price) if isinstance(price, str) else price
    return F.floor(F.log2(F.lit(1.0) + F.greatest(p, F.lit(0.0))) * F.lit(4.0)).cast("int")


# What a list of recommendations depends on, besides its length.
QUESTION = ("segment", "budget", "category", "min_rating", "only_recommended", "exclude_out_of_stock", "exclusive_only")


def matching_products(questions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every question with every candidate that satisfies it."""
    q = questions.withColumn("_req_bucket", F.explode(F.sequence(F.lit(0), price_bucket("budget"))))
    c = candidates.withColumn("_bucket", price_bucket("price_usd"))
    return q.join(c, (q["segment"] == c["_segment"])
                  & (q["_req_bucket"] == c["_bucket"])
                  & (c["price_usd"] <= q["budget"])
                  & ((q["category"] == F.lit("All")) | (c["primary_category"] == q["category"]))
                  & (c["avg_rating"] >= q["min_rating"])
                  & (~q["only_recommended"] | (c["rec_rate"] >= F.lit(HIGHLY_RECOMMENDED)))
                  & (~q["exclude_out_of_stock"] | ~c["out_of_stock"].eqNullSafe(F.lit(1)))
                  & (~q["exclusive_only"] | (c["is_exclusive"] == F.lit(1))))


def rank_products(questions: DataFrame, candidates: DataFrame) -> DataFrame:
    """The scored products of every question, ranked from 1.

    score = 0.5 avg_rating + 0.3 rec_rate + 0.2 loves_count / M, with M the
    largest loves count among the question's products (null score when M is 0
    or null).  M comes from an aggregate of its own, combined before the
    shuffle, so that a caller's limit on the rank also applies before it.
    """
    most = matching_products(questions, candidates).groupBy(*QUESTION).agg(F.max("loves_count").alias("_most"))
    matches = matching_products(most, candidates)
    score = (F.lit(0.5) * F.col("avg_rating") + F.lit(0.3) * F.col("rec_rate")
             + F.lit(0.2) * F.col("loves_count") / F.col("_most"))
    order = Window.partitionBy(*QUESTION).orderBy(F.col("score").desc_nulls_last(), *PRODUCT_GROUP)
    return (matches.withColumn("score", F.when(F.col("_most") != 0, score))
            .withColumn("rank", F.row_number().over(order)))


def recommend_batch(reviews: DataFrame, products: DataFrame, requests: DataFrame,
                    min_reviews: int = 3) -> DataFrame:
    """Answer every request with its ranked product list (weighted rule).

    Per request: candidates in its segment within budget (and category),
    avg_rating >= min_rating, review_count >= ``min_reviews`` (and
    rec_rate >= 0.70 when only recommended products are wanted), stock and
    exclusivity filters from the first listing, scored and ranked by
    :func:`rank_products`.

    Requests that differ only in their length ask the same question, which is
    answered once, as far as the longest list needs.
    """
    asked = requests.withColumn("segment", F.lower("skin_type")).select("request_id", "top_n", *QUESTION)
    longest = requests.agg(F.max("top_n")).first()[0] or 0
    ranked = rank_products(asked.select(*QUESTION).distinct(), segment_metrics(reviews, products, min_reviews))
    answers = ranked.where(F.col("rank") <= F.lit(longest)).join(asked, list(QUESTION)).where(F.col("rank") <= F.col("top_n"))
    return answers.select("request_id", F.col("rank").cast("int").alias("rank"), *PRODUCT_GROUP,
                          "avg_rating", "review_count", "loves_count", "rec_rate", "out_of_stock",
                          "is_exclusive", "score")


def recommend_weighted(reviews: DataFrame, products: DataFrame, segment: str = "dry", budget: float = 50.0,
                       category: str = "All", min_rating: float = 3.5, top_n: int = 8,
                       only_recommended: bool = False, exclude_out_of_stock: bool = True,
                       exclusive_only: bool = False) -> DataFrame:
    """Top products for one segment and budget under the weighted rule (see :func:`recommend_batch`)."""
    req = request_frame(reviews.sparkSession, segment, budget, category, min_rating, top_n, only_recommended,
                        exclude_out_of_stock, exclusive_only)
    return recommend_batch(reviews, products, req).drop("request_id")


def recommend_by_rating(enriched: DataFrame, calls: Sequence[tuple[str, float]], top_n: int = 5) -> DataFrame:
    """Best-rated product groups per (segment, budget) call; no minimum review count.

    Groups are keyed on name, brand, price and category (no product id),
    sorted by unrounded mean rating then loves count.  Shown values are
    rounded half-to-even; the recommendation rate becomes text like '87.5%'.
    """
    spark = enriched.sparkSession
    call_df = F.broadcast(spark.createDataFrame([(s, float(b)) for s, b in calls],
                                                "skin_type string, budget double"))
    seg = enriched.withColumn("_segment", normalized_segment("skin_type"))
    # Rows are reduced per (segment, group) first; the few calls then pick their groups.
    metrics = product_metrics(seg, ["_segment", *NAME_GROUP], with_rows=False)
    pairs = metrics.join(call_df.withColumnRenamed("skin_type", "call_skin_type"),
                         (metrics["_segment"] == F.col("call_skin_type")) & (metrics["price_usd"] <= F.col("budget")))
    w = Window.partitionBy("call_skin_type", "budget").orderBy(
        F.col("avg_rating").desc_nulls_last(), F.col("loves_count").desc_nulls_last(),
        *[F.col(k).asc_nulls_last() for k in NAME_GROUP])
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select(
        F.col("call_skin_type").alias("skin_type"), "budget", F.col("rank").cast("int").alias("rank"),
        *NAME_GROUP, round_half_even("avg_rating", 2).alias("avg_rating"), "review_count", "loves_count",
        percent_text("rec_rate", 1).alias("rec_rate"))


def recommendation_summary(recs: DataFrame) -> DataFrame:
    """How many products were returned and their unweighted mean rating, price and rate."""
    return recs.agg(F.count(F.lit(1)).alias("n_products"),
                    F.avg("avg_rating").alias("mean_avg_rating"),
                    F.avg("price_usd").alias("mean_price_usd"),
                    F.avg("rec_rate").alias("mean_rec_rate"))


BADGES = (("limited_edition", "Limited Edition"), ("new", "New"),
          ("is_exclusive", "Exclusive"), ("online_only", "Online Only"))


def product_badges(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Badge text from first-listing flags equal to 1, and a five-star string per card."""
    flags = first_listing(products, tuple(c for c, _ in BADGES)).drop("file_row")
    joined = recs.select("product_id", "price_usd", "avg_rating").join(flags, "product_id", "left")
    labels = F.array(*[F.when(F.col(c) == 1, F.lit(label)) for c, label in BADGES])
    return joined.select("product_id", "price_usd",
                         F.array_join(F.array_compact(labels), ", ").alias("badges"),
                         stars("avg_rating").alias("stars"))


def reviewer_recommendations(reviews: DataFrame, products: DataFrame, top_n: int = 8, budget: float = 50.0) -> DataFrame:
    """For every reviewer, the best products for their skin type that they have not reviewed.

    A reviewer's skin type is the one on most of their lines (then the first by
    name); reviewers without a known one get nothing.  Products are scored once
    per skin type.  A reviewer who has reviewed m of the ranked products finds
    ``top_n`` others among the first ``top_n`` + m, so no more are looked at.
    """
    skin = reviews.select("author_id", normalized_segment("skin_type").alias("skin_type"))
    known = skin.where((F.col("skin_type") != "") & (F.col("skin_type") != "unknown"))
    lines = known.groupBy("author_id", "skin_type").agg(F.count(F.lit(1)).alias("_n"))
    reviewers = lines.groupBy("author_id").agg(F.min(F.struct(-F.col("_n"), "skin_type"))["skin_type"].alias("skin_type"))

    question = request_frame(reviews.sparkSession, "", budget).select(*[c for c in QUESTION if c != "segment"])
    questions = lines.select(F.col("skin_type").alias("segment")).distinct().crossJoin(F.broadcast(question))   # one row
    ranked = (rank_products(questions, segment_metrics(reviews, products))
              .select(F.col("segment").alias("skin_type"), F.col("rank").alias("_place"), *PRODUCT_GROUP, "score"))

    seen = (reviews.select("author_id", "product_id").distinct().join(reviewers, "author_id")
            .join(ranked.select("skin_type", "product_id", "_place"), ["skin_type", "product_id"])
            .select("author_id", "_place"))
    depth = reviewers.join(seen.groupBy("author_id").agg(F.count(F.lit(1)).alias("_seen")), "author_id", "left")
    places = depth.select("author_id", "skin_type", F.explode(
        F.sequence(F.lit(1), F.lit(top_n) + F.coalesce("_seen", F.lit(0)).cast("int"))).alias("_place"))
    fresh = places.join(seen, ["author_id", "_place"], "left_anti").join(ranked, ["skin_type", "_place"])
    order = Window.partitionBy("author_id").orderBy("_place")
    return (fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
            .select("author_id", "skin_type", "rank", *PRODUCT_GROUP, "score"))


def also_recommended(reviews: DataFrame, top_n: int = 5, min_both: int = 3) -> DataFrame:
    """For each product, the others that the same reviewers recommend most often.

    similarity = reviewers who recommend both / sqrt(reviewers of one * reviewers
    of the other).  Products with fewer than ``min_both`` recommending reviewers
    can have no partner and go before reviewers' products are paired.
    """
    liked = (reviews.where((F.col("is_recommended") == 1) & F.col("product_id").isNotNull() & F.col("author_id").isNotNull())
             .select("author_id", "product_id").distinct())
    fans = liked.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_fans")).where(F.col("n_fans") >= min_both)
    liked = liked.join(fans.select("product_id"), "product_id", "left_semi")
    other = liked.withColumnRenamed("product_id", "related_product_id")
    both = (liked.join(other, "author_id").where(F.col("product_id") < F.col("related_product_id"))
            .groupBy("product_id", "related_product_id").agg(F.count(F.lit(1)).alias("n_both"))
            .where(F.col("n_both") >= min_both))
    pairs = (both.join(fans, "product_id")
             .join(fans.select(F.col("product_id").alias("related_product_id"), F.col("n_fans").alias("_related_fans")),
                   "related_product_id")
             .withColumn("similarity", F.col("n_both") / F.sqrt(F.col("n_fans").cast("double") * F.col("_related_fans"))))
    ends = F.array(F.struct("product_id", "related_product_id"),
                   F.struct(F.col("related_product_id").alias("product_id"), F.col("product_id").alias("related_product_id")))
    directed = pairs.select("n_both", "similarity", F.inline(ends))
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_product_id")
    return (directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
            .select("product_id", "rank", "related_product_id", "n_both", "similarity"))

"""The whole batch study in one run, from raw reviews to recommendations."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import topics
from ..sources.tables import output_path
from . import preparation, profiling, recommendations, segmentation, studies, text_jobs


def study_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A result table of the last complete run into ``folder``."""
    last = spark.read.parquet(f"{folder}/published").agg(F.max_by("version", "published_at")).first()[0]
    return spark.read.parquet(f"{folder}/{last}/{name}")


def batch_study_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every table of the batch study below one folder; returns each table's name and number of rows.

    Reviews are cleaned once and their texts once, and listings are standardised
    and segmented once; the studies read the stored tables.  A run writes a new version of all tables and then publishes it, which replaces the former ones for readers
    (:func:`study_table`) in one step.  A run that fails changes nothing for them.
    """
    root, version = folder or output_path(spark, "batch_study", unique=False), uuid.uuid4().hex
    folder, tables = f"{root}/{version}", {}

    def store(name: str, result: DataFrame) -> DataFrame:
        result.write.mode("errorifexists").parquet(f"{folder}/{name}")
        tables[name] = spark.read.parquet(f"{folder}/{name}")
        return tables[name]

    def missing(table: DataFrame) -> DataFrame:
        return store("missing_summary", profiling.missing_summary(spark, data_dir, cleaned=table))

    cleaned = preparation.prepare_reviews_full(spark, data_dir, path=f"{folder}/prepare_reviews_full", nulls=missing)
    tables["prepare_reviews_full"] = cleaned
    for job in (profiling.describe_review_numeric, profiling.frequency_tables,
                profiling.top_brands, profiling.yearly_rating_trend, profiling.correlation_pairwise,
                studies.hypothesis_report, recommendations.recommend_by_rating):
        store(job.__name__, job(spark, data_dir, cleaned=cleaned))
    store("describe_product_numeric", profiling.describe_product_numeric(spark, data_dir))
    z = segmentation.stored_z_scores(spark, data_dir)
    for job in (segmentation.elbow_curve, segmentation.kmeans_segments, segmentation.pca_explained_variance):
        store(job.__name__, job(spark, data_dir, z=z))
    store("cluster_profile", segmentation.cluster_profile(spark, data_dir, segments=tables["kmeans_segments"]))

    corpus = store("review_corpus_build", text_jobs.corpus(spark, data_dir, in_batches=True))
    store("top_terms_by_sentiment", text_jobs.top_terms_by_sentiment(spark, data_dir, cleaned=corpus))
    store("topic_keywords", topics.topic_keywords(topics.fit_topic_model(corpus, k=5, passes=15, seed=42), spark, 15))
    published = spark.range(1).select(F.lit(version).alias("version"), F.lit(time.time_ns()).alias("published_at"))
    published.write.mode("append").parquet(f"{root}/published")
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()], "table_name string, n_rows long")

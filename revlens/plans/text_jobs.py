"""Text jobs: tokens, the stored review corpus, term statistics and topic models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import remove_stop_terms as drop_stops
from ..operators import text as X
from ..operators import topics as L
from ..operators.estimates import estimate_recommendations
from ..sources.tables import output_path
from . import catalog

log = logging.getLogger(__name__)

CORPUS_COLUMNS = ("source_file", "row_index", "product_id", "rating", "sentiment_label", "review_text",
                  "tokens", "clean_text", "n_tokens")


def word_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (catalog.table(spark, data_dir, "stop_terms"), catalog.table(spark, data_dir, "noun_lemmas"),
            catalog.table(spark, data_dir, "noun_exceptions"))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case alphabetic tokens of every review with text."""
    df = X.tokenize_reviews(catalog.reviews(spark, data_dir).select("source_file", "row_index", "review_text"))
    return df.select("source_file", "row_index", "tokens")


def remove_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without stop terms and without tokens under three letters."""
    words = X.load_word_lists(*word_tables(spark, data_dir))
    return tokenize_reviews(spark, data_dir).withColumn("tokens", drop_stops(F.col("tokens"), words.stop_terms))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tokens replaced by their noun base forms."""
    words = X.load_word_lists(*word_tables(spark, data_dir))
    return X.clean_tokens(tokenize_reviews(spark, data_dir), "tokens", words)


def corpus(spark: SparkSession, data_dir: str, in_batches: bool = False) -> DataFrame:
    """The cleaned corpus as a lazy plan (not stored)."""
    return X.build_corpus(catalog.lean_reviews(spark, data_dir), *word_tables(spark, data_dir), in_batches=in_batches).select(*CORPUS_COLUMNS)


def store_corpus(df: DataFrame, path: str) -> DataFrame:
    """Write the corpus (with a document id) and read it back, so later jobs start from the stored table."""
    X.with_doc_id(df).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the corpus; the stored table (with its document id) is returned."""
    return store_corpus(corpus(spark, data_dir, in_batches=True), output_path(spark, "review_corpus"))


def review_corpus_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every review with text into lemmatised tokens and store the corpus table."""
    return stored_corpus(spark, data_dir).select(*CORPUS_COLUMNS)


def text_cleaning_preview(spark: SparkSession, data_dir: str, characters: int = 400) -> DataFrame:
    """The beginning of every review before and after cleaning, for reading side by side."""
    return corpus(spark, data_dir).select("source_file", "row_index", F.substring("review_text", 1, characters).alias("original_preview"),
                                          F.substring("clean_text", 1, characters).alias("clean_preview"))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, mean tokens per document and vocabulary size of the corpus.

    Two aggregates read the corpus, so it is stored once rather than cleaned twice.
    """
    return X.corpus_stats(stored_corpus(spark, data_dir))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Twenty most frequent cleaned terms per sentiment label; ``cleaned`` takes a stored corpus."""
    return X.top_terms(corpus(spark, data_dir) if cleaned is None else cleaned, "sentiment_label", 20).select("sentiment_label", "term", "n")


def term_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights per sentiment, significant bigrams included (corpus stored once, read twice)."""
    return X.term_cloud_weights(stored_corpus(spark, data_dir), "sentiment_label", 100)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic model's vocabulary with document and total counts."""
    return X.build_vocabulary(stored_corpus(spark, data_dir))


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of vocabulary terms per cleaned review (long form)."""
    c = stored_corpus(spark, data_dir)
    return X.doc_term_counts(c, X.build_vocabulary(c))


def _fitted(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """The stored corpus and its topic model: the one stored at ``model_path``, or a newly fitted one."""
    c = stored_corpus(spark, data_dir)
    model = L.load_topic_model(model_path) if model_path else L.fit_topic_model(c, k=5, passes=15, seed=42)
    return c, model


def topic_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics on the stored corpus, store vocabulary and model together.

    Returns the stored model's topic-term weights (top 15 per topic) and its path.
    """
    c, model = _fitted(spark, data_dir)
    path = L.store_topic_model(model, output_path(spark, "topic_model"))
    return L.topic_terms(L.load_topic_model(path), spark, 15).withColumn("model_path", F.lit(path))


def choose_topic_count(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Topic models with three to eight topics, compared on held-out reviews; the best one is fitted on all and stored."""
    c = stored_corpus(spark, data_dir)
    compared = L.compare_topic_counts(c)
    best = L.fit_topic_model(c, k=compared.where("chosen").first()["k"])
    log.info("the chosen topic model is in %s", L.store_topic_model(best, path or output_path(spark, "chosen_topic_model")))
    return compared


def topic_keywords(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fifteen heaviest terms per topic, comma-joined."""
    _, model = _fitted(spark, data_dir, model_path)
    return L.topic_keywords(model, spark, 15)


def topic_term_weights(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Top ten term weights per topic, renormalised within those ten."""
    _, model = _fitted(spark, data_dir, model_path)
    return L.topic_term_weights(model, spark, 10)


def topic_perplexity(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Perplexity of the fitted model on its training corpus."""
    c, model = _fitted(spark, data_dir, model_path)
    return L.topic_perplexity(model, c)


def topic_model_reload_score(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every cleaned review with a stored model, without fitting; with no ``model_path``, one is stored first."""
    c = stored_corpus(spark, data_dir)
    if model_path is None:
        model_path = L.store_topic_model(L.fit_topic_model(c, k=5, passes=15, seed=42), output_path(spark, "topic_model"))
    return L.score_topics(L.load_topic_model(model_path), c).drop("doc_id")


def topic_share_by_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per sentiment label: documents per dominant topic, their share and mean topic weight."""
    c, model = _fitted(spark, data_dir, model_path)
    scored = L.score_topics(model, c, ("source_file", "row_index", "sentiment_label"))
    return L.topic_share_by_group(scored, c, "sentiment_label").select(
        "sentiment_label", F.col("dominant_topic").alias("topic"), "n_docs", "share", "mean_weight")


def estimate_unanswered_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each review's author recommends the product, from the words of the text.

    Reviewers who left the question open otherwise count as a no.  Answered reviews get an estimate as well, to test it on.
    """
    columns = ("source_file", "row_index", "author_id", "product_id", "is_recommended")
    docs = X.build_corpus(catalog.reviews(spark, data_dir), *word_tables(spark, data_dir), carry=columns)
    return estimate_recommendations(docs.select(*columns, "tokens"))

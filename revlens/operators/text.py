"""Review text analysis: cleaning into tokens, term statistics, vocabulary and term counts.

The word lists (stop terms, noun dictionary, irregular nouns) are dictionaries: they do not grow with the
reviews.  They are read once and compiled into hashed set literals, so cleaning is a per-row JVM
expression with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import bigrams, clean_text, count_terms, explode_tokens, lemma_table, lemmatize, remove_stop_terms, replace_tokens, tokenize
from ..sources.tables import materialized

COMPILED_LEMMAS = 5_000


@dataclass(frozen=True)
class WordLists:
    stop_terms: tuple[str, ...]
    lemmas: tuple[str, ...]
    exceptions: dict


def load_word_lists(stop_terms: DataFrame, noun_lemmas: DataFrame, noun_exceptions: DataFrame) -> WordLists:
    """The three word lists as Python values."""
    irregular = noun_exceptions.where(F.col("form").isNotNull() & F.col("lemma").isNotNull())
    exceptions: dict = {}
    for r in sorted(irregular.select("form", "lemma").collect()):
        exceptions.setdefault(r["form"], r["lemma"])
    return WordLists(tuple(r["term"] for r in stop_terms.where("term is not null").select("term").collect()),
                     tuple(r["lemma"] for r in noun_lemmas.where("lemma is not null").select("lemma").collect()), exceptions)


def tokenize_reviews(df: DataFrame, text: str = "review_text", out: str = "tokens", partitions: int | None = None) -> DataFrame:
    """Rows with non-null text get lower-case alphabetic tokens.

    ``partitions`` deals the rows out first, for an input with too few partitions to keep the cluster busy.
    """
    rows = df.where(F.col(text).isNotNull())
    return (rows.repartition(partitions) if partitions else rows).withColumn(out, tokenize(F.col(text)))


def clean_tokens(df: DataFrame, tokens: str, words: WordLists) -> DataFrame:
    """Stop terms and short tokens removed, then noun lemmas, order and repeats kept.

    A noun dictionary of up to COMPILED_LEMMAS words becomes part of the compiled plan.  A larger one would take long to plan;
    its forms travel to the executors as a table, which gives the same tokens.
    """
    kept = remove_stop_terms(F.col(tokens), words.stop_terms)
    if len(words.lemmas) <= COMPILED_LEMMAS:
        return df.withColumn(tokens, lemmatize(kept, words.lemmas, words.exceptions))
    df = df.withColumn(tokens, kept)
    return df.mapInArrow(partial(replace_tokens, column=tokens, table=lemma_table(words.lemmas, words.exceptions)), df.schema)


def clean_reviews(df: DataFrame, words: WordLists, text: str = "review_text", out: str = "tokens") -> DataFrame:
    """Rows with non-null text get the tokens of :func:`tokenize_reviews` and :func:`clean_tokens`, made in one step."""
    return df.where(F.col(text).isNotNull()).withColumn(out, clean_text(F.col(text), words.stop_terms, words.lemmas, words.exceptions))


def build_corpus(enriched: DataFrame, stop_terms: DataFrame, noun_lemmas: DataFrame,
                 noun_exceptions: DataFrame, carry=("source_file", "row_index", "product_id", "rating",
                                                    "sentiment_label"), in_batches: bool = False) -> DataFrame:
    """One row per review with text: tokens, clean_text (space-joined) and n_tokens.

    ``in_batches`` cleans whole batches of texts in Python workers, which is faster for a large corpus.
    """
    words = load_word_lists(stop_terms, noun_lemmas, noun_exceptions)
    base = enriched.select(*carry, "review_text")
    return (clean_reviews(base, words) if in_batches else clean_tokens(tokenize_reviews(base), "tokens", words)).select(
        *carry, "review_text", "tokens", F.array_join("tokens", " ").alias("clean_text"),
        F.size("tokens").cast("int").alias("n_tokens"))


def corpus_stats(corpus: DataFrame) -> DataFrame:
    """Documents, mean tokens per document (empty ones count 0) and vocabulary size."""
    docs = corpus.agg(F.count(F.lit(1)).alias("n_docs"),
                      F.avg(F.coalesce(F.size("tokens"), F.lit(0))).alias("mean_tokens"))
    vocab = explode_tokens(corpus, "tokens", out="t").agg(F.countDistinct("t").alias("vocabulary_size"))
    return docs.crossJoin(vocab)


def term_counts(corpus: DataFrame, group: str) -> DataFrame:
    """(group, term, n): occurrences of each term per group value.

    Tokens are exploded and counted with a partial aggregation, so each
    partition ships at most one row per (group, term) to the shuffle.
    """
    return (explode_tokens(corpus.where(F.col(group).isNotNull()), "tokens", [group])
            .groupBy(group, "term").agg(F.count(F.lit(1)).alias("n")))


def top_terms(corpus: DataFrame, group: str = "sentiment_label", n: int = 20) -> DataFrame:
    """The n most frequent terms per group value (ties at the cut broken by term)."""
    counts = term_counts(corpus, group)
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("term"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def _surprise(observed, row_total, column_total, total):
    """One cell's part of the log-likelihood ratio of a two-by-two table: observed * ln(observed / expected)."""
    expected = row_total * column_total / F.greatest(total, F.lit(1.0))
    return F.when((observed > 0) & (expected > 0), observed * F.ln(observed / F.nullif(expected, F.lit(0.0)))).otherwise(F.lit(0.0))


def term_cloud_weights(corpus: DataFrame, group: str = "sentiment_label", max_words: int = 100,
                       collocations: bool = True, threshold: float = 30.0) -> DataFrame:
    """Word-cloud weights per group: the top terms and significant bigrams, count / largest count.

    A bigram (adjacent tokens in one document) counts as a term when its
    Dunning log-likelihood score exceeds ``threshold``; its count is then
    taken off both of its words.  Counts of terms and significant bigrams are stored, so that the
    texts are read once for each.  Output: (group, term, kind, n, weight).
    """
    base = corpus.where(F.col(group).isNotNull())
    uni = materialized(term_counts(base, group), "term_counts")
    totals = uni.groupBy(group).agg(F.sum("n").alias("_N"))
    terms = uni.withColumn("kind", F.lit("word"))
    if collocations:
        pairs = base.select(group, bigrams(F.col("tokens")).alias("pairs"))
        bi = explode_tokens(pairs, "pairs", [group]).groupBy(group, "term").agg(F.count(F.lit(1)).alias("n"))
        bi = bi.withColumn("_w1", F.split("term", " ")[0]).withColumn("_w2", F.split("term", " ")[1])
        u1 = uni.select(group, F.col("term").alias("_w1"), F.col("n").alias("_c1"))
        u2 = uni.select(group, F.col("term").alias("_w2"), F.col("n").alias("_c2"))
        s = bi.join(u1, [group, "_w1"]).join(u2, [group, "_w2"]).join(F.broadcast(totals), group)
        c12, c1, c2, big_n = (F.col("n").cast("double"), F.col("_c1").cast("double"),
                              F.col("_c2").cast("double"), F.col("_N").cast("double"))
        # First word or another, followed by the second word or another.
        score = 2 * (_surprise(c12, c1, c2, big_n) + _surprise(c1 - c12, c1, big_n - c2, big_n)
                     + _surprise(c2 - c12, big_n - c1, c2, big_n)
                     + _surprise(big_n - c1 - c2 + c12, big_n - c1, big_n - c2, big_n))
        significant = materialized(s.where(score > threshold).select(group, "term", "n", "_w1", "_w2"), "bigrams")
        taken = (significant.select(group, F.explode(F.array(
                    F.struct(F.col("_w1").alias("term"), F.col("n")),
                    F.struct(F.col("_w2").alias("term"), F.col("n")))).alias("x"))
                 .groupBy(group, F.col("x.term").alias("term")).agg(F.sum("x.n").alias("_taken")))
        words = (uni.join(taken, [group, "term"], "left")
                 .select(group, "term", (F.col("n") - F.coalesce("_taken", F.lit(0))).alias("n"))
                 .where(F.col("n") > 0).withColumn("kind", F.lit("word")))
        terms = words.unionByName(significant.select(group, "term", "n").withColumn("kind", F.lit("bigram")))
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("term"))
    top = terms.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_words).drop("_r")
    return top.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy(group)))


def select_vocabulary(counts: DataFrame, n_docs: DataFrame, max_features: int = 3000, min_df: int = 5,
                      max_df: float = 0.9) -> DataFrame:
    """The vocabulary that follows from (term, doc_freq, total_count) and a single row with the number of documents.

    Terms in at least ``min_df`` and at most ``max_df`` of the documents, the ``max_features`` most frequent kept,
    indexed by ascending code point.  Only those rows reach the final ordering.
    """
    kept = (counts.crossJoin(F.broadcast(n_docs.toDF("_N")))
            .where((F.col("doc_freq") >= min_df) & (F.col("doc_freq") <= F.lit(max_df) * F.col("_N")))
            .drop("_N"))
    top = kept.orderBy(F.col("total_count").desc(), F.col("term")).limit(max_features)
    return top.select("term", (F.row_number().over(Window.orderBy(F.col("term").asc())) - 1)
                      .cast("int").alias("term_index"), "doc_freq", "total_count")


def build_vocabulary(corpus: DataFrame, max_features: int = 3000, min_df: int = 5,
                     max_df: float = 0.9) -> DataFrame:
    """The vocabulary of a corpus, limited as in :func:`select_vocabulary`.

    Each document gives its tokens and after them its distinct terms, so that
    one partial aggregation keyed by term counts both.
    """
    terms = corpus.select(F.size("tokens").alias("_n"), F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias("_i", "term"))
    counts = terms.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.count_if(F.col("_i") >= F.col("_n")).alias("doc_freq"), F.count_if(F.col("_i") < F.col("_n")).alias("total_count"))
    return select_vocabulary(counts, corpus.agg(F.count(F.lit(1))), max_features, min_df, max_df)


def with_doc_id(corpus: DataFrame, column: str = "doc_id") -> DataFrame:
    """A row identifier for a stored corpus (repeated review lines are separate documents)."""
    return corpus if column in corpus.columns else corpus.withColumn(column, F.monotonically_increasing_id())


def doc_term_counts(corpus: DataFrame, vocabulary: DataFrame, keys=("source_file", "row_index")) -> DataFrame:
    """The sparse document-term matrix in long form: (keys..., term, term_index, n > 0).

    Each row of the corpus is a document and is counted where it lies, so nothing is shuffled.  The
    vocabulary is bounded by its ``max_features`` and travels to the executors.
    """
    terms = {r["term"]: r["term_index"] for r in vocabulary.select("term", "term_index").collect()}
    docs = corpus.select(*keys, "tokens")
    counted = T.StructType([*docs.schema.fields[:-1], *T.StructType.fromDDL("term string, term_index int, n int").fields])
    return docs.mapInArrow(partial(count_terms, terms=terms), counted)

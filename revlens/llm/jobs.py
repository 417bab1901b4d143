"""Ready-made corpus jobs: each takes (spark, data_dir) and reads the whole tables it needs from data_dir."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (decontamination, mixing, near_dedup, packing, quality, repeats, secrets, site_lines, toxicity,
                         vector_dedup, warc)
from revlens.sources.tables import read_table

# Exponents on the natural shares: the largest sources and languages give up some of their weight.
MIX_TARGETS = {"source": 0.9, "lang": 0.9, "topic": 0.95}
HELD_OUT = 5               # one document in so many is kept from the toxicity labels, to measure on


def topic(text: Column) -> Column:
    """What kind of text a document is.  The documents have no topic of their own, so their form stands in for it."""
    return (F.when(text.contains(" | "), "table").when(text.rlike(r"(?i)licen[sc]e"), "licence")
            .when(F.length(text) >= 3000, "long").otherwise("short"))


def site_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that more than a hundredth of its source's documents share."""
    return site_lines.drop_site_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near-duplicates and their group."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how much of it repeats earlier documents, and a checksum of what is left."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score; a fifth of the documents is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0
    scored = toxicity.score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the places of its secrets, and how many there are of each known form."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    known = secrets.spans_text(F.col("known"))

    def count(rank: int) -> Column:
        return F.size(F.filter("known", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(secrets.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(known.cast("binary"), 256).alias("base_sha256"),
                        secrets.spans_text(F.sort_array(F.concat("known", "random"))).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the group of near-duplicates it belongs to."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probability in a mix of evened-out sources, languages and topics, and its draw."""
    docs = read_table(spark, data_dir, "documents").withColumn("topic", topic(F.col("text")))
    mixed = mixing.mix(docs, MIX_TARGETS, F.length("text") / 4)
    return mixed.select("doc_id", *MIX_TARGETS, "tokens", "probability", "sampled")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality counts and whether it is kept."""
    judged = quality.judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "character_distance", "word_distance")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it reads back from the archive written of all pages."""
    index = warc.write_bundles(read_table(spark, data_dir, "pages"))
    return warc.read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its words lie in passages of the benchmark, and a checksum of the items."""
    found = decontamination.find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))

"""From raw documents to packed training sequences, one stage after the other.

Every stage takes (spark, docs, data_dir) and works on all that the stage before it kept.  Its result is
written as a table and read again for the next stage, so a failure costs one stage at most.

``docs`` needs a unique doc_id, text, lang and source; further columns are carried along.  A null or empty text fails the
quality rules, so it goes with the first stage.  Null languages and sources count as values of their own.  Of equal texts
the one with the smallest doc_id stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import jobs, mixing, near_dedup, packing, quality, site_lines
from revlens.llm.storage import stored
from revlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.join(quality.judge_quality(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many documents of their source share."""
    cut = site_lines.drop_site_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return docs.join(near_dedup.near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def draw_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample of the documents whose sources, languages and topics have the wanted weights."""
    mixed = mixing.mix(docs.withColumn("topic", jobs.topic(F.col("text"))), jobs.MIX_TARGETS, F.length("text") / 4)
    return mixed.where("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line de-duplication", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", draw_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents table; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

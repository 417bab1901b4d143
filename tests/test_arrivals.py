"""Reviews that arrive in many small shards are taken together, so that the number of micro-batches follows the data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revlens import presets as P
from revlens.operators.text import WordLists
from revlens.streaming import jobs as S

SHARDS = 12


@pytest.fixture
def landing(spark, tmp_path):
    made_up = {"author_id": F.col("id").cast("string"), "rating": F.lit(4), "submission_time": F.lit("2021-03-04"), "product_id": F.lit("P1"),
               "product_name": F.lit("Cream"),
               "brand_name": F.lit("Brand"), "price_usd": F.lit(9.5), "review_text": F.lit("soft creams"), "source_file": F.lit("shard")}
    rows = spark.range(36).select(*(made_up.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in S.REVIEW_STREAM_SCHEMA.fields))
    rows.repartition(SHARDS).write.parquet(f"{tmp_path}/landing")
    assert len([n for n in os.listdir(tmp_path / "landing") if n.endswith(".parquet")]) == SHARDS
    return f"{tmp_path}/landing"


def batches(path) -> int:
    return len([n for n in os.listdir(f"{path}/changes") if n.startswith("batch_id=")])


def test_yearly_trend_takes_small_shards_together(spark, landing, tmp_path):
    S.start_yearly_trend(S.review_stream(spark, landing), f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert batches(tmp_path / "table") == 1
    assert [tuple(r) for r in S.read_yearly_trend(spark, f"{tmp_path}/table").collect()] == [(2021, 36, 4.0)]


def test_a_batch_ends_at_its_size(spark, landing, tmp_path):
    stream = S.review_stream(spark, landing, batch_bytes=1)
    S.start_yearly_trend(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert batches(tmp_path / "table") == SHARDS
    assert [tuple(r) for r in S.read_yearly_trend(spark, f"{tmp_path}/table").collect()] == [(2021, 36, 4.0)]


def test_vocabulary_takes_small_shards_together(spark, landing, tmp_path):
    words = WordLists((), ("cream",), {})
    S.start_vocabulary(S.review_stream(spark, landing), words, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert batches(tmp_path / "table") == 1
    assert {r.term: r.doc_freq for r in S.read_vocabulary(spark, f"{tmp_path}/table", max_df=1.0).collect()} == {"soft": 36, "cream": 36}


def test_dedup_takes_small_shards_together(spark, landing, tmp_path):
    firsts, counts = f"{tmp_path}/firsts", f"{tmp_path}/counts"
    for query in S.start_review_dedup(S.review_stream(spark, landing), firsts, counts, f"{tmp_path}/checkpoint"):
        query.awaitTermination()
    assert batches(counts) == 1
    assert [r.n_copies for r in S.read_review_dedup(spark, firsts, counts).collect()] == [1] * 36


def test_product_metrics_take_small_shards_together(spark, landing, tmp_path):
    listing = {"primary_category": F.lit("Skincare"), "loves_count": F.lit(7)}
    products = spark.range(1).select(F.lit("P1").alias("product_id"), F.lit(1).alias("file_row"),
                                     *(listing.get(c, F.lit(None).cast("string")).alias(c) for c in P.LEAN_PRODUCT_ATTRIBUTES))
    S.start_product_metrics(S.review_stream(spark, landing), products, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert batches(tmp_path / "table") == 1
    assert [(r.avg_rating, r.n_rows) for r in S.read_product_metrics(spark, f"{tmp_path}/table").collect()] == [(4.0, 36)]


def test_copies_in_different_batches_are_added_up_without_state(spark, landing, tmp_path):
    firsts, counts = f"{tmp_path}/firsts", f"{tmp_path}/counts"
    spark.read.parquet(landing).write.mode("append").parquet(landing + "2")
    spark.read.parquet(landing).write.mode("append").parquet(landing + "2")
    for query in S.start_review_dedup(S.review_stream(spark, landing + "2", batch_bytes=1), firsts, counts, f"{tmp_path}/checkpoint"):
        query.awaitTermination()
    assert batches(counts) > 1 and not os.path.exists(tmp_path / "checkpoint" / "counts" / "state")
    assert [r.n_copies for r in S.read_review_dedup(spark, firsts, counts).collect()] == [2] * 36

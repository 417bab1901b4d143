"""Exact repeatable samples and bounded-error quantiles."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from revlens.operators.sampling import sample_adaptive, sample_exact
from revlens.plans import profiling


def test_exact_sample_size_distinct_and_repeatable(spark):
    df = spark.range(0, 20_000).withColumn("v", F.col("id") % 7)
    a = sample_exact(df, 3_000, key=["id"], seed=42)
    rows = [r["id"] for r in a.collect()]
    assert len(rows) == 3_000 and len(set(rows)) == 3_000
    b = sample_exact(df.repartition(13), 3_000, key=["id"], seed=42)
    assert sorted(rows) == sorted(r["id"] for r in b.collect())
    c = sample_exact(df, 3_000, key=["id"], seed=7)
    assert sorted(rows) != sorted(r["id"] for r in c.collect())


def test_sample_roughly_uniform(spark):
    df = spark.range(0, 20_000)
    ids = [r["id"] for r in sample_exact(df, 5_000, key=["id"], seed=42).collect()]
    low = sum(1 for i in ids if i < 10_000)
    assert 2_300 < low < 2_700


def test_small_input_returns_everything(spark):
    df = spark.range(0, 50)
    assert sample_exact(df, 100, key=["id"]).count() == 50
    assert sample_adaptive(df, threshold=100, n=10, key=["id"]).count() == 50
    assert sample_adaptive(spark.range(0, 500), threshold=100, n=10, key=["id"]).count() == 10


def test_review_sample_is_exactly_the_cap_at_larger_scale(spark):
    d = data_dir("sf0.1")
    out = profiling.sample_reviews_exact(spark, d)
    n_text = pq.read_table(f"{d}/reviews.parquet", columns=["review_text"]).column(0).drop_null().length()
    assert out.count() == min(30_000, n_text)


def test_approx_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    out = profiling.approx_review_quantiles(spark, d).collect()
    table = pq.read_table(f"{d}/reviews.parquet", columns=["helpfulness", "total_feedback_count", "price_usd"])
    for r in out:
        values = sorted(float(v) for v in table.column(r["column_name"]).to_pylist() if v is not None)
        n = len(values)
        assert r["n_values"] == n
        positions = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert positions, "the value must be one of the column's values"
        assert min(abs(p - r["q"] * n) for p in positions) <= 0.01 * n + 1


def test_results_do_not_depend_on_partitioning(spark):
    from revlens.operators import recommend as R
    from revlens.operators.prepare import prepare_reviews_full, prepare_reviews_lean
    from revlens.operators.profile import correlation_matrix
    from revlens import presets as P
    d = data_dir("sf0.01")
    reviews = spark.read.parquet(f"{d}/reviews.parquet")
    products = spark.read.parquet(f"{d}/products.parquet")

    def run(r, p):
        lean = prepare_reviews_lean(r, p)
        full = prepare_reviews_full(r, p)
        return (sorted(map(tuple, R.recommend_weighted(lean, p).collect())),
                sorted(map(tuple, full.select("author_id", "product_id", "helpfulness", "price_tier").collect()),
                       key=str),
                sorted((x["x"], x["y"], x["n"], round(x["r"] or 0.0, 9))
                       for x in correlation_matrix(full, P.CORRELATION_VARIABLES).collect()))

    assert run(reviews, products) == run(reviews.repartition(11), products.repartition(3))

"""Physical plans: no Python in review-sized work, filters and projections reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from revlens.operators import prepare, recommend
from revlens.plans import profiling, recommendations, studies, text_jobs

JOBS = [recommendations.product_review_metrics, recommendations.recommend_weighted, studies.hypothesis_report,
        profiling.frequency_tables, profiling.correlation_pairwise, profiling.describe_review_numeric,
        text_jobs.top_terms_by_sentiment, text_jobs.lemmatize_tokens, studies.chi_square_skin_recommend]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_text_scan_reads_only_needed_columns(spark):
    plan = plan_text(text_jobs.top_terms_by_sentiment(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("author_id" not in s and "helpfulness" not in s for s in scans)


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "no-broadcast"])
def test_brand_counts_shuffle_no_texts(spark, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        plan = plan_text(profiling.top_brands(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = [part for part in plan.split("\n\n") if "Exchange\n" in part or "Aggregate\n" in part]
    assert shuffled and not any(c in part for part in shuffled for c in ("review_text", "ingredients", "highlights"))


def test_request_lists_are_cut_before_the_shuffle(spark):
    d = data_dir("sf0.001")
    tables = [spark.read.parquet(f"{d}/{t}.parquet") for t in ("reviews", "products", "rec_requests")]
    assert plan_text(recommend.recommend_batch(*tables)).count("WindowGroupLimit") >= 2


def test_best_selling_product_is_split_in_the_join(spark, tmp_path):
    d = data_dir("sf0.1")
    reviews, products = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("reviews", "products"))
    prepare.first_listing(products).write.parquet(f"{tmp_path}/listings")
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in low}
    for k, v in low.items():
        spark.conf.set(k, v)
    try:
        df = prepare.prepare_reviews_lean(reviews.repartition(8), products, spark.read.parquet(f"{tmp_path}/listings"))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

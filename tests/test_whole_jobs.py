"""Jobs that write several tables or summarise a whole prepared table."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from revlens.operators.prepare import accepted_lines, quarantined_lines
from revlens.plans import batch_study, catalog, preparation, profiling, segmentation, text_jobs


def test_batch_study_writes_every_table(spark, tmp_path):
    d = data_dir("sf0.001")
    folder = f"{tmp_path}/study"
    first, rows = ({r["table_name"]: r["n_rows"] for r in batch_study.batch_study_run(spark, d, folder).collect()} for _ in range(2))
    assert len(rows) == 17 and rows == first                          # the second run replaces the tables
    versions = [v for v in os.listdir(folder) if v != "published"]
    assert len(versions) == 2 and all(set(rows) == set(os.listdir(f"{folder}/{v}")) for v in versions)
    assert all(batch_study.study_table(spark, folder, name).count() == n for name, n in rows.items())
    assert rows["prepare_reviews_full"] == catalog.full_reviews(spark, d).count()
    assert (rows["elbow_curve"], rows["kmeans_segments"] > 0, rows["cluster_profile"]) == (8, True, 3)
    assert rows["topic_keywords"] == 5 and rows["hypothesis_report"] == 4
    profile = batch_study.study_table(spark, folder, "cluster_profile")
    assert profile.groupBy().sum("size").first()[0] == rows["kmeans_segments"]


def test_segmentation_stores_the_elbow_sweep(spark, tmp_path):
    out = segmentation.product_segmentation(spark, data_dir("sf0.001"), f"{tmp_path}/segments")
    elbow = spark.read.parquet(f"{tmp_path}/segments/elbow").orderBy("k").collect()
    assert [r["k"] for r in elbow] == list(range(2, 10))
    assert elbow[0]["inertia"] > elbow[-1]["inertia"] > 0
    assert out.select("cluster").distinct().count() == 3


def test_missing_shard_is_an_error(spark):
    with pytest.raises(FileNotFoundError, match="reviews_0099.csv"):
        preparation.prepare_reviews_full(spark, data_dir("sf0.001"), shards=["reviews_0000.csv", "reviews_0099.csv"])


def test_lines_are_accepted_or_quarantined(spark):
    reviews, products = catalog.reviews(spark, data_dir("sf0.01")), catalog.products(spark, data_dir("sf0.01"))
    good, bad = accepted_lines(reviews, products), quarantined_lines(reviews, products)
    assert good.columns == reviews.columns
    # made-up review lines for the test
    lines = spark.createDataFrame([("s", 1, "A", "2020-01-01", 5), ("s", 2, "Z", "2020-02-30", None), ("s", 3, None, "2020-01-01", 1)],
                                  "source_file string, row_index long, product_id string, submission_time string, rating int")
    listed = spark.createDataFrame([("A",), ("A",)], "product_id string")
    assert [r["row_index"] for r in accepted_lines(lines, listed).collect()] == [1]
    assert sorted((r["row_index"], r["reason"]) for r in quarantined_lines(lines, listed).collect()) == [
        (2, "invalid date"), (2, "missing rating"), (2, "unknown product"), (3, "unknown product")]
    identity = ["source_file", "row_index"]
    assert good.join(bad, identity, "left_semi").count() == 0
    assert good.count() + reviews.join(bad, identity, "left_semi").count() == reviews.count()


def test_interactive_profile_against_pandas(spark):
    d = data_dir("sf0.01")
    lean = catalog.lean_reviews(spark, d).toPandas()
    rows = {(r["variable"], r["level"]): r for r in profiling.interactive_profile(spark, d).collect()}
    for c in profiling.PROFILE_NUMERIC:
        x, r = lean[c].astype("float64").dropna(), rows[c, "all"]
        want = [len(x), x.mean(), x.std(), x.min(), *x.quantile([0.25, 0.5, 0.75]), x.max(), x.skew(), x.kurt()]
        got = [r[k] for k in ("n", "mean", "sd", "min", "q25", "q50", "q75", "max", "skewness", "kurtosis")]
        assert got == pytest.approx(want, rel=1e-6) and r["pct"] is None
    for c in profiling.PROFILE_CATEGORIES:
        got = {level: r["n"] for (v, level), r in rows.items() if v == c and r["n"]}
        assert got == lean[c].value_counts().to_dict()
        assert sum(r["pct"] for (v, _), r in rows.items() if v == c) == pytest.approx(100, abs=0.1)


def test_stored_topic_model_scores_without_fitting(spark, monkeypatch):
    d = data_dir("sf0.001")
    path = text_jobs.topic_model_fit(spark, d).first()["model_path"]

    def refuse(*args, **kwargs):
        raise AssertionError("a stored model must not be fitted again")

    monkeypatch.setattr(text_jobs.L, "fit_topic_model", refuse)
    scored = text_jobs.topic_model_reload_score(spark, d, path)
    assert scored.count() > 0 and text_jobs.topic_keywords(spark, d, path).count() == 5

"""Results that need several figures of a table read it once, and steps that need another step's result take the stored one."""

from __future__ import annotations

import pytest

from conftest import data_dir
from revlens.operators import profile, text
from revlens.plans import preparation, segmentation
from test_plans import plan_text


def scans(df) -> int:
    """Table scans in the plan; a part that is used twice counts once."""
    return sum(line.lstrip("( 0123456789)").startswith("Scan parquet") for line in plan_text(df).splitlines())


@pytest.fixture
def levels(spark, tmp_path):
    rows = [("a", 1), ("a", 1), ("z", 2), (None, 3), ("a", None)]
    spark.createDataFrame(rows, "tier string, rating int").write.parquet(f"{tmp_path}/levels")
    return spark.read.parquet(f"{tmp_path}/levels")


def test_zero_filled_frequencies_read_the_table_once(levels):
    out = profile.frequency_tables(levels, ["tier", "rating"], zero_fill={"tier": ["a", "b"]}, top={"rating": 2})
    assert scans(out) == 1
    assert sorted(map(tuple, out.collect())) == [("rating", "1", 2, 66.67), ("rating", "2", 1, 33.33), ("tier", "a", 3, 100.0), ("tier", "b", 0, 0.0)]


def test_vocabulary_reads_the_tokens_once(spark, tmp_path):
    tokens = [["cream", "soft", "cream"], ["cream", None, None], ["soft"], [], None]          # made up, with gaps
    spark.createDataFrame([(t,) for t in tokens], "tokens array<string>").write.parquet(f"{tmp_path}/corpus")
    found = text.build_vocabulary(spark.read.parquet(f"{tmp_path}/corpus"), min_df=1)
    assert scans(found) == 2                                                                   # the other one counts documents and reads no column
    assert sorted(map(tuple, found.collect())) == [("cream", 0, 2, 3), ("soft", 1, 2, 2)]


def test_stored_numbers_are_described_without_a_copy(levels, monkeypatch):
    expected = profile.describe_numeric(levels, ["rating"]).collect()
    names = []
    monkeypatch.setattr(profile, "materialized", lambda df, name: names.append(name) or df)
    assert profile.describe_numeric(levels, ["rating"], stored=True).collect() == expected and names == []


def test_segments_are_profiled_as_stored(spark, tmp_path):
    d = data_dir("sf0.001")
    z = segmentation.stored_z_scores(spark, d)
    segmentation.kmeans_segments(spark, "nowhere", z=z).write.parquet(f"{tmp_path}/segments")
    found = segmentation.cluster_profile(spark, "nowhere", segments=spark.read.parquet(f"{tmp_path}/segments"))
    assert found.collect() == segmentation.cluster_profile(spark, d).collect()


def test_remaining_nulls_are_counted_once(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(preparation, "missing_summary", None)
    cleaned = preparation.prepare_reviews_full(spark, data_dir("sf0.001"), path=f"{tmp_path}/cleaned",
                                               nulls=lambda df: seen.append(df.count()) or profile.missing_summary(df))
    assert seen == [cleaned.count()]

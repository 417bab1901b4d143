"""Small inputs at the edges of what the operators promise."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from revlens.functions.columns import submission_year
from revlens.operators.inference import chi_square_test
from revlens.operators.sampling import sample_exact
from revlens.operators.segments import pca_project, pca_variance
from revlens.operators.text import term_cloud_weights


def test_copies_are_sampled_one_by_one(spark):
    pairs = spark.range(1_000).union(spark.range(1_000))
    drawn = Counter(r.id for r in sample_exact(pairs, 1_000).collect())
    assert sum(drawn.values()) == 1_000
    assert 400 < sum(n == 1 for n in drawn.values()) < 600
    again = Counter(r.id for r in sample_exact(pairs.repartition(7), 1_000).collect())
    assert again == drawn


def test_date_with_a_trailing_newline_is_invalid(spark):
    rows = spark.createDataFrame([("2021-02-28",), ("2021-02-28\n",)], "t string")
    assert [r[0] for r in rows.select(submission_year("t")).collect()] == [2021, None]


def test_chi_square_of_an_empty_table_is_one_row(spark):
    found = chi_square_test(spark.createDataFrame([], "a string, b string"), "a", "b").collect()
    assert len(found) == 1
    assert (found[0].n, found[0].dof, found[0].chi2, found[0].p_value, found[0].reject) == (0, 0, None, None, False)


def test_single_word_group_has_no_bigram(spark):
    corpus = spark.createDataFrame([("x", ["skin"] * 5)], "sentiment_label string, tokens array<string>")
    assert [(r.term, r.kind, r.n, r.weight) for r in term_cloud_weights(corpus).collect()] == [("skin", "word", 5, 1.0)]


def test_components_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "P", 0.0, 0.0)], "file_row long, product_id string, za double, zb double")
    assert pca_project(one, ["za", "zb"]).select("pc1", "pc2").first() == (0.0, 0.0)
    assert [r.ratio for r in pca_variance(one.where(F.lit(False)), ["za", "zb"]).collect()] == [0.0, 0.0]

"""Operators against small hand-made inputs with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens import presets as P
from revlens.functions.columns import clip, cut, parse_submission_time, round_half_even, sentiment_rule, stars
from revlens.functions.distributions import chi2_p_value, f_p_value, t_p_value
from revlens.operators import inference as H
from revlens.operators import profile as A
from revlens.operators import segments as M


def one_col(spark, values, typ="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_describe_bias_corrected_shape(spark):
    row = A.describe_numeric(one_col(spark, [1.0, 2.0, 3.0, 4.0, 10.0]), ["x"]).collect()[0]
    assert row["mean"] == pytest.approx(4.0)
    assert row["sd"] == pytest.approx(3.535534, abs=1e-6)
    assert (row["q25"], row["q50"], row["q75"]) == pytest.approx((2.0, 3.0, 4.0))
    assert row["skewness"] == pytest.approx(1.697056, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(3.152, abs=1e-3)


def test_quartiles_interpolate(spark):
    row = A.describe_numeric(one_col(spark, [1.0, 2.0, 3.0, 4.0]), ["x"]).collect()[0]
    assert (row["q25"], row["q50"], row["q75"]) == pytest.approx((1.75, 2.5, 3.25))


def test_constant_column_has_zero_shape(spark):
    row = A.describe_numeric(one_col(spark, [5.0] * 5), ["x"]).collect()[0]
    assert row["skewness"] == 0.0 and row["kurtosis"] == 0.0


def test_full_price_tiers(spark):
    vals = [0.0, 20.0, 20.01, 50.0, 100.0, 500.0, 501.0, None]
    got = [r[0] for r in one_col(spark, vals).select(
        cut("x", P.PRICE_TIERS_FULL.edges, P.PRICE_TIERS_FULL.labels)).collect()]
    assert got == [None, "Budget (<$20)", "Mid-Range ($20-50)", "Mid-Range ($20-50)", "Premium ($50-100)",
                   "Luxury (>$100)", None, None]


def test_round_half_even_on_binary_value(spark):
    got = [r[0] for r in one_col(spark, [0.125, 2.675, 1.005, 0.285, 4.345]).select(round_half_even("x", 2)).collect()]
    assert got == pytest.approx([0.12, 2.68, 1.0, 0.28, 4.34])


def test_clip_keeps_null(spark):
    got = [r[0] for r in one_col(spark, [-5.0, 600.0, None, 42.0]).select(clip("x", 0.0, 500.0)).collect()]
    assert got == [0.0, 500.0, None, 42.0]


def test_sentiment_rule_and_bins(spark):
    df = one_col(spark, [5.0, 3.0, 3.5, None])
    rule = [r[0] for r in df.select(sentiment_rule("x")).collect()]
    bins = [r[0] for r in df.select(cut("x", P.SENTIMENT_BINS.edges, P.SENTIMENT_BINS.labels)).collect()]
    assert rule == ["Positive", "Neutral", "Negative", "Negative"]
    assert bins == ["Positive (4–5)", "Neutral (3)", "Positive (4–5)", None]


def test_stars_round_half_even(spark):
    got = [r[0] for r in one_col(spark, [3.5, 4.5, 5.0]).select(stars("x")).collect()]
    assert got == ["★★★★☆", "★★★★☆", "★★★★★"]


def test_submission_time_parsing(spark):
    texts = ["2021-02-28", "2021-02-30", "2021-02-28 23:59:59", "2021-02-28 24:00:00", "N/A", "", "28-02-2021",
             "2021-2-3", "1999-12-31"]
    got = [r[0] for r in one_col(spark, texts, "string").select(parse_submission_time("x")).collect()]
    assert got == [dt.datetime(2021, 2, 28), None, dt.datetime(2021, 2, 28, 23, 59, 59), None, None, None, None,
                   None, dt.datetime(1999, 12, 31)]


def test_p_values_match_known_tails(spark):
    df = spark.createDataFrame([(6.752232, 1.0, -0.489898, 6.976744, 0.017880, 1.0, 7.0)],
                               "c double, cd double, t double, td double, f double, d1 double, d2 double")
    row = df.select(chi2_p_value(F.col("c"), F.col("cd")), t_p_value(F.col("t"), F.col("td")),
                    f_p_value(F.col("f"), F.col("d1"), F.col("d2"))).collect()[0]
    assert row[0] == pytest.approx(0.009363, abs=1e-6)
    assert row[1] == pytest.approx(0.639234, abs=1e-6)
    assert row[2] == pytest.approx(0.897390, abs=1e-6)


def cells(spark, table):
    rows = [(f"r{i}", f"c{j}", n) for i, line in enumerate(table) for j, n in enumerate(line)]
    return spark.createDataFrame(rows, "a string, b string, n long")


def test_chi_square_with_yates(spark):
    row = H.chi_square_from_cells(cells(spark, [[10, 20], [30, 15]]), "a", "b").collect()[0]
    assert row["chi2"] == pytest.approx(6.752232, abs=1e-6)
    assert row["dof"] == 1
    assert row["p_value"] == pytest.approx(0.009363, abs=1e-6)
    assert row["cramers_v"] == pytest.approx(0.300050, abs=1e-6)


def test_chi_square_two_dof_with_empty_cell(spark):
    row = H.chi_square_from_cells(cells(spark, [[10, 0, 5], [5, 10, 10]]), "a", "b").collect()[0]
    assert row["chi2"] == pytest.approx(11.555556, abs=1e-6)
    assert row["dof"] == 2
    assert row["p_value"] == pytest.approx(0.003096, abs=1e-6)
    assert row["cramers_v"] == pytest.approx(0.537484, abs=1e-6)


def crosstab_rows(spark, rows):
    return spark.createDataFrame(rows, "a string, b int")


def test_crosstab_zero_fills_observed_levels(spark):
    df = crosstab_rows(spark, [("x", 1), ("x", 1), ("y", 0), (None, 1), ("z", None)])
    got = sorted(tuple(r) for r in A.crosstab(df, "a", "b").collect())
    assert got == [("x", 0, 0), ("x", 1, 2), ("y", 0, 1), ("y", 1, 0)]


def groups(spark):
    rows = [(1, float(v)) for v in (1, 2, 3, 4, 10)] + [(0, float(v)) for v in (2, 4, 6, 8)]
    return spark.createDataFrame(rows, "g int, x double")


def test_levene(spark):
    row = H.levene_test(groups(spark), "x", "g", 1, 0).collect()[0]
    assert row["w"] == pytest.approx(0.017880, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.897390, abs=1e-6)


def test_welch(spark):
    row = H.welch_t_test(groups(spark), "x", "g", 1, 0).collect()[0]
    assert row["t"] == pytest.approx(-0.489898, abs=1e-6)
    assert row["dof"] == pytest.approx(6.976744, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.639234, abs=1e-6)


def test_student_branch_and_cohens_d(spark):
    row = H.auto_t_test(groups(spark), "x", "g", 1, 0).collect()[0]
    assert row["test"] == "student"
    assert row["t"] == pytest.approx(-0.471405, abs=1e-6)
    assert row["dof"] == pytest.approx(7.0)
    assert row["p_value"] == pytest.approx(0.651691, abs=1e-6)
    assert row["cohens_d"] == pytest.approx(-0.323029, abs=1e-6)


def test_welch_branch_when_variances_differ(spark):
    rows = [(1, float(v)) for v in (1, 1.1, 0.9, 1.05, 0.95, 1.0)] + [(0, float(v)) for v in (0, 10, -10, 20, -20, 5)]
    row = H.auto_t_test(spark.createDataFrame(rows, "g int, x double"), "x", "g", 1, 0).collect()[0]
    assert row["levene_p"] < 0.05 and row["test"] == "welch"


def test_pearson_and_trend(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 1.0, 4.0, 3.0, 5.0])), "x double, y double")
    p = H.pearson_test(df, "x", "y").collect()[0]
    assert p["r"] == pytest.approx(0.8)
    assert p["p_value"] == pytest.approx(0.104088, abs=1e-6)
    assert (p["strength"], p["direction"], p["reject"]) == ("moderate", "positive", False)
    t = H.ols_trend(df, "x", "y", points=5).orderBy("point").collect()
    assert t[0]["slope"] == pytest.approx(0.8) and t[0]["intercept"] == pytest.approx(0.6)
    assert [r["price"] for r in t] == pytest.approx([1.0, 2.0, 3.0, 4.0, 5.0])


def test_standardize_and_pca_variance(spark):
    df = spark.createDataFrame([(i, f"P{i}", a, b) for i, (a, b) in enumerate([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0),
                                                                                 (4.0, 3.0)])],
                               "file_row long, product_id string, a double, b double")
    z = M.standardize(df, ["a", "b"])
    vals = sorted(r["z_a"] for r in z.collect())
    assert vals == pytest.approx([-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6)
    var = M.pca_variance(z, ["z_a", "z_b"]).orderBy("component").collect()
    assert [r["ratio"] for r in var] == pytest.approx([0.8, 0.2])
    assert var[-1]["cumulative"] == pytest.approx(1.0)


def test_kmeans_recovers_planted_blobs(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for c, (cx, cy) in enumerate([(0, 0), (10, 10), (-10, 10)]):
        for i in range(30):
            rows.append((c * 100 + i, f"P{c}", cx + rnd.gauss(0, 0.5), cy + rnd.gauss(0, 0.5), float(c)))
    df = spark.createDataFrame(rows, "file_row long, product_id string, z1 double, z2 double, price_usd double")
    seg = M.kmeans_segments(df, ["z1", "z2"], k=3, n_init=3)
    pairs = {(r["product_id"], r["cluster"]) for r in seg.collect()}
    assert pairs == {("P0", 0), ("P1", 1), ("P2", 2)}


def test_hypothesis_report_agrees_with_the_single_tests(spark):
    from conftest import data_dir
    from revlens.plans import studies
    d = data_dir("sf0.01")
    rep = {r["study"]: r for r in studies.hypothesis_report(spark, d).collect()}
    auto = studies.student_or_welch_price_limited(spark, d).collect()[0]
    pear = studies.pearson_price_loves(spark, d).collect()[0]
    chi4 = studies.chi_square_exclusive_rating_tier(spark, d).collect()[0]
    chi1 = studies.chi_square_skin_recommend(spark, d).collect()[0]
    assert rep[1]["test"] == "chi-square" and rep[1]["statistic"] == pytest.approx(chi1["chi2"])
    assert rep[1]["effect"] == pytest.approx(chi1["cramers_v"]) and rep[1]["n"] == chi1["n"]
    assert rep[2]["test"] == f"{auto['test']}-t" and rep[2]["statistic"] == pytest.approx(auto["t"])
    assert rep[2]["effect"] == pytest.approx(auto["cohens_d"]) and rep[2]["p_value"] == pytest.approx(auto["p_value"])
    assert rep[3]["statistic"] == pytest.approx(pear["r"]) and rep[3]["dof"] == pear["n"] - 2
    assert rep[4]["statistic"] == pytest.approx(chi4["chi2"]) and rep[4]["reject"] == chi4["reject"]
    lean = {r["study"]: r for r in studies.hypothesis_report_lean(spark, d).collect()}
    assert sorted(lean) == [1, 3, 4, 5] and lean[3]["test"] == "welch-t"
    welch = studies.welch_price_limited(spark, d).collect()[0]
    assert lean[3]["statistic"] == pytest.approx(welch["t"]) and lean[3]["dof"] == pytest.approx(welch["dof"])

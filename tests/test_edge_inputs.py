"""Empty, one-row, all-null and constant inputs run without errors under ANSI mode."""

from __future__ import annotations

import pytest

from revlens.operators import cleaning as C
from revlens.operators import inference as H
from revlens.operators import profile as A
from revlens.operators.recommend import product_metrics

SCHEMA = "g int, x double, y double, c string"
CASES = {
    "empty": [],
    "one_row": [(1, 2.0, 3.0, "a")],
    "all_null": [(None, None, None, None), (None, None, None, None)],
    "constant": [(1, 5.0, 5.0, "a")] * 4 + [(0, 5.0, 5.0, "b")] * 3,
}


@pytest.mark.parametrize("case", list(CASES))
def test_operators_do_not_fail(spark, case):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame(CASES[case], SCHEMA)
    A.describe_numeric(df, ["x", "y"]).collect()
    A.correlation_matrix(df, ["x", "y"]).collect()
    A.correlation_matrix(df, ["x", "y"], listwise=True).collect()
    A.histogram(df, "x").collect()
    A.kde_curve(df, "x").collect()
    A.two_group_summary(df, "x", "g").collect()
    A.missing_summary(df).collect()
    C.drop_sparse_columns(df).collect()
    H.chi_square_test(df, "g", "c").collect()
    H.levene_test(df, "x", "g").collect()
    H.welch_t_test(df, "x", "g").collect()
    H.auto_t_test(df, "x", "g").collect()
    H.pearson_test(df, "x", "y").collect()
    H.ols_trend(df, "x", "y").collect()
    product_metrics(df.selectExpr("c AS product_id", "c AS product_name", "c AS brand_name", "x AS price_usd",
                                  "c AS primary_category", "cast(y AS int) AS rating", "cast(g AS long) AS loves_count",
                                  "g AS is_recommended")).collect()


def test_constant_values_give_null_correlation_and_zero_shape(spark):
    df = spark.createDataFrame(CASES["constant"], SCHEMA)
    r = {(row["x"], row["y"]): row["r"] for row in A.correlation_matrix(df, ["x", "y"]).collect()}
    assert r[("x", "y")] is None and r[("x", "x")] is None
    d = A.describe_numeric(df, ["x"]).collect()[0]
    assert d["skewness"] == 0.0 and d["kurtosis"] == 0.0


def test_frequency_table_with_only_empty_levels(spark):
    df = spark.createDataFrame([(None,), (None,)], "tier string")
    out = A.frequency_tables(df, ["tier"], zero_fill={"tier": ["a", "b"]}).collect()
    assert sorted((r["level"], r["n"], r["pct"]) for r in out) == [("a", 0, None), ("b", 0, None)]

"""The hypothesis-test jobs and the two study reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.columns import cut
from ..operators import inference as H
from ..operators.cleaning import filter_known
from ..operators.profile import crosstab
from . import catalog


def _skin_cells(enriched: DataFrame) -> DataFrame:
    return crosstab(filter_known(enriched, "skin_type"), "skin_type", "is_recommended")


def _exclusive_cells(products: DataFrame, tiers) -> DataFrame:
    df = products.withColumn("rating_tier", cut("rating", tiers.edges, tiers.labels))
    return crosstab(df, "is_exclusive", "rating_tier")


def chi_square_skin_recommend(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Chi-square test of known skin type against recommending, with Cramér's V."""
    return H.chi_square_from_cells(_skin_cells(catalog.full_reviews(spark, data_dir, cleaned, ["skin_type", "is_recommended"])), "skin_type", "is_recommended")


def chi_square_exclusive_rating_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of exclusivity against the batch rating tier over the catalogue."""
    cells = _exclusive_cells(catalog.products(spark, data_dir), P.RATING_TIERS_FULL)
    return H.chi_square_from_cells(cells, "is_exclusive", "rating_tier")


def levene_price_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-centred Levene test of equal price variance, limited vs standard listings."""
    return H.levene_test(catalog.products(spark, data_dir), "price_usd", "limited_edition", 1, 0)


def welch_price_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of mean price, limited minus standard listings."""
    return H.welch_t_test(catalog.products(spark, data_dir), "price_usd", "limited_edition", 1, 0)


def student_or_welch_price_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levene picks Student's or Welch's t-test; Cohen's d as effect size."""
    out = H.auto_t_test(catalog.products(spark, data_dir), "price_usd", "limited_edition", 1, 0)
    return out.drop("n")


def pearson_price_loves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation test of catalogue price and loves count."""
    return H.pearson_test(catalog.products(spark, data_dir), "price_usd", "loves_count")


def ols_price_loves_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend line of loves (log-scaled for 'full', raw for 'lean') on price at 200 points."""
    p = catalog.products(spark, data_dir)
    full = H.ols_trend(p, "price_usd", "loves_count", log1p_y=True).withColumn("preset", F.lit("full"))
    lean = H.ols_trend(p, "price_usd", "loves_count", log1p_y=False).withColumn("preset", F.lit("lean"))
    return full.unionByName(lean).select("preset", "point", "price", "y_fit", "slope", "intercept")


REPORT_COLUMNS = ("study", "test", "statistic", "dof", "p_value", "effect", "n", "reject")


def _chi_row(study: int, chi: DataFrame) -> DataFrame:
    return chi.select(F.lit(study).alias("study"), F.lit("chi-square").alias("test"),
                      F.col("chi2").alias("statistic"), F.col("dof").cast("double").alias("dof"), "p_value",
                      F.col("cramers_v").alias("effect"), F.col("n").cast("long").alias("n"))


def _pearson_row(study: int, products: DataFrame) -> DataFrame:
    p = H.pearson_test(products, "price_usd", "loves_count")
    return p.select(F.lit(study).alias("study"), F.lit("pearson").alias("test"), F.col("r").alias("statistic"),
                    (F.col("n") - 2).cast("double").alias("dof"), "p_value", F.col("r").alias("effect"), "n")


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumn("reject", F.coalesce(F.col("p_value") < H.ALPHA, F.lit(False))).select(
        F.col("study").cast("int"), "test", F.col("statistic").cast("double"), "dof", "p_value",
        F.col("effect").cast("double"), F.col("n").cast("long"), "reject")


def hypothesis_report(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """The four batch studies with statistic, dof, p-value, effect size and decision."""
    products = catalog.products(spark, data_dir)
    s1 = _chi_row(1, H.chi_square_from_cells(_skin_cells(catalog.full_reviews(spark, data_dir, cleaned, ["skin_type", "is_recommended"])),
                                             "skin_type", "is_recommended"))
    t = H.auto_t_test(products, "price_usd", "limited_edition", 1, 0)
    s2 = t.select(F.lit(2).alias("study"), F.concat(F.col("test"), F.lit("-t")).alias("test"),
                  F.col("t").alias("statistic"), "dof", "p_value", F.col("cohens_d").alias("effect"), "n")
    s3 = _pearson_row(3, products)
    s4 = _chi_row(4, H.chi_square_from_cells(_exclusive_cells(products, P.RATING_TIERS_FULL),
                                             "is_exclusive", "rating_tier"))
    return _finish(s1.unionByName(s2).unionByName(s3).unionByName(s4))


def hypothesis_report_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactive studies 1, 3, 4, 5: lean skin rows, always Welch, lean rating tiers."""
    products = catalog.products(spark, data_dir)
    s1 = _chi_row(1, H.chi_square_from_cells(_skin_cells(catalog.lean_reviews(spark, data_dir)),
                                             "skin_type", "is_recommended"))
    w = H.welch_t_test(products, "price_usd", "limited_edition", 1, 0)
    d = H.auto_t_test(products, "price_usd", "limited_edition", 1, 0).select("cohens_d", "n")
    s3 = w.crossJoin(d).select(F.lit(3).alias("study"), F.lit("welch-t").alias("test"),
                               F.col("t").alias("statistic"), "dof", "p_value",
                               F.col("cohens_d").alias("effect"), "n")
    s4 = _pearson_row(4, products)
    s5 = _chi_row(5, H.chi_square_from_cells(_exclusive_cells(products, P.RATING_TIERS_LEAN),
                                             "is_exclusive", "rating_tier"))
    return _finish(s1.unionByName(s3).unionByName(s4).unionByName(s5))

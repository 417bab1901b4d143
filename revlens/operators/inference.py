"""Hypothesis tests and effect sizes.

Spark reduces the data to sufficient statistics (cell counts, group sizes,
means, variances, co-moments); the statistic is an expression on that small
result, tail probabilities included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import chi2_p_value, f_p_value, t_p_value
from .profile import crosstab, two_group_summary
from .quantiles import exact_quantiles

ALPHA = 0.05


def chi_square_from_cells(cells: DataFrame, row: str, col: str, count_col: str = "n",
                          alpha: float = ALPHA) -> DataFrame:
    """Chi-square test of independence from zero-filled cells, with Cramér's V.

    E = row total * column total / n over all r x c cells; with one degree of
    freedom each observed count first moves toward E by min(0.5, |O - E|)
    (Yates).  V = sqrt(chi2 / (n (min(r, c) - 1))).
    """
    everything = Window.partitionBy()
    full = cells.select(
        F.col(count_col).cast("double").alias("_o"),
        F.sum(count_col).over(Window.partitionBy(row)).alias("_rt"),
        F.sum(count_col).over(Window.partitionBy(col)).alias("_ct"),
        F.sum(count_col).over(everything).alias("n"),
        F.size(F.collect_set(row).over(everything)).alias("n_rows"),
        F.size(F.collect_set(col).over(everything)).alias("n_cols"))
    full = full.withColumn("dof", ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("int"))
    e = F.col("_rt") * F.col("_ct") / F.col("n")
    diff = F.abs(F.col("_o") - e)
    adj = F.when(F.col("dof") == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
    term = F.when(e > 0, adj * adj / e).otherwise(F.lit(0.0))
    stat = full.groupBy("n", "n_rows", "n_cols", "dof").agg(F.sum(term).alias("chi2"))
    # One row also for an empty table: no rows, no degrees of freedom, no test.
    stat = cells.sparkSession.range(1).join(stat, F.lit(True), "left").drop("id").fillna(0, ["n", "n_rows", "n_cols", "dof"])
    k = F.least("n_rows", "n_cols") - 1
    v = F.when((F.col("n") > 0) & (k > 0), F.sqrt(F.col("chi2") / (F.col("n") * k)))
    out = stat.select(F.col("n").cast("long"), F.col("n_rows").cast("int"), F.col("n_cols").cast("int"),
                      "chi2", "dof", F.when(F.col("dof") > 0, chi2_p_value(F.col("chi2"), F.col("dof"))).alias("p_value"),
                      v.alias("cramers_v"))
    return out.select(
        "*",
        F.when(F.col("cramers_v") < 0.1, "weak").when(F.col("cramers_v") < 0.3, "moderate")
        .when(F.col("cramers_v").isNotNull(), "strong").alias("strength"),
        F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("reject"))


def chi_square_test(df: DataFrame, a: str, b: str, alpha: float = ALPHA) -> DataFrame:
    """Chi-square test of independence between two columns (null rows left out)."""
    return chi_square_from_cells(crosstab(df, a, b), a, b, "n", alpha)


def levene_test(df: DataFrame, value: str, group: str, a=1, b=0) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test for two groups.

    z = |x - median of its group|; W = (N - 2) * sum n_g (zbar_g - zbar)^2 /
    sum (z - zbar_g)^2 with dof (1, N - 2); p from the F distribution.
    """
    base = (df.where(F.col(value).isNotNull() & F.col(group).isin(a, b))
            .select(F.col(value).cast("double").alias("x"), F.when(F.col(group) == a, "a").otherwise("b").alias("g")))
    med = exact_quantiles(base, "x", ["g"], (0.5,)).select("g", F.col("quantiles")[0].alias("med"))
    z = base.join(F.broadcast(med), "g").select("g", F.abs(F.col("x") - F.col("med")).alias("z"))
    per = z.groupBy("g").agg(F.count(F.lit(1)).alias("ng"), F.avg("z").alias("zg"),
                             F.sum("z").alias("sz"), F.var_pop("z").alias("vz"))
    one = per.agg(
        F.sum(F.when(F.col("g") == "a", F.col("ng"))).alias("n_a"),
        F.sum(F.when(F.col("g") == "b", F.col("ng"))).alias("n_b"),
        F.sum("sz").alias("sz_all"),
        F.sum(F.col("ng") * F.col("vz")).alias("within"),
        F.collect_list(F.struct("ng", "zg")).alias("groups"))
    one = one.select(F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
                     F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"), "sz_all", "within", "groups")
    big_n = F.col("n_a") + F.col("n_b")
    zbar = F.col("sz_all") / big_n
    between = F.aggregate("groups", F.lit(0.0),
                          lambda acc, g: acc + g["ng"] * (g["zg"] - zbar) * (g["zg"] - zbar))
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (F.col("within") > 0)
    w = F.when(ok, (big_n - 2) * between / F.col("within"))
    out = one.select("n_a", "n_b", w.alias("w"), F.lit(1).alias("dof1"), (big_n - 2).cast("long").alias("dof2"))
    return out.withColumn("p_value", F.when(F.col("w").isNotNull(),
                                            f_p_value(F.col("w"), F.col("dof1"), F.col("dof2"))))


def _welch(summary: DataFrame) -> DataFrame:
    va = F.col("sd_a") * F.col("sd_a")
    vb = F.col("sd_b") * F.col("sd_b")
    qa = va / F.col("n_a")
    qb = vb / F.col("n_b")
    se2 = qa + qb
    t = F.when(se2 > 0, F.col("diff") / F.sqrt(se2))
    dof = F.when(se2 > 0, se2 * se2 / (qa * qa / (F.col("n_a") - 1) + qb * qb / (F.col("n_b") - 1)))
    return summary.withColumn("welch_t", t).withColumn("welch_dof", dof)


def welch_t_test(df: DataFrame, value: str, group: str, a=1, b=0, alpha: float = ALPHA) -> DataFrame:
    """Welch's unequal-variance t-test of mean_a - mean_b, two-sided."""
    s = _welch(two_group_summary(df, value, group, a, b))
    s = s.withColumn("p_value", F.when(F.col("welch_t").isNotNull(), t_p_value(F.col("welch_t"), F.col("welch_dof"))))
    return s.select(F.col("welch_t").alias("t"), F.col("welch_dof").alias("dof"), "p_value",
                    F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("reject"))


def cohens_d_expr():
    va = F.col("sd_a") * F.col("sd_a")
    vb = F.col("sd_b") * F.col("sd_b")
    pooled = F.sqrt((va + vb) / 2.0)
    return F.when(pooled > 0, F.col("diff") / pooled)


def auto_t_test(df: DataFrame, value: str, group: str, a=1, b=0, alpha: float = ALPHA) -> DataFrame:
    """Levene's p > alpha picks Student's pooled t-test, otherwise Welch's; Cohen's d as effect."""
    lev = levene_test(df, value, group, a, b).select(F.col("p_value").alias("levene_p"))
    s = _welch(two_group_summary(df, value, group, a, b)).crossJoin(lev)
    va = F.col("sd_a") * F.col("sd_a")
    vb = F.col("sd_b") * F.col("sd_b")
    sp2 = ((F.col("n_a") - 1) * va + (F.col("n_b") - 1) * vb) / (F.col("n_a") + F.col("n_b") - 2)
    student_t = F.when(sp2 > 0, F.col("diff") / F.sqrt(sp2 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b"))))
    student = F.col("levene_p") > alpha
    s = (s.withColumn("test", F.when(student, "student").otherwise("welch"))
         .withColumn("t", F.when(student, student_t).otherwise(F.col("welch_t")))
         .withColumn("dof", F.when(student, (F.col("n_a") + F.col("n_b") - 2).cast("double"))
                     .otherwise(F.col("welch_dof"))))
    s = s.withColumn("p_value", F.when(F.col("t").isNotNull(), t_p_value(F.col("t"), F.col("dof"))))
    return s.select("levene_p", "test", "t", "dof", "p_value", cohens_d_expr().alias("cohens_d"),
                    F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("reject"),
                    (F.col("n_a") + F.col("n_b")).alias("n"))


def pearson_test(df: DataFrame, x: str, y: str, alpha: float = ALPHA) -> DataFrame:
    """Pearson r with r^2, t = r sqrt((n-2)/(1-r^2)) and the two-sided p (n-2 dof)."""
    base = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    one = base.agg(F.count(F.lit(1)).alias("n"),
                   F.regr_sxy(F.col(y).cast("double"), F.col(x).cast("double")).alias("sxy"),
                   F.regr_sxx(F.col(y).cast("double"), F.col(x).cast("double")).alias("sxx"),
                   F.regr_syy(F.col(y).cast("double"), F.col(x).cast("double")).alias("syy"))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    one = one.select(F.col("n").cast("long"), r.alias("r"))
    one = one.withColumn("r", F.when(F.col("r") > 1.0, 1.0).when(F.col("r") < -1.0, -1.0).otherwise(F.col("r")))
    dof = F.col("n") - 2
    t = F.when(F.abs(F.col("r")) < 1.0, F.col("r") * F.sqrt(dof / (1.0 - F.col("r") * F.col("r"))))
    one = one.withColumn("t", F.when(dof > 0, t)).withColumn("dof", dof.cast("double"))
    p = (F.when(F.col("r").isNull() | (dof <= 0), F.lit(None).cast("double"))
         .when(F.abs(F.col("r")) >= 1.0, F.lit(0.0))
         .otherwise(t_p_value(F.col("t"), F.col("dof"))))
    return one.select(
        "n", "r", (F.col("r") * F.col("r")).alias("r2"), "t", p.alias("p_value"),
        F.when(F.abs(F.col("r")) < 0.3, "weak").when(F.col("r").isNotNull(), "moderate").alias("strength"),
        F.when(F.col("r") > 0, "positive").when(F.col("r").isNotNull(), "negative").alias("direction"),
        F.coalesce(p < alpha, F.lit(False)).alias("reject"))


def ols_trend(df: DataFrame, x: str, y: str, log1p_y: bool = False, points: int = 200) -> DataFrame:
    """Least-squares line of y (optionally ln(1+y)) on x, evaluated at evenly spaced x."""
    base = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    yy = F.log1p(F.col(y).cast("double")) if log1p_y else F.col(y).cast("double")
    xx = F.col(x).cast("double")
    one = base.agg(F.regr_slope(yy, xx).alias("slope"), F.regr_intercept(yy, xx).alias("intercept"),
                   F.min(xx).alias("lo"), F.max(xx).alias("hi"))
    pts = one.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    price = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    return pts.select(F.col("point").cast("int"), price.alias("price"),
                      (F.col("intercept") + F.col("slope") * price).alias("y_fit"), "slope", "intercept")

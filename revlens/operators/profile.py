"""Profiling: counts, summaries, frequency tables, crosstabs, correlations and chart data.

Each operator is one or two aggregation passes; wide results are produced
with ``stack`` from a single aggregated row rather than by one job per column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import cut, is_number, round_half_even
from ..sources.tables import materialized
from .quantiles import exact_median, exact_quantiles


def overview_kpis(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalogue rows, review rows, distinct brands and mean catalogue rating (one row)."""
    p = products.agg(F.count(F.lit(1)).alias("n_products"),
                     F.countDistinct("brand_name").alias("n_brands"),
                     F.avg("rating").alias("mean_rating"))
    r = reviews.agg(F.count(F.lit(1)).alias("n_reviews"))
    return p.crossJoin(r).select("n_products", "n_reviews", "n_brands", "mean_rating")


def missing_summary(df: DataFrame) -> DataFrame:
    """Null count and share (2 dp, half-to-even) of every column that has any nulls."""
    aggs = [F.sum(F.col(c).isNull().cast("long")).alias(f"m{i}") for i, c in enumerate(df.columns)]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = one.selectExpr("_rows", "stack({}, {}) AS (column_name, missing_count)".format(
        len(df.columns), ", ".join(f"'{c}', m{i}" for i, c in enumerate(df.columns))))
    return (long.where(F.col("missing_count") > 0)
            .select("column_name", "missing_count",
                    round_half_even(F.try_divide(F.col("missing_count") * 100.0, F.col("_rows")), 2).alias("missing_pct")))


def describe_numeric(df: DataFrame, columns: Sequence[str], stored: bool = False) -> DataFrame:
    """n, mean, sample SD, min, exact quartiles, max, bias-corrected skewness and excess kurtosis.

    Each row is unpivoted into (column, value) pairs and one aggregation keyed
    by the column name computes every statistic: a handful of aggregate
    functions per key keeps whole-stage code generation, where one very wide
    aggregate would fall back to interpretation.  Quartiles use linear
    interpolation at (n-1)q.  Skewness is g1*sqrt(n(n-1))/(n-2) (null below 3
    values); kurtosis is ((n+1)g2+6)(n-1)/((n-2)(n-3)) (null below 4); both are
    0 for a constant column.  The columns are read twice, so they are written
    first, unless ``df`` is a ``stored`` table.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    long = (df if stored else materialized(df.select(*dict.fromkeys(columns)), "numeric_columns")).select(F.inline(pairs))
    x = F.col("x")
    stats = long.groupBy("column_name").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"), F.min(x).alias("min"),
        F.max(x).alias("max"), F.skewness(x).alias("g1"), F.kurtosis(x).alias("g2"), F.var_pop(x).alias("m2"))
    n = F.col("n").cast("double")
    const = F.col("m2") == 0
    skew = (F.when(F.col("n") < 3, None).when(const, 0.0)
            .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(F.col("n") < 4, None).when(const, 0.0)
            .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    quartiles = exact_quantiles(long, "x", ["column_name"])
    q = F.col("quantiles")
    out = stats.join(quartiles, "column_name", "left").select(
        "column_name", "n", "mean", "sd", "min", q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"), "max",
        skew.cast("double").alias("skewness"), kurt.cast("double").alias("kurtosis"))
    # every requested column appears, even when the input has no rows
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "sd", "min", "q25", "q50",
        "q75", "max", "skewness", "kurtosis")


def share_of_total(counts: DataFrame, count_col: str = "n", partition: Sequence[str] = (),
                   pct_col: str = "pct", digits: int = 2) -> DataFrame:
    """Percentage of the (per-partition) total, half-to-even rounded; run on aggregated rows."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    share = F.try_divide(F.col(count_col) * 100.0, F.sum(count_col).over(w))
    return counts.withColumn(pct_col, round_half_even(share, digits))


def frequency_tables(df: DataFrame, variables: Sequence[str], zero_fill: dict | None = None,
                     top: dict | None = None) -> DataFrame:
    """Count and percentage per (variable, level) for several columns in one pass.

    ``zero_fill`` maps a variable to its full label list (empty levels get
    n = 0, other levels are left out); ``top`` maps a variable to a cut (the k
    largest levels), applied before the percentage is taken.  Nulls are never
    a level.
    """
    zero_fill = zero_fill or {}
    top = top or {}
    pairs = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"))
                               for v in variables])).alias("p")
    counts = (df.select(pairs).select("p.variable", "p.level").where(F.col("level").isNotNull())
              .groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n")))
    if zero_fill:
        # Every label joins the counts with n = 0: splitting them by variable would read the rows again for each part.
        grid = df.sparkSession.createDataFrame([(v, lab, 0) for v, labels in zero_fill.items() for lab in labels],
                                               "variable string, level string, n long")
        for v, labels in zero_fill.items():
            counts = counts.where((F.col("variable") != v) | F.col("level").isin(list(labels)))
        counts = counts.unionByName(grid).groupBy("variable", "level").agg(F.sum("n").alias("n"))
    if top:
        w = Window.partitionBy("variable").orderBy(F.col("n").desc(), F.col("level"))
        limit = F.lit(None).cast("int")
        for v, k in top.items():
            limit = F.when(F.col("variable") == v, F.lit(k)).otherwise(limit)
        counts = (counts.withColumn("_r", F.row_number().over(w)).withColumn("_k", limit)
                  .where(F.col("_k").isNull() | (F.col("_r") <= F.col("_k"))).drop("_r", "_k"))
    return share_of_total(counts, "n", ["variable"])


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def top_k_rows(df: DataFrame, by: Sequence[str], k: int | None = 10, ascending: bool = False,
               tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows sorted on one or more columns with missing values last, optionally cut to k."""
    order = [(F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last()) for c in by]
    out = df.orderBy(*order, *[F.col(c).asc_nulls_last() for c in tie_break])
    return out.limit(k) if k is not None else out


def running_total(df: DataFrame, column: str, order_by: str, out: str = "cumulative") -> DataFrame:
    """Cumulative sum in ``order_by`` order; meant for small, already aggregated tables."""
    w = Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(column).over(w))


def in_thousands(c: str, digits: int = 1) -> Column:
    """A count shown in thousands, rounded half-to-even."""
    return round_half_even(F.col(c) / 1000.0, digits)


def top_k_values(df: DataFrame, column: str, k: int, exclude: str | None = None) -> DataFrame:
    """The k most frequent non-null values of a column with their counts."""
    base = df.where(F.col(column).isNotNull())
    if exclude is not None:
        base = base.where(F.col(column) != F.lit(exclude))
    return base.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(column)).limit(k)


def top_k_groups(df: DataFrame, group: str, value: str, k: int = 10) -> DataFrame:
    """The k groups with the largest maximum of ``value``."""
    return (df.where(F.col(group).isNotNull()).groupBy(group).agg(F.max(value).alias(value))
            .orderBy(F.col(value).desc_nulls_last(), F.col(group)).limit(k))


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position in a sorted, already small result; ties get distinct ranks."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_values(df: DataFrame, column: str, exclude_ci: str | None = None) -> DataFrame:
    """Sorted distinct non-null values, optionally without one value in any letter case."""
    base = df.select(column).where(F.col(column).isNotNull())
    if exclude_ci is not None:
        base = base.where(F.lower(F.col(column)) != F.lit(exclude_ci.lower()))
    return base.distinct()


def yearly_trend(df: DataFrame, after_year: int | None = None) -> DataFrame:
    """Per year: number of non-null ratings and their mean; years without ratings dropped."""
    base = df.where(F.col("submission_year").isNotNull())
    if after_year is not None:
        base = base.where(F.col("submission_year") > after_year)
    return (base.groupBy("submission_year")
            .agg(F.count("rating").alias("review_count"), F.avg("rating").alias("avg_rating"))
            .where(F.col("review_count") > 0))


def rate_by_group(df: DataFrame, group: str, flag: str, sentinel: str = "Unknown") -> DataFrame:
    """Share (in %) of rows with the flag set, per known group value."""
    return (df.where(~F.col(group).eqNullSafe(F.lit(sentinel)) & F.col(group).isNotNull())
            .groupBy(group).agg(F.count(F.lit(1)).alias("n"), (F.avg(flag) * 100.0).alias("rate_pct")))


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Zero-filled counts over the observed levels of two columns, in long form.

    Rows with a null in either column are left out.  Counting is one partial
    aggregation; the small count table is then folded into one map per row
    level and expanded over the column levels, so the input is read once.
    """
    base = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = base.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    per_row = counts.groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct(col, "n"))).alias("_m"))
    levels = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_m")).over(Window.partitionBy())))
    grid = per_row.withColumn("_levels", levels).select(row, "_m", F.explode("_levels").alias(col))
    return grid.select(row, col, F.coalesce(F.try_element_at("_m", F.col(col)), F.lit(0)).cast("long").alias("n"))


def _merged(one: tuple, two: tuple) -> tuple:
    """Co-moments (n, mean of x, mean of y, sxx, syy, sxy) of two sets of rows together; arrays hold a value per pair."""
    n, other = one[0] + two[0], one[0] * two[0] / np.maximum(one[0] + two[0], 1)
    dx, dy, share = two[1] - one[1], two[2] - one[2], two[0] / np.maximum(n, 1)
    return (n, one[1] + dx * share, one[2] + dy * share, one[3] + two[3] + dx * dx * other,
            one[4] + two[4] + dy * dy * other, one[5] + two[5] + dx * dy * other)


def _co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per ordered pair of columns for a whole partition, from matrix products of its batches."""
    total = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.column_stack([pc.cast(c, pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns])
        there = ~np.isnan(values)
        mask = there.astype(float)
        # Large values would cancel out.  The first value of a column, not its mean, leaves exact zeros for a constant.
        centre = np.where(there.any(0), values[there.argmax(0), np.arange(values.shape[1])], 0)
        x = np.where(there, values - centre, 0)
        n, sums = mask.T @ mask, x.T @ mask                                             # sums of x where y is there
        mean = sums / np.maximum(n, 1)
        whole = (x * x).T @ mask
        squares = whole - sums * mean
        squares[squares < whole * 1e-13] = 0                                            # rounding of a constant
        own = (n, mean + centre[:, None], mean.T + centre, squares, squares.T, x.T @ x - sums * mean.T)
        total = own if total is None else _merged(total, own)
    if total is not None:
        i, j = np.indices(total[0].shape)
        columns = [i.ravel().astype(np.int32), j.ravel().astype(np.int32), *[m.ravel() for m in total]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["i", "j", "n", "mx", "my", "sxx", "syy", "sxy"])


def correlation_matrix(df: DataFrame, columns: Sequence[str], listwise: bool = False) -> DataFrame:
    """Pearson correlation of every ordered pair of columns.

    Every partition is reduced to one row per pair by matrix products over its batches, with values centred so that
    large ones keep their precision; only those rows are shuffled and merged.  Pairwise: each pair uses the rows where
    both are present (a NaN counts as missing).  Listwise: rows complete in every column only.  r is null when a
    variable is constant or n < 2.
    """
    cols = list(columns)
    base = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    if listwise:
        base = base.dropna(how="any")
    parts = base.mapInArrow(_co_moments, "i int, j int, n double, mx double, my double, sxx double, syy double, sxy double")
    pair = Window.partitionBy("i", "j")
    parts = parts.where(F.col("n") > 0)
    near = parts.select("*", *[(F.col(m) - F.min(m).over(pair)).alias(f"d{m}") for m in ("mx", "my")])      # 0 for a constant
    dx, dy = (F.col(m) - F.sum(F.col("n") * F.col(m)).over(pair) / F.sum("n").over(pair) for m in ("dmx", "dmy"))
    stats = near.select("*", dx.alias("dx"), dy.alias("dy")).groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum(F.expr("sxx + n * dx * dx")).alias("sxx"),
        F.sum(F.expr("syy + n * dy * dy")).alias("syy"), F.sum(F.expr("sxy + n * dx * dy")).alias("sxy"))
    grid = df.sparkSession.createDataFrame([(x, y, i, j) for i, x in enumerate(cols) for j, y in enumerate(cols)],
                                           "x string, y string, i int, j int")
    joined = grid.join(F.broadcast(stats), ["i", "j"], "left")          # one row per pair of columns
    n = F.coalesce(F.col("n"), F.lit(0))
    ok = (n >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = (F.when((F.col("i") == F.col("j")) & ok, F.lit(1.0))
         .when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    return joined.select("x", "y", n.cast("long").alias("n"), r.cast("double").alias("r"))


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width counts from min to max; bin i is [lo+(i-1)w, lo+iw), the last also holds max.

    Empty bins are included.  The mean and exact median repeat on each row.
    """
    x = F.col(column)
    vals = df.select(x.cast("double").alias("x")).where(is_number("x"))
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean"))
    stats = stats.join(exact_median(vals, "x"), how="left")
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(i):
        """Lower edge of bin i."""
        return F.col("lo") + (i - F.lit(1)) * F.col("w")

    raw = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
    # Guard against rounding at the edges: compare with the edges as defined.
    b = (F.when((F.col("w") > 0) & (b > 1) & (F.col("x") < edge(b)), b - 1)
         .when((F.col("w") > 0) & (b < bins) & (F.col("x") >= edge(b + 1)), b + 1).otherwise(b))
    counts = vals.crossJoin(F.broadcast(stats)).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"))
    grid = stats.select("lo", "w", "mean", "median", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), edge(F.col("bin")).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.col("mean").alias("price_mean"), F.col("median").alias("price_median")))


def kde_curve(df: DataFrame, column: str, grid: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on an evenly spaced min-to-max grid, Scott's bandwidth.

    h = s * n^(-1/5) with s the sample SD.  Distinct values are counted first;
    each then contributes to the fixed ``grid`` points (a bounded fan-out),
    and contributions are summed per grid point with a partial aggregation.
    ``count_scaled`` = density * n * (histogram bin width).
    """
    vals = df.select(F.col(column).cast("double").alias("x")).where(is_number("x"))
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                     F.stddev_samp("x").alias("s"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    value_counts = vals.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(grid - 1))
    spread = (value_counts.crossJoin(F.broadcast(stats))
              .select("x", "c", "lo", "h", step.alias("step"),
                      F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index")))
    g = F.col("lo") + F.col("grid_index") * F.col("step")
    # A zero or undefined bandwidth (one value, or all values equal) gives no density.
    z = F.when(F.col("h") > 0, (g - F.col("x")) / F.col("h"))
    sums = spread.groupBy("grid_index").agg(F.sum(F.col("c") * F.exp(-z * z / 2.0)).alias("k"))
    out = sums.crossJoin(F.broadcast(stats))
    density = F.when(F.col("h") > 0, F.col("k") / (F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5)))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return out.select(F.col("grid_index").cast("int"),
                      (F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / F.lit(float(grid - 1))).alias("price"),
                      density.alias("density"), (density * F.col("n") * width).alias("count_scaled"))


def box_stats(long: DataFrame) -> DataFrame:
    """Box-plot figures per (chart, grp) of a long (chart, grp, value) table.

    Quartiles are exact (linear interpolation); whiskers are the furthest
    values within 1.5 IQR of the quartiles; outliers lie beyond them.
    """
    base = long.where(F.col("grp").isNotNull() & is_number("value"))
    q = base.groupBy("chart", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    q = q.join(exact_quantiles(base, "value", ["chart", "grp"]).withColumnRenamed("quantiles", "qs"), ["chart", "grp"])
    q = q.select("chart", "grp", "n", "mean", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3"))
    fences = q.select("chart", "grp", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_f"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_f"))
    w = base.join(F.broadcast(fences), ["chart", "grp"]).groupBy("chart", "grp").agg(
        F.min(F.when(F.col("value") >= F.col("lo_f"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi_f"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("lo_f")) | (F.col("value") > F.col("hi_f"))).alias("n_outliers"))
    return q.join(w, ["chart", "grp"]).select(
        "chart", "grp", F.col("n").cast("long"), "mean", "q1", "median", "q3", "lower_whisker",
        "upper_whisker", F.col("n_outliers").cast("long"))


def two_group_summary(df: DataFrame, value: str, group: str, a=1, b=0) -> DataFrame:
    """n, mean and sample SD of ``value`` for group a and group b, and mean_a - mean_b (one pass)."""
    v = F.col(value)
    base = df.where(v.isNotNull())
    in_a = F.col(group) == F.lit(a)
    in_b = F.col(group) == F.lit(b)
    one = base.agg(F.count(F.when(in_a, v)).alias("n_a"), F.avg(F.when(in_a, v)).alias("mean_a"),
                   F.stddev_samp(F.when(in_a, v)).alias("sd_a"),
                   F.count(F.when(in_b, v)).alias("n_b"), F.avg(F.when(in_b, v)).alias("mean_b"),
                   F.stddev_samp(F.when(in_b, v)).alias("sd_b"))
    return one.withColumn("diff", F.col("mean_a") - F.col("mean_b"))


def price_tier_column(price: str, preset) -> Column:
    return cut(price, preset.price_tiers.edges, preset.price_tiers.labels)

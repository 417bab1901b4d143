"""Projections, filters, fills, de-duplication and the two joins to the catalogue."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clip, fingerprint, null_count, strip_ws
from .quantiles import exact_median

_INDEX_COLUMN = re.compile(r"^(Unnamed.*|_c[0-9]+)$")


def prune_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Iterable[str] = (),
                  drop_index_columns: bool = True) -> DataFrame:
    """Keep (if given) or drop named columns when present, and drop leftover index columns.

    A blank CSV header becomes ``Unnamed: 0`` in some exporters and ``_c0`` in Spark.
    """
    drop = set(drop)
    cols = [c for c in df.columns
            if c not in drop and not (drop_index_columns and _INDEX_COLUMN.match(c))]
    if keep is not None:
        cols = [c for c in keep if c in cols]
    return df.select(*cols)


def null_ratios(df: DataFrame) -> DataFrame:
    """One row per column: its share of nulls over all rows (one aggregation pass)."""
    n = F.count(F.lit(1))
    aggs = [F.try_divide(F.sum(F.col(c).isNull().cast("long")), n).alias(c) for c in df.columns]
    ratios = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return ratios.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, null_ratio)")


def drop_sparse_columns(df: DataFrame, max_null_ratio: float = 0.5) -> DataFrame:
    """Which columns have strictly more than ``max_null_ratio`` missing values."""
    return null_ratios(df).withColumn("dropped", F.col("null_ratio") > F.lit(max_null_ratio))


def drop_sparse_rows(df: DataFrame, null_limit: int = 12, columns: Sequence[str] | None = None,
                     count_col: str | None = None) -> DataFrame:
    """Drop rows with ``null_limit`` or more nulls among ``columns`` (all by default)."""
    columns = list(columns or df.columns)
    n = null_count(columns)
    if count_col:
        return df.withColumn(count_col, n.cast("int")).where(F.col(count_col) < null_limit)
    return df.where(n < null_limit)


def fill_constants(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with a constant; columns not present are skipped."""
    exprs = []
    for c in df.columns:
        if c in fills:
            exprs.append(F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def fill_median(df: DataFrame, column: str, flag_col: str | None = None) -> DataFrame:
    """Fill nulls of ``column`` with its exact median (middle-two mean when even).

    The median is a one-row aggregate joined back by broadcast, so the plan
    stays lazy and no value passes through the driver.
    """
    med = F.broadcast(exact_median(df, column))
    out = df.crossJoin(med)
    if flag_col:
        out = out.withColumn(flag_col, F.col(column).isNull())
    cols = [F.coalesce(F.col(column), F.col("median")).alias(column) if c == column else F.col(c)
            for c in df.columns]
    return out.select(*cols, *([flag_col] if flag_col else []))


def clip_values(df: DataFrame, column: str, lo: float = 0.0, hi: float = 500.0) -> DataFrame:
    return df.withColumn(column, clip(column, lo, hi))


def dedup_rows(df: DataFrame, ignore: Sequence[str] = (), count_col: str | None = None) -> DataFrame:
    """One row per distinct combination of all columns but ``ignore`` (nulls equal).

    With ``count_col`` the number of copies is kept; the aggregation combines
    map-side first, so repeated lines cost little shuffle.
    """
    keys = [c for c in df.columns if c not in set(ignore)]
    if count_col:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return df.select(*keys).dropDuplicates()


def dedup_by_content(df: DataFrame, smallest: str, keep: Sequence[str]) -> DataFrame:
    """One row per distinct combination of all columns but ``smallest``: the columns ``keep``, and the least ``smallest``.

    Rows meet by a fingerprint of their content.  The columns to keep are keys beside it, which changes no group
    and lets Spark count in a hash table instead of sorting; all others are read but never shuffled.
    """
    content = fingerprint([c for c in df.columns if c != smallest])
    groups = df.select(*keep, smallest, content["a"].alias("_a"), content["b"].alias("_b")).groupBy("_a", "_b", *keep)
    return groups.agg(F.min(smallest).alias(smallest)).drop("_a", "_b")


def dedup_by_key(df: DataFrame, key: str | Sequence[str], order_by: str,
                 count_col: str | None = None) -> DataFrame:
    """Keep the first row (lowest ``order_by``) for each key.

    Written as ``min(struct(order_by, ...))`` so that the work is a partial
    aggregation: a key repeated many times is reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    first = F.min(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("_first")
    aggs = [first] + ([F.count(F.lit(1)).alias(count_col)] if count_col else [])
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in [order_by] + rest],
                      *([count_col] if count_col else []))


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(columns))


def filter_known(df: DataFrame, column: str, sentinel: str = "Unknown") -> DataFrame:
    """Remove rows whose value is exactly the sentinel (case-sensitive); nulls stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(sentinel)))


def normalized_segment(column: str | Column) -> Column:
    """Lower-cased value with white space stripped at both ends."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(strip_ws(c))


def filter_segment_budget(df: DataFrame, segment: str, budget: float, category: str = "All",
                          segment_col: str = "skin_type", price_col: str = "price_usd",
                          category_col: str = "primary_category") -> DataFrame:
    """Rows of one customer segment within budget (and category unless 'All')."""
    cond = (normalized_segment(segment_col) == F.lit(segment.lower())) & (F.col(price_col) <= F.lit(budget))
    if category != "All":
        cond = cond & (F.col(category_col) == F.lit(category))
    return df.where(cond)


def filter_flags(df: DataFrame, exclude: Iterable[str] = (), require: Iterable[str] = ()) -> DataFrame:
    """``exclude``: drop flag == 1 (unknown kept); ``require``: keep flag == 1 only."""
    for c in exclude:
        df = df.where(~F.col(c).eqNullSafe(F.lit(1)))
    for c in require:
        df = df.where(F.col(c) == F.lit(1))
    return df


def union_by_name(dfs: Sequence[DataFrame], labels: Sequence[str] | None = None,
                  label_col: str = "label") -> DataFrame:
    """Bag union aligned by column name, optionally tagging each input."""
    if not dfs:
        raise ValueError("nothing to union")
    parts = [d.withColumn(label_col, F.lit(lab)) for d, lab in zip(dfs, labels)] if labels else list(dfs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def enrich_join(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left join to every dimension row with the key; repeated keys multiply fact rows.

    Spark picks the physical join: a broadcast when the projected dimension is
    below the size threshold, otherwise a shuffle join whose hot keys adaptive
    execution splits.
    """
    return facts.join(dim.select(key, *columns), on=key, how="left")


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
                order_by: str) -> DataFrame:
    """Left join to the first dimension row per key, so fact rows are never multiplied."""
    first = dedup_by_key(dim.select(key, order_by, *columns), key, order_by).drop(order_by)
    return facts.join(first, on=key, how="left")

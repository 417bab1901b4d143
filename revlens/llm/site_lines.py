"""Removing boilerplate lines: those on a large share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored

MAX_SHARE = 0.01           # a line on more than this share of a site's pages is boilerplate
MIN_PAGES = 5              # and it must be on at least so many, or small sites would lose chance repeats
MARGIN = 5                 # standard deviations by which its pages must exceed that share, or chance would decide


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    """Fingerprint of a line without the white space around it; blank lines have none."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def drop_site_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and the number of lines cut in ``lines_removed``.

    A line goes if it is on clearly more than MAX_SHARE of the site's pages.  A page counts a line once, however often it repeats there, and pages with the same lines count as one, so
    that a page copied many times does not lose its content.  Lines are compared without surrounding
    white space; blank lines stay.  Pages with a null ``site`` form a site of their own.  A null text stays
    null, and a text that only had boilerplate becomes empty.  All columns of ``docs`` are kept; an
    existing ``lines_removed`` is replaced.

    A site has at most (mean lines per page / MAX_SHARE) boilerplate lines, so they travel as one short
    list per site, and the texts need no shuffle where all lists are small enough to broadcast.
    """
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), _key), lambda k: k.isNotNull()))
    different = stored(docs.select(F.col(site).alias("_site"), keys.alias("_keys")).distinct(), "page_lines")
    pages = different.groupBy("_site").agg(F.count(F.lit(1)).alias("_pages"))
    # Stored, so that its size is known when the join with the texts is planned.
    common = stored(different.select("_site", F.explode("_keys").alias("_line"))
                    .groupBy("_site", "_line").agg(F.count(F.lit(1)).alias("_with_line"))
                    .where(F.col("_with_line") >= MIN_PAGES)
                    .join(pages.withColumnRenamed("_site", "_same_site"), F.col("_site").eqNullSafe(F.col("_same_site")))
                    .where(F.col("_with_line") > MAX_SHARE * F.col("_pages") + MARGIN * F.sqrt(MAX_SHARE * (1 - MAX_SHARE) * F.col("_pages")))
                    .groupBy("_site").agg(F.collect_list("_line").alias("_boilerplate")), "boilerplate")

    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_boilerplate", _key(line)), F.lit(False)))
    cut = F.col("_boilerplate").isNotNull() & F.col("text").isNotNull()
    return (docs.drop("lines_removed").join(common, F.col(site).eqNullSafe(F.col("_site")), "left")
            .withColumn("_kept", F.when(cut, kept))
            .withColumn("lines_removed", F.when(cut, F.size(lines) - F.size("_kept")).otherwise(0).cast("long"))
            .withColumn("text", F.when(F.col("lines_removed") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")))
            .drop("_site", "_boilerplate", "_kept"))

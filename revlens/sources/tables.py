"""Reading the input tables and choosing where jobs write.

Input tables are Parquet files named ``<table>.parquet`` under one folder.
Outputs go below the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor (and a restarted job) can reach them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Columns a job cannot do without, per input table.
REQUIRED_COLUMNS = {
    "products": ("product_id", "product_name", "brand_name", "loves_count", "rating",
                 "price_usd", "limited_edition", "out_of_stock", "is_exclusive",
                 "primary_category", "file_row"),
    "reviews": ("source_file", "row_index", "rating", "is_recommended", "skin_type",
                "product_id", "price_usd"),
    "rec_requests": ("request_id", "skin_type", "budget", "category", "min_rating", "top_n",
                     "only_recommended", "exclude_out_of_stock", "exclusive_only"),
    "stop_terms": ("term",),
    "noun_lemmas": ("lemma",),
    "noun_exceptions": ("form", "lemma"),
}


class MissingColumnsError(ValueError):
    """An input table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and check the columns its jobs rely on."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return require_columns(df, REQUIRED_COLUMNS.get(name, ()), name)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set by the cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A fresh folder below the shared root for one job's output."""
    path = "/".join([shared_root(spark), "revlens", *parts])
    return f"{path}/{uuid.uuid4().hex}" if unique else path


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared root and return the stored table.

    What is read several times is then computed once, survives lost executors, and has a size that the planner knows.
    """
    path = output_path(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

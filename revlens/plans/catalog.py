"""Shared inputs of the ready-made jobs: the named tables and the two prepared review tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.prepare import FULL_COLUMNS, prepare_reviews_full, prepare_reviews_lean
from ..sources.tables import read_table


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def lean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review line with its first catalogue listing attached (interactive table)."""
    return prepare_reviews_lean(reviews(spark, data_dir), products(spark, data_dir))


def full_reviews(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None,
                 columns: Sequence[str] = FULL_COLUMNS) -> DataFrame:
    """The wanted columns of the cleaned, de-duplicated batch review table: ``cleaned`` where the caller has it stored, else made anew."""
    if cleaned is not None:
        return cleaned
    return prepare_reviews_full(reviews(spark, data_dir), products(spark, data_dir), columns=columns)

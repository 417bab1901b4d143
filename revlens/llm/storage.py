"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: a lost executor costs the tasks it was running, not the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.sources.tables import output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared root and return the stored table."""
    spark = df.sparkSession
    path = output_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

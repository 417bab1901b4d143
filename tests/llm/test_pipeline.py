"""The corpus pipeline keeps the columns of its documents and packs what is left."""

from __future__ import annotations

import corpus_pipeline

from conftest import data_dir


def test_stages(spark):
    docs = read = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir("sf0.001"))
        assert docs.dtypes == read.dtypes
    left = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, "").select("doc_id").collect()}
    assert left == packed and 0 < len(left) < read.count()

"""Term counts of large corpora: what is read and moved."""

from __future__ import annotations

from revlens.operators import text as X


def corpus(spark, path):
    rows = [("a", 1, "positive", ["soft", "cream", "soft"]), ("a", 1, "positive", ["soft"]), ("b", 2, "negative", []), (None, 3, "negative", ["rare"]),
            ("c", 4, None, None)]
    spark.createDataFrame(rows, "source_file string, row_index long, sentiment_label string, tokens array<string>").write.parquet(path)
    return spark.read.parquet(path)


def test_term_counts_move_no_rows(spark, tmp_path):
    vocabulary = spark.createDataFrame([("cream", 0), ("soft", 1), ("rare", 2)], "term string, term_index int")
    counted = X.doc_term_counts(corpus(spark, f"{tmp_path}/corpus"), vocabulary)
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counted.collect()), key=str) == sorted(
        [("a", 1, "soft", 1, 2), ("a", 1, "cream", 0, 1), ("a", 1, "soft", 1, 1), (None, 3, "rare", 2, 1)], key=str)
    assert X.doc_term_counts(corpus(spark, f"{tmp_path}/again"), vocabulary.limit(0)).count() == 0


def test_word_cloud_reads_the_texts_before_it_returns(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(X.materialized.__globals__, "shared_root", lambda _: str(tmp_path))
    cloud = X.term_cloud_weights(corpus(spark, f"{tmp_path}/corpus"), threshold=-1.0)
    assert cloud.inputFiles() and not any("/corpus/" in name for name in cloud.inputFiles())
    assert {(r.term, r.kind, r.n) for r in cloud.where("sentiment_label = 'positive'").collect()} == {
        ("soft", "word", 1), ("soft cream", "bigram", 1), ("cream soft", "bigram", 1)}

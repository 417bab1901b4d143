"""Estimates of open recommendation answers, and the vocabulary kept while reviews arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from revlens.operators.text import WordLists, build_vocabulary, clean_tokens, tokenize_reviews
from revlens.streaming import jobs as S

SCHEMA = "id int, author_id string, tokens array<string>, is_recommended double"


@pytest.fixture(scope="module")
def reviews():
    # Made-up reviews: "lovely" goes with a recommendation, "sticky" without one.
    return [(i, f"author{i % 40}", ["lovely" if i % 3 else "sticky", "cream", f"word{i % 7}"], 1.0 if i % 3 else 0.0) for i in range(240)]


def test_live_vocabulary_follows_the_totals(spark, tmp_path):
    words = WordLists(("the",), ("cream", "mask"), {})
    # "mask" reaches five documents only with the second delivery; "cream" is then in more than 90% of them no longer.
    waves = [["The creams cream"] * 6 + [None], ["masks, mask"] * 5 + ["", "rare cream"]]
    landing, table, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "table", "checkpoint"))
    sizes, seen = [], []
    for texts in waves:
        seen += texts
        rows = spark.createDataFrame([(t,) for t in texts], "review_text string")
        rows.repartition(2).write.mode("append").parquet(landing)
        S.start_vocabulary(S.review_stream(spark, landing), words, table, checkpoint).awaitTermination()
        corpus = clean_tokens(tokenize_reviews(spark.createDataFrame([(t,) for t in seen], "review_text string")), "tokens", words)
        found = S.read_vocabulary(spark, table).orderBy("term").collect()
        assert found == build_vocabulary(corpus).orderBy("term").collect()
        sizes.append([(r["term"], r["doc_freq"], r["total_count"]) for r in found])
    assert sizes == [[], [("cream", 7, 13), ("mask", 5, 10)]]
    assert S.current_rows(spark, table, ["term"]).where(F.col("term").isNull()).first()["doc_freq"] == 13

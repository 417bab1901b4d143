"""Recommender, text cleaning and CSV round trips on small made-up inputs."""

from __future__ import annotations

import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from revlens.functions.text import lemmatize, remove_stop_terms, tokenize
from revlens.operators import recommend as R
from revlens.operators import text as X
from revlens.operators.cleaning import dedup_by_key

REVIEWS = ("skin_type string, product_id string, product_name string, brand_name string, price_usd double, "
            "rating int, is_recommended int")
PRODUCTS = ("product_id string, file_row long, out_of_stock int, is_exclusive int, limited_edition int, "
            "new int, online_only int, loves_count long, primary_category string")


def planted(spark):
    # made-up reviews and catalogue listings for the test
    rows = []
    for r, rec in [(5, 1), (5, 1), (4, 1)]:
        rows.append(("dry", "A", "Alpha", "Brand", 20.0, r, rec))
    for r, rec in [(4, 1), (4, 1), (4, 0)]:
        rows.append((" Dry\t", "B", "Beta", "Brand", 30.0, r, rec))
    for r in (5, 5):
        rows.append(("dry", "C", "Gamma", "Brand", 10.0, r, 1))
    for r in (5, 5, 5):
        rows.append(("dry", "D", "Delta", "Brand", 15.0, r, 1))
    rows.append(("oily", "A", "Alpha", "Brand", 20.0, 1, 0))
    reviews = spark.createDataFrame(rows, REVIEWS)
    listings = [("A", 1, 0, 1, 1, 0, 0, 100), ("B", 2, None, 0, 0, 1, 1, 400), ("C", 3, 0, 0, 0, 0, 0, 900),
                ("D", 4, 1, 0, 0, 0, 0, 800), ("A", 9, 1, 0, 0, 0, 0, 100)]
    return reviews, spark.createDataFrame([(*row, "Skincare") for row in listings], PRODUCTS)


def test_weighted_recommender_planted_case(spark):
    reviews, products = planted(spark)
    out = R.recommend_weighted(reviews, products, "dry", 50.0).orderBy("rank").collect()
    assert [r["product_id"] for r in out] == ["A", "B"]
    assert out[0]["score"] == pytest.approx(2.683333, abs=1e-6)
    assert out[1]["score"] == pytest.approx(2.4, abs=1e-9)
    assert out[1]["out_of_stock"] is None


def test_batch_requests_are_independent(spark):
    reviews, products = planted(spark)
    reqs = spark.createDataFrame([(1, "dry", 50.0, "All", 3.5, 8, False, True, False),
                                  (2, "Dry", 25.0, "All", 3.5, 8, False, True, False),
                                  (3, "dry ", 50.0, "All", 3.5, 8, False, True, False),
                                  (4, "dry", 50.0, "All", 3.5, 8, True, True, False)], R.REQUEST_SCHEMA)
    out = R.recommend_batch(reviews, products, reqs).collect()
    by = {}
    for r in out:
        by.setdefault(r["request_id"], []).append((r["rank"], r["product_id"], r["score"]))
    assert [p for _, p, _ in sorted(by[1])] == ["A", "B"]
    # only A is within 25, so it is its own maximum: 0.5*14/3 + 0.3 + 0.2
    assert sorted(by[2]) == [(1, "A", pytest.approx(0.5 * 14 / 3 + 0.5))]
    assert 3 not in by  # a trailing blank in the request matches nothing
    assert [p for _, p, _ in sorted(by[4])] == ["A"]


def test_requests_that_differ_in_length_only(spark):
    reviews, products = planted(spark)
    reqs = spark.createDataFrame([(1, "dry", 50.0, "All", 3.5, 1, False, False, False),
                                  (2, "dry", 50.0, "All", 3.5, 9, False, False, False)], R.REQUEST_SCHEMA)
    out = R.recommend_batch(reviews, products, reqs)
    got = sorted((r["request_id"], r["rank"], r["product_id"]) for r in out.collect())
    assert got == [(1, 1, "D"), (2, 1, "D"), (2, 2, "A"), (2, 3, "B")]


def test_reviewers_get_what_they_have_not_reviewed(spark):
    # made-up reviewers: ann has reviewed the best product, bob none of the ranked ones, cat hides the skin type
    reviews, products = planted(spark)
    names = ["ann", "dan", "eve"]
    lines = [(names[i % 3], *r) for i, r in enumerate(reviews.where("product_id <> 'D'").collect())]
    lines += [(n, *r) for n, r in zip(["ann", "fay", "gus"], reviews.where("product_id = 'D'").collect())]
    lines += [("bob", "Dry ", "X", "Other", "Brand", 9.0, 1, 0), ("bob", "oily", "X", "Other", "Brand", 9.0, 1, 0),
              ("cat", "Unknown", "X", "Other", "Brand", 9.0, 1, 0), ("cat", None, "X", "Other", "Brand", 9.0, 1, 0)]
    df = spark.createDataFrame(lines, "author_id string, " + REVIEWS)
    products = products.withColumn("out_of_stock", F.lit(0))
    got = {}
    for r in R.reviewer_recommendations(df, products, top_n=2).orderBy("author_id", "rank").collect():
        got.setdefault(r["author_id"], []).append((r["rank"], r["product_id"]))
    assert got["bob"] == [(1, "D"), (2, "A")]
    assert got["fay"] == got["gus"] == [(1, "A"), (2, "B")]
    assert "D" not in [p for _, p in got.get("ann", [])] and "cat" not in got


def test_badges_from_first_listing(spark):
    reviews, products = planted(spark)
    recs = R.recommend_weighted(reviews, products, "dry", 50.0)
    got = {r["product_id"]: (r["badges"], r["stars"]) for r in R.product_badges(recs, products).collect()}
    assert got["A"] == ("Limited Edition, Exclusive", "★★★★★")
    assert got["B"] == ("New, Online Only", "★★★★☆")


def test_first_listing_by_order_column(spark):
    df = spark.createDataFrame([("A", 5, "late"), ("A", 2, "early"), ("B", 1, "only")], "k string, o int, v string")
    got = sorted(tuple(r) for r in dedup_by_key(df, "k", "o", count_col="n").collect())
    assert got == [("A", 2, "early", 2), ("B", 1, "only", 1)]


def test_review_text_cleaning(spark):
    # made-up review texts for the test
    df = spark.createDataFrame([("The 2 serums DON'T sting!",), ("I cannot wanna gonna\tcafé wanna",), ("",),
                                ("   ",), (None,), ("Boxes of mice and glasses",)], "t string")
    toks = df.select(tokenize(F.col("t")).alias("tok"))
    assert [r[0] for r in toks.collect()] == [
        ["the", "serums", "don", "t", "sting"], ["i", "can", "not", "wan", "na", "gon", "na", "caf", "wan", "na"],
        [], [], None, ["boxes", "of", "mice", "and", "glasses"]]
    cleaned = toks.select(lemmatize(remove_stop_terms(F.col("tok"), ["the", "don", "and"]),
                                    ["serum", "box", "boxe", "mouse", "glass"], {"mice": "mouse"}).alias("c"))
    got = [r[0] for r in cleaned.collect()]
    assert got[0] == ["serum", "sting"]
    assert got[1] == ["can", "not", "wan", "gon", "caf", "wan"]
    assert got[5] == ["box", "mouse", "glass"]


def test_vocabulary_bounds_and_index(spark):
    docs = [["a1", "b2"]] * 6 + [["c3"]] * 4 + [["d4", "d4", "a1"]]
    corpus = spark.createDataFrame([(d,) for d in docs], "tokens array<string>")
    vocab = X.build_vocabulary(corpus, max_features=3000, min_df=5, max_df=0.9)
    assert sorted(tuple(r) for r in vocab.collect()) == [("a1", 0, 7, 7), ("b2", 1, 6, 6)]


def test_doc_term_counts_keep_repeated_documents(spark):
    corpus = spark.createDataFrame([("s", 1, ["x", "y", "x"]), ("s", 1, ["x", "y", "x"]), ("s", 2, ["z"])],
                                   "source_file string, row_index long, tokens array<string>")
    vocab = spark.createDataFrame([("x", 0), ("y", 1)], "term string, term_index int")
    got = sorted(tuple(r) for r in X.doc_term_counts(corpus, vocab).collect())
    assert got == [("s", 1, "x", 0, 2), ("s", 1, "x", 0, 2), ("s", 1, "y", 1, 1), ("s", 1, "y", 1, 1)]


def test_term_cloud_weights_take_bigrams_off_their_words(spark):
    # made-up token lists for the test: "dry skin" always appears together
    docs = [("Positive (4–5)", ["dry", "skin", "love", "serum"])] * 40 + \
           [("Positive (4–5)", ["love", "cream", "tiny", "jar"])] * 10
    corpus = spark.createDataFrame(docs, "sentiment_label string, tokens array<string>")
    rows = {(r["term"], r["kind"]): r for r in X.term_cloud_weights(corpus, max_words=100).collect()}
    assert ("dry skin", "bigram") in rows and rows[("dry skin", "bigram")]["n"] == 40
    assert ("dry", "word") not in rows and ("skin", "word") not in rows
    assert max(r["weight"] for r in rows.values()) == 1.0
    assert all(0 < r["weight"] <= 1 for r in rows.values())


def test_informal_forms_split_wherever_they_stand(spark):
    df = spark.createDataFrame([("I wanna, Wanna! gonna wanna",)], "t string")
    assert df.select(tokenize(F.col("t"))).first()[0] == ["i", "wan", "na", "wan", "na", "gon", "na", "wan", "na"]


def test_a_large_noun_dictionary_gives_the_same_tokens(spark, monkeypatch):
    tokens = "boxes box mice mouse glasses glass geese wolves churches dishes women ladies buses bus unknown s ses men axes".split()
    docs = spark.createDataFrame([(tokens,), ([],), (None,), (tokens[::-1] * 2,)], "tokens array<string>")
    nouns = ("box", "boxe", "mouse", "glass", "goose", "wolf", "church", "dish", "woman", "lady", "bus", "buse", "axe", "ax", "s", "man")
    irregular = {"mice": "mouse", "geese": "goose", "women": "nothing", "axes": "ax"}
    few = X.clean_tokens(docs, "tokens", X.WordLists(("unknown",), nouns, irregular)).collect()
    many = X.WordLists(("unknown",), (*nouns, *(f"noun{i}" for i in range(150_000))), irregular)     # made-up nouns
    start = time.monotonic()
    assert sorted(map(str, X.clean_tokens(docs, "tokens", many).collect())) == sorted(map(str, few))
    assert time.monotonic() - start < 20

"""Cleaning texts in one step gives the tokens of the separate steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.functions import text as T


def test_one_step_equals_the_separate_steps(spark):
    # Made-up texts with informal forms, other alphabets and the two foreign letters whose lower case is a plain one.
    texts = ["I CANNOT, gonna! wannabe don't", "caf\u00e9 \u212aelvin \u0130stanbul \U0001f600creams\U0001f600", "", None, "  ", "ab", "geese dresses shoes",
             "gimme", "cannot cannot", "the END"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    stops, lemmas, exceptions = ["the", "not"], ["goose", "dress", "shoe", "cream"], {"geese": "goose"}
    steps = T.lemmatize(T.remove_stop_terms(T.tokenize(F.col("text")), stops), lemmas, exceptions)
    rows = df.select(steps.alias("steps"), T.clean_text(F.col("text"), stops, lemmas, exceptions).alias("cleaned")).collect()
    assert [r.cleaned for r in rows] == [r.steps for r in rows] and rows[6].cleaned == ["goose", "dress", "shoe"]

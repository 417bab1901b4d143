"""Text jobs against a plain-Python statement of the same rules, over a whole test table."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from revlens.plans import text_jobs

SUFFIX_RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"),
                ("shes", "sh"), ("men", "man"), ("ies", "y")]
SPLIT = {"cannot", "gimme", "gonna", "gotta", "lemme", "wanna"}


def py_tokenize(text: str) -> list[str]:
    t = re.sub(r"[^a-z\s]", " ", text.lower())
    out = []
    for m in re.finditer(r"\S+", t):
        w = m.group(0)
        if w in SPLIT:
            out += [w[:3], w[3:]]
        else:
            out.append(w)
    return out


def py_lemma(t: str, lemmas: set, exceptions: dict) -> str:
    if t in exceptions:
        cands = [t, exceptions[t]]
    else:
        cands = [t] + [t[: len(t) - len(s)] + r for s, r in SUFFIX_RULES if t.endswith(s)]
    found = []
    for c in cands:
        if c in lemmas and c not in found:
            found.append(c)
    return min(found, key=len) if found else t


@pytest.fixture(scope="module")
def tables():
    d = data_dir("sf0.01")
    reviews = pq.read_table(f"{d}/reviews.parquet", columns=["source_file", "row_index", "review_text"]).to_pylist()
    stops = {r["term"] for r in pq.read_table(f"{d}/stop_terms.parquet").to_pylist()}
    lemmas = {r["lemma"] for r in pq.read_table(f"{d}/noun_lemmas.parquet").to_pylist()}
    exc = {r["form"]: r["lemma"] for r in pq.read_table(f"{d}/noun_exceptions.parquet").to_pylist()}
    return d, reviews, stops, lemmas, exc


def expected_clean(reviews, stops, lemmas, exc):
    out = []
    for r in reviews:
        if r["review_text"] is None:
            continue
        toks = [t for t in py_tokenize(r["review_text"]) if len(t) >= 3 and t not in stops]
        out.append(((r["source_file"], r["row_index"]), [py_lemma(t, lemmas, exc) for t in toks]))
    return out


def test_tokenize_matches_python(spark, tables):
    d, reviews, _, _, _ = tables
    got = sorted(((r["source_file"], r["row_index"]), r["tokens"]) for r in text_jobs.tokenize_reviews(spark, d).collect())
    want = sorted(((r["source_file"], r["row_index"]), py_tokenize(r["review_text"]))
                  for r in reviews if r["review_text"] is not None)
    assert got == want


def test_lemmatized_tokens_match_python(spark, tables):
    d, reviews, stops, lemmas, exc = tables
    got = sorted(((r["source_file"], r["row_index"]), r["tokens"]) for r in text_jobs.lemmatize_tokens(spark, d).collect())
    assert got == sorted(expected_clean(reviews, stops, lemmas, exc))


def test_corpus_statistics_match_python(spark, tables):
    d, reviews, stops, lemmas, exc = tables
    docs = [toks for _, toks in expected_clean(reviews, stops, lemmas, exc)]
    row = text_jobs.corpus_stats(spark, d).collect()[0]
    assert row["n_docs"] == len(docs)
    assert row["mean_tokens"] == pytest.approx(sum(map(len, docs)) / len(docs))
    assert row["vocabulary_size"] == len({t for toks in docs for t in toks})


def test_vocabulary_and_term_counts_match_python(spark, tables):
    d, reviews, stops, lemmas, exc = tables
    docs = [toks for _, toks in expected_clean(reviews, stops, lemmas, exc)]
    df, total = Counter(), Counter()
    for toks in docs:
        total.update(toks)
        df.update(set(toks))
    kept = {t for t in df if df[t] >= 5 and df[t] <= 0.9 * len(docs)}
    vocab = {r["term"]: r for r in text_jobs.build_vocabulary(spark, d).collect()}
    if len(kept) <= 3000:
        assert set(vocab) == kept
    assert all(vocab[t]["doc_freq"] == df[t] and vocab[t]["total_count"] == total[t] for t in vocab)
    assert sorted(r["term_index"] for r in vocab.values()) == list(range(len(vocab)))
    assert [t for t, _ in sorted(vocab.items(), key=lambda kv: kv[1]["term_index"])] == sorted(vocab)
    counts = text_jobs.doc_term_counts(spark, d).collect()
    want = sum(sum(1 for t in set(toks) if t in vocab) for toks in docs)
    assert len(counts) == want
    assert sum(r["n"] for r in counts) == sum(sum(1 for t in toks if t in vocab) for toks in docs)


def test_large_noun_dictionary_gives_the_same_tokens(spark, tables):
    from revlens.operators import text as X
    d, _, _, _, _ = tables
    stops, lemmas, exc = text_jobs.word_tables(spark, d)
    base = X.tokenize_reviews(spark.read.parquet(f"{d}/reviews.parquet").select("source_file", "row_index", "review_text").limit(300))
    # made-up nouns for the test that no review has
    many = lemmas.select("lemma").union(spark.range(150_000).selectExpr("concat('zzq', id) as lemma"))
    small, large = (X.clean_tokens(base, "tokens", X.load_word_lists(stops, nouns, exc)) for nouns in (lemmas, many))
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_top_terms_by_sentiment_match_python(spark, tables):
    d, reviews, stops, lemmas, exc = tables
    ratings = {(r["source_file"], r["row_index"]): r["rating"]
               for r in pq.read_table(f"{d}/reviews.parquet", columns=["source_file", "row_index", "rating"]).to_pylist()}
    labels = {1: "Negative (1–2)", 2: "Negative (1–2)", 3: "Neutral (3)", 4: "Positive (4–5)", 5: "Positive (4–5)"}
    counts: dict = {}
    for key, toks in expected_clean(reviews, stops, lemmas, exc):
        label = labels.get(ratings[key])
        if label is not None:
            counts.setdefault(label, Counter()).update(toks)
    got: dict = {}
    for r in text_jobs.top_terms_by_sentiment(spark, d).collect():
        got.setdefault(r["sentiment_label"], {})[r["term"]] = r["n"]
    assert set(got) == set(counts)
    for label, terms in got.items():
        assert len(terms) == min(20, len(counts[label]))
        assert all(counts[label][t] == n for t, n in terms.items())
        cut = min(terms.values())
        assert all(n <= cut for t, n in counts[label].items() if t not in terms)

"""Document operators against plain Python statements of the same rules, on small texts made up here."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import jobs, mixing, near_dedup, quality, repeats, secrets, site_lines, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, places string, cell string"


def texts() -> list[str | None]:
    """Copies, near copies, shared passages, one long text, and odd ones: null, empty, blank, one word, other spaces."""
    rng = random.Random(3)
    vocabulary = [a + b for a in "ba do ki lu me Né zü".split() for b in "n r st the x".split()]

    def prose(n: int) -> list[str]:
        return [rng.choice(vocabulary) + rng.choice(["", "", ",", "\n"]) for _ in range(n)]

    base, passage = prose(300), prose(70)
    near = [[w if rng.random() > 0.02 else "changed" for w in base] for _ in range(12)]
    with_passage = [prose(40) + passage + prose(30) for _ in range(6)]
    rows = [base, *near, base, base, *with_passage, prose(5000), passage[:49], passage[:50], prose(3), prose(4)]
    return [None, "", " \n\t ", "word", "a b c d", *(" ".join(r) for r in rows), "same same same same " * 20, "WORD"]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last two columns bear names that operators use themselves.
    data = [(i, t, ["en", None, "xx"][i % 3], [None, "a"][i % 2], "x", "y") for i, t in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_repeats_are_cut_like_by_definition(docs, rows):
    first: dict[tuple, int] = {}
    for i, text in rows:
        w = words(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, buckets=5).collect()}
    removed = 0
    for i, text in rows:
        w = words(text)
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(w), len(gone), kept)
        removed += len(gone)
    assert removed > 1000


def test_near_duplicates_are_the_components_of_exact_similarity(docs, rows, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 4)           # so that groups are cut into blocks
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK", 4)
    sets = {}
    for i, text in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == \
        {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(set(root.values())) < len(root) - 10


def test_quality_counts(docs, rows):
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, text in rows:
        w = words(text)
        times = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if times[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == \
            (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (r.kept and r.base_failed)


def test_quality_rejects_text_unlike_its_language(spark):
    rng = random.Random(1)
    plain = "the cat of that house was on the road with her and it is not for us to say".split()
    good = [" ".join(rng.choice(plain) for _ in range(200)) for _ in range(40)]
    bad = " ".join(f"q{rng.randrange(10**6)}$$$" for _ in range(200))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*good, bad])], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.judge_quality(docs).where("not kept and not base_failed").collect()] == [40]


def test_quality_judges_each_language_by_its_own_documents(spark):
    rng = random.Random(6)
    # Stand-ins for languages: the common words of two have a list, those of the third do not.
    plain = {"fr": "de la le et les des maison chat rouge ciel".split(), "es": "que el en y los del casa gato rojo cielo".split(),
             "xx": "ŋa ŋe ŋi ŋo ŋu ʃa ʃe ʃi ʃo ʃu".split()}

    def text(lang: str) -> str:
        return " ".join(rng.choice(plain[lang]) for _ in range(300))

    langs = ["fr"] * 300 + ["es"] * 60 + ["xx"] * 60
    rows = [(text(k), k) for k in langs] + [(text(k), None) for k in plain] + [(text("xx"), "few")]
    rows += [(" ".join(f"q{rng.randrange(10**6)}$$$" for _ in range(200)), k) for k in (None, "xx")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    found = quality.judge_quality(docs).collect()
    assert [r.doc_id for r in found if not r.kept] == [424, 425] and not any(r.base_failed for r in found)
    assert [r.doc_id for r in found if r.word_distance is None] == [423]


def test_site_lines(spark):
    rows = [(i, f"own {i}\n menu \nmenu\n\nend {i}", "a") for i in range(6)] + [(9, "menu", None), (10, None, "a"), (11, "", "a")]
    found = {r.doc_id: r for r in site_lines.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[3].text == "own 3\n\nend 3" and found[3].lines_removed == 2
    assert (found[9].text, found[9].lines_removed) == ("menu", 0)       # another site, too small to tell
    assert (found[10].text, found[11].text) == (None, "")


def test_lines_on_a_small_share_of_many_pages_go_from_every_site(spark):
    rows = [(i, f"own {i}\nshared\nrare {i % 300}", "abc"[i % 3]) for i in range(1500)]
    rows = [(i, t if i // 3 % 11 == 0 else t.replace("shared\n", ""), s) for i, t, s in rows]    # on 46 of 500 pages a site
    rows += [(2000 + i, "a page\ncopied often", "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.drop_site_lines(docs).collect()}
    assert all(found[i] == t.replace("shared\n", "") for i, t, _ in rows)


def test_secrets_by_known_form_and_by_entropy(spark):
    # All credentials here are made up for the test.
    key = "q7Zk2Lx9Vb4Nw8Rt3Yp6Hs1Md5Gf0Jc"
    rows = ["é password = 'hunter22' and Token:abc; secret: x=12345", "AKIA" + "B7" * 8 + " AKIA12", "deadbeef" * 3 + " deadbeef",
            f"see {key}.", "123e4567-e89b-12d3-a456-426614174000 and aaaaaaaaaaaaaaaaaaaaaaa1", None, "", "token=secret=abcdefgh secret=token: abcdefgh"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: (r.known, r.random) for r in secrets.find_secrets(docs)
             .select("doc_id", *(secrets.spans_text(F.col(c)).alias(c) for c in ("known", "random"))).collect()}
    forms = [re.compile(secrets.ASSIGN.replace("(?i:", "(?:"), re.I | re.A), re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]
    for i, text in enumerate(rows):
        spans = sorted((m.start(), k, m.end()) for k, form in enumerate(forms) for m in form.finditer(text or "")
                       if len(m[2] if k == 0 else m[0]) >= (6, 20, 24)[k])
        assert found[i][0] == ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
    assert found[3][1] == f"entropy:4:{4 + len(key)}"
    assert all(not found[i][1] for i in found if i != 3)


def test_sliding_entropy_equals_entropy_of_each_window(spark):
    rng = random.Random(5)
    strings = ["".join(rng.choice("aab1c2d3e4f5ZYXWghijkQRSTU"[:size]) for _ in range(rng.randrange(20, 60))) for size in range(4, 27) for _ in range(4)]

    def windows(s: str) -> list[int]:
        least = 3.0 if re.fullmatch("[0-9a-fA-F]+", s) else 3.6
        counts = [collections.Counter(s[k:k + 20]).values() for k in range(len(s) - 19)]
        return [k for k, c in enumerate(counts) if -sum(n / 20 * np.log2(n / 20) for n in c) >= least - 1e-9]

    found = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets.random_part(F.col("s")).alias("p")).collect()
    for r in found:
        hits = windows(r.s)
        assert (r.p.first, r.p.last) == ((hits[0], hits[-1]) if hits else (None, None))
    assert 5 < sum(r.p.first is not None for r in found) < len(found)


def test_secrets_are_counted_by_form(spark, tmp_path):
    access, hexadecimal = "AKIA" + "B7" * 8, "deadbeef" * 3                 # made up for the test
    rows = [f"{access} {access}", f"{hexadecimal} {hexadecimal} password=hunter22", f"token=abcdefgh {access} secret=abcdefgh {hexadecimal}", None]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.secret_spans(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_assign, r.n_access, r.n_hex) for r in found) == [(0, 0, 2, 0), (1, 1, 0, 2), (2, 2, 1, 1), (3, 0, 0, 0)]


def test_secrets_in_very_long_texts(spark):
    # Made-up keys: strings of a million key-like characters, and a text with many thousands of assignments.
    rng = random.Random(8)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    noise = "".join(rng.choices(alphabet, k=999_000))
    rows = [f"é {noise}", "g1" * 500_000 + noise[:300] + "h2" * 300, "token=abcdef " * 60_000, "deadbeef" * 125_000]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)).collect()
    spans = {r.doc_id: ([(s.start, s.end) for s in r.known], [(s.start, s.end) for s in r.random]) for r in found}
    assert spans[0] == ([], [(2, 999_002)])
    (start, end), = spans[1][1]
    assert 999_980 <= start <= 1_000_005 and 1_000_295 <= end <= 1_000_320
    assert spans[2] == ([(13 * k, 13 * k + 12) for k in range(60_000)], [])
    assert spans[3] == ([(0, 1_000_000)], [])


def test_allowed_parts_do_not_hide_a_key(spark):
    key = "8f3kD92LmQ7xT0vB4nZsW6"                # made up for the test
    rows = [f"/users/login/reset/{key}", f"sample-{key}", "example_sample_placeholder_1", "123e4567-e89b-12d3-a456-426614174000"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [rows[r.doc_id][s.start:s.end] for s in r.random] for r in found}
    assert all(len(spans[i]) == 1 and key in spans[i][0] for i in (0, 1)) and not spans[2] and not spans[3]


def test_segments_are_the_maximal_ones():
    def search(score: list[float], lo: int, hi: int) -> list[tuple[int, int]]:
        """The best segment, then the same left and right of it."""
        best = max(((sum(score[a:b]), a - b, a, b) for a in range(lo, hi) for b in range(a + 1, hi + 1)), default=(0,))
        return [] if best[0] <= 0 else [*search(score, lo, best[2]), best[2:], *search(score, best[3], hi)]

    rng = random.Random(2)
    for _ in range(300):
        score = [rng.choice([-4, -3, -2, -1, 1, 2, 3]) + rng.random() / 100 for _ in range(rng.randrange(13))]
        found = toxicity.segments(np.array(score))
        assert [s[:2] for s in found] == search(score, 0, len(score))
        assert np.isclose(toxicity.highest(np.array(score)), max([0, *(s for _, _, s in found)]))


def test_toxic_documents_are_found_beyond_the_labels(spark):
    rng = random.Random(4)
    plain = [f"w{k}" for k in range(300)]

    def text(toxic: int) -> str:
        w = [rng.choice(plain) for _ in range(120)]
        if toxic:                                   # stand-ins for insults
            w[50:58] = [rng.choice(["grobble", "snarfing", "snarfed"]) for _ in range(8)]
        return " ".join(w)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(600, None, 0), (601, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.where("doc_id < 300 or doc_id >= 600").select("doc_id", "toxic")).collect()
    wrong = [r.doc_id for r in scored if r.doc_id < 600 and (r.score >= 0.5) != (r.doc_id % 5 == 0)]
    assert len(wrong) <= 12 and {r.doc_id: r.score for r in scored}[600] == 0
    inside = [any(p.first_word <= 50 < p.first_word + p.words for p in r.passages) for r in scored if r.doc_id < 600 and r.doc_id % 5 == 0]
    assert sum(inside) > 100
    assert {r.score for r in toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0)).collect()} == {0.0}


def test_a_later_passage_with_the_same_words_is_found_too(spark):
    rng = random.Random(7)
    insults = [f"grobble{k} snarf{k}" for k in range(4)]          # stand-ins for insults

    def text(words: int, *toxic_at: int) -> str:
        w = [f"w{rng.randrange(300)}" for _ in range(words)]
        for at in toxic_at:
            w[at:at + 8] = " ".join(insults).split()
        return " ".join(w)

    rows = [(i, text(120, *[50] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(600)] + [(600, text(3000, 200, 2500), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).where("doc_id = 600").first()
    assert [any(p.first_word <= at < p.first_word + p.words for p in found.passages) for at in (200, 2500)] == [True, True]


def test_repeats_of_a_word_count_after_a_stretch():
    rng = np.random.default_rng(8)
    place = np.flatnonzero(rng.random(3000) < 0.3)
    word = rng.integers(0, 9, len(place))
    last, wanted = {}, []
    for w, at in zip(word.tolist(), place.tolist()):
        wanted.append(w not in last or at - last[w] >= toxicity.REPEAT_WORDS)
        if wanted[-1]:
            last[w] = at
    assert toxicity.counted_again(word, place).tolist() == wanted


def test_mix_meets_its_targets(spark):
    rows = [(i, "x" * (i % 50), "hot" if i % 3 else f"s{i % 4}", ["en", "de", None][i % 7 % 3]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mixed = mixing.mix(docs, {"source": {"hot": 0.4, "s0": 0.15, "s1": 0.15, "s2": 0.15, "s3": 0.15}, "lang": 0.5}, F.length("text")).persist()
    assert mixed.count() == 4000
    kept = {c: {r[c]: r.n for r in mixed.groupBy(c).agg(F.sum(F.col("tokens") * F.col("probability")).alias("n")).collect()} for c in ("source", "lang")}
    total = sum(kept["lang"].values())
    assert abs(kept["source"]["hot"] / total - 0.4) < 0.001
    natural = {r.lang: r.n for r in docs.groupBy("lang").agg(F.sum(F.greatest(F.lit(1), F.length("text"))).alias("n")).collect()}
    roots = {k: n ** 0.5 for k, n in natural.items()}
    assert all(abs(kept["lang"][k] / total - roots[k] / sum(roots.values())) < 0.001 for k in roots)
    drawn, expected = mixed.agg(F.sum(F.col("sampled").cast("int")), F.sum("probability")).first()
    assert abs(drawn - expected) < 150


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert quality.judge_quality(none).count() == site_lines.drop_site_lines(none).count() == secrets.find_secrets(none).count() == 0
    assert mixing.mix(none, {"source": 0.5}, F.length("text")).count() == 0


def test_digest_of_an_empty_remainder(docs):
    kept = repeats.remove_repeats(docs).where("doc_id = 0").select(F.sha2(F.col("kept_text").cast("binary"), 256)).first()[0]
    assert kept == hashlib.sha256(b"").hexdigest()


def test_rare_ordinary_lines_stay(spark):
    rng = random.Random(7)
    # 500 pages: a banner on one in ten, and sentences that chance puts on about one in a hundred.
    rows = [(i, "\n".join([*(["Sign up now"] if i % 10 == 0 else []), f"page {i}", *(f"sentence {rng.randrange(100)}" for _ in range(1))]), "site") for i in range(500)]
    cut = site_lines.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum(r.lines_removed for r in cut) == 50 and not any("Sign up" in r.text for r in cut)

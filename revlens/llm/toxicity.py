"""Toxic passages: the segments of a text whose words speak most for toxicity.

1. Every word gets its log-odds between toxic and clean labelled documents, by the number of documents
   that have it, with a Dirichlet prior that follows the word's overall frequency.  Only what exceeds
   one and a half standard errors counts, so rare words weigh nothing.  A word's stem is scored in the same way,
   and the stronger of the two stands for the word.
2. A linear scan finds all maximal scoring segments of a text: runs that no extension or cut improves.
   A word speaks for toxicity once in a stretch of words, so that a word repeated over and over proves
   nothing, while a later passage with the same words counts like the first.
3. The highest segment scores of clean labelled texts are fitted with an extreme-value law.  It tells how
   rare a segment is in clean text, and from this follows the document's score.

Words are counted in a fixed number of hash buckets, so the model has the same size for any corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored
from revlens.llm.words import LETTERS, Words, mix, split_words, stem_codes, text_slices

BUCKETS = 1 << 18
STEM_BYTES = 6             # inflected forms of a word share its stem
PRIOR_SHARE = 0.05         # weight of the prior, as a share of all counted words
MAX_WORD_SCORE = 4.0
MAX_LABELS = 200_000       # labelled documents to learn from; of more, an even sample by doc_id is taken
MIN_PASSAGE = 1.0          # lower segments are not reported
DRIFT = -0.05              # score of a neutral word: ends a segment after a long stretch of them
REPEAT_WORDS = 80          # a word counts again after so many: what it adds, the drift has taken by then
CLEAN_ABOVE = 0.005        # share of clean texts that may score as high as a toxic one

_COUNTS = "bucket int, toxic long, clean long"
_SCANNED = "doc_id long, top double, passages array<struct<first_word:int,words:int,score:double>>"


def _buckets(words: Words) -> np.ndarray:
    """Two rows: the buckets of the words and of their stems."""
    return (np.stack([words.code, stem_codes(words, STEM_BYTES)]) >> np.uint64(46)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"), LETTERS)
            doc = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            doc, bucket = np.divmod(np.unique(doc * BUCKETS + _buckets(words)), BUCKETS)
            toxic = part.column("toxic").to_numpy()[doc] == 1
            for row, chosen in enumerate((toxic, ~toxic)):
                counts[row] += np.bincount(bucket[chosen], minlength=BUCKETS)
    used = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(c[used]) for c in counts)],
                                     names=["bucket", "toxic", "clean"])


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each word between the two groups, less one and a half standard errors, towards zero."""
    total = toxic + clean
    if not toxic.sum() or not clean.sum():
        return np.zeros(len(total))
    prior = np.maximum(PRIOR_SHARE * total, 1e-9)
    weight = prior.sum()
    odds = [np.log((n + prior) / (n.sum() + weight - n - prior)) for n in (toxic, clean)]
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    delta = odds[0] - odds[1]
    return np.sign(delta) * np.maximum(0, np.abs(delta) - 1.5 * error)


def word_scores(labelled: DataFrame) -> np.ndarray:
    """Score of each bucket from all rows of ``labelled`` (text, toxic 0 or 1)."""
    rows = (labelled.select("text", "toxic").where("toxic in (0, 1)").mapInArrow(_count, _COUNTS)
            .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow())
    counts = np.zeros((2, BUCKETS))
    counts[:, rows.column("bucket").to_numpy()] = rows.column("toxic").to_numpy(), rows.column("clean").to_numpy()
    return np.clip(log_odds(*counts), -MAX_WORD_SCORE, MAX_WORD_SCORE)


def highest(score: np.ndarray) -> float:
    """Score of the best segment: the largest rise of the running total."""
    total = np.concatenate([[0.0], np.cumsum(score)])
    return float((total - np.minimum.accumulate(total)).max())


def segments(score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence as (first, end, score), in one pass over its positive scores.

    Each new positive run is joined with earlier segments as long as the joined one beats both parts.
    """
    total = np.concatenate([[0.0], np.cumsum(score)])
    found: list[tuple[int, int]] = []
    for at in np.flatnonzero(score > 0).tolist():
        first, end = at, at + 1
        while True:
            k = len(found) - 1
            while k >= 0 and total[found[k][0]] >= total[first]:
                k -= 1
            if k < 0 or total[found[k][1]] >= total[end]:
                break
            first = found[k][0]
            del found[k:]
        found.append((first, end))
    return [(a, b, float(total[b] - total[a])) for a, b in found]


def counted_again(word: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which occurrences count: the first of each word, and each one REPEAT_WORDS or more after the last that counted.

    ``word`` has numbers from 0 on, and ``place`` the position of each occurrence, ascending.
    """
    counts = np.zeros(len(word), bool)
    if not len(word):
        return counts
    order = np.argsort(word, kind="stable")
    width = int(place[-1]) + REPEAT_WORDS + 1              # keeps the places of different words apart
    key = word[order] * width + place[order]
    later = np.searchsorted(key, key + REPEAT_WORDS)
    now = np.flatnonzero(np.diff(word[order], prepend=-1))
    while len(now):                                        # one step for all words at once
        counts[order[now]] = True
        then = later[now]
        inside = then < len(key)
        now, then = now[inside], then[inside]
        now = then[word[order[now]] == word[order[then]]]
    return counts


def _scan(batches: Iterator[pa.RecordBatch], scores: np.ndarray) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"), LETTERS)
            both = scores[_buckets(words)]
            own = np.where(np.abs(both[0]) > np.abs(both[1]), both[0], both[1]) + DRIFT
            doc = np.repeat(np.arange(part.num_rows), np.diff(words.first)).astype(np.uint64)
            toxic = np.flatnonzero(own > DRIFT)
            word = np.unique(words.code[toxic] ^ mix(doc[toxic]), return_inverse=True)[1]
            own[toxic[~counted_again(word, toxic)]] = DRIFT
            spans = list(zip(words.first.tolist(), words.first[1:].tolist()))
            top = [highest(own[lo:hi]) for lo, hi in spans]
            found = [segments(own[lo:hi]) if t >= MIN_PASSAGE else [] for (lo, hi), t in zip(spans, top)]
            passages = [[{"first_word": a, "words": b - a, "score": s} for a, b, s in f if s >= MIN_PASSAGE] for f in found]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(top, pa.float64()), pa.array(passages, kind)],
                                             names=["doc_id", "top", "passages"])


def _significance(top: Column, location: float, spread: float) -> Column:
    """1 for the surest, 0.5 where one clean text in 200 scores as high, 0 for texts without toxic words."""
    tail = -F.expm1(-F.exp((F.lit(location) - top) / F.lit(spread)))
    return F.when(top > 0, F.lit(CLEAN_ABOVE) / (F.lit(CLEAN_ABOVE) + tail)).otherwise(F.lit(0.0))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, toxic from 0.5 on) and its significant passages.

    ``labels`` (doc_id, toxic 0 or 1) are the documents to learn from; other values of toxic are ignored,
    and without labels of both kinds every score is 0.  A passage names its first word, its number of
    words and its score.  Null texts and texts without words score 0.  ``docs`` needs a unique doc_id and
    a text; other columns are ignored.
    """
    docs, labels = docs.select("doc_id", "text"), labels.select("doc_id", "toxic")
    known = labels.where("toxic in (0, 1)")
    share = min(1.0, MAX_LABELS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    scores = word_scores(docs.join(F.broadcast(chosen), "doc_id"))       # at most about MAX_LABELS short rows
    scanned = stored(docs.mapInArrow(partial(_scan, scores=scores), _SCANNED), "toxicity")
    clean = (scanned.join(labels.where("toxic = 0"), "doc_id")
             .agg(F.percentile_approx("top", [0.5, 0.98], 10_000)).first()[0] or [0.0, 0.0])
    # A Gumbel law through the median and the 98th percentile: a few extreme texts cannot bend it.
    at_median, at_high = (-math.log(-math.log(q)) for q in (0.5, 0.98))
    spread = max(0.1, (clean[1] - clean[0]) / (at_high - at_median))
    location = clean[0] - at_median * spread
    return scanned.select("doc_id", _significance(F.col("top"), location, spread).alias("score"),
                          F.filter("passages", lambda p: _significance(p["score"], location, spread) >= 0.5).alias("passages"))
